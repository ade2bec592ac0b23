"""Spelling variants and importance resampling against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from premiumlake.llm import resampling, spelling, words

SCHEMA = "doc_id long, text string, word string, score string"


@pytest.fixture(scope="module")
def rows():
    """Random texts of similar words, odd rows among them; two columns clash with names the operators use."""
    rng = random.Random(11)
    stems = ["".join(rng.choices("abéÿ", k=rng.randint(5, 8))) for _ in range(12)]
    near = [s[:i] + c + s[i + k:] for s in stems for i in range(len(s)) for k, c in ((0, "b"), (1, ""), (1, "a"))]
    texts = [" ".join(rng.choices(stems, k=40) + rng.choices(near, k=30)).title() for _ in range(60)]
    texts += texts[:3] + [None, "", " \n ", "don't　stop 12÷3×4 ΩΩΩΩΩΩ", "aaaaaa aaaaaaa " * 9, "x" * 30_000, "ab12-" * 20_000]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def test_spelling_variants_equal_all_pairs(docs, rows):
    count = Counter()
    for _, text, *_ in rows:
        count.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in count if one_letter_apart(w, v)] for w in count}
    form = {w: min(vs, key=lambda v: (-count[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and count[v] >= 5 * count[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: tuple(r) for r in spelling.spelling_variants(docs).collect()}
    assert found == {w: (w, form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}
    assert any(form.values()) and max(map(len, near.values())) > 3


def test_forms_are_followed_to_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(7)] + [("x", "w3")], "word string, form string")
    assert {r.root for r in spelling.follow_forms(chain).collect()} == {"w7"}


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_features(text):
    w = plain_words(text)
    return [zlib.crc32(x.encode()) % 10_000 for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def test_draw_equals_plain_version(spark, docs, rows):
    target = [rows[3][1], rows[5][1][:90], None, "12 34"]
    s, t = (Counter(x for text in texts for x in plain_features(text)) for texts in ([r[1] for r in rows], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = {}
    for i, text, *_ in rows:
        f = plain_features(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    long_enough = [i for i, text, *_ in rows if len(plain_words(text)) >= 20]
    order = sorted(long_enough, key=lambda i: (-expected[i][2], i))[:len(long_enough) * 25 // 100]
    ranks = {i: k + 1 for k, i in enumerate(order)}
    texts = spark.createDataFrame([(x,) for x in target], "text string")
    found = {r.doc_id: [*r][1:] for r in resampling.rank_by_target(docs, texts).collect()}
    assert found == {i: [*values, ranks.get(i)] for i, values in expected.items()}
    kept = resampling.draw_like_target(docs, texts)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(order)


def test_long_texts_in_pieces_have_the_same_features(rows, monkeypatch):
    whole = [Counter(resampling.feature_buckets((t or "").encode(), 3)) for _, t, *_ in rows[:70]]
    monkeypatch.setattr(resampling, "word_lists", lambda text, table: words.word_lists(text, table, piece=5))
    assert [Counter(resampling.feature_buckets((t or "").encode(), 3)) for _, t, *_ in rows[:70]] == whole


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    assert spelling.spelling_variants(empty).count() == 0
    assert resampling.rank_by_target(empty, docs).count() == 0
    assert resampling.rank_by_target(docs, empty).count() == docs.count()
