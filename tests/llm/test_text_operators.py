"""Text operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from premiumlake.llm import decontamination, language_model, licenses, mixing, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, source string, overlap string, toxicity string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, odd rows among them; two columns clash with names the operators use."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += texts[:10] + [t + " Zz" for t in texts[:10]]
    texts += [None, "", " \n\t ", "a", "A  b\n c d ", "ünder-THE mit License!", "x" * 5000, "y " * 30_000]
    return [(i, t, rng.choice(["a", "b", None]), "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    prints = {}
    for i, text, *_ in rows:
        w = words(text)
        parts = [" ".join(w[k:k + 4]) for k in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    found = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        row, key = simhash.search_keys(np.array([a, b], np.uint64))
        assert set(key[row == 0]) & set(key[row == 1])


def test_long_lists_of_fingerprints_are_linked_in_blocks(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()} == whole


def test_benchmark_overlap_equals_search_word_by_word(spark, docs, rows):
    benchmark = [(1, rows[0][1]), (2, " ".join((rows[1][1] + " " + rows[2][1]).split()[3:40])), (2, "a"), (3, None), (4, "!"),
                 (None, "zz"), (11, rows[0][1])]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    found = {r.doc_id: r.overlap for r in decontamination.benchmark_overlap(
        docs, spark.createDataFrame(benchmark, "item_id long, text string")).collect()}
    for i, text, *_ in rows[:-1]:
        w, hit, items = words(text, pattern), set(), set()
        for item, passage in benchmark:
            b = words(passage, pattern)
            for k in range(max(len(b) - 9, 1) if b else 0):
                window = b[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items.add(str(item))
        covered = {x for s in found[i].spans for x in range(s.first_word, s.first_word + s.n_words)}
        assert (found[i].n_words, covered, found[i]["items"]) == (len(w), hit, sorted(items - {"None"}))


def plain_longest(a, b):
    """Longest common run of two word lists: words, start in a, start in b; the first in a, then in b."""
    best, ends = (0, 0, 0), {}
    for i, word in enumerate(a):
        ends = {j: ends.get(j - 1, 0) + 1 for j, other in enumerate(b) if other == word}
        best = min([best, *((-n, i - n + 1, j - n + 1) for j, n in ends.items())])
    return -best[0], best[1], best[2]


def test_longest_matches_equal_a_word_by_word_search(spark, monkeypatch):
    rng = random.Random(3)
    # Few different words, so that windows repeat within texts and matches overlap.
    def text(n):
        return [rng.choice("ab") if rng.random() < 0.1 else "a" for _ in range(n)]
    items = {f"i{k}": text(rng.choice([4, 12, 40, 90])) for k in range(8)}
    docs = [text(rng.choice([0, 9, 30, 300])) for _ in range(30)]
    docs += [["x", *items[f"i{k}"][2:], "y", *items[f"i{k}"], "z"] for k in range(8)]
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id string, text string")
    for pass_bytes in (decontamination.PASS_BYTES, 200):
        monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
        for row in decontamination.benchmark_overlap(table, benchmark).collect():
            expected = []
            for item, passage in items.items():
                n, first, item_word = plain_longest(docs[row.doc_id], passage)
                if n >= min(len(passage), decontamination.WINDOW_WORDS):
                    expected.append((item, n, first, item_word))
            expected.sort(key=lambda m: (-m[1], m[2], m[0], m[3]))
            assert [tuple(m) for m in row.overlap.longest] == expected


def test_several_benchmark_passes_equal_one(spark, docs, monkeypatch, rows):
    benchmark = spark.createDataFrame([(i, rows[i][1]) for i in range(9)], "item_id long, text string")
    once = sorted(decontamination.benchmark_overlap(docs, benchmark).select("doc_id", "overlap").collect())
    monkeypatch.setattr(decontamination, "PASS_BYTES", 300)
    assert sorted(decontamination.benchmark_overlap(docs, benchmark).select("doc_id", "overlap").collect()) == once


def test_token_files_equal_the_tokenizer(spark, docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    extra = [(1000, "it's  two　spaces é è\n\n x <|endoftext|> 'll 12 34 ", None, "", "")]
    found = token_files.encode_documents(docs.union(spark.createDataFrame(extra, SCHEMA))).orderBy("doc_id").collect()
    start = 0
    for (i, text, *_), row in zip(rows + extra, found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.tokens, row.n_tokens, row.start) == (i, ids, len(ids), start)
        start += len(ids)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), source) for i in range(3000) for source in [["a", "b", "b", "b", None][i % 5]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size, taken = Counter(), Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    for row in mixing.mix_sources(docs).collect():
        taken[row.source] += len(row.text.split())
    total = sum(size.values())
    # Weights 1, 2, 3: the null source stops at three times its size or gets half of all.
    share = {"a": 1, "b": 2, None: 3}
    target = {s: total * w / 6 for s, w in share.items()}
    assert all(target[s] <= 3 * size[s] for s in share)
    assert all(abs(taken[s] - target[s]) <= 7 for s in share)


def test_excess_of_a_small_source_is_shared_by_weight(spark):
    sizes = spark.createDataFrame([(("a",), 10), (("b",), 100), (("c",), 1000), (("d",), 0)],
                                  "_source struct<source:string>, source_size long")
    found = {r._source.source: r.target for r in mixing.target_sizes(sizes).collect()}
    assert found == {"a": 30, "b": 300, "c": 780, "d": 0}


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["bsd"][0].split()
    texts = ["Under the MIT License, and under the mit license.", "the mit license", "CC-BY-NC cc by nc", None, "",
             " ".join(["intro"] + notice[:8] + ["really"] + notice[8:]), " ".join(notice[:9])]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, cover string")
    found = {(r.doc_id, r.label, r.exact, r.first_word) for r in licenses.license_matches(docs).collect()}
    assert found == {(0, "mit", True, 0), (0, "mit", True, 5), (2, "cc-by-nc", True, 0), (2, "cc-by-nc", True, 3),
                     (5, "bsd", False, 1)}


def test_a_notice_within_a_fuller_one_is_left_out(spark):
    by, nc = (f"Licensed under a Creative Commons Attribution{x} 4.0 International License." for x in ("", "-NonCommercial"))
    texts = [by, nc, f"{nc} The pictures are {by}", f"{by} The pictures are {nc}"]
    found = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.label) for r in found) == [
        (0, "cc-by"), (1, "cc-by-nc"), (2, "cc-by"), (2, "cc-by-nc"), (3, "cc-by"), (3, "cc-by-nc")]


def test_notices_of_all_licenses_edited_and_excerpted(spark):
    """Full notices, slightly edited ones and parts of whole texts get their label; texts about licenses get none."""
    intro, cases = "Copyright the authors.", []
    for label, texts in licenses.NOTICES.items():
        for text in texts:
            words = text.split()
            cases.append((label, f"{intro} {text.upper()}."))
            if len(words) > 8:  # one more word changes a quarter of a shorter notice
                cases.append((label, " ".join([intro, *words[:len(words) // 2], "here", *words[len(words) // 2:]])))
    cases += [(None, "The GNU General Public License and the Boost license differ; we compare the Eclipse Public License with both."),
              (None, "Permission is granted to nobody."), (None, "Is free software in the public domain?")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = Counter((r.doc_id, r.label) for r in licenses.license_matches(docs).collect() if not r.exact)
    assert set(found) == {(i, label) for i, (label, _) in enumerate(cases) if label}

    rng = random.Random(1)  # a made-up license of 3,000 words
    whole = [rng.choice("shall may licensee work grant terms under notice copy party".split()) + str(rng.randint(0, 99)) for _ in range(3000)]
    docs = spark.createDataFrame([(1, "so " + " ".join(whole[500:560])), (2, " ".join(whole[500:510])), (3, " ".join(whole))], "doc_id long, text string")
    table = spark.createDataFrame([("own", " ".join(whole))], "label string, text string")
    assert {(r.doc_id, r.label) for r in licenses.license_matches(docs, notices=table).collect()} == {(1, "own"), (3, "own")}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)  # "grumble" and "snarl" stand for toxic words in this made-up language
    plain = ["".join(rng.choices("abcdef", k=3)) for _ in range(80)]
    rows = [(i, " ".join(rng.choices(plain, k=30) + (["you", rng.choice(["grumble", "snarl"])] * (i % 4 == 0))), "t")
            for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, "t"), (1001, "", "t")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert found[1000] == found[1001] < 0.5


def test_language_model_scores(spark, docs, rows):
    counts = language_model.count_words(docs).checkpoint()
    scorer = language_model.train_model(docs, counts)
    found = {r.doc_id: r for r in language_model.score_texts(docs, counts, scorer).collect()}
    count = Counter(w for _, text, *_ in rows for w in [*words(text), ""])
    n, distinct = sum(count.values()), len(count)
    for i, text, *_ in rows:
        tokens = [*words(text), ""]
        base = sum(math.log10((count[w] + 1) / (n + distinct + 1)) for w in tokens)
        assert found[i].n_tokens == found[i].n_known == len(tokens)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
    a, b, z = language_model.LogBilinear.unpack(scorer.model).log_probabilities()
    end, start = scorer.classes.end, scorer.classes.start
    chances = np.exp(a[[3, end]].astype(float) + b[[9, start]] - z[[3, end], [9, start]][:, None])
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-3)


def test_empty_tables(spark, empty):
    benchmark, labels = (spark.createDataFrame([], s) for s in ("item_id long, text string", "doc_id long, toxic int"))
    counts = language_model.count_words(empty).checkpoint()
    for result in (simhash.near_duplicate_groups(empty), decontamination.remove_contaminated(empty, benchmark),
                   mixing.mix_sources(empty), token_files.encode_documents(empty), licenses.license_matches(empty),
                   toxicity.remove_toxic(empty, labels),
                   language_model.score_texts(empty, counts, language_model.train_model(empty, counts))):
        assert result.count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    found = spark.range(50).select("id", toxicity.in_fold("id", 5, 0).alias("held")).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in found)
    assert spark.range(1).select(F.lit(None).cast("long").alias("id")).select(toxicity.in_fold("id", 5, 0)).first()[0] is False
