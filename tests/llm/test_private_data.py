"""Personal data against plain versions.  All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from premiumlake.llm import private_data as private


def plain_spans(text):
    """The patterns one after the other, each followed by its check."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append((2, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def test_patterns_equal_plain_ones():
    rng, kinds = random.Random(4), set()
    for _ in range(20_000):
        text = "".join(rng.choices(rng.choice(["0123456789 -", "+12 ().-", "a@.b-1 ", "0129.. é", "a@b.c+1 (2)-3"]), k=rng.randint(1, 40)))
        assert private.pattern_spans(text) == plain_spans(text), text
        kinds |= {kind for kind, *_ in plain_spans(text)}
    assert kinds == {0, 1, 2, 3}


def test_long_runs_take_little_time():
    for run in ("x", "1", "1.", "1 ", "+1", "a@", "@", "a@b.", "- "):
        tokens, text = private.Tokens(), run * 300_000
        tokens.add(0, text, private.pattern_spans(text))


def test_messages_give_exact_chances_without_loops():
    rng = np.random.default_rng(2)
    model = private.LabelModel(rng.normal(size=(private.SHAPES, private.LABELS)), rng.normal(size=private.LABELS), 0.7, 1.3)
    nothing = private.NOTHING
    tokens = private.Tokens([0] * 5, [0] * 5, [1] * 5, [3, 4, 5, 3, 9], [nothing, nothing, 2, nothing, nothing], [(0, 1), (1, 2)], [(1, 3), (2, 4)])
    exact = np.zeros((5, private.LABELS))
    for labels in itertools.product(range(private.LABELS), repeat=5):
        if labels[2] == 2:
            score = sum(model.shapes[s, k] + model.bias[k] for s, k in zip(tokens.shape, labels))
            score += sum(model.next for a, b in tokens.next if labels[a] == labels[b])
            score += sum(model.alike for a, b in tokens.alike if labels[a] == labels[b])
            exact[range(5), labels] += np.exp(score)
    assert np.allclose(private.label_chances(tokens, model), exact / exact.sum(axis=1, keepdims=True), atol=1e-3)


def luhn_number(rng):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    return next(digits + c for c in "0123456789" if private.passes_luhn(digits + c))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = []
    for i in range(240):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        what = [phone, luhn_number(rng), f"name.{i}@mail.example.org", ".".join(str(rng.randint(0, 255)) for _ in range(4)),
                f"pages {i}-{i + 9}", "version 2.1", "$12.50 paid"][i % 7]
        texts.append(f"some words {what} and others.")
    texts += [None, "", "é" * 50_000 + " +1 (743) 555-3824 " + "word " * 50_000 + "743-555-3824."]
    texts += ["Call +1 (743) 555-3824 or (743) 555-3824.", "4465758382889437 4465758382889437", "See @user, pages 100-200 and 12.5"]
    return [(i, t, "kept") for i, t in enumerate(texts)]


def test_labels_spread_to_similar_tokens(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, private string").repartition(3)
    model = private.train_labels(docs)
    found = {r.doc_id: r for r in private.find_private(docs.withColumnRenamed("private", "other"), model).collect()}
    for i, text, _ in rows:
        by_pattern = [(private.KINDS.index(s.kind), s.start, s.end) for s in found[i].private if s.by_pattern]
        assert by_pattern == plain_spans(text or "") and found[i].other == "kept"
    added = {i: [(s.kind, rows[i][1][s.start:s.end]) for s in r.private if not s.by_pattern] for i, r in found.items()}
    assert {i: s for i, s in added.items() if s} == {
        242: [("phone", "743-555-3824")], 243: [("phone", "(743) 555-3824")], 244: [("card", "4465758382889437")] * 2}
    masked = {r.doc_id: r.text for r in private.mask_private(docs, model).collect()}
    assert masked[243] == "Call <phone> or <phone>." and masked[244] == "<card> <card>"
    assert masked[240] is None and masked[245] == rows[245][1]


def test_counts_and_digests_of_stored_documents(spark, rows, tmp_path):
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in private.document_private_data(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        spans = [f"{private.KINDS[kind]}:{start}:{end}" for kind, start, end in plain_spans(text or "")]
        counts = [sum(s.startswith(kind) for s in spans) for kind in private.KINDS]
        assert [found[i][f"n_{kind}"] for kind in private.KINDS] == counts
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[i].spans.split(",")) or not spans
    assert found[243].spans == "phone:5:22,phone:26:40"


def test_no_examples_label_nothing(spark):
    docs = spark.createDataFrame([(1, "12 34"), (2, None)], "doc_id long, text string")
    for some in (docs, docs.limit(0)):
        found = private.find_private(docs, private.train_labels(some)).collect()
        assert [r.private for r in found] == [[], []]
    assert private.find_private(docs.limit(0), private.LabelModel()).count() == 0
