"""The jobs over stored tables, and the corpus pipeline, on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from premiumlake.llm import language_model, licenses, toxicity, url_filter

PLAIN = "river stone table window garden letter mountain paper winter summer kitchen music".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts with odd rows among them.  "grumble" and "snarl" stand for toxic words in this made-up language."""
    rng = random.Random(12)
    texts = [" ".join(rng.choices(PLAIN, k=rng.randint(20, 60)) + ["you", rng.choice(["grumble", "snarl"]), "now"] * 2 * (i % 5 == 0))
             for i in range(500)]
    texts += [texts[1], texts[1] + "!", None, "", " \n", "Under the MIT License and apache license version 2, CC-BY-NC: cc by nc",
              "word " * 40_000, "Ünder " + " ".join(PLAIN[::-1] * 2)]
    return [(i, t, ["web", "books", None][i % 3], "en", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "documents": (rows, "doc_id long, text string, source string, lang string, n_chars long"),
        "labels": ([(i, 1, int(i % 5 == 0)) for i in range(500)] + [(None, 1, 1), (502, None, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(PLAIN[::-1])), (2, None), (3, "")], "item_id long, text string"),
        "pages": ([(i, u, h) for i, (u, h) in enumerate([
            ("https://Example.COM/de/x?q#f", ""), ("http://a.example.net/en/1", None), ("http://example.net/fr", ""), ("ftp://x.org/fr/", "<p>"),
            ("no url", ""), (None, None), ("http://org?/fr/", ""), ("http://notexample.com/de/", ""), ("http://example.com/dex", "")])],
                  "page_id long, url string, html string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def held_out(i, folds, fold):
    return zlib.crc32(str(i).encode()) % folds == fold


def test_toxicity_of_held_out_documents(spark, folder, rows):
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, r in found.items():
        assert r.held_out == held_out(i, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    judged = [found[i].predicted == (i % 5 == 0) for i in range(500) if found[i].held_out]
    assert sum(judged) >= 0.95 * len(judged)


def test_language_model_beats_counts_on_held_out_documents(spark, folder, rows):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), ""] for i, t, *_ in rows}
    count = Counter(w for i, ws in tokens.items() if not held_out(i, 7, 2) for w in ws)
    n, v = count.total(), len(count)
    gain = 0
    for r in language_model.document_scores(spark, folder).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out(r.doc_id, 7, 2), len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        gain += (r.score - r.base_score) * r.held_out
    assert gain > 0


def test_license_phrases_in_place(spark, folder, rows):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for r in licenses.document_licenses(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(rows[r.doc_id][1]))
        at = [(k, k + len(p.split()) - 1, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts = [a for a, *_ in at]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(at), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for *_, label in at}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_url_rules(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.page_verdicts(spark, folder).collect()}
    assert found[0] == ("example.com", "/de/x", "example.com/de/", "block")
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("example.net", "/fr", "net/", "block")
    assert found[3] == ("x.org", "/fr/", "org/fr/", "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert [found[i][2] for i in (6, 7, 8)] == [None] * 3


def test_pipeline_keeps_clean_documents_once(spark, folder, rows):
    kept = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in kept}
    toxic = {i for i in range(500) if i % 5 == 0}
    copies = {500, 501}  # of document 1
    assert not ids & (toxic | copies) and 507 not in ids  # the last one repeats a benchmark passage
    assert all(r.tokens[-1] == 2 for r in kept)


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs.limit(0), folder)
        assert result.columns == docs.columns and result.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
