"""Toxicity scores by logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every weight has its own learning
rate, and an L1 penalty keeps all but the telling weights at exactly zero.
The few weights left are sent to the executors, which score whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premiumlake.llm.words import ALPHANUMERIC, Words, split_words, text_slices

#: A feature is a hashed word (gap 0), or a hashed pair of words so many places apart:
#: neighbours (1) or a skip-gram over one or two words (2, 3).
GAPS = (0, 1, 2, 3)
FEATURE_BITS = 20
#: Labelled documents the model is fitted on, at most; scoring covers every document.
MAX_TRAINING_DOCS = 8_000


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _hashed(words: Words) -> np.ndarray:
    coded = words.array().dictionary_encode()
    known = np.fromiter((crc32(w) for w in coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64)
    return known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)


def _features(hashes: np.ndarray, gap: int) -> np.ndarray:
    """The feature that starts at each word; the last ``gap`` words start none."""
    mixed = (hashes[:len(hashes) - gap] * np.uint64(0x9E3779B97F4A7C15)
             + hashes[gap:] * np.uint64(0xC2B2AE3D27D4EB4F) * np.uint64(gap) + np.uint64(gap))
    mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FEATURE_BITS)


def document_features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs in order, of the ``wanted`` features if given."""
    hashes, pairs = _hashed(words), []
    for gap in GAPS:
        features = _features(hashes, gap) if len(hashes) > gap else np.zeros(0, np.uint64)
        at = np.arange(len(features)) if wanted is None else np.flatnonzero(wanted[features])
        text = words.text_of(at)
        same = at + gap < words.first[text + 1]
        pairs.append((text[same].astype(np.uint64) << np.uint64(FEATURE_BITS)) | features[at[same]])
    pairs = np.unique(np.concatenate(pairs))
    return ((pairs >> np.uint64(FEATURE_BITS)).astype(np.int64),
            (pairs & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 3.0,
             beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> ToxicityModel:
    """Fit FTRL-proximal logistic regression on rows of present features.

    With no rows the intercept is zero, so that every score is 0.5; the learning
    rate of a weight is ``alpha / (beta + sqrt(sum of its squared gradients))``.
    """
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    rate = labels.mean() if len(labels) else 0.5
    rate = min(max(rate, 1e-3), 1 - 1e-3)
    intercept, seen = np.log(rate / (1 - rate)), 1.0

    def weights(at):
        over = np.abs(z[at]) - l1
        return np.where(over > 0, -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -35, 35))) - labels[i]
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
            seen += g * g
            intercept -= alpha * g / np.sqrt(seen)
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept, weights(kept), float(intercept))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        text, features = document_features(split_words(batch["text"], ALPHANUMERIC))
        offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(features.astype(np.int32))), batch["toxic"]],
            ["features", "toxic"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most half of ``max_docs`` are taken of each label, those with the smallest
    hashed ids.  A document labelled more than once counts as toxic if any label
    says so; other labels and null ids are left out.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    toxic, clean = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2)
                    for label in (1, 0))
    chosen = toxic.union(clean)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(_feature_rows, "features array<int>, toxic int").toArrow())
    features = [np.asarray(x.values) for x in rows["features"]]
    return fit_ftrl(features, rows["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of the intercept.  Every row is scored
    on its own, so repeated rows stay and agree; a column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.features] = model.weights
        wanted = weights != 0
        for batch in text_slices(batches):
            text, features = document_features(split_words(batch["text"], ALPHANUMERIC), wanted)
            total = model.intercept + np.bincount(text, weights[features], batch.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], schema.names)

    return docs.mapInArrow(score, schema)


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether the CRC-32 of the id's text leaves ``fold`` when divided by ``folds``; false for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, with a fifth of the labels held out of training.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a toxicity below 0.5, by a model fitted on ``labels``."""
    return score_toxicity(docs, train_toxicity(docs, labels)).where("toxicity < 0.5").select(docs.columns)
