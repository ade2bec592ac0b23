"""Draw the documents that look most like a target collection, by importance resampling.

Words and pairs of words are hashed into buckets.  How much more frequent a
bucket is in the target than in the documents is its gain, and the mean gain of
a document's features is its weight.  Noise that depends on the document's id
alone turns "the highest scores" into a random draw by weight without replacement.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import repeat
from math import floor, log
from operator import mod
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.words import ALPHANUMERIC, text_slices, word_lists
from premiumlake.operators.ranking import global_positions
from premiumlake.sources.tables import checkpoint_dir

#: A-Z in lower case, and spaces for all ASCII characters but letters and digits.
WORD_BYTES = ALPHANUMERIC.tobytes()
BUCKETS = 10_000
#: Features are runs of so many words at most.
LONGEST_RUN = 2
#: Gains, weights and noise are whole thousandths.
UNIT = 1000
#: Shorter documents are never drawn.
LEAST_WORDS = 20
SEED = 7


def feature_buckets(text: bytes, longest: int = LONGEST_RUN) -> Iterator[int]:
    """The bucket of every run of up to ``longest`` words, repeats included.

    The checksum of a run goes on from that of the run without its last word.
    """
    kept: list[bytes] = []  # the last words of the piece before, which longer runs start with
    for words in word_lists(text, WORD_BYTES):
        known, words = len(kept), kept + words
        hashes = list(map(crc32, words))
        for more in range(longest):
            yield from map(mod, hashes[max(known - more, 0):], repeat(BUCKETS))
            if more + 1 < longest:
                hashes = list(map(crc32, words[more + 1:], map(crc32, repeat(b" "), hashes)))
        kept = words[len(words) - longest + 1:] if len(words) >= longest else words if longest > 1 else []


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text or b"" for text in batch["text"].cast(pa.binary()).to_pylist())


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts of ``docs`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in text_slices(batches):
            for text in _texts(batch):
                found.update(feature_buckets(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["bucket", "n"])

    sums = (docs.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket the log of its share in ``target`` over its share in ``docs``, each count plus one."""
    s, t = bucket_counts(docs), bucket_counts(target)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.array([floor(UNIT * log(x)) for x in ratio])


def draw_noise(doc_id: object, seed: int = SEED) -> int:
    """Gumbel noise that only depends on the id (a null one is empty) and the seed."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-UNIT * log(-log((h + 0.5) / 2 ** 32)))


def rank_by_target(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the rows with at least LEAST_WORDS words, ``percent`` in a hundred are
    drawn and ranked by score, ties by id; the others have no rank.  Null and
    empty texts have no features and weight 0.  Repeated rows are drawn one by
    one.  An empty target or table gives equal chances or no rows.  Only
    ``doc_id`` and ``text`` (``text`` of the target) are read.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(docs, target)
    names = ["doc_id", "long_enough", "n_features", "weight", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n, total = np.zeros((2, batch.num_rows), np.int64)
            for i, text in enumerate(_texts(batch)):
                found = np.fromiter(feature_buckets(text), np.int64)
                n[i], total[i] = len(found), gains[found].sum()
            weight = total // np.maximum(n, 1)
            noise = np.fromiter((draw_noise(x, seed) for x in batch["doc_id"].to_pylist()), np.int64, batch.num_rows)
            # A text of w words has w + (w - 1) + ... features.
            least = sum(LEAST_WORDS - more for more in range(LONGEST_RUN))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n >= least, n, weight, weight + noise))], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Stored first, as the ranking reads the rows twice.
    scored = docs.mapInArrow(
        score, f"doc_id {id_type}, long_enough boolean, n_features long, weight long, score long").checkpoint()
    drawn = F.col("long_enough") & (F.col("_pos") < F.floor(F.col("_n") * percent / 100))
    return global_positions(scored, "long_enough", [F.col("score").desc()], "doc_id").select(
        "doc_id", "n_features", "weight", "score", F.when(drawn, F.col("_pos") + 1).cast("long").alias("rank"))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that :func:`rank_by_target` draws, with all their columns; ids must not repeat."""
    drawn = rank_by_target(docs, target, percent, seed).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def document_draw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark's texts."""
    return rank_by_target(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))
