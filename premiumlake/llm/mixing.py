"""Mix sources to target weights by thresholds on document hashes.

Every document has a fixed hash.  To take a given number of words from a
source, the words are summed by source and hash bucket; all buckets below the
one in which the target falls are taken, and only that one is looked into
again, bucket by bucket.  What remains is one threshold per source, so the mix
is a filter: documents are never sorted, and a smaller target takes a subset of
what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.sources.tables import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Sources in order of name weigh this much, over and over.
WEIGHTS = (1, 2, 3)
#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Each pass splits the open bucket into 2 ** BITS.
BITS, PASSES = 10, 4
#: Thresholds of at most so many sources are sent to all tasks.
SENT_SOURCES = 100_000


def _measured(docs: DataFrame, *columns: str) -> DataFrame:
    """Adds the words and the hash (from 0 to 2 ** (BITS * PASSES) - 1) of each row."""
    return docs.select(
        *columns, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS * PASSES).alias("_hash"),
        F.struct("source").alias("_source"))


def target_sizes(sizes: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per ``_source`` with its ``source_size``.

    The sources share the sum of all sizes by weight.  A source stops at
    MAX_REPEATS times its size, and the excess goes to the others by weight.
    """
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.row_number().over(
        Window.orderBy(F.col("_source.source").asc_nulls_last())) - 1, F.lit(len(WEIGHTS))) + 1)
    limit = MAX_REPEATS * F.col("source_size")
    # In order of the level at which they stop, the sources before a row have stopped and the rest share evenly.
    by_stop = Window.orderBy(limit / F.col("weight"), "_source")
    stopped = F.coalesce(F.sum(limit).over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - stopped) / sharing
    return (sizes.withColumn("weight", weights).withColumn("level", level)
            .withColumn("level", F.max(F.when(limit / F.col("weight") > F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("weight") * F.col("level"), limit)))
            .drop("weight", "level"))


def mix_thresholds(measured: DataFrame) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``repeats`` of all its rows, and the hash
    ``below`` which a row is taken once more."""
    sizes = measured.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    state = (target_sizes(sizes).withColumn("repeats", repeats)
             .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
             .withColumn("below", F.lit(0).cast("long")).checkpoint())
    for i in range(1, PASSES + 1):
        shift = BITS * (PASSES - i)
        bucket = F.shiftright("_hash", shift)
        histogram = (measured.join(state.select("_source", "below"), "_source")
                     .where(F.shiftright("_hash", shift + BITS) == F.col("below"))
                     .groupBy("_source", bucket.alias("bucket")).agg(F.sum("_size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("_source").orderBy("bucket")) - F.col("words")
        # The bucket in which the words left are reached; the last one if they never are.
        reached = (histogram.withColumn("before", before).join(state.select("_source", "left"), "_source")
                   .where(F.col("before") <= F.col("left")).groupBy("_source")
                   .agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("open")))
        state = (state.join(reached, "_source", "left")
                 .withColumn("below", F.coalesce("open.bucket", F.col("below") * 2 ** BITS).cast("long"))
                 .withColumn("left", F.col("left") - F.coalesce("open.before", F.lit(0)))
                 .withColumn("last", F.coalesce("open.words", F.lit(0))).drop("open").checkpoint())
    # The last bucket, as a rule one row, is taken if that comes nearer to the target.
    nearer = (F.col("left") * 2 > F.col("last")).cast("long")
    return state.select("_source", "source_size", "target", "repeats", (F.col("below") + nearer).alias("below"))


def _with_thresholds(measured: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Joins each row with its source's thresholds; rows stay where they are unless there are very many sources."""
    few = thresholds.count() <= SENT_SOURCES
    return measured.join(F.broadcast(thresholds) if few else thresholds, "_source")


def _taken(measured: DataFrame) -> DataFrame:
    """Adds ``_copies``, how often the mix takes a row, by the thresholds of its source."""
    copies = F.col("repeats") + (F.col("_hash") < F.col("below")).cast("int")
    return measured.withColumn("_copies", F.least(copies, F.lit(MAX_REPEATS)))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and others) as often as the mix takes them.

    The size of a text is its number of words; null and empty texts have none
    and follow their hash like others.  A null source is a source of its own.
    Equal rows are taken equally often.  The same input gives the same mix.
    """
    checkpoint_dir(docs.sparkSession)
    thresholds = mix_thresholds(_measured(docs).checkpoint())
    rows = _with_thresholds(_measured(docs, F.struct("*").alias("_row")), thresholds)
    return _taken(rows).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("_row.*")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    checkpoint_dir(spark)
    measured = _measured(spark.read.parquet(f"{source_dir}/documents.parquet"), "doc_id").checkpoint()
    return _taken(_with_thresholds(measured, mix_thresholds(measured))).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.col("_copies")).alias("taken"))
