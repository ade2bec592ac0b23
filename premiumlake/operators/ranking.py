"""Exact equal-count tiles (``NTILE``) over a whole table, without a one-task window.

A window with an ``ORDER BY`` and no ``PARTITION BY`` runs in a single task.
Here the rows are range-partitioned on the full sort key instead, numbered
within their partition, and each partition's offset comes from the row
counts of the partitions before it.  Large groups of equal values are split
across partitions by the tie-breaking key, so no task holds a hot value whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.sources.tables import checkpoint_dir


def tile_of(rank0: Column, n: Column, tiles: int) -> Column:
    """Tile (1-based) of the 0-based position ``rank0`` among ``n`` rows.

    The first ``n mod tiles`` tiles hold one row more than the others, filled
    in order, as SQL's NTILE does.
    """
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    # q is 0 only when every row falls in the first branch.
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1).otherwise(
        r + F.floor((rank0 - big) / F.nullif(q, F.lit(0))) + 1).cast("int")


def global_positions(df: DataFrame, group: str, order: list[Column], tie: str) -> DataFrame:
    """Add ``_pos`` (0-based position within ``group`` in the given order) and ``_n`` (rows of the group).

    ``order`` are sort expressions (with direction and NULL placement);
    ``tie`` is a unique column that completes the order.  The range-partitioned
    rows are checkpointed so that the partitioning, whose bounds are sampled,
    is frozen before the rows are counted and numbered.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(group).asc()] + order + [F.col(tie).asc()]
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    # One row per (group, partition): bounded by the number of partitions.
    spans = (ranged.groupBy(group, "_pid")
             .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")))
    w = Window.partitionBy(group).orderBy("_pid")
    spans = (spans
             .withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt"))
             .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(group))))
    out = ranged.join(F.broadcast(spans), [group, "_pid"])
    return (out.withColumn("_pos", F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_pid", "_mid", "_cnt", "_first", "_offset"))


def running_totals(df: DataFrame, group: list[str], order: list[str], amount: str) -> DataFrame:
    """Add ``_upto``: the sum of ``amount`` over the group's rows up to and including this one.

    ``order`` must tell the rows of a group apart.  Rows are range-partitioned by
    group and order, so a group of any size is spread over tasks; only one sum
    per group and partition is carried over.
    """
    checkpoint_dir(df.sparkSession)
    keys = [*group, *order]
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy(*group, "_pid").agg(F.sum(amount).alias("_part"))
    before = F.sum("_part").over(Window.partitionBy(*group).orderBy("_pid")) - F.col("_part")
    within = F.sum(amount).over(Window.partitionBy(*group, "_pid").orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = parts.select(*group, "_pid", before.alias("_before"))
    return (ranged.withColumn("_within", within).join(carried, [*group, "_pid"])
            .withColumn("_upto", F.col("_before") + F.col("_within")).drop("_pid", "_before", "_within"))


def top_k(df: DataFrame, k: int, order: list[Column], by: tuple[str, ...] = ()) -> DataFrame:
    """The first ``k`` rows in ``order``, of each group of ``by`` if given, with their ``rank`` from 1.

    ``order`` must tell rows apart for the same result in every run.  Spark keeps
    only the first ``k`` rows of each task and group before it moves any.
    """
    first = df if by else df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("int")
    return first.withColumn("rank", rank).where(F.col("rank") <= k)


def ntile_scores(df: DataFrame, key: str, metrics: list[tuple[str, str, bool, bool]],
                 tiles: int, carry: list[str], value_type: str = "decimal(38,4)") -> DataFrame:
    """Several NTILE scores in one distributed ranking.

    ``metrics`` holds (score name, source column, descending, nulls first)
    per score; every row of ``df`` is scored once per metric, ties broken by
    ``key`` ascending.  The rows of all metrics share one range shuffle and
    then regroup by ``key``.  ``carry`` columns ride along unchanged.  Values
    are compared as ``value_type``, which must hold every metric exactly.
    """
    long = None
    for i, (_, source, descending, nulls_first) in enumerate(metrics):
        v = F.col(source).cast(value_type)
        part = df.select(
            F.lit(i).alias("_metric"), F.col(key),
            # NULLs go first or last within the metric, whatever its direction.
            F.when(v.isNull(), F.lit(0 if nulls_first else 2)).otherwise(F.lit(1)).alias("_null"),
            (-v if descending else v).alias("_s"),
            *[F.col(c) for c in carry])
        long = part if long is None else long.unionByName(part)
    ranked = global_positions(long, "_metric", [F.col("_null").asc(), F.col("_s").asc()], key)
    ranked = ranked.withColumn("_tile", tile_of(F.col("_pos"), F.col("_n"), tiles))
    aggs = [F.max(F.when(F.col("_metric") == i, F.col("_tile"))).alias(name)
            for i, (name, _, _, _) in enumerate(metrics)]
    aggs += [F.first(c, ignorenulls=True).alias(c) for c in carry]
    return ranked.groupBy(key).agg(*aggs)
