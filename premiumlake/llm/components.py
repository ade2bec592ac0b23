"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.sources.tables import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node``, ``component``, one row per node; nodes without an edge to
    another node, and edges with a null end, are left out.  Each round links
    every node to the smallest neighbour of its neighbourhood (alternating
    between larger and smaller neighbours), which turns components into stars
    in few rounds.  Minima are aggregated before they are shuffled and then
    joined from a checkpoint, so a node with very many edges is split over tasks.
    """
    checkpoint_dir(edges.sparkSession)
    now = (edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
           .distinct().checkpoint())
    state = _state(now)
    while True:
        # Larger neighbours of a node move to the smallest node beside it.
        lower = now.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("to")).checkpoint()
        moved = (now.join(lower, now["low"] == lower["node"], "left")
                 .select("high", F.coalesce("to", "low").alias("low"))).distinct().checkpoint()
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        least = moved.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("to")).checkpoint()
        others = (moved.join(least, moved["high"] == least["node"])
                  .where(F.col("low") != F.col("to")).select(F.col("low").alias("high"), F.col("to").alias("low")))
        now = least.select(F.col("node").alias("high"), F.col("to").alias("low")).union(others).distinct().checkpoint()
        before, state = state, _state(now)
        if state == before:
            break
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the edges; it stays the same only once they do."""
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
