"""Behaviour clusters of individual customers, found by k-means over their RFM metrics."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.operators.rfm import rfm_metrics
from premiumlake.plans.segment import fact_of
from premiumlake.sources.tables import checkpoint_dir

METRICS = ("recency", "frequency", "monetary")
CLUSTERS = 5
SEEDS = range(1, 11)   # k-means starts from random centres; the best of the first complete results counts
ENOUGH = 3             # complete results to choose from


def cluster_customers(metrics: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Add ``cluster``, from 1 for the lowest mean monetary value, to RFM metrics.

    Metrics are standardised first.  Customers with equal metrics are one
    weighted point, so they share a cluster; with no more different points than
    clusters each point is its own.
    """
    checkpoint_dir(metrics.sparkSession)
    metrics = metrics.checkpoint()
    values = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in METRICS}
    points = metrics.groupBy(*[values[c].alias(c) for c in METRICS]).agg(F.count(F.lit(1)).alias("weight"))
    spread = metrics.agg(*[F.avg(values[c]).alias(f"mean_{c}") for c in METRICS],
                         *[F.stddev_pop(values[c]).alias(f"std_{c}") for c in METRICS]).first()
    scaled = F.array(*[(F.col(c) - F.lit(spread[f"mean_{c}"])) / F.lit(spread[f"std_{c}"])
                       if spread[f"std_{c}"] else F.lit(0.0) for c in METRICS])
    points = points.withColumn("features", array_to_vector(scaled)).checkpoint()
    found = points.count()
    if found <= clusters:
        grouped = points.withColumn("found", F.row_number().over(Window.orderBy(*METRICS)))
    else:
        grouped = _best_model(points, clusters).transform(points)
    # One row per cluster.
    order = (grouped.groupBy("found").agg((F.sum(F.col("monetary") * F.col("weight")) / F.sum("weight")).alias("mean"))
             .select("found", F.row_number().over(Window.orderBy("mean", "found")).alias("cluster")))
    members = grouped.join(order, "found").select(*[F.col(c).alias(f"_{c}") for c in METRICS], "cluster")
    same = [values[c] == F.col(f"_{c}") for c in METRICS]
    return metrics.join(members, same).select("customer_id", *METRICS, "cluster")


def _best_model(points: DataFrame, clusters: int):
    """The k-means model with the least squared distance among those without an empty cluster."""
    complete = []
    for seed in SEEDS:
        model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6, weightCol="weight",
                       predictionCol="found").fit(points)
        if len(model.clusterCenters()) == clusters and all(model.summary.clusterSizes):
            complete.append(model)
        if len(complete) == ENOUGH:
            break
    if not complete:
        raise RuntimeError(f"k-means left a cluster empty with each of {len(SEEDS)} seeds")
    return min(complete, key=lambda model: model.summary.trainingCost)


def customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group individuals by similar recency, frequency and monetary value."""
    return cluster_customers(rfm_metrics(fact_of(spark, source_dir)))
