"""Lapse propensity: how likely an individual is to be absent from the portfolio next month.

A customer-month panel is built from the fact: one row per individual and
month present, with behaviour features known at that month and the label
"absent the next month".  A logistic regression (Spark ML, trained
distributedly) learns from every month whose next month is observed except
the last such month, which is held out to measure the model; the latest month
is then scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RATES
from premiumlake.functions.bands import to_base_or_zero
from premiumlake.functions.text import month_index, period_from_index
from premiumlake.operators.ranking import ntile_scores
from premiumlake.operators.rfm import individual_rows
from premiumlake.plans.segment import fact_of
from premiumlake.sources.tables import checkpoint_dir

FEATURES = ("tenure", "gap", "policy_rows", "products", "premium", "premium_change",
            "telemarketing_share", "age", "income")


def month_features(fact: DataFrame) -> DataFrame:
    """One row per individual and month present (``m``): features and the next month present (``_next``)."""
    rows = individual_rows(fact).withColumn("m", month_index("period"))
    per = rows.groupBy("customer_id", "m").agg(
        F.count(F.lit(1)).cast("double").alias("policy_rows"),
        F.count_distinct("product_code").cast("double").alias("products"),
        F.sum(to_base_or_zero("total_premium", "currency", DEFAULT_RATES)).cast("double").alias("premium"),
        F.avg((F.col("channel_code") == "03").cast("double")).alias("telemarketing_share"),
        F.max("age").cast("double").alias("age"),
        F.max("income").cast("double").alias("income"))
    w = Window.partitionBy("customer_id").orderBy("m")
    return (per
            .withColumn("tenure", F.row_number().over(w).cast("double"))
            .withColumn("gap", F.coalesce(F.col("m") - F.lag("m").over(w), F.lit(0)).cast("double"))
            .withColumn("premium_change",
                        F.coalesce(F.col("premium") - F.lag("premium").over(w), F.lit(0.0)))
            .withColumn("_next", F.lead("m").over(w)))


def customer_month_panel(features: DataFrame, last: int | None) -> DataFrame:
    """:func:`month_features` with whether the individual is absent the next month.

    ``last`` is the last month of the data, whose next month is not observed: ``lapsed`` is NULL there.
    """
    lapsed = F.when(F.col("m") >= F.lit(last), F.lit(None).cast("double")).otherwise(
        (F.col("_next").isNull() | (F.col("_next") != F.col("m") + 1)).cast("double"))
    return features.withColumn("lapsed", lapsed).withColumn("period", period_from_index("m"))


@dataclass
class LapseModel:
    model: object
    holdout_auc: float | None
    scores: DataFrame


def fit_lapse_model(fact: DataFrame, max_iter: int = 50) -> LapseModel:
    """Train on all labelled months but the last one, measure on it, score the latest month.

    The last month is taken from the stored features, so that a ``fact`` that is not stored is built once.
    """
    checkpoint_dir(fact.sparkSession)
    features = month_features(fact).checkpoint(eager=True)
    last = features.agg(F.max("m").alias("last")).first()["last"]
    panel = customer_month_panel(features, last)
    train = panel.where(F.col("m") < last - 1)
    holdout = panel.where(F.col("m") == last - 1)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="lapsed", maxIter=max_iter,
                           regParam=0.01),
    ])
    model = pipeline.fit(train.fillna(0.0, subset=list(FEATURES)))
    auc = None
    if holdout.limit(1).count():
        scored = model.transform(holdout.fillna(0.0, subset=list(FEATURES)))
        auc = BinaryClassificationEvaluator(labelCol="lapsed", metricName="areaUnderROC").evaluate(scored)
    latest = model.transform(panel.where(F.col("m") == last).fillna(0.0, subset=list(FEATURES)))
    scores = latest.select(
        "customer_id", "period",
        vector_to_array("probability")[1].alias("lapse_probability"))
    return LapseModel(model, auc, scores)


def lapse_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each individual of the latest month with the probability of being absent the next month
    and the decile of that risk (10 is the riskiest)."""
    scores = fit_lapse_model(fact_of(spark, source_dir)).scores
    ranked = ntile_scores(scores, "customer_id", [("risk_decile", "lapse_probability", False, True)],
                          10, carry=["period", "lapse_probability"], value_type="double")
    return ranked.select("customer_id", "period", "lapse_probability", "risk_decile")
