"""Customer behaviour analyses over the fact and the customer history.

Windows here are partitioned by customer over at most one row per customer
and month, so a window partition is bounded by the length of the calendar,
never by a customer's number of policy rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_CUTOFF, DEFAULT_RFM
from premiumlake.functions.bands import income_band_id, to_base_currency
from premiumlake.functions.cleansing import normalize_code, parse_number
from premiumlake.functions.text import month_index, period_from_index
from premiumlake.operators import rfm
from premiumlake.plans import common
from premiumlake.plans.segment import checkpointed_fact, fact_of

# Relative standard deviation of the distinct-count sketch: well inside a 5% error.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, month index) of the fact, combined map-side first."""
    return fact.select("customer_id", month_index("period").alias("m")).distinct()


def customer_month_persistence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: months present, first and last month and the longest run of consecutive months."""
    cm = _customer_months(fact_of(spark, source_dir))
    # Gaps and islands: consecutive months share (m - position).
    w = Window.partitionBy("customer_id").orderBy("m")
    islands = cm.withColumn("_island", F.col("m") - F.row_number().over(w))
    runs = islands.groupBy("customer_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("m").alias("_lo"), F.max("m").alias("_hi"))
    out = runs.groupBy("customer_id").agg(
        F.sum("_len").cast("int").alias("months"),
        F.min("_lo").alias("_first"), F.max("_hi").alias("_last"),
        F.max("_len").cast("int").alias("longest_run"))
    return out.select("customer_id", "months",
                      period_from_index("_first").alias("first_period"),
                      period_from_index("_last").alias("last_period"), "longest_run")


def monthly_customer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: active customers, new ones, returning ones and those lost since last month."""
    cm = _customer_months(fact_of(spark, source_dir))
    w = Window.partitionBy("customer_id").orderBy("m")
    marked = (cm.withColumn("_prev", F.lag("m").over(w))
              .withColumn("_next", F.lead("m").over(w)))
    bounds = cm.agg(F.min("m").alias("_lo"), F.max("m").alias("_hi"))
    # Each (customer, month) contributes to its own month, and a loss to the month after
    # it when the customer is absent then.
    events = marked.select(
        F.col("m"),
        F.lit(1).alias("active"),
        F.col("_prev").isNull().cast("int").alias("new"),
        (F.col("_prev").isNotNull() & (F.col("_prev") != F.col("m") - 1)).cast("int").alias("returning"),
        F.lit(0).alias("lost"))
    losses = marked.where(F.col("_next").isNull() | (F.col("_next") != F.col("m") + 1)).select(
        (F.col("m") + 1).alias("m"), F.lit(0).alias("active"), F.lit(0).alias("new"),
        F.lit(0).alias("returning"), F.lit(1).alias("lost"))
    per = events.unionByName(losses).groupBy("m").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("active", "new", "returning", "lost")])
    months = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("m"))
    return (months.join(per, "m", "left")
            .select(period_from_index("m").alias("period"),
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                      for c in ("active", "new", "returning", "lost")]))


def rfm_tier_migration(spark: SparkSession, source_dir: str, mid_period: str = "201006",
                       mid_as_of: date = date(2010, 7, 1)) -> DataFrame:
    """Individuals per pair of mid-year tier and year-end tier, each scoring with its own quintiles."""
    fact = checkpointed_fact(spark, source_dir)
    before_cfg = replace(DEFAULT_RFM, max_period=mid_period, as_of=mid_as_of)
    before = rfm.rfm_scores(rfm.rfm_metrics(fact, before_cfg), before_cfg).select(
        "customer_id", F.col("tier").alias("tier_before"))
    after = rfm.rfm_scores(rfm.rfm_metrics(fact, DEFAULT_RFM), DEFAULT_RFM).select(
        "customer_id", F.col("tier").alias("tier_after"))
    return (before.join(after, "customer_id", "full")
            .groupBy("tier_before", "tier_after")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def rfm_definition_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Individuals per tier and the tier they would have under another definition of recency or frequency."""
    tiers = rfm.tiers_by_definition(fact_of(spark, source_dir))
    return (tiers.unpivot(["customer_id", "tier"], ["months", "purchase", "text_date"], "definition", "new_tier")
            .groupBy("definition", "tier", "new_tier").agg(F.count(F.lit(1)).alias("customers")))


ATTRIBUTES_TRACKED = ("agency_code", "segment_code", "geo_code", "income_band_id", "employment_code")


def customer_attribute_changes(spark: SparkSession, source_dir: str,
                               cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Month-over-month changes of customers' attributes in the customer history."""
    return attribute_changes(common.customer_history(common.inputs_of(spark, source_dir), cutoff))


def attribute_changes(history: DataFrame) -> DataFrame:
    """Changes of a customer's agency, segment, district, income band or employment status.

    One row per customer, month and changed attribute, with the previous month
    the customer appeared in and both values.  A month with several snapshot
    rows is represented by its row of the newest file and line, so a resent
    correction wins over the first delivery.
    """
    typed = history.select(
        normalize_code("customer_id").alias("customer_id"), "period", "file_name", "line_no",
        normalize_code("agency_code").alias("agency_code"),
        normalize_code("segment_code").alias("segment_code"),
        normalize_code("geo_code").alias("geo_code"),
        income_band_id(parse_number("income", "decimal(18,2)")).cast("string").alias("income_band_id"),
        normalize_code("employment_code").alias("employment_code"))
    snap = typed.groupBy("customer_id", "period").agg(
        F.max_by(F.struct(*ATTRIBUTES_TRACKED), F.struct("file_name", "line_no")).alias("a"))
    w = Window.partitionBy("customer_id").orderBy("period")
    prev = snap.withColumn("_prev", F.lag("a").over(w)).withColumn(
        "previous_period", F.lag("period").over(w)).where(F.col("_prev").isNotNull())
    changes = prev.select("customer_id", "period", "previous_period", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(f"_prev.{c}").alias("previous_value"),
                 F.col(f"a.{c}").alias("new_value")) for c in ATTRIBUTES_TRACKED])).alias("c"))
    return (changes.where(~F.col("c.previous_value").eqNullSafe(F.col("c.new_value")))
            .select("customer_id", "period", "previous_period", "c.attribute", "c.previous_value",
                    "c.new_value"))


def approx_customers_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per department and month, from a mergeable sketch."""
    inputs = common.inputs_of(spark, source_dir)
    geo = common.dimensions(inputs).df("geo").select(
        normalize_code("geo_code").alias("_geo"), "department")
    rows = common.fact(inputs).join(geo, F.col("geo_code") == F.col("_geo"))
    return rows.groupBy("department", "period").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate"))


def approx_premium_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of converted premium per fact row, per product."""
    fact = fact_of(spark, source_dir)
    value = to_base_currency("total_premium", "currency", DEFAULT_RFM.rates).cast("double")
    rows = fact.where(F.col("currency").isin("PEN", "USD")).select("product_code", value.alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("product_code").agg(q.alias("q")).select(
        "product_code", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def approx_rfm_quintile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 20/40/60/80 percentiles of recency, frequency and monetary value."""
    metrics = rfm.rfm_metrics(fact_of(spark, source_dir))
    long = metrics.select(F.explode(F.array(
        F.struct(F.lit("recency").alias("metric"), F.col("recency").cast("double").alias("v")),
        F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("monetary").alias("metric"), F.col("monetary").cast("double").alias("v")),
    )).alias("x")).select("x.metric", "x.v").where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY)
    return long.groupBy("metric").agg(q.alias("q")).select(
        "metric", *[F.col("q")[i].alias(f"q{20 * (i + 1)}") for i in range(4)])
