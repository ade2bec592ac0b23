"""Recency, frequency and monetary (RFM) scoring of individual customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RFM, INDIVIDUAL_SEXES, MONEY, RfmConfig
from premiumlake.functions.bands import assign_tier, round_half_up, to_base_currency, weighted_score
from premiumlake.functions.text import parse_dmy
from premiumlake.operators.ranking import ntile_scores

SCORE_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
                 "m_score", "score", "tier")


def individual_rows(fact: DataFrame) -> DataFrame:
    """Fact rows of individuals; companies carry sex X and are left out."""
    return fact.where(F.col("sex").isin(*INDIVIDUAL_SEXES))


def rfm_metrics(fact: DataFrame, config: RfmConfig = DEFAULT_RFM, *more: Column) -> DataFrame:
    """Per individual: recency (days from the latest sign-up date to the as-of
    date), frequency (fact rows) and monetary value (mean converted premium,
    rows in currencies without a rate skipped, rounded half up to cents).

    Dates are parsed before taking the latest, an empty date counting as
    1900-01-01.  One aggregation by customer, combined map-side first; ``more``
    aggregates join it.
    """
    rows = individual_rows(fact)
    if config.max_period:
        rows = rows.where(F.col("period") <= F.lit(config.max_period))
    value = to_base_currency("total_premium", "currency", config.rates)
    return rows.groupBy("customer_id").agg(
        _days_since(F.max(_date(config.date_column, config)), config).alias("recency"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        round_half_up(_mean(value, "decimal(25,6)"), 2, MONEY).alias("monetary"),
        *more)


def _date(col: Column | str, config: RfmConfig) -> Column:
    return parse_dmy(col, config.empty_date.isoformat())


def _days_since(day: Column, config: RfmConfig) -> Column:
    return F.datediff(F.lit(config.as_of.isoformat()).cast("date"), day).cast("int")


def tiers_by_definition(fact: DataFrame, config: RfmConfig = DEFAULT_RFM) -> DataFrame:
    """Each individual's tier and the tiers under three other definitions of a metric.

    ``months`` counts months instead of fact rows as frequency.  ``purchase``
    takes recency from the latest policy start.  ``text_date`` takes it from the
    sign-up date that is largest as text.  One aggregation and one ranking serve
    all four.  Columns: customer_id, tier and one per definition.
    """
    metrics = rfm_metrics(
        fact, config,
        F.count_distinct("period").alias("active_months"),
        _days_since(F.max(_date("start_date", config)), config).alias("since_purchase"),
        _days_since(_date(F.max(config.date_column), config), config).alias("since_text_date"))
    scores = ntile_scores(
        metrics, "customer_id",
        [("r", "recency", True, False), ("f", "frequency", False, True), ("m", "monetary", False, True),
         ("f_months", "active_months", False, True), ("r_purchase", "since_purchase", True, False),
         ("r_text", "since_text_date", True, False)], config.tiles, carry=[])

    def tier(r: str, f: str) -> Column:
        return assign_tier(weighted_score(r, f, "m", config.weights), config)

    return scores.select("customer_id", tier("r", "f").alias("tier"), tier("r", "f_months").alias("months"),
                         tier("r_purchase", "f").alias("purchase"), tier("r_text", "f").alias("text_date"))


def rfm_scores(metrics: DataFrame, config: RfmConfig = DEFAULT_RFM) -> DataFrame:
    """Quintile scores, weighted score and tier.

    Recency ranks descending, frequency and monetary ascending with NULL
    monetary first; ties go by customer_id.  The three rankings share one
    distributed, exact NTILE pass.
    """
    scored = ntile_scores(
        metrics, "customer_id",
        [("r_score", "recency", True, False),
         ("f_score", "frequency", False, True),
         ("m_score", "monetary", False, True)],
        config.tiles, carry=["recency", "frequency", "monetary"])
    score = weighted_score("r_score", "f_score", "m_score", config.weights).cast("int")
    return (scored.withColumn("score", score)
            .withColumn("tier", assign_tier(F.col("score"), config))
            .select(*SCORE_COLUMNS))


def _mean(amount: Column | str, sum_type: str = "decimal(24,2)") -> Column:
    """Mean from the exact sum; ``avg`` would round to a few decimals before the result is rounded to cents."""
    return F.sum(amount).cast(sum_type) / F.count(amount).cast("decimal(12,0)")


def percent_of(part: str, whole: str) -> Column:
    """Share of a count in percent, rounded half up to 2 decimals once, in whole numbers."""
    return F.expr(f"({part} * 20000 + {whole}) div (2 * {whole})") / 100


def tier_summary(scores: DataFrame) -> DataFrame:
    """Per tier: customers, percent of all customers, truncated mean recency and
    frequency, and mean monetary value rounded half up."""
    per_tier = scores.groupBy("tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("recency").alias("_r"),
        F.sum("frequency").alias("_f"),
        _mean("monetary").alias("_m"))
    # The total comes from the few aggregated rows, one per tier.
    total = F.sum("customers").over(Window.partitionBy())
    return (per_tier.withColumn("_all", total).select(
        "tier", "customers",
        percent_of("customers", "_all").alias("percent"),
        F.expr("_r div customers").cast("int").alias("recency"),
        F.expr("_f div customers").cast("bigint").alias("frequency"),
        round_half_up("_m", 2, MONEY).alias("monetary"))
        .orderBy("tier"))


def overall_summary(scores: DataFrame) -> DataFrame:
    """The same means over all scored customers, one row."""
    sums = scores.agg(F.sum("recency").alias("_r"), F.sum("frequency").alias("_f"),
                      F.count(F.lit(1)).alias("_n"), _mean("monetary").alias("_m"))
    return sums.select(
        F.expr("_r div _n").cast("int").alias("recency"),
        F.expr("_f div _n").cast("bigint").alias("frequency"),
        round_half_up("_m", 2, MONEY).alias("monetary"))
