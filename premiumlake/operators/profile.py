"""Each individual's profile from their latest month, and the customer mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RATES, FLAG_COLUMNS, MONEY, Rates
from premiumlake.functions.bands import (
    age_band_label,
    channel_label,
    employment_label,
    generation,
    income_band_label,
    round_half_up,
    to_base_or_zero,
)
from premiumlake.functions.cleansing import normalize_code
from premiumlake.operators.rfm import individual_rows

ATTRIBUTE_COLUMNS = (
    "customer_id", "age", "age_band", "generation", "sex", "geo_code", "department",
    "province", "district", "employment", "income", "income_band", "agency_code",
    "segment_code", *FLAG_COLUMNS)
TOTAL_COLUMNS = ("total_premium", "total_insured_capital", "total_commission")
PROFILE_COLUMNS = (*ATTRIBUTE_COLUMNS[:12], "channel", *ATTRIBUTE_COLUMNS[12:14],
                   *TOTAL_COLUMNS, *FLAG_COLUMNS)
MART_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "tier", *PROFILE_COLUMNS[1:])


def latest_periods(fact: DataFrame) -> DataFrame:
    """Each individual's latest month among their individual rows: (customer_id, period)."""
    return individual_rows(fact).groupBy("customer_id").agg(F.max("period").alias("period"))


def latest_rows(fact: DataFrame) -> DataFrame:
    """All fact rows of each individual's latest month.

    The latest month is found by an aggregation (no window holding a
    customer's rows in one task) and joined back on (customer_id, period).
    """
    return fact.join(latest_periods(fact), ["customer_id", "period"])


def geo_lookup(geo_dim: DataFrame) -> DataFrame:
    """Geo dimension keyed by the normalized code, for a lookup join."""
    return geo_dim.select(normalize_code("geo_code").alias("_geo"), "department", "province",
                          "district")


def latest_attributes(latest: DataFrame, geo_dim: DataFrame) -> DataFrame:
    """Distinct decoded attributes of each individual's latest-month rows.

    ``geo_dim`` is the geography dimension; the planner broadcasts it when its
    measured size allows.  Conflicting snapshot rows give several rows per
    customer.
    """
    decoded = latest.join(geo_lookup(geo_dim),
                          F.col("geo_code") == F.col("_geo"), "left")
    return decoded.select(
        "customer_id", "age",
        age_band_label("age_band_id").alias("age_band"),
        generation("age").alias("generation"),
        "sex", "geo_code", "department", "province", "district",
        employment_label("employment_code").alias("employment"),
        "income",
        income_band_label("income_band_id").alias("income_band"),
        "agency_code", "segment_code", *FLAG_COLUMNS).distinct()


def latest_totals_and_channel(latest: DataFrame, rates: Rates = DEFAULT_RATES,
                              base: str = "PEN") -> DataFrame:
    """Per individual over the latest month: converted totals rounded half up,
    and the preferred channel (rows in soles first, then the smallest code).

    One aggregation by customer, combined map-side first.
    """
    def total(col: str) -> F.Column:
        return round_half_up(F.sum(to_base_or_zero(col, "currency", rates)), 2, MONEY)

    pick = F.min(F.struct((F.col("currency") != F.lit(base)).alias("_other"),
                          F.col("channel_code").alias("channel_code")))
    out = latest.groupBy("customer_id").agg(
        total("total_premium").alias("total_premium"),
        total("total_insured_capital").alias("total_insured_capital"),
        total("total_commission").alias("total_commission"),
        pick.alias("_pick"))
    return (out.withColumn("channel_code", F.col("_pick.channel_code"))
            .withColumn("channel", channel_label("channel_code")).drop("_pick"))


def latest_totals(latest: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    return latest_totals_and_channel(latest, rates).select("customer_id", *TOTAL_COLUMNS)


def preferred_channel(latest: DataFrame) -> DataFrame:
    return latest_totals_and_channel(latest).select("customer_id", "channel_code", "channel")


def customer_profile(attributes: DataFrame, totals_and_channel: DataFrame) -> DataFrame:
    """Attributes, latest totals and preferred channel label, one row per attribute row."""
    return attributes.join(totals_and_channel, "customer_id").select(*PROFILE_COLUMNS)


def rfm_mart(scores: DataFrame, profile: DataFrame) -> DataFrame:
    """The 28-column customer mart: RFM metrics and tier next to the latest profile."""
    return scores.join(profile, "customer_id").select(*MART_COLUMNS)
