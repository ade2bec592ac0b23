"""Fact to the RFM customer mart, and the daily run that chains load, build and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premiumlake.config import DEFAULT_CUTOFF, DEFAULT_RFM, MART_SCHEMA, RfmConfig
from premiumlake.operators import profile as prof
from premiumlake.operators import rfm
from premiumlake.plans import common
from premiumlake.plans.build import DIMENSION, FACT, build_warehouse, dimensions_to_store, warehouse_area
from premiumlake.sources.sinks import intermediate_table, published_tables, replace_table
from premiumlake.sources.tables import checkpoint_dir

MART = "rfm_mart"


def fact_of(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return common.fact(common.inputs_of(spark, source_dir), cutoff)


def scores_from_fact(fact: DataFrame, config: RfmConfig = DEFAULT_RFM) -> DataFrame:
    return rfm.rfm_scores(rfm.rfm_metrics(fact, config), config)


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each individual customer."""
    return rfm.rfm_metrics(fact_of(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quintile scores, weighted score and tier of each individual customer."""
    return scores_from_fact(fact_of(spark, source_dir))


def rfm_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, share and mean metrics per RFM tier."""
    return rfm.tier_summary(rfm_scores(spark, source_dir))


def rfm_overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean metrics over all scored individuals."""
    return rfm.overall_summary(rfm_scores(spark, source_dir))


def _latest(spark: SparkSession, source_dir: str):
    inputs = common.inputs_of(spark, source_dir)
    return prof.latest_rows(common.fact(inputs)), common.dimensions(inputs)


def latest_customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded attributes of each individual's latest month."""
    latest, dims = _latest(spark, source_dir)
    return prof.latest_attributes(latest, dims.lookup("geo"))


def latest_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted totals of each individual's latest month."""
    latest, _ = _latest(spark, source_dir)
    return prof.latest_totals(latest)


def preferred_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each individual's preferred channel in the latest month, soles first."""
    latest, _ = _latest(spark, source_dir)
    return prof.preferred_channel(latest)


def profile_from_fact(fact: DataFrame, dims: common.Dimensions) -> DataFrame:
    latest = prof.latest_rows(fact)
    return prof.customer_profile(prof.latest_attributes(latest, dims.lookup("geo")),
                                 prof.latest_totals_and_channel(latest))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest attributes, converted totals and preferred channel of each individual."""
    inputs = common.inputs_of(spark, source_dir)
    return profile_from_fact(checkpointed_fact(spark, source_dir), common.dimensions(inputs))


def mart_from_fact(fact: DataFrame, dims: common.Dimensions,
                   config: RfmConfig = DEFAULT_RFM) -> DataFrame:
    """The 28-column mart: scores next to the latest profile."""
    return prof.rfm_mart(scores_from_fact(fact, config), profile_from_fact(fact, dims))


def name_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Name the latest published fact, mart and dimensions in SQL, and return them by name.

    The names are views of the session: ``fact``, ``mart`` and ``dim_<name>``.
    A session that publishes a mart has them renewed by that; any other calls
    this once, and again to follow a later run.
    """
    stored = published_tables(spark, warehouse_area(spark, source_dir))
    tables = {"mart" if name == MART else name: df for name, df in stored.items()
              if name in (FACT, MART) or name.startswith(DIMENSION)}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def publish_mart(spark: SparkSession, source_dir: str, mart: DataFrame) -> DataFrame:
    """Replace the mart in full, let the SQL names follow, and return it as written."""
    written = replace_table(mart, spark, warehouse_area(spark, source_dir), MART, schema=MART_SCHEMA)
    name_tables(spark, source_dir)
    return written


def checkpointed_fact(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The fact written once as a reliable checkpoint, for jobs that read it more than once."""
    checkpoint_dir(spark)
    return fact_of(spark, source_dir, cutoff).checkpoint(eager=True)


def mart_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart over the checkpointed fact (the mart itself is not written)."""
    inputs = common.inputs_of(spark, source_dir)
    return mart_from_fact(checkpointed_fact(spark, source_dir), common.dimensions(inputs))


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score individuals and attach their latest profile; the mart is replaced in full, the intermediate fact dropped."""
    dims = common.dimensions(common.inputs_of(spark, source_dir))
    with intermediate_table(fact_of(spark, source_dir)) as fact:
        return publish_mart(spark, source_dir, mart_from_fact(fact, dims))


def daily_refresh(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The daily run: reload the feeds, rebuild the warehouse, refresh the mart.

    Each step reads what the previous one published and starts only after it
    succeeded; a failed check raises before the fact or the mart is replaced.
    """
    fact = build_warehouse(spark, source_dir, cutoff)
    dims, _ = dimensions_to_store(spark, warehouse_area(spark, source_dir), common.dimensions(common.inputs_of(spark, source_dir)))
    return publish_mart(spark, source_dir, mart_from_fact(fact, dims))
