"""Finished tables for the dashboard and SQL users, from the published warehouse.

Nothing here rebuilds the warehouse, except the two functions of (spark,
source_dir) that first run the daily refresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from premiumlake.plans import reports
from premiumlake.plans.build import DIMENSION, FACT, warehouse_area
from premiumlake.plans.segment import MART, daily_refresh, name_tables
from premiumlake.sources.sinks import Staged, publish, published_tables
from premiumlake.sources.tables import Inputs, warehouse_root

# The columns that identify a row of each dashboard report.
REPORT_KEYS = {
    "channel_share": ("channel_code",),
    "product_premium_share": ("product_code",),
    "monthly_premium_trend": ("period",),
    "geo_premium": ("department", "province", "district", "level"),
    "channel_agency_premium": ("channel_code", "agency_code"),
    "vip_employment_profile": ("flag_vip", "employment"),
    "coverage_summary": (),
}


def publish_dashboard(spark: SparkSession, source_dir: str) -> Staged:
    """Replace all dashboard tables together, from the published fact, dimensions and mart."""
    stored = published_tables(spark, warehouse_area(spark, source_dir))
    fact = stored[FACT]
    tables = {
        "channel_share": reports.share_by_channel(fact),
        "product_premium_share": reports.rank_products(fact, stored[DIMENSION + "product"]),
        "monthly_premium_trend": reports.premium_trend(fact),
        "geo_premium": reports.premium_by_district(fact, stored[DIMENSION + "geo"]),
        "channel_agency_premium": reports.premium_by_channel_and_agency(fact),
        "vip_employment_profile": reports.profile_vips(stored[MART]),
        # Districts count only if the master has them, which the dimension's added members are not.
        "coverage_summary": reports.coverage(fact, Inputs(spark, source_dir).geo_master),
    }
    return publish(spark, warehouse_root(spark, source_dir) + "/dashboard", tables,
                   partition_by=dict.fromkeys(tables))


def report_numbers(report: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
    """A report's numbers as a list: (report, item, measure, value), one row per row and measure."""
    item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in key])
    measures = [f.name for f in report.schema if f.name not in key and isinstance(f.dataType, NumericType)]
    return (report.select(F.lit(name).alias("report"), item.alias("item"),
                          *[F.col(c).cast("double").alias(c) for c in measures])
            .unpivot(["report", "item"], measures, "measure", "value"))


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily refresh, then replace the dashboard tables; returns all their numbers."""
    daily_refresh(spark, source_dir)
    run = publish_dashboard(spark, source_dir)
    return reduce(DataFrame.unionByName, [report_numbers(run.read(name), name, key)
                                          for name, key in REPORT_KEYS.items()])


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column with its type, rows, NULLs and exact number of different values.

    Each value becomes one (column, value) pair, which is counted before it is
    shuffled; a value that fills a column does not fill a task.
    """
    pairs = table.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in table.columns])).alias("i", "value"))
    counts = pairs.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    sums = counts.groupBy("i").agg(F.sum("n").alias("rows"),
                                   F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                                   F.count("value").alias("distinct_values"))
    columns = table.sparkSession.createDataFrame(
        [(i, name, c, i + 1, t) for i, (c, t) in enumerate(table.dtypes)],
        "i int, table_name string, column_name string, position int, data_type string")
    zero = F.lit(0).cast("bigint")
    return columns.join(sums, "i", "left").select(
        "table_name", "column_name", "position", "data_type",
        *[F.coalesce(c, zero).alias(c) for c in ("rows", "nulls", "distinct_values")])


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily refresh, name its tables in SQL and describe the columns of fact and mart."""
    daily_refresh(spark, source_dir)
    tables = name_tables(spark, source_dir)
    return describe_columns(tables["fact"], "fact").unionByName(describe_columns(tables["mart"], "mart"))
