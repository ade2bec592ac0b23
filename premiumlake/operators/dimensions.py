"""The ten dimensions of the star schema.

Six are literal (sex, employment, channel, age band, income band, month) and
four copy the master tables, with the members the masters lack added.  All
are small and of fixed size; the month dimension grows by twelve rows a year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.config import (
    AGE_BANDS,
    CALENDAR_END,
    CALENDAR_START,
    CHANNEL_MEMBERS,
    EMPLOYMENT_MEMBERS,
    GEO_PLACEHOLDERS,
    INCOME_BANDS,
    MONTH_NAMES,
    SEGMENT_PLACEHOLDERS,
    SEX_MEMBERS,
    BandSpec,
)
from premiumlake.functions.text import month_of


def code_dimension(spark: SparkSession, members, key: str = "code",
                   label: str = "label") -> DataFrame:
    """A literal lookup of codes and labels."""
    return spark.createDataFrame(list(members), f"{key} string, {label} string")


def band_dimension(spark: SparkSession, spec: BandSpec) -> DataFrame:
    """Ids and labels of a banding, from the same spec that assigns the bands."""
    rows = [(spec.first.band_id, spec.first.label)] + [(b.band_id, b.label) for b in spec.bands]
    return spark.createDataFrame(rows, "band_id int, label string")


def month_dimension(spark: SparkSession, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> DataFrame:
    """One row per month from ``start`` to ``end`` (``yyyyMM``): key, year, month number, label."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    months = spark.range(1).select(F.explode(F.sequence(
        month_of(F.lit(start)), month_of(F.lit(end)), F.expr("interval 1 month"))).alias("d"))
    return months.select(
        F.date_format("d", "yyyyMM").alias("period"),
        F.year("d").alias("year"),
        F.month("d").alias("month_number"),
        F.concat(F.date_format("d", "MM"), F.lit("-"),
                 F.element_at(names, F.month("d"))).alias("label"))


def master_dimension(master: DataFrame, key: str) -> DataFrame:
    """A master table with its key as text."""
    return master.withColumn(key, F.col(key).cast("string"))


def add_placeholder_members(dim: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Add the members whose key the dimension lacks; existing members win."""
    return dim.unionByName(members.join(dim.select(key), key, "left_anti"))


def geo_dimension(spark: SparkSession, geo_master: DataFrame) -> DataFrame:
    dim = master_dimension(geo_master, "geo_code").select(
        "geo_code", "department", "province", "district")
    extra = spark.createDataFrame([(g, "", "", "") for g in GEO_PLACEHOLDERS],
                                  "geo_code string, department string, province string, district string")
    return add_placeholder_members(dim, extra, "geo_code")


def segment_dimension(spark: SparkSession, segment_master: DataFrame) -> DataFrame:
    dim = master_dimension(segment_master, "segment_code").select(
        "segment_code", "segment_name", "segment_group")
    extra = spark.createDataFrame(list(SEGMENT_PLACEHOLDERS),
                                  "segment_code string, segment_name string, segment_group string")
    return add_placeholder_members(dim, extra, "segment_code")


def agency_dimension(agency_master: DataFrame) -> DataFrame:
    return master_dimension(agency_master, "agency_code").select("agency_code", "agency_name")


def product_dimension(product_master: DataFrame) -> DataFrame:
    return master_dimension(product_master, "product_code").select("product_code", "product_name")


def all_dimensions(spark: SparkSession, geo_master: DataFrame, agency_master: DataFrame,
                   segment_master: DataFrame, product_master: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The ten dimensions by name, each with its key column."""
    return {
        "sex": (code_dimension(spark, SEX_MEMBERS), "code"),
        "employment": (code_dimension(spark, EMPLOYMENT_MEMBERS), "code"),
        "channel": (code_dimension(spark, CHANNEL_MEMBERS), "code"),
        "age_band": (band_dimension(spark, AGE_BANDS), "band_id"),
        "income_band": (band_dimension(spark, INCOME_BANDS), "band_id"),
        "month": (month_dimension(spark), "period"),
        "geo": (geo_dimension(spark, geo_master), "geo_code"),
        "agency": (agency_dimension(agency_master), "agency_code"),
        "segment": (segment_dimension(spark, segment_master), "segment_code"),
        "product": (product_dimension(product_master), "product_code"),
    }


# Fact column and the dimension it refers to.
FACT_RELATIONS = (
    ("agency_code", "agency"),
    ("segment_code", "segment"),
    ("geo_code", "geo"),
    ("product_code", "product"),
    ("sex", "sex"),
    ("employment_code", "employment"),
    ("channel_code", "channel"),
    ("age_band_id", "age_band"),
    ("income_band_id", "income_band"),
    ("period", "month"),
)


# Dimensions copied from a master table, with the column that names a member.
MASTER_NAMES = {"geo": "district", "agency": "agency_name", "segment": "segment_name", "product": "product_name"}


def refresh_members(stored: DataFrame, current: DataFrame, key: str, name: str) -> DataFrame:
    """Stored members brought up to date: current ones as they are now, others as they were.

    ``change`` says ``added``, ``renamed`` (the column ``name`` differs), ``kept``
    or ``retired`` (no longer current; facts may still refer to it).
    """
    columns = current.columns
    old, new = F.struct(*columns).alias("old"), F.struct(*columns).alias("new")
    both = stored.select(F.col(key), old).join(current.select(F.col(key), new), key, "full")
    change = (F.when(F.col("new").isNull(), "retired").when(F.col("old").isNull(), "added")
              .when(F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), "kept").otherwise("renamed"))
    return both.select(F.coalesce("new", "old").alias("member"), change.alias("change")).select("member.*", "change")


def master_members(spark: SparkSession, geo_master: DataFrame, agency_master: DataFrame,
                   segment_master: DataFrame, product_master: DataFrame) -> DataFrame:
    """The four master dimensions as (dimension, code, name), placeholders included."""
    geo = geo_dimension(spark, geo_master).select(
        F.lit("geo").alias("dimension"), F.col("geo_code").alias("code"), F.col("district").alias("name"))
    agency = agency_dimension(agency_master).select(
        F.lit("agency").alias("dimension"), F.col("agency_code").alias("code"),
        F.col("agency_name").alias("name"))
    segment = segment_dimension(spark, segment_master).select(
        F.lit("segment").alias("dimension"), F.col("segment_code").alias("code"),
        F.col("segment_name").alias("name"))
    product = product_dimension(product_master).select(
        F.lit("product").alias("dimension"), F.col("product_code").alias("code"),
        F.col("product_name").alias("name"))
    return geo.unionByName(agency).unionByName(segment).unionByName(product)
