"""Cleansing of feed rows and reloading of the three history tables.

Histories hold one cleaned text row per delivered row.  A reload keeps the
months before a cutoff and replaces every month from the cutoff on with the
rows of the newer files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.config import CUSTOMERS, HOLDINGS, MONEY, POLICIES, FeedSpec
from premiumlake.functions.cleansing import (
    empty_if_null,
    first_char,
    is_blank,
    is_integer_text,
    is_number_text,
    pad_code,
    parse_number,
    repair_geo_code,
)

LINEAGE = ("file_name", "line_no")
HISTORY_COLUMNS = {
    "customers": LINEAGE + CUSTOMERS.fields,
    "policies": LINEAGE + POLICIES.fields,
    "holdings": LINEAGE + HOLDINGS.fields,
}


def as_text_rows(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Lineage and the feed's fields, NULL fields as empty text."""
    return df.select(*LINEAGE, *[empty_if_null(c).alias(c) for c in spec.fields])


def customers_with_numbers(df: DataFrame) -> DataFrame:
    """Customer rows whose age is an integer and income a number (or blank)."""
    return df.where(is_integer_text("age") & is_number_text("income"))


def policies_with_numbers(df: DataFrame) -> DataFrame:
    """Policy rows whose three amounts are numbers (or blank)."""
    return df.where(is_number_text("premium") & is_number_text("insured_capital")
                    & is_number_text("commission"))


def geo_code_mode(df: DataFrame, geo_col: str = "geo_code", cleaned: bool = False) -> DataFrame:
    """The most frequent repaired, non-blank geo code; ties go to the smallest code.

    One row (geo_code, rows), NULL code on empty input.  Codes of rows that
    were ``cleaned`` already are not repaired again.  Counting per code runs
    map-side first; the final pick is a global aggregate over the distinct codes.
    """
    code = F.col(geo_col) if cleaned else repair_geo_code(geo_col)
    codes = (df.where(~is_blank(geo_col))
             .select(F.rtrim(code).alias("code"))
             .groupBy("code").count())
    best = codes.agg(F.min(F.struct((-F.col("count")).alias("neg"), "code")).alias("best"))
    return best.select(F.col("best.code").alias("geo_code"),
                       (-F.col("best.neg")).cast("bigint").alias("rows"))


def clean_customer_rows(rows: DataFrame, mode: DataFrame) -> DataFrame:
    """Customer cleansing: agency padded to 4, geo filled and repaired, employment cut to one letter.

    ``mode`` is the one-row result of :func:`geo_code_mode`; it enters as a
    scalar subquery, computed once, so every row is cleaned in its own task.
    """
    filler = mode.select("geo_code").scalar()
    geo = empty_if_null("geo_code")
    cols = {c: empty_if_null(c) for c in CUSTOMERS.fields}
    cols["agency_code"] = pad_code(cols["agency_code"], 4)
    cols["employment_code"] = first_char("employment_code")
    cols["geo_code"] = F.when(is_blank(geo), filler).otherwise(repair_geo_code(geo))
    return rows.select(*LINEAGE, *[cols[c].alias(c) for c in CUSTOMERS.fields])


def clean_policy_rows(rows: DataFrame) -> DataFrame:
    """Policy cleansing: product padded to 4, channel to 2, amounts typed as money.

    Rows whose amounts are not numbers are left out.
    """
    cols = {c: empty_if_null(c) for c in POLICIES.fields}
    cols["product_code"] = pad_code(cols["product_code"], 4)
    cols["channel_code"] = pad_code(cols["channel_code"], 2)
    for c in POLICIES.number_fields:
        cols[c] = parse_number(c, MONEY)
    return policies_with_numbers(rows).select(
        *LINEAGE, *[cols[c].alias(c) for c in POLICIES.fields])


def clean_holding_rows(rows: DataFrame) -> DataFrame:
    """Holding cleansing: each of the six flags cut to its first character."""
    cols = [empty_if_null(c).alias(c) for c in HOLDINGS.fields[:2]]
    cols += [first_char(c).alias(c) for c in HOLDINGS.fields[2:]]
    return rows.select(*LINEAGE, *cols)


def mode_with_fallback(primary: DataFrame, fallback: DataFrame,
                       primary_cleaned: bool = False) -> DataFrame:
    """The primary rows' mode, or the fallback rows' when the primary rows have no code.

    Both sets of codes are counted in one aggregation, tagged by their rank,
    and one pick prefers the primary set: same result as two modes, one pass.
    """
    def codes(df: DataFrame, rank: int, cleaned: bool) -> DataFrame:
        code = F.col("geo_code") if cleaned else repair_geo_code("geo_code")
        return df.where(~is_blank("geo_code")).select(
            F.lit(rank).alias("_rank"), F.rtrim(code).alias("code"))

    counted = (codes(primary, 0, primary_cleaned).unionByName(codes(fallback, 1, False))
               .groupBy("_rank", "code").count())
    best = counted.agg(F.min(F.struct("_rank", (-F.col("count")).alias("neg"), "code")).alias("best"))
    return best.select(F.col("best.code").alias("geo_code"),
                       (-F.col("best.neg")).cast("bigint").alias("rows"))


def reload_periods(history: DataFrame, batch: DataFrame, cutoff: str) -> DataFrame:
    """Months before the cutoff from ``history``, every later month from ``batch``."""
    return history.where(F.col("period") < F.lit(cutoff)).unionByName(batch)
