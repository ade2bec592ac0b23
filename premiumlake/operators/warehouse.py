"""From the three histories to the 26-column insurance fact.

The fact has one row per matching triple of a customer snapshot row, a
policy rollup row and a holding row of the same customer and month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.config import FLAG_COLUMNS, MONEY
from premiumlake.functions.bands import age_band_id, income_band_id
from premiumlake.functions.cleansing import normalize_code, parse_number

FACT_COLUMNS = (
    "customer_id", "agency_code", "segment_code", "period", "sex", "age", "geo_code",
    "income", "employment_code", "signup_date", "age_band_id", "income_band_id",
    "product_code", "channel_code", "currency", "start_date", "end_date",
    "total_premium", "total_insured_capital", "total_commission", *FLAG_COLUMNS,
)
# Every fact column but the policy end date must be filled.
REQUIRED_FACT_COLUMNS = tuple(c for c in FACT_COLUMNS if c != "end_date")

POLICY_GRAIN = ("customer_id", "period", "product_code", "channel_code", "currency",
                "start_date", "end_date")

CUSTOMER_CODES = ("customer_id", "agency_code", "segment_code", "sex", "geo_code", "employment_code")
POLICY_CODES = ("customer_id", "product_code", "channel_code", "currency")


def prepare_customers(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the customer history: integer age and decimal income (empty is 0),
    trimmed sign-up date, and the age and income band ids.  One projection."""
    age = parse_number("age", "int")
    income = parse_number("income", MONEY)
    return history.select(
        "file_name", "line_no", "customer_id", "period", age.alias("age"), income.alias("income"),
        F.trim("signup_date").alias("signup_date"), age_band_id(age).alias("age_band_id"),
        income_band_id(income).alias("income_band_id"), *keep)


def fact_customers(history: DataFrame) -> DataFrame:
    """Customer side of the fact: codes normalized, typed and banded, in one projection."""
    age = parse_number("age", "int")
    income = parse_number("income", MONEY)
    code = {c: normalize_code(c).alias(c) for c in CUSTOMER_CODES}
    return history.select(
        code["customer_id"], code["agency_code"], code["segment_code"], "period", code["sex"],
        age.alias("age"), code["geo_code"], income.alias("income"), code["employment_code"],
        F.trim("signup_date").alias("signup_date"), age_band_id(age).alias("age_band_id"),
        income_band_id(income).alias("income_band_id"))


def policy_lines(history: DataFrame) -> DataFrame:
    """Policy lines with the fact's keys: codes normalized, dates trimmed with an empty end date as NULL."""
    return history.select(
        normalize_code("customer_id").alias("customer_id"),
        F.col("period"),
        normalize_code("product_code").alias("product_code"),
        normalize_code("channel_code").alias("channel_code"),
        normalize_code("currency").alias("currency"),
        F.trim("start_date").alias("start_date"),
        F.when(F.trim("end_date") == "", F.lit(None).cast("string"))
         .otherwise(F.trim("end_date")).alias("end_date"),
        "premium", "insured_capital", "commission")


def sum_lines(lines: DataFrame) -> DataFrame:
    """Sums of :func:`policy_lines` per fact grain, as exact decimals."""
    return lines.groupBy(*POLICY_GRAIN).agg(
        F.sum("premium").cast(MONEY).alias("total_premium"),
        F.sum("insured_capital").cast(MONEY).alias("total_insured_capital"),
        F.sum("commission").cast(MONEY).alias("total_commission"))


def rollup_policies(history: DataFrame) -> DataFrame:
    """Sum policy lines to the fact grain.

    The aggregation combines map-side first, so a customer holding many lines
    never sends them all through one task.
    """
    return sum_lines(policy_lines(history))


def fact_holdings(history: DataFrame) -> DataFrame:
    return history.select(normalize_code("customer_id").alias("customer_id"), "period",
                          *FLAG_COLUMNS)


# A customer month is large if it has more lines than this and more than this share of all lines.
LARGE_MONTH_LINES = 10_000
LARGE_MONTH_SHARE = 1 / 200


def large_months(lines: DataFrame, month: Column) -> list[int]:
    """Hashes (``month``) of the customer months that hold a large share of all policy lines.

    Counted by a sketch in one pass without a shuffle; at most 200 come to the driver.
    """
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.call_function(
        "approx_top_k", month, F.lit(round(1 / LARGE_MONTH_SHARE)), F.lit(10_000)).alias("top")).first()
    least = max(LARGE_MONTH_LINES, found["n"] * LARGE_MONTH_SHARE)
    return [top["item"] for top in found["top"] if top["count"] > least]


def assemble_fact(customers: DataFrame, policies: DataFrame, holdings: DataFrame,
                  delivered: DataFrame | None = None) -> DataFrame:
    """Inner join of the three histories on customer and month, in fact column order.

    ``customers`` is the customer history, ``policies`` the policy history and
    ``holdings`` the holding history.  A month missing from any side is
    dropped and repeated snapshots multiply, as the business defines the fact.
    """
    return reduce(DataFrame.unionByName, fact_parts(customers, policies, holdings, delivered))


def fact_parts(customers: DataFrame, policies: DataFrame, holdings: DataFrame,
               delivered: DataFrame | None = None) -> list[DataFrame]:
    """The fact in one or two parts: all customer months but the large ones, then the large ones if there are any.

    Each history is shuffled once, by month and customer; policies are then
    summed to the fact grain and joined where they lie.  The join leaves the rows
    of a task in order of month and customer, so they can be stored without another sort.

    Customer months that are too large for one task go another way: their lines
    are summed by grain first, and the join also compares a hash of customer and
    month.  The rows of both sides lie by other keys than these three, so both are
    shuffled for this join alone, and adaptive execution can split a large month over several tasks.

    ``delivered`` may give customer and month of the policy lines to look for
    large months in, where ``policies`` itself is costly to read.
    """
    keys = ["period", "customer_id"]
    month = F.xxhash64(*keys)
    people, flags, lines = fact_customers(customers), fact_holdings(holdings), policy_lines(policies)
    counted = policies if delivered is None else delivered
    large = large_months(counted.select(normalize_code("customer_id").alias("customer_id"), "period"), month)
    is_large = month.isin(large)
    sums = sum_lines((lines.where(~is_large) if large else lines).repartition(*keys))
    parts = [people.join(flags, keys).join(sums, keys).select(*FACT_COLUMNS)]
    if large:
        snapshots = people.where(is_large).join(flags.where(is_large), keys).withColumn("_month", month)
        sums = sum_lines(lines.where(is_large)).withColumn("_month", month)
        parts.append(snapshots.join(sums, ["_month", *keys]).select(*FACT_COLUMNS))
    return parts
