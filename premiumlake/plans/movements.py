"""What lies behind the premium figures: movements, reconciliation, affinity and corrected files.

Each job comes as a function of the tables it needs and as a thin function of
(spark, source_dir) that builds these tables from an input folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RATES
from premiumlake.functions.bands import to_base_or_zero
from premiumlake.functions.cleansing import empty_if_null, normalize_code
from premiumlake.functions.text import decode_cp1252, month_index, period_from_index
from premiumlake.operators.quality import fail_on_violations
from premiumlake.operators.rfm import individual_rows
from premiumlake.plans import common
from premiumlake.plans.segment import fact_of
from premiumlake.sources.files import V2_SUFFIX
from premiumlake.sources.tables import LANDED_TABLES, checkpoint_dir

# Converted premium with all its digits: cents times a rate with two decimals.
EXACT = "decimal(28,4)"
BRIDGE_PARTS = ("opening", "gained", "returned", "lost", "grown", "shrunk", "closing")


def bridge_premium(fact: DataFrame) -> DataFrame:
    """Per month the premium that customers gained, returning, lost, growing and shrinking moved.

    One row per calendar month after the first.  Each customer month adds to its
    own month and, as opening premium or loss, to the month after it.  The window
    holds one row per month of a customer.
    """
    premium = F.sum(to_base_or_zero("total_premium", "currency", DEFAULT_RATES)).cast(EXACT)
    months = (fact.where(F.rtrim("period") != "").groupBy("customer_id", month_index("period").alias("m"))
              .agg(premium.alias("v")))
    by_customer = Window.partitionBy("customer_id").orderBy("m")
    moves = months.select("m", "v", F.lag("m").over(by_customer).alias("before"),
                          (F.col("v") - F.lag("v").over(by_customer)).alias("change"),
                          F.lead("m").over(by_customer).alias("after"))
    zero = F.lit(0).cast(EXACT)
    stayed = F.col("before") == F.col("m") - 1
    here = {
        "gained": F.when(F.col("before").isNull(), F.col("v")),
        "returned": F.when(~stayed, F.col("v")),
        "grown": F.when(stayed, F.greatest("change", zero)),
        "shrunk": F.when(stayed, F.least("change", zero)),
        "closing": F.col("v"),
    }
    stays = F.coalesce(F.col("after") == F.col("m") + 1, F.lit(False))
    following = {"opening": F.col("v"), "lost": F.when(~stays, -F.col("v"))}

    def event(month, present: bool, parts: dict):
        return F.struct(month.alias("m"), F.lit(present).alias("present"),
                        *[F.coalesce(parts.get(p, zero), zero).cast(EXACT).alias(p) for p in BRIDGE_PARTS])

    events = moves.select(F.inline(F.array(event(F.col("m"), True, here),
                                           event(F.col("m") + 1, False, following))))
    sums = events.groupBy("m").agg(F.bool_or("present").alias("present"),
                                   *[F.sum(p).cast(EXACT).alias(p) for p in BRIDGE_PARTS])
    # A handful of rows from here on, one per month; months without any row are filled in with 0.
    calendar = Window.orderBy("m")
    whole = Window.partitionBy()
    spans = sums.select("*", F.lead("m", 1).over(calendar).alias("next"), F.min("m").over(whole).alias("first"),
                        F.max(F.when(F.col("present"), F.col("m"))).over(whole).alias("last"))
    filled = spans.withColumn("month", F.explode(F.sequence("m", F.coalesce("next", F.col("m") + 1) - 1)))
    return (filled.where((F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))
            .select(period_from_index("month").alias("period"),
                    *[F.when(F.col("month") == F.col("m"), F.col(p)).otherwise(zero).alias(p)
                      for p in BRIDGE_PARTS]))


def premium_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explain each month's change in premium by the customers behind it."""
    return bridge_premium(fact_of(spark, source_dir))


def reconcile_histories(histories: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Per month: premium of the policy history, what the fact's join loses and repeats, and the fact's.

    A policy line is lost when its customer month lacks a customer or holding
    row, and counted several times when it has several of them.  Histories
    shrink to one row per customer month before they are joined.
    """
    keys = ["customer_id", "period"]

    def per_month(feed: str, *aggregates) -> DataFrame:
        return (histories[feed].groupBy(normalize_code("customer_id").alias("customer_id"), "period")
                .agg(*aggregates))

    converted = to_base_or_zero("premium", normalize_code("currency"), DEFAULT_RATES)
    premium = per_month("policies", F.sum(converted).cast(EXACT).alias("premium"))
    rows = F.count(F.lit(1)).cast("decimal(10,0)")
    joined = (premium.join(per_month("customers", rows.alias("c")), keys, "left")
              .join(per_month("holdings", rows.alias("h")), keys, "left"))
    copies = F.col("c") * F.col("h")
    explained = joined.groupBy("period").agg(
        F.sum("premium").cast(EXACT).alias("history_premium"),
        F.sum(F.when(copies.isNull(), F.col("premium")).otherwise(0)).cast(EXACT).alias("lost_premium"),
        F.sum(F.coalesce(F.col("premium") * (copies - 1), F.lit(0))).cast(EXACT).alias("repeated_premium"))
    in_fact = fact.groupBy("period").agg(
        F.sum(to_base_or_zero("total_premium", "currency", DEFAULT_RATES)).cast(EXACT).alias("fact_premium"))
    return explained.join(in_fact, "period", "left").fillna(0, ["fact_premium"]).select(
        "period", "history_premium", "lost_premium", "repeated_premium", "fact_premium")


def reconcile_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile premium between policy history and fact; fails if a month does not add up."""
    histories = common.histories(common.inputs_of(spark, source_dir))
    checkpoint_dir(spark)
    months = reconcile_histories(histories, common.fact_from_histories(histories)).checkpoint()
    fail_on_violations("premium reconciliation", months.where(
        "history_premium - lost_premium + repeated_premium <> fact_premium"))
    return months


def latest_product_sets(fact: DataFrame) -> DataFrame:
    """The products that each individual with rows in the latest month holds then, as a sorted set."""
    rows = individual_rows(fact)
    latest = rows.where(F.col("period") == rows.agg(F.max("period")).scalar())
    return latest.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_code")).alias("products"))


def product_pairs(customers: DataFrame) -> DataFrame:
    """Customers who hold both products of each pair, and holders of either; a product also pairs with itself.

    Customers with the same set of ``products`` are counted once as a set, so
    pairs come from the different sets and not from every customer.
    """
    sets = customers.groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "products", F.posexplode("products").alias("i", "product_code"))
             .select("n", "i", "product_code", F.posexplode("products").alias("j", "other_code")))
    # A set's first product paired with itself counts each of its customers once.
    first = F.when((F.col("i") == 0) & (F.col("j") == 0), F.col("n"))
    counts = pairs.groupBy("product_code", "other_code").agg(
        F.sum("n").alias("customers"), F.coalesce(F.sum(first), F.lit(0)).alias("firsts"))
    same = F.when(F.col("product_code") == F.col("other_code"), F.col("customers"))
    return counts.select(
        "product_code", "other_code", "customers",
        F.max(same).over(Window.partitionBy("product_code")).alias("holders"),
        F.max(same).over(Window.partitionBy("other_code")).alias("other_holders"),
        F.sum("firsts").over(Window.partitionBy()).alias("everyone"))


def products_held_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that individuals hold together in the latest month, with confidence and lift."""
    n = {c: F.col(c).cast("double") for c in ("holders", "other_holders", "everyone")}
    return product_pairs(latest_product_sets(fact)).where("product_code <> other_code").select(
        "product_code", "other_code", "customers", (F.col("customers") / n["holders"]).alias("confidence"),
        (F.col("customers") * n["everyone"] / (n["holders"] * n["other_holders"])).alias("lift"))


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the products that individuals hold together, to choose what to offer next."""
    return products_held_together(fact_of(spark, source_dir))


def compare_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that a corrected file holds more or less often than the version it replaces.

    ``lines`` has (file_name, content); ``files`` names all delivered files.  Only
    files with both versions are compared.
    """
    original = F.regexp_replace("file_name", V2_SUFFIX, ".csv").alias("original")
    corrected = F.col("file_name").rlike(V2_SUFFIX).alias("corrected")
    both = (files.select("file_name").distinct().select(original, corrected)
            .groupBy("original").agg(F.count_distinct("corrected").alias("versions")).where("versions = 2"))
    return (lines.select(original, corrected, "content").join(both, "original", "left_semi")
            .groupBy("original", "content")
            .agg(F.count_if(~F.col("corrected")).alias("copies_before"),
                 F.count_if("corrected").alias("copies_after"))
            .where("copies_before <> copies_after")
            .select(F.regexp_replace("original", r"\.csv$", "_v2.csv").alias("file_name"),
                    "content", "copies_before", "copies_after"))


def file_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show what each corrected feed file changed; landed rows are written as lines again."""
    inputs = common.inputs_of(spark, source_dir)
    raw = inputs.feed_lines
    lines, files = [raw.where("line_no >= 2").select("file_name", decode_cp1252("line").alias("content"))], [raw]
    for feed in LANDED_TABLES:
        landed = inputs.landed(feed)
        fields = landed.columns[landed.columns.index("arrived_at") + 1:]
        lines.append(landed.select("file_name", F.concat_ws(";", *map(empty_if_null, fields)).alias("content")))
        files.append(landed)
    return compare_versions(reduce(DataFrame.union, lines),
                            reduce(DataFrame.union, [f.select("file_name") for f in files]))
