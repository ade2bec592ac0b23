"""Who stays, what to offer next, and which agencies changed for good."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.functions.text import month_index, period_from_index
from premiumlake.operators.rfm import individual_rows
from premiumlake.plans.movements import latest_product_sets, product_pairs
from premiumlake.plans.reports import premium_soles
from premiumlake.plans.segment import checkpointed_fact

OFFERS = 3


def survival_by_channel(fact: DataFrame) -> DataFrame:
    """Share of individuals still insured after each month, by the channels of their first month.

    Customers who are there in the last month have an unknown end; they count as
    at risk up to it and never as lost (the product-limit estimate).
    """
    rows = individual_rows(fact).where("period <> ''")
    # One row per customer and channel is left before anything is compared.
    stays = rows.groupBy("customer_id", "channel_code").agg(F.min("period").alias("first"), F.max("period").alias("last"))
    customer = Window.partitionBy("customer_id")
    entered = (stays.withColumn("_first", F.min("first").over(customer)).withColumn("last", F.max("last").over(customer))
               .where(F.col("first") == F.col("_first")))
    left = F.col("last") < rows.agg(F.max("period")).scalar()
    ends = (entered.select("channel_code", (month_index("last") - month_index("first")).alias("months"), left.alias("left"))
            .groupBy("channel_code", "months").agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("lost")))
    every = ends.groupBy("channel_code").agg(F.explode(F.sequence(F.lit(0), F.max("months"))).alias("months"))
    # From here on there is one row per channel and month.
    by_month = Window.partitionBy("channel_code").orderBy("months")
    table = (every.join(ends, ["channel_code", "months"], "left").select(
        "channel_code", "months", F.coalesce("lost", F.lit(0)).alias("lost"),
        F.sum("n").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("at_risk")))
    return table.select("channel_code", F.col("months").cast("int").alias("months"), "at_risk", "lost",
                        F.product(1 - F.col("lost") / F.col("at_risk")).over(by_month).alias("survival"))


def retention_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which channels keep their customers."""
    return survival_by_channel(checkpointed_fact(spark, source_dir))


def offers_by_affinity(fact: DataFrame, offers: int = OFFERS) -> DataFrame:
    """The products to offer each individual next: those that most holders of one of its products also hold.

    Offers are worked out once for each different set of products and then
    handed to all customers with this set.
    """
    customers = latest_product_sets(fact)
    sets = customers.select("products").distinct()
    pairs = product_pairs(customers).where("product_code <> other_code")
    # Two groups of nine digits tell apart fractions that round to the same double.
    exact = F.struct(F.expr("customers * 1000000000 div holders"),
                     F.expr("(customers * 1000000000 % holders) * 1000000000 div holders"))
    held = sets.select("products", F.explode("products").alias("because_of"))
    scored = (held.join(pairs.select(F.col("product_code").alias("because_of"), F.col("other_code").alias("product_code"),
                                     exact.alias("exact"), (F.col("customers") / F.col("holders")).alias("score")), "because_of")
              .where(~F.array_contains("products", F.col("product_code"))))
    by_reason = Window.partitionBy("products", "product_code").orderBy(F.desc("exact"), "because_of")
    by_score = Window.partitionBy("products").orderBy(F.desc("exact"), "product_code")
    best = (scored.withColumn("_n", F.row_number().over(by_reason)).where("_n = 1")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= offers))
    return customers.join(best, "products").select("customer_id", "rank", "product_code", "because_of", "score")


def next_product_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three products to offer each individual next."""
    return offers_by_affinity(checkpointed_fact(spark, source_dir))


def best_cuts(series: np.ndarray, equal: float = 1e-15) -> list[int]:
    """Where to cut a series into runs so that squared distances from the runs' means, and a price per cut, are least.

    The price is four times the noise (half the mean squared step) times the log
    of the length.  Of equal costs fewer cuts win, then earlier ones.
    """
    n = len(series)
    noise = float(np.mean(np.diff(series) ** 2)) / 2 if n > 1 else 0.0
    price = 4 * noise * log(n)
    best: list[tuple[float, list[int]]] = [(-price, [])]  # the first run costs no cut
    for end in range(1, n + 1):
        found: tuple[float, list[int]] | None = None
        for start in range(end):
            run = series[start:end]
            cost = best[start][0] + price + float(((run - run.mean()) ** 2).sum())
            cuts = best[start][1] + [start] * (start > 0)
            if found is None or cost < found[0] - equal or (
                    cost <= found[0] + equal and (len(cuts), cuts) < (len(found[1]), found[1])):
                found = cost, cuts
        best.append(found)
    return best[n][1]


def share_breaks(fact: DataFrame) -> DataFrame:
    """Months from which on an agency's share of the month's premium lies on another level, with both levels.

    The fact is summed by agency and month first; then each agency's series, one number a month, is cut on its own.
    """
    sums = (fact.where("period <> ''").groupBy("agency_code", month_index("period").alias("month"))
            .agg(F.sum(premium_soles()).alias("premium")).where("month IS NOT NULL").checkpoint())
    totals = sums.groupBy("month").agg(F.sum("premium").alias("total"))
    share = F.when(F.col("total") == 0, 0.0).otherwise(F.col("premium").cast("double") / F.col("total").cast("double"))
    first, last = sums.agg(F.min("month"), F.max("month")).first()
    series = sums.join(totals, "month").groupBy("agency_code").agg(
        F.collect_list("month").alias("months"), F.collect_list(share).alias("shares"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for agency, months, shares in frame.itertuples(index=False):
                x = np.zeros(last - first + 1)
                x[np.asarray(months) - first] = shares
                cuts = best_cuts(x)
                means = [float(run.mean()) for run in np.split(x, cuts)]
                found += [(agency, first + at, a, b) for at, a, b in zip(cuts, means, means[1:])]
            yield pd.DataFrame(found, columns=["agency_code", "month", "share_before", "share_after"])

    breaks = series.mapInPandas(cut, "agency_code string, month int, share_before double, share_after double")
    return breaks.select("agency_code", period_from_index("month").alias("period"), "share_before", "share_after")


def agency_share_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting changes of the agencies' shares of the premium."""
    return share_breaks(checkpointed_fact(spark, source_dir))
