"""How many different customers each area reached, from small stored summaries of the fact.

A summary is a sketch of the customers of one district and month.  Sketches of
several districts and months merge into one that counts each customer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.functions.text import month_index, period_from_index
from premiumlake.operators.profile import geo_lookup
from premiumlake.plans import common
from premiumlake.plans.build import FACT, build_warehouse
from premiumlake.sources.sinks import Staged, stored_versions

DISTRICT_REACH = "district_reach"
#: Sketches have 2 ** 14 registers, which gives a standard error of 0.8%; small counts take little room and are nearly exact.
SKETCH_BITS = 14


def summarize_reach(fact: DataFrame) -> DataFrame:
    """One sketch of the different customers per district code and month."""
    return (fact.where("period <> ''").groupBy("geo_code", "period")
            .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))


def store_reach(spark: SparkSession, area: str) -> DataFrame:
    """Bring the stored summaries up to date with the stored fact; only months written anew since are read."""
    versions = stored_versions(spark, area)
    fact, stored = versions[FACT], versions.get(DISTRICT_REACH)
    keep = {month: run for month, run in stored.months.items()
            if month in fact.months and stored.made_from[month] == fact.months[month]} if stored else {}
    changed = sorted(set(fact.months) - set(keep) - {""})
    if stored and not changed and set(keep) == set(stored.months):
        return stored.read(spark, area)
    run = Staged(spark, area)
    run.write(DISTRICT_REACH, summarize_reach(fact.read(spark, area).where(F.col("period").isin(changed))),
              cluster_by=("geo_code",), keep=keep, made_from=fact.months.get)
    run.commit()
    return run.read(DISTRICT_REACH)


def reach_by_area(summaries: DataFrame, geo: DataFrame) -> DataFrame:
    """Different customers of each district, province, department and in total, from each month up to the last.

    Districts that ``geo`` lacks are left out.  A row stands for the months from
    ``from_period`` on; an area has one for each month up to its last with customers.
    """
    rows = (summaries.join(geo_lookup(geo), F.col("geo_code") == F.col("_geo"))
            .withColumn("month", month_index("period")).where("month IS NOT NULL"))
    first = rows.agg(F.min("month")).scalar()
    spans = rows.withColumn("from_month", F.explode(F.sequence(first, F.col("month"))))
    area = ["department", "province", "district"]
    districts = spans.groupBy("from_month", *area).agg(F.hll_union_agg("customers").alias("customers"))
    level = sum((F.grouping(c) for c in area[1:]), F.grouping(area[0])).cast("int")
    return (districts.groupingSets([["from_month", *area[:n]] for n in range(len(area), -1, -1)], "from_month", *area)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customers"), level.alias("level"))
            .select(*area, "level", period_from_index("from_month").alias("from_period"), "customers"))


def area_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the warehouse and its summaries up to date and answer all areas and spans from the summaries."""
    build_warehouse(spark, source_dir)
    inputs = common.inputs_of(spark, source_dir)
    return reach_by_area(store_reach(spark, inputs.area), common.dimensions(inputs).df("geo"))
