"""Former names of agencies, segments, districts and products, with the months in which they were valid.

One row is stored for each change of a name.  A version ends where the next one
of the same member begins, so versions never overlap and a member has one name a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.functions.cleansing import normalize_code
from premiumlake.functions.text import month_index, period_from_index
from premiumlake.operators import quality
from premiumlake.operators.dimensions import FACT_RELATIONS, MASTER_NAMES
from premiumlake.sources.sinks import publish, read_published, stored_versions

NAME_CHANGES = "name_changes"
MEMBER = ("dimension", "code")


def with_state(changes: DataFrame, members: DataFrame, month: str) -> DataFrame:
    """The changes (dimension, code, name, valid_from) after ``members`` are as given from ``month`` on.

    Members that ``members`` lacks keep their last name.  A state that was taken
    in before for the same month is replaced, and the same state changes nothing.
    """
    earlier = changes.where(F.col("valid_from") < month)
    last = earlier.groupBy(*MEMBER).agg(F.max_by(F.struct("name"), "valid_from").alias("last"))
    renamed = (members.join(last, [*MEMBER], "left").where(F.col("last").isNull() | ~F.col("last.name").eqNullSafe(F.col("name")))
               .select(*MEMBER, "name", F.lit(month).alias("valid_from")))
    others = changes.where(F.col("valid_from") == month).join(members, [*MEMBER], "left_anti")
    return earlier.unionByName(others).unionByName(renamed)


def take_members(spark: SparkSession, area: str, members: DataFrame, month: str) -> None:
    """Store what ``members`` (dimension, code, name) changes from ``month`` on; months must not go back.

    Nothing is stored if a code is missing or has two names.
    """
    if NAME_CHANGES in stored_versions(spark, area):
        changes = read_published(spark, area, NAME_CHANGES)
        latest = changes.agg(F.max("valid_from")).first()[0]
        if latest and latest > month:
            raise ValueError(f"names valid from {latest} are stored already; {month} is earlier")
    else:
        changes = members.select(*MEMBER, "name", F.lit(month).alias("valid_from")).limit(0)
    changes = with_state(changes, members, month)
    repeated = changes.groupBy(*MEMBER, "valid_from").count().where("count > 1 OR code IS NULL")
    quality.fail_on_violations("one name a month", repeated)
    publish(spark, area, {NAME_CHANGES: changes}, {NAME_CHANGES: None}, {NAME_CHANGES: (*MEMBER, "valid_from")})


def name_versions(changes: DataFrame) -> DataFrame:
    """Every version with its last month ``valid_to``, NULL for the one still valid."""
    following = F.lead("valid_from").over(Window.partitionBy(*MEMBER).orderBy("valid_from"))
    return changes.select(*MEMBER, "name", "valid_from", period_from_index(month_index(following) - 1).alias("valid_to"))


def count_fact_rows(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Each version with the fact rows that show it: those with its code in its months.

    The fact is counted by code and month first, so only these counts meet the versions.
    """
    columns = [(column, name) for column, name in FACT_RELATIONS if name in MASTER_NAMES]
    codes = fact.select("period", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(column).alias("fact_code")) for column, name in columns])))
    counts = codes.groupBy("dimension", normalize_code("fact_code").alias("fact_code"), "period").agg(F.count(F.lit(1)).alias("n"))
    v, c = versions.alias("v"), counts.alias("c")
    shown = ((F.col("v.dimension") == F.col("c.dimension")) & (normalize_code("v.code") == F.col("c.fact_code"))
             & (F.col("c.period") >= F.col("v.valid_from"))
             & (F.col("v.valid_to").isNull() | (F.col("c.period") <= F.col("v.valid_to"))))
    return (v.join(c, shown, "left").groupBy(*[F.col(f"v.{c}") for c in versions.columns])
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows")))


def dimension_history(spark: SparkSession, area: str, fact: DataFrame) -> DataFrame:
    """All stored versions of the members' names and how many fact rows show each."""
    return count_fact_rows(name_versions(read_published(spark, area, NAME_CHANGES)), fact)
