"""Loads and refreshes write only the months that change, and end where a full load ends."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from premiumlake.operators import quality
from premiumlake.plans import build, incremental
from premiumlake.plans.load import FEED_NAMES, QUARANTINE
from premiumlake.sources.sinks import published_tables, stored_versions
from premiumlake.sources.tables import Inputs

CORRECTED = "file_name LIKE '%v2.csv'"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def full(spark, data_dir, tmp_path_factory):
    """Inputs of a warehouse built from all files at once."""
    inputs = Inputs(spark, str(data_dir / "sf0.001"), warehouse=str(tmp_path_factory.mktemp("full")))
    build.load_and_build(inputs)
    return inputs


def runs_by_month(inputs, table):
    return stored_versions(inputs.spark, inputs.area)[table].months


def test_second_load_leaves_closed_months_alone(full):
    before = {table: runs_by_month(full, table) for table in (*FEED_NAMES, "fact")}
    contents = {table: rows(df) for table, df in published_tables(full.spark, full.area).items() if table in before}
    build.load_and_build(full)
    for table, months in before.items():
        after = runs_by_month(full, table)
        assert {m for m in months if after[m] == months[m]} == {m for m in months if "200000" < m < "201011"}
        assert rows(published_tables(full.spark, full.area)[table]) == contents[table]


def test_new_files_end_where_a_full_load_ends(spark, full, tmp_path):
    inputs = replace(full, warehouse=str(tmp_path))
    build.load_and_build(replace(inputs, lines=full.feed_lines.where(f"NOT {CORRECTED}")))
    before, stored = {t: runs_by_month(inputs, t) for t in (*FEED_NAMES, "fact")}, published_tables(spark, inputs.area)

    # Made-up fault for the test: the dimension that was stored first lacks most products.
    version = stored_versions(spark, inputs.area)["dim_product"]
    build.publish(spark, inputs.area, {"dim_product": version.read(spark, inputs.area).limit(1)}, {"dim_product": None})
    with pytest.raises(quality.ValidationError, match="foreign keys"):
        incremental.take_new_files(inputs)
    assert {t: runs_by_month(inputs, t) for t in before} == before
    build.publish(spark, inputs.area, {"dim_product": version.read(spark, inputs.area)}, {"dim_product": None})

    report = {r.period: r for r in incremental.incremental_refresh(inputs).collect()}
    after, whole = published_tables(spark, inputs.area), published_tables(spark, full.area)
    for table in (*FEED_NAMES, "fact", QUARANTINE):
        assert rows(after[table]) == rows(whole[table]), table
    changed = {m for m, run in runs_by_month(inputs, "fact").items() if before["fact"].get(m) != run}
    assert changed and changed < set(before["fact"])
    old, new = rows(stored["fact"]), rows(after["fact"])
    at = after["fact"].columns.index("period")
    for period, r in report.items():
        a, b = (Counter({k: n for k, n in c.items() if k[at] == period}) for c in (old, new))
        assert (r.rows_before, r.rows_after) == (a.total(), b.total())
        assert r.change == ("kept" if a == b else "added" if not a else "removed" if not b else "changed")
    assert {r.change for r in report.values()} >= {"kept", "changed"}

    assert incremental.take_new_files(inputs) is None
    assert {r.change for r in incremental.incremental_refresh(inputs).collect()} == {"kept"}


def test_months_come_and_go(spark):
    columns = ["period", "currency", "total_premium"]
    other = [F.lit("x").alias(c) for c in incremental.FACT_COLUMNS if c not in columns]

    def fact(values):
        return spark.createDataFrame(values, "period string, currency string, total_premium long").withColumn(
            "total_premium", F.col("total_premium").cast("decimal(18,2)")).select("*", *other)

    a = fact([("1", "PEN", 2), ("1", "USD", 100), ("2", "PEN", 1), ("2", "PEN", 1), ("3", "PEN", 1)])
    b = fact([("1", "USD", 100), ("1", "PEN", 2), ("2", "PEN", 1), ("2", "PEN", 2), ("", "EUR", 1)])
    found = {r.period: (r.change, r.rows_before, r.rows_after, float(r.premium_before), float(r.premium_after))
             for r in incremental.month_changes(a, b).collect()}
    assert found == {"1": ("kept", 2, 2, 381, 381), "2": ("changed", 2, 2, 2, 3), "3": ("removed", 1, 0, 1, 0), "": ("added", 0, 1, 0, 0)}
