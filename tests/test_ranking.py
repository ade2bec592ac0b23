"""The distributed NTILE equals the one-task window NTILE, ties and NULLs included."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from premiumlake.operators.ranking import ntile_scores


def builtin(df, tiles, desc, nulls_first):
    v = F.col("v").desc() if desc else F.col("v").asc()
    v = (v.desc_nulls_first() if desc and nulls_first else
         F.col("v").desc_nulls_last() if desc else
         F.col("v").asc_nulls_first() if nulls_first else F.col("v").asc_nulls_last())
    return {r.k: r.t for r in df.select("k", F.ntile(tiles).over(Window.orderBy(v, "k")).alias("t")).collect()}


@pytest.mark.parametrize("n", [0, 1, 3, 7, 10, 23, 101])
@pytest.mark.parametrize("desc, nulls_first", [(False, True), (True, False)])
def test_matches_builtin_ntile(spark, n, desc, nulls_first):
    rng = random.Random(n)
    # Few distinct values so that most rows tie, plus some NULLs.
    rows = [(f"c{i:04d}", rng.choice([None, 1, 2, 2, 3, 3, 3])) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = ntile_scores(df, "k", [("t", "v", desc, nulls_first)], 5, carry=[])
    assert {r.k: r.t for r in got.collect()} == builtin(df, 5, desc, nulls_first)


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(f"c{i}", i % 4) for i in range(7)], "k string, v int")
    got = ntile_scores(df, "k", [("t", "v", False, True)], 5, carry=[])
    sizes = sorted(r["count"] for r in got.groupBy("t").count().collect())
    assert sizes == [1, 1, 1, 2, 2]


def test_several_metrics_in_one_pass(spark):
    rng = random.Random(7)
    rows = [(f"c{i:03d}", rng.randint(0, 9), rng.randint(0, 3)) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    got = ntile_scores(df, "k", [("ta", "a", True, False), ("tb", "b", False, True)], 5, carry=["a"])
    exp_a = {r.k: r.t for r in df.select("k", F.ntile(5).over(
        Window.orderBy(F.col("a").desc_nulls_last(), "k")).alias("t")).collect()}
    exp_b = {r.k: r.t for r in df.select("k", F.ntile(5).over(
        Window.orderBy(F.col("b").asc_nulls_first(), "k")).alias("t")).collect()}
    rows = got.collect()
    assert {r.k: r.ta for r in rows} == exp_a
    assert {r.k: r.tb for r in rows} == exp_b
    assert {r.k: r.a for r in rows} == {k: a for k, a, _ in [(r[0], r[1], r[2]) for r in
                                                            df.collect()]}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=60),
       tiles=st.integers(1, 7))
def test_matches_builtin_ntile_on_random_inputs(spark, values, tiles):
    rows = [(f"k{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    got = ntile_scores(df, "k", [("t", "v", False, True)], tiles, carry=[])
    expected = {r.k: r.t for r in df.select("k", F.ntile(tiles).over(
        Window.orderBy(F.col("v").asc_nulls_first(), "k")).alias("t")).collect()}
    assert {r.k: r.t for r in got.collect()} == expected
