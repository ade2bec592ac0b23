"""Dashboard tables and the catalog come from the published warehouse; clusters are well separated."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from premiumlake.plans import build, dashboard, reports, segment
from premiumlake.plans.clusters import cluster_customers
from premiumlake.sources.sinks import read_published
from premiumlake.sources.tables import warehouse_root


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    segment.daily_refresh(spark, folder)
    return folder


def test_dashboard_tables_equal_the_reports(spark, source):
    run = dashboard.publish_dashboard(spark, source)
    for name in dashboard.REPORT_KEYS:
        assert rows(run.read(name)) == rows(getattr(reports, name)(spark, source)), name
    area = warehouse_root(spark, source) + "/dashboard"
    assert rows(read_published(spark, area, "channel_share")) == rows(run.read("channel_share"))


def test_a_report_reads_only_its_columns_of_the_stored_fact(spark, source):
    plan = reports.share_by_channel(build.published_fact(spark, source))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<channel_code:string>" in plan


def test_report_numbers_list_keys_and_measures(spark):
    report = spark.createDataFrame([("a", None, "text", 1, 2.5)], "k string, j string, t string, n int, v double")
    assert rows(dashboard.report_numbers(report, "r", ("k", "j"))) == Counter(
        [("r", "a|null", "n", 1.0), ("r", "a|null", "v", 2.5)])


def test_tables_have_names_in_sql(spark, source):
    tables = dashboard.name_tables(spark, source)
    assert len(tables) == 12
    joined = spark.sql("SELECT count(*) FROM fact JOIN dim_channel ON channel_code = code").first()[0]
    assert joined == tables["fact"].count() > 0
    assert spark.sql("SELECT * FROM mart").columns == tables["mart"].columns


def test_columns_are_described_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("", None), (None, None), ("a", 2)], "s string, n int")
    assert rows(dashboard.describe_columns(df, "t")) == Counter(
        [("t", "s", 1, "string", 5, 1, 3), ("t", "n", 2, "int", 5, 2, 2)])
    assert rows(dashboard.describe_columns(df.limit(0), "t")) == Counter(
        [("t", "s", 1, "string", 0, 0, 0), ("t", "n", 2, "int", 0, 0, 0)])


def test_clusters_are_near_their_centres(spark, data_dir):
    metrics = segment.rfm_metrics(spark, str(data_dir / "sf0.01"))
    got = cluster_customers(metrics).toPandas()
    assert len(got) == got.customer_id.nunique() == metrics.count()
    assert set(got.cluster) == {1, 2, 3, 4, 5}
    x = got[["recency", "frequency", "monetary"]].astype(float).fillna(0)
    means = x.monetary.groupby(got.cluster).mean()
    assert means.is_monotonic_increasing
    x = ((x - x.mean()) / x.std(ddof=0)).to_numpy()
    centres = np.stack([x[got.cluster == c].mean(axis=0) for c in range(1, 6)])
    squares = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = squares[np.arange(len(x)), got.cluster - 1]
    assert (squares.min(axis=1) < own - 1e-9).mean() <= 0.03
    assert own.sum() <= 0.6 * (x ** 2).sum()


@pytest.mark.parametrize("different", [0, 1, 4, 5, 6, 8])
def test_few_different_customers_fill_the_clusters(spark, different):
    metrics = spark.createDataFrame([(f"c{i}-{copy}", i, i * i, None if i == 0 else i * 10) for i in range(different)
                                     for copy in range(3)], "customer_id string, recency int, frequency long, monetary int")
    got = cluster_customers(metrics.selectExpr("* except(monetary)", "cast(monetary as decimal(18,2)) monetary")).collect()
    assert len(got) == 3 * different
    assert len({r.cluster for r in got}) == min(different, 5)
    assert len({(r.recency, r.cluster) for r in got}) == different
