"""Physical plans: no Python in the hot path, no one-task ranking, pruned scans."""

from __future__ import annotations

import pytest

from premiumlake.plans import build, common, load, reports, segment


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def months_read(df) -> int:
    """How many month folders a plan with a single scan and no shuffle reads."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numPartitions").value()


@pytest.mark.parametrize("job", [load.split_feed_rejects, load.load_customer_history,
                                 segment.rfm_scores, segment.customer_profile,
                                 reports.geo_premium, reports.channel_agency_premium])
def test_no_python_evaluation(spark, source, job):
    text = plan_text(job(spark, source))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scores_do_not_rank_in_one_task(spark, source):
    text = plan_text(segment.rfm_scores(spark, source))
    assert "SinglePartition" not in text


def test_fact_scan_reads_only_needed_columns(spark, source):
    build.build_warehouse(spark, source)
    fact = build.published_fact(spark, source)
    text = plan_text(fact.where("period >= '201011'").groupBy("channel_code").count())
    assert "ReadSchema: struct<channel_code:string>" in text
    assert months_read(fact.where("period >= '201011'").select("channel_code")) == 2


def test_month_filter_reaches_the_history_scan(spark, source):
    load.load_feeds(spark, source)
    history = load.published_history(spark, source, "policies")
    assert months_read(history.where("period = '201012'").select("customer_id")) == 1


def test_fact_build_clusters_by_month_and_customer(spark, source):
    fact = build.build_warehouse(spark, source)
    files = fact.inputFiles()
    assert files and all("/period=" in f for f in files)
