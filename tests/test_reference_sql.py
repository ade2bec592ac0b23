"""Each job with a DuckDB statement returns exactly the rows that statement returns."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb
import pytest

from premiumlake.plans import analytics, build, deliveries, load, loyalty, movements, reports, segment
from premiumlake.plans.reference_sql import reference_queries

JOBS = {
    "split_feed_rejects": load.split_feed_rejects,
    "validate_feed_files": load.validate_feed_files,
    "load_customer_history": load.load_customer_history,
    "load_policy_history": load.load_policy_history,
    "load_holding_history": load.load_holding_history,
    "load_feeds": load.load_feeds,
    "rollup_policies": load.rollup_policies,
    "prepare_customers": load.prepare_customers,
    "build_warehouse": build.build_warehouse,
    "check_fact_not_null": build.check_fact_not_null,
    "rfm_metrics": segment.rfm_metrics,
    "rfm_scores": segment.rfm_scores,
    "rfm_tier_summary": segment.rfm_tier_summary,
    "rfm_overall_summary": segment.rfm_overall_summary,
    "latest_customer_attributes": segment.latest_customer_attributes,
    "latest_customer_totals": segment.latest_customer_totals,
    "preferred_channel": segment.preferred_channel,
    "customer_profile": segment.customer_profile,
    "segment_customers": segment.segment_customers,
    "daily_refresh": segment.daily_refresh,
    "channel_share": reports.channel_share,
    "product_premium_share": reports.product_premium_share,
    "agency_monthly_top": reports.agency_monthly_top,
    "segment_premium": reports.segment_premium,
    "band_matrix": reports.band_matrix,
    "commission_by_channel_month": reports.commission_by_channel_month,
    "unknown_currency_premium": reports.unknown_currency_premium,
    "coverage_summary": reports.coverage_summary,
    "retention_candidates": reports.retention_candidates,
    "tier_by_department": reports.tier_by_department,
    "tier_by_generation": reports.tier_by_generation,
    "clean_customers": load.clean_customers,
    "clean_policies": load.clean_policies,
    "clean_holdings": load.clean_holdings,
    "geo_code_mode": load.geo_code_mode,
    "read_feed_lines": load.read_feed_lines,
    "list_feed_files": load.list_feed_files,
    "latest_file_per_month": load.latest_file_per_month,
    "late_rows_report": load.late_rows_report,
    "duplicate_customer_months": load.duplicate_customer_months,
    "fact_join_losses": load.fact_join_losses,
    "check_fact_foreign_keys": build.check_fact_foreign_keys,
    "master_dimensions": build.master_dimensions,
    "customer_month_persistence": analytics.customer_month_persistence,
    "monthly_customer_flows": analytics.monthly_customer_flows,
    "monthly_premium_trend": reports.monthly_premium_trend,
    "geo_premium": reports.geo_premium,
    "channel_agency_premium": reports.channel_agency_premium,
    "vip_employment_profile": reports.vip_employment_profile,
    "cross_sell_candidates": reports.cross_sell_candidates,
    "product_mix_by_tier": reports.product_mix_by_tier,
    "policy_expiry_by_month": reports.policy_expiry_by_month,
    "rfm_tier_migration": analytics.rfm_tier_migration,
    "premium_bridge": movements.premium_bridge,
    "reconcile_premium": movements.reconcile_premium,
    "product_affinity": movements.product_affinity,
    "rfm_definition_sensitivity": analytics.rfm_definition_sensitivity,
    "file_corrections": movements.file_corrections,
    "stage_feeds": load.stage_feeds,
    "retention_curves": loyalty.retention_curves,
    "next_product_offers": loyalty.next_product_offers,
    "suggest_codes": deliveries.suggest_codes,
}
# On the tables with nulls the build refuses to publish, as it must.
FAILS_ON_ODD = {"build_warehouse", "daily_refresh"}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder):
    con = duckdb.connect()
    for path in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module")
def sql():
    return reference_queries()


def test_every_statement_has_a_job(sql):
    assert set(sql) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, sql, folder, name):
    source = data_dir / folder
    if folder == "odd" and name in FAILS_ON_ODD:
        from premiumlake.operators.quality import ValidationError
        with pytest.raises(ValidationError):
            JOBS[name](spark, str(source))
        return
    df = JOBS[name](spark, str(source))
    expected = duck(source).sql(sql[name])
    assert df.columns == expected.columns
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected.fetchall())
    assert got == want
