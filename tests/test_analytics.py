"""Jobs without a SQL statement, checked against brute-force pandas over the same fact."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from premiumlake.plans import analytics, common, lapse, load, reports, segment


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def fact(spark, source):
    pdf = common.fact(common.inputs_of(spark, source)).toPandas()
    rate = pdf["currency"].map({"USD": Decimal("3.79"), "PEN": Decimal("1")})
    pdf["soles"] = [p * r if r == r and r is not None else Decimal("0")
                    for p, r in zip(pdf["total_premium"], rate)]
    pdf["m"] = pdf["period"].str[:4].astype(int) * 12 + pdf["period"].str[4:].astype(int) - 1
    return pdf


CENT = Decimal("0.01")


def as_period(m: int) -> str:
    return f"{m // 12:04d}{m % 12 + 1:02d}"


def test_customer_month_persistence(spark, source, fact):
    got = {r.customer_id: tuple(r)[1:] for r in analytics.customer_month_persistence(spark, source).collect()}
    expected = {}
    for cid, months in fact.groupby("customer_id")["m"]:
        ms = sorted(set(months))
        best = run = 1
        for a, b in zip(ms, ms[1:]):
            run = run + 1 if b == a + 1 else 1
            best = max(best, run)
        expected[cid] = (len(ms), as_period(ms[0]), as_period(ms[-1]), best)
    assert got == expected


def test_monthly_customer_flows(spark, source, fact):
    got = {r.period: tuple(r)[1:] for r in analytics.monthly_customer_flows(spark, source).collect()}
    present = {m: set(g) for m, g in fact.groupby("m")["customer_id"]}
    lo, hi = min(present), max(present)
    seen, expected = set(), {}
    for m in range(lo, hi + 1):
        now, prev = present.get(m, set()), present.get(m - 1, set())
        expected[as_period(m)] = (len(now), len(now - seen), len((now - prev) & seen),
                                  len(prev - now) if m > lo else 0)
        seen |= now
    assert got == expected


def monthly(fact, by=None):
    keys = [by, "m"] if by else ["m"]
    return fact.groupby(keys)["soles"].apply(lambda s: sum(s, Decimal("0")))


def test_monthly_trend_and_forecast(spark, source, fact):
    per = monthly(fact)
    lo, hi = per.index.min(), per.index.max()
    series = [float(per.get(m, Decimal("0"))) for m in range(lo, hi + 1)]
    trend = {r.period: r for r in reports.monthly_premium_trend(spark, source).collect()}
    assert [float(trend[as_period(m)].premium) for m in range(lo, hi + 1)] == pytest.approx(series, abs=0.006)
    changes = np.diff(series)
    assert trend[as_period(hi)].mean_change == pytest.approx(changes.mean(), abs=0.01)
    b, a = np.polyfit(np.arange(len(series)), series, 1)
    got = {r.period: r for r in reports.forecast_premium(spark, source).collect()}
    assert len(got) == 6
    for k in range(1, 7):
        t = len(series) - 1 + k
        row = got[as_period(hi + k)]
        assert row.t == t and row.forecast == pytest.approx(a + b * t, rel=1e-6, abs=0.01)


def test_forecast_by_channel_fills_missing_months(spark, source, fact):
    lo, hi = fact["m"].min(), fact["m"].max()
    got = {(r.channel_code, r.period): r.forecast
           for r in reports.forecast_premium_by_channel(spark, source).collect()}
    for channel, part in fact.groupby("channel_code"):
        per = monthly(part)
        y = [float(per.get(m, Decimal("0"))) for m in range(lo, hi + 1)]
        b, a = np.polyfit(np.arange(len(y)), y, 1) if len(y) > 1 else (0.0, y[0])
        for k in range(1, 7):
            assert got[(channel, as_period(hi + k))] == pytest.approx(a + b * (len(y) - 1 + k), abs=0.01)


def test_channel_agency_premium_ranks(spark, source, fact):
    got = {(r.channel_code, r.agency_code): (r.premium, r.rank)
           for r in reports.channel_agency_premium(spark, source).collect()}
    pairs = fact.groupby(["channel_code", "agency_code"])["soles"].apply(lambda s: sum(s, Decimal("0")))
    for (c, a), p in pairs.items():
        larger = sum(1 for (c2, _), p2 in pairs.items() if c2 == c and p2.quantize(CENT, ROUND_HALF_UP) > p.quantize(CENT, ROUND_HALF_UP))
        assert got[(c, a)] == (p.quantize(CENT, ROUND_HALF_UP), larger + 1)
    total = sum(fact["soles"], Decimal("0")).quantize(CENT, ROUND_HALF_UP)
    assert got[(None, None)] == (total, 1)
    assert len(got) == len(pairs) + fact["channel_code"].nunique() + fact["agency_code"].nunique() + 1


def test_geo_premium_levels(spark, source, fact):
    got = reports.geo_premium(spark, source).toPandas()
    total = got[got.level == 3]
    assert len(total) == 1
    geo = common.dimensions(common.inputs_of(spark, source)).df("geo").toPandas()
    joined = fact.merge(geo, on="geo_code")
    assert total.customers.iloc[0] == joined.customer_id.nunique()
    assert total.premium.iloc[0] == sum(joined.soles, Decimal("0")).quantize(CENT, ROUND_HALF_UP)
    districts = got[got.level == 0]
    assert len(districts) == len(joined.groupby(["department", "province", "district"]))


def test_policy_expiry(spark, source, fact):
    last = fact["m"].max()
    rows = fact[fact["m"] == last].copy()
    end = pd.to_datetime(rows["end_date"], format="%d/%m/%Y", errors="coerce")
    rows["em"] = end.dt.year * 12 + end.dt.month - 1
    rows = rows[(rows["em"] >= last + 1) & (rows["em"] <= last + 12)]
    expected = {as_period(int(m)): (len(g), sum(g.soles, Decimal("0")).quantize(CENT, ROUND_HALF_UP))
                for m, g in rows.groupby("em")}
    got = {r.end_month: (r.policies, r.premium) for r in reports.policy_expiry_by_month(spark, source).collect()}
    assert got == expected


def exact_quantile_window(values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(0, int(np.floor((q - 0.01) * n)) - 1)]
    hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)))]
    return lo, hi


def test_approx_premium_percentiles(spark, source, fact):
    got = {r.product_code: r for r in analytics.approx_premium_percentiles(spark, source).collect()}
    known = fact[fact.currency.isin(["PEN", "USD"])]
    for product, part in known.groupby("product_code"):
        values = [float(v) for v in part.soles]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = exact_quantile_window(values, q)
            assert lo - 1e-9 <= getattr(got[product], name) <= hi + 1e-9


def test_approx_rfm_quintile_bounds(spark, source):
    metrics = segment.rfm_metrics(spark, source).toPandas()
    got = {r.metric: r for r in analytics.approx_rfm_quintile_bounds(spark, source).collect()}
    for metric in ("recency", "frequency", "monetary"):
        values = [float(v) for v in metrics[metric].dropna()]
        for i, q in enumerate((0.2, 0.4, 0.6, 0.8)):
            lo, hi = exact_quantile_window(values, q)
            assert lo - 1e-9 <= getattr(got[metric], f"q{20 * (i + 1)}") <= hi + 1e-9


def test_approx_customers_within_five_percent(spark, source, fact):
    geo = common.dimensions(common.inputs_of(spark, source)).df("geo").toPandas()
    exact = fact.merge(geo, on="geo_code").groupby(["department", "period"]).customer_id.nunique()
    got = {(r.department, r.period): r.customers_estimate
           for r in analytics.approx_customers_by_department_month(spark, source).collect()}
    assert set(got) == set(exact.index)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_tier_migration_margins(spark, source):
    got = analytics.rfm_tier_migration(spark, source).toPandas()
    after = segment.rfm_scores(spark, source).toPandas().tier.value_counts()
    margins = got.dropna(subset=["tier_after"]).groupby("tier_after").customers.sum()
    assert margins.to_dict() == after.to_dict()


def test_mart_reports(spark, source):
    mart = segment.mart_of(spark, source).toPandas()
    vip = {(r.flag_vip, r.employment): r for r in reports.vip_employment_profile(spark, source).collect()}
    distinct = mart.drop_duplicates(["flag_vip", "employment", "customer_id"])
    for (flag, emp), g in distinct.groupby(["flag_vip", "employment"], dropna=False):
        r = vip[(flag, None if emp != emp else emp)]
        assert r.customers == len(g)
        assert r.mean_recency == pytest.approx(g.recency.mean())
    top = mart[mart.tier == "3. Alto"]
    expected = {(c, f) for f in ("flag_vip", "flag_vph", "flag_tc", "flag_aho", "flag_seg", "flag_sbs")
                for c, v in zip(top.customer_id, top[f]) if v != "1"}
    got = {(r.customer_id, r.flag) for r in reports.cross_sell_candidates(spark, source).collect()}
    assert got == expected


def test_file_inventory(spark, source, data_dir):
    files = {r.file_name: r for r in load.list_feed_files(spark, source).collect()}
    lines = pd.read_parquet(data_dir / "sf0.01" / "feed_lines.parquet")
    for name, g in lines.groupby("file_name"):
        assert files[name].data_lines == (g.line_no >= 2).sum()
    landed = pd.read_parquet(data_dir / "sf0.01" / "customer_feed.parquet")
    for name, g in landed.groupby("file_name"):
        assert files[name].data_lines == len(g) and files[name].feed == "customers"
    latest = {(r.feed, r.month, r.office): r for r in load.latest_file_per_month(spark, source).collect()}
    assert sum(r.versions for r in latest.values()) == len(files)


def test_late_rows_report(spark, source, data_dir):
    got = {r.file_name: r.late_rows for r in load.late_rows_report(spark, source).collect()}
    landed = pd.read_parquet(data_dir / "sf0.01" / "customer_feed.parquet")
    names = set(landed.file_name)
    current = landed[~landed.file_name.isin({n.replace("_v2.csv", ".csv") for n in names if n.endswith("_v2.csv")})]
    month = current.file_name.str.extract(r"_(\d{6})_")[0]
    late = current[current.period.notna() & (current.period < month)]
    for name, n in late.groupby("file_name").size().items():
        assert got[name] == n


def test_attribute_changes(spark, source):
    history = load.prepare_customers(spark, source).toPandas()
    got = analytics.customer_attribute_changes(spark, source).toPandas()
    assert set(got.attribute) <= set(analytics.ATTRIBUTES_TRACKED)
    assert (got.period > got.previous_period).all()
    assert (got.previous_value.fillna("") != got.new_value.fillna("")).all()
    band = got[got.attribute == "income_band_id"]
    assert band.new_value.astype(int).between(1, 7).all()
    assert set(got.customer_id) <= set(history.customer_id.str.rstrip().str.upper())


def test_attribute_changes_of_a_small_history(spark):
    columns = ("customer_id", "period", "file_name", "line_no", "agency_code", "segment_code", "geo_code",
               "income", "employment_code")
    history = spark.createDataFrame([
        # The later line counts in a month with two snapshots; a month may be missing in between.
        ("k1", "201009", "a.csv", 2, "0001", "10", "0010101", "100", "A"),
        ("K1 ", "201010", "b.csv", 2, "0009", "10", "0010101", "100", "A"),
        ("K1", "201010", "b.csv", 3, "0002", "10", "0010101", "100", "a"),
        ("K1", "201012", "c.csv", 2, "0002", "20", "0010101", "100", "P"),
        ("K2", "201009", "a.csv", 3, "0001", "10", "0010101", "100", "A"),
        ("K2", "201010", "b.csv", 4, "0001", "10", "0010101", "100", "A"),
        ("K3", "201012", "c.csv", 3, "0001", "10", "0010101", "100", "A"),
    ], columns)
    assert sorted(map(tuple, analytics.attribute_changes(history).collect())) == [
        ("K1", "201010", "201009", "agency_code", "0001", "0002"),
        ("K1", "201012", "201010", "employment_code", "A", "P"),
        ("K1", "201012", "201010", "segment_code", "10", "20"),
    ]


def test_lapse_model_beats_chance(spark, source):
    fact = common.fact(common.inputs_of(spark, source))
    model = lapse.fit_lapse_model(fact)
    assert model.holdout_auc is not None and model.holdout_auc > 0.55
    scores = lapse.lapse_propensity(spark, source).toPandas()
    assert scores.lapse_probability.between(0, 1).all()
    assert scores.customer_id.is_unique
    assert set(scores.risk_decile) <= set(range(1, 11))


def test_the_fact_is_built_once_for_the_lapse_model(spark, counted):
    month = F.explode(F.array(*[F.lit(f"2010{m:02d}") for m in range(1, 6)]))
    rows = (spark.range(40).select(F.concat(F.lit("C"), "id").alias("customer_id"), "id", month.alias("period"))
            .where("(id + int(period)) % 4 > 0")
            .select("customer_id", "period", *(F.lit(v).alias(c) for c, v in {
                "sex": "M", "product_code": "0001", "channel_code": "01", "currency": "PEN", "age": 30}.items()),
                *(F.col("id").cast("decimal(18,2)").alias(c) for c in ("total_premium", "income"))))
    fact, computed = counted(rows)
    scores = lapse.fit_lapse_model(fact, max_iter=1).scores
    assert computed.value == rows.count()
    assert scores.count() == rows.where("period = '201005'").count()
