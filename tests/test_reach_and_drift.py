"""Area reach from sketches, drift of delivered values, code suggestions and share breaks against plain versions."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from premiumlake.plans import build, common, deliveries, loyalty, reach
from premiumlake.sources.sinks import stored_versions
from premiumlake.sources.tables import Inputs


def test_reach_is_near_the_exact_count(spark, data_dir, tmp_path):
    inputs = Inputs(spark, str(data_dir / "sf0.001"), warehouse=str(tmp_path))
    fact = build.load_and_build(inputs)
    geo = common.dimensions(inputs).df("geo")
    found = {tuple(r)[:5]: r.customers for r in reach.reach_by_area(reach.store_reach(spark, inputs.area), geo).collect()}
    place, exact = {r.geo_code: (r.department, r.province, r.district) for r in geo.collect()}, defaultdict(set)
    rows = [r for r in fact.select("geo_code", "period", "customer_id").distinct().collect() if r.geo_code in place and r.period]
    months = sorted({r.period for r in rows})
    assert months == [str(m) for m in range(201001, 201013)]
    for r in rows:
        for n, start in itertools.product(range(4), months[:months.index(r.period) + 1]):
            exact[(*place[r.geo_code][:3 - n], *[None] * n, n, start)].add(r.customer_id)
    assert set(found) == set(exact)
    assert all(abs(found[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    # A load that writes only the newer months leaves the summaries of the others as they are.
    before = stored_versions(spark, inputs.area)[reach.DISTRICT_REACH]
    build.load_and_build(inputs)
    reach.store_reach(spark, inputs.area)
    after = stored_versions(spark, inputs.area)[reach.DISTRICT_REACH]
    assert {m for m in months if after.months[m] == before.months[m]} == set(months[:10])


def test_large_areas_are_counted_once_per_customer(spark):
    fact = spark.range(400_000).select(F.concat(F.lit("c"), F.col("id") % 100_000).alias("customer_id"), F.lit("PEN").alias("currency"),
                                       F.concat(F.lit("20100"), F.col("id") % 7 + 1).alias("period"), (F.col("id") % 2).cast("string").alias("geo_code"))
    geo = spark.createDataFrame([(str(i), "d", "p", str(i)) for i in range(2)], "geo_code string, department string, province string, district string")
    found = reach.reach_by_area(reach.summarize_reach(fact), geo).where("level = 3 AND from_period = '201001'").first()
    assert abs(found.customers - 100_000) < 5_000


def test_drift_equals_comparison_at_every_value(spark):
    rng = random.Random(6)
    rows = {(field, file): [rng.choice("abcde" if file else "bcdef") if field == "sex" else rng.randint(-3, 12) for _ in range(size)]
            for field in ("sex", "age") for file, size in ((None, 300), ("f1", 40), ("f2", 1), ("f3", 200))}
    rows["income", "f1"] = [1, 2]  # nothing earlier to compare with
    rows["tax", None] = rows["tax", "f1"] = [1, 1, 5]
    rows["tax", "f2"] = [1, 1, 5] * 40
    table = [(field, file, v if field != "sex" else 0, v if field == "sex" else "", n)
             for (field, file), values in rows.items() for v, n in {v: values.count(v) for v in values}.items()]
    counts = spark.createDataFrame(table, "field string, file_name string, number int, text string, n long")
    found = {(r.field, r.file_name): (r.distance, r.drifted) for r in deliveries.value_drift(counts).collect()}
    expected = {}
    for (field, file), values in rows.items():
        old = rows.get((field, None))
        if file and old:
            d = max(abs(sum(v <= x for v in values) / len(values) - sum(v <= x for v in old) / len(old)) for x in values + old)
            expected[field, file] = d, d > 1.95 * math.sqrt((len(values) + len(old)) / (len(values) * len(old)))
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k][0], d, abs_tol=1e-12) and found[k][1] == drifted for k, (d, drifted) in expected.items())
    assert found["tax", "f1"] == found["tax", "f2"] == (0.0, False)
    assert {drifted for _, drifted in found.values()} == {True, False}


def test_suggestions_equal_comparison_with_all_codes(spark):
    rng = random.Random(9)
    valid = sorted({"".join(rng.choices("012", k=rng.randint(1, 6))) for _ in range(60)})
    codes = sorted({"".join(rng.choices("0123", k=rng.randint(0, 7))) for _ in range(150)} - set(valid))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    found = deliveries.nearest_codes(spark.createDataFrame([("f", c) for c in codes], "field string, code string"),
                                     spark.createDataFrame([("f", c) for c in valid], "field string, suggestion string"))
    expected = set()
    for c in codes:
        near = {v: distance(c, v) for v in valid}
        least = min(near.values())
        expected |= {(c, v, d) for v, d in near.items() if d == least} if least <= 2 else {(c, None, None)}
    assert {(r.code, r.suggestion, r.distance) for r in found.collect()} == expected


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for n in range(1, 10):
        for _ in range(12):
            x = np.repeat(rng.normal(size=3), 3)[:n] * rng.choice([0, 1, 5]) + rng.normal(size=n) * rng.choice([0, 0.3])
            price = 4 * (np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0) * math.log(n)
            options = [list(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
            costs = [sum(((run - run.mean()) ** 2).sum() for run in np.split(x, cuts)) + price * len(cuts) for cuts in options]
            best = next(cuts for cuts, cost in zip(options, costs) if cost <= min(costs) + 1e-15)
            assert loyalty.best_cuts(x) == best


def test_a_lasting_shift_is_found_at_its_month(spark):
    # Agency 1 has a tenth of each month's premium up to June, then three tenths; a tenth missing in March is noise.
    share = {m: 0 if m == 3 else 10 if m <= 6 else 30 for m in range(1, 13)}
    rows = [(a, f"2010{m:02}", "PEN", p) for m, s in share.items() for a, p in (("1", s), ("2", 100 - s)) if p]
    fact = spark.createDataFrame(rows, "agency_code string, period string, currency string, total_premium long")
    found = {(r.agency_code, r.period): r.share_after for r in loyalty.share_breaks(fact).collect()}
    assert found.keys() == {("1", "201007"), ("2", "201007")} and math.isclose(found["1", "201007"], 0.3)
