"""Loads, builds and their guarantees: reruns change nothing, failed checks publish nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from premiumlake.config import FLAG_COLUMNS
from premiumlake.operators import quality, warehouse
from premiumlake.operators.dimensions import refresh_members
from premiumlake.operators.history import reload_periods
from premiumlake.operators.warehouse import FACT_COLUMNS, assemble_fact
from premiumlake.plans import build, common, load, segment
from premiumlake.sources.files import current_rows
from premiumlake.sources.sinks import publish, read_published, write_clustered
from premiumlake.sources.tables import Inputs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_reload_keeps_old_months_and_replaces_new_ones(spark):
    history = spark.createDataFrame([("a", "201010"), ("b", "201011"), ("c", "201012")],
                                    "id string, period string")
    batch = spark.createDataFrame([("d", "201011")], "id string, period string")
    assert rows(reload_periods(history, batch, "201011")) == Counter(
        [("a", "201010"), ("d", "201011")])


def test_load_twice_publishes_the_same_histories(spark, small):
    first = rows(load.load_feeds(spark, small))
    h1 = {f: rows(load.published_history(spark, small, f)) for f in ("customers", "policies")}
    second = rows(load.load_feeds(spark, small))
    h2 = {f: rows(load.published_history(spark, small, f)) for f in ("customers", "policies")}
    assert first == second
    assert h1 == h2


def test_history_is_partitioned_by_month(spark, small):
    load.load_feeds(spark, small)
    df = load.published_history(spark, small, "customers")
    folders = {os.path.basename(os.path.dirname(p)) for p in df.inputFiles()}
    assert folders and all(f.startswith("period=") for f in folders)
    assert dict(df.dtypes)["period"] == "string"


def _copy_inputs(spark, src: str, dst: str, customer_feed_change=None):
    for name in ("customer_feed", "policy_feed", "holding_feed", "feed_lines", "geo_master",
                 "agency_master", "segment_master", "product_master"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "customer_feed" and customer_feed_change is not None:
            df = customer_feed_change(df)
        df.write.parquet(f"{dst}/{name}.parquet")


def test_failed_check_publishes_nothing(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good, bad = os.path.join(base, "good"), os.path.join(base, "bad")
    _copy_inputs(spark, small, good)
    # Made-up fault for the test: every customer row points to an agency the master lacks.
    _copy_inputs(spark, small, bad, lambda df: df.withColumn("agency_code", F.lit("9999")))
    assert build.build_warehouse(spark, good).count() > 0
    with pytest.raises(quality.ValidationError, match="foreign keys"):
        build.build_warehouse(spark, bad)
    with pytest.raises(FileNotFoundError):
        build.published_fact(spark, bad)
    with pytest.raises(quality.ValidationError):
        segment.daily_refresh(spark, bad)


def test_checks_find_injected_faults(spark):
    dim = spark.createDataFrame([("A", "x"), ("A", "y"), (None, "z"), ("B", "w")],
                                "code string, label string")
    keys = rows(quality.check_primary_key(dim, "code", "employment"))
    assert keys == Counter([("employment", "A", 2), ("employment", None, 1)])
    fact = spark.createDataFrame([("A ", 1), ("c", None), ("Q", 3)], "employment_code string, age int")
    nulls = dict(quality.check_not_null(fact, ("employment_code", "age")).collect())
    assert nulls == {"employment_code": 0, "age": 1}
    dims = {"employment": (dim.where(F.col("code").isNotNull()), "code")}
    orphans = rows(quality.check_foreign_keys(fact, dims, (("employment_code", "employment"),)))
    assert orphans == Counter([("employment_code", "c", 1), ("employment_code", "Q", 1)])


def test_files_without_nulls_are_skipped_by_the_null_check(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("b", None), (None, None)], "code string, n int").write.parquet(str(tmp_path / "rows"))
    nulls = quality.check_not_null(spark.read.parquet(str(tmp_path / "rows")), ("code", "n"))
    assert "PushedFilters: [Or(IsNull(code),IsNull(n))]" in nulls._jdf.queryExecution().executedPlan().toString()
    assert dict(nulls.collect()) == {"code": 1, "n": 2}


def test_dimensions_stay_as_stored_until_refreshed(spark, small, tmp_path):
    source = str(tmp_path)
    _copy_inputs(spark, small, source)
    members = rows(build.master_dimensions(spark, source))
    assert ("segment", "999999", "SEGMENTO FALTANTE EN EMPRESAS") in members
    assert ("geo", "0810003", "") in members

    def stored():
        return rows(read_published(spark, build.warehouse_area(spark, source), "dim_agency"))

    before = stored()
    # Made-up agency that opens after the first run.
    new = spark.createDataFrame([("9999", "AGENCIA NUEVA")], "agency_code string, agency_name string")
    new.write.mode("append").parquet(f"{source}/agency_master.parquet")
    build.master_dimensions(spark, source)
    assert stored() == before
    changes = build.refresh_dimensions(spark, source).where("change <> 'kept'")
    assert rows(changes) == Counter([("agency", "9999", "AGENCIA NUEVA", "added")])
    assert stored() == before + Counter([("9999", "AGENCIA NUEVA")])
    assert build.refresh_dimensions(spark, source).where("change <> 'kept'").count() == 0

    new.write.mode("append").parquet(f"{source}/agency_master.parquet")
    with pytest.raises(quality.ValidationError, match="dimension keys"):
        build.refresh_dimensions(spark, source)
    assert stored() == before + Counter([("9999", "AGENCIA NUEVA")])


def test_members_gone_from_the_master_stay(spark):
    stored = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "code string, name string")
    current = spark.createDataFrame([("2", "B"), ("3", None), ("4", "d")], "code string, name string")
    assert rows(refresh_members(stored, current, "code", "name")) == Counter(
        [("1", "a", "retired"), ("2", "B", "renamed"), ("3", None, "kept"), ("4", "d", "added")])


def test_an_empty_month_is_read_back_as_empty_text(spark, tmp_path):
    df = spark.createDataFrame([("", 1), ("201001", 2)], "period string, n int")
    run = publish(spark, str(tmp_path), {"t": df})
    assert rows(run.read("t")) == rows(read_published(spark, str(tmp_path), "t")) == rows(df)


def test_staged_and_rejected_lines_add_up(spark, small):
    staged = load.stage_feeds(spark, small)
    lines = current_rows(common.inputs_of(spark, small).feed_lines).where("line_no > 1")
    rejected = read_published(spark, load.warehouse_area(spark, small), load.QUARANTINE).join(
        lines.select("file_name").distinct(), "file_name")
    assert rejected.count() > 0
    assert staged.count() + rejected.count() == lines.count()


def test_dimension_keys_are_unique(spark, small):
    assert build.check_dimension_keys(spark, small).count() == 0


def test_mart_is_replaced_in_full(spark, small):
    first = rows(segment.segment_customers(spark, small))
    second = rows(segment.segment_customers(spark, small))
    assert first == second
    published = read_published(spark, build.warehouse_area(spark, small), segment.MART)
    assert rows(published) == second


@pytest.fixture
def small_partitions(spark):
    """Settings under which a few thousand rows count as a large partition."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_customer_month_with_most_rows_is_split(spark, small_partitions, tmp_path):
    lines = spark.range(0, 40_000, 1, 8).select(
        F.when(F.col("id") % 4 > 0, "BIG").otherwise(F.concat(F.lit("C"), F.col("id") % 50)).alias("customer_id"),
        F.lit("201011").alias("period"), F.format_string("%04d", F.col("id") % 45).alias("product_code"),
        F.lit("01").alias("channel_code"), F.lit("PEN").alias("currency"),
        F.concat(F.lit("S"), "id").alias("start_date"), F.lit("").alias("end_date"),
        *(F.lit("1.50").cast("decimal(18,2)").alias(c) for c in ("premium", "insured_capital", "commission")))
    people = lines.select("customer_id", "period").distinct()
    customers = people.select("*", *(F.lit(v).alias(c) for c, v in {
        "agency_code": "0001", "segment_code": "1", "sex": "M", "age": "30", "geo_code": "0010101",
        "income": "10", "employment_code": "A", "signup_date": "01/01/2009"}.items()))
    fact = assemble_fact(customers, lines, people.select("*", *(F.lit("1").alias(c) for c in FLAG_COLUMNS)))
    counts = {r["customer_id"]: r["count"] for r in fact.groupBy("customer_id").count().collect()}
    assert counts == {r["customer_id"]: r["count"] for r in lines.groupBy("customer_id").count().collect()}

    fact.collect()
    assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()

    write_clustered(fact, str(tmp_path / "fact"), cluster_by=build.FACT_ORDER, by_range=True)
    written = spark.read.parquet(str(tmp_path / "fact"))
    assert written.count() == 40_000
    assert written.where("customer_id = 'BIG'").select(F.input_file_name()).distinct().count() > 2


def test_each_history_is_shuffled_once_for_the_fact(spark, small_partitions):
    money = {c: F.lit("2.00").cast("decimal(18,2)") for c in ("premium", "insured_capital", "commission")}
    people = spark.range(20).select(F.concat(F.lit("C"), "id").alias("customer_id"),
                                    F.concat(F.lit("20101"), F.col("id") % 3).alias("period"))
    customers = people.select("*", *(F.lit(v).alias(c) for c, v in {
        "agency_code": "0001", "segment_code": "1", "sex": "M", "age": "30", "geo_code": "0010101",
        "income": "10", "employment_code": "A", "signup_date": "01/01/2009"}.items()))
    lines = people.union(people).select("*", *(F.lit(v).alias(c) for c, v in {
        "product_code": "0001", "channel_code": "01", "currency": "PEN", "start_date": "01/01/2010",
        "end_date": ""}.items()), *(v.alias(c) for c, v in money.items()))
    fact = assemble_fact(customers, lines, people.select("*", *(F.lit("1").alias(c) for c in FLAG_COLUMNS)))
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 3
    assert [str(r.total_premium) for r in fact.collect()] == ["4.00"] * 20


def test_months_are_written_without_sorting_rows(spark, small, tmp_path):
    inputs = Inputs(spark, small, warehouse=str(tmp_path))
    load.write_histories(inputs).commit()
    folder, = (tmp_path / "customers").glob("run=*/period=201003")
    for file in folder.glob("*.parquet"):
        written = [(r.file_name, r.line_no) for r in spark.read.parquet(str(file)).collect()]
        assert written == sorted(written)
        assert len(written) > 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def fact_rows(df):
    return Counter(tuple(str(v) for v in row) for row in df.select(*FACT_COLUMNS).collect())


def test_the_fact_is_stored_as_it_was_joined(spark, small, tmp_path, monkeypatch):
    inputs = Inputs(spark, small, warehouse=str(tmp_path))
    expected = fact_rows(common.fact(inputs))
    moved = []
    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", lambda df, *keys: moved.append(keys) or df)
    assert fact_rows(build.load_and_build(inputs)) == expected
    assert not moved
    files = list((tmp_path / "fact").glob("run=*/period=*/*.parquet"))
    assert files
    for file in files:
        customers = [r.customer_id for r in spark.read.parquet(str(file)).select("customer_id").collect()]
        assert customers == sorted(customers)


def test_large_customer_months_are_stored_beside_the_others(spark, small, tmp_path, monkeypatch):
    inputs = Inputs(spark, small, warehouse=str(tmp_path))
    expected = fact_rows(common.fact(inputs))
    monkeypatch.setattr(warehouse, "LARGE_MONTH_LINES", 10)
    histories = common.histories(inputs)
    parts = warehouse.fact_parts(histories["customers"], histories["policies"], histories["holdings"])
    assert len(parts) == 2 and not parts[1].isEmpty()
    assert fact_rows(build.load_and_build(inputs)) == expected


def test_rows_written_by_range_are_computed_once(spark, tmp_path, counted):
    rows = spark.range(1000).select(F.lit("201011").alias("period"), F.concat(F.lit("C"), "id").alias("customer_id"))
    df, computed = counted(rows)
    write_clustered(df, str(tmp_path / "fact"), by_range=True)
    assert computed.value == 1000
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 1000
    assert df.storageLevel == StorageLevel.NONE


def test_rows_cached_by_the_caller_stay_cached(spark, tmp_path):
    df = spark.range(10).select(F.lit("201011").alias("period"), F.concat(F.lit("K"), "id").alias("customer_id")).cache()
    write_clustered(df, str(tmp_path / "fact"), by_range=True)
    assert df.storageLevel != StorageLevel.NONE
    df.unpersist()
