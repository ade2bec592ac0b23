"""The file contract on raw lines: decoding, rule order, first failing column, versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from premiumlake.sources.files import current_rows, latest_file_per_month, list_feed_files, rows_of, rows_of_others
import pytest

from premiumlake.sources.lines import ContractError, accepted_rows, checked_once, enforce_contract, split_feed_rejects
from premiumlake.config import POLICIES

T = datetime(2011, 1, 3)

# Lines made up for the test: customer, policy and holding rows with typical faults.
LINES = [
    ("clientes_201011_r001.csv", 1, b"customer_id;agency_code;segment_code;period;sex;age;geo_code;income;employment_code;signup_date"),
    ("clientes_201011_r001.csv", 2, b"0000000001;17;310101;201011;M;40;101001;1200.50;A;05/03/2010"),
    ("clientes_201011_r001.csv", 3, b"0000000002;17;310101;201011;M;N/D;101001;1200;A;05/03/2010"),
    ("clientes_201011_r001.csv", 4, b"0000000003;17;310101; 201011;M;40;101001;1200;A;05/03/2010"),
    ("clientes_201011_r001.csv", 5, b"0000000004;17;310101;201011;M;40;101001;1200"),
    ("clientes_201011_r001.csv", 6, b"0000000005;17;310101;201010;M;40;101001;1200;A;05/03/2010"),
    ("clientes_201011_r001.csv", 7, b"0000000006;17;310101;201011;M;25.0;101001;45,90;A;05/03/2010"),
    ("clientes_201011_r001.csv", 8, b"0000000007;" + b"X" * 51 + b";310101;201011;M;N/D;101001;1;A;05/03/2010"),
    ("seguros_201011_r001.csv", 2, b"0000000001; 201011;3;03;PEN;01/11/2010 ;;\x8012;100;1"),
    ("seguros_201011_r001.csv", 3, b"0000000001;201011;3;03;PEN;01/11/2010;;12.5;100;1;extra"),
    ("seguros_201011_r001.csv", 4, b"0000000001;201011;3;03;PEN;01/11/2010;;12.5;\"100\";1"),
    ("seguros_201011_r001_v2.csv", 2, b"0000000001;201011;3;03;PEN;01/11/2010;;12.5;100;1"),
    ("productos_201011_r001.csv", 2, b"0000000001;201011;1;0;1 ;1;1;"),
    ("productos_201011_r001.csv", 3, b"\xd1\xd3;201011;1;0;1;1;1"),
]


def feed_lines(spark):
    return spark.createDataFrame([(f, n, T, bytearray(b)) for f, n, b in LINES],
                                 "file_name string, line_no bigint, arrived_at timestamp, line binary")


def test_rejects(spark):
    got = {(r.file_name, r.line_no): (r.reason, r.column_name)
           for r in split_feed_rejects(feed_lines(spark)).collect()}
    assert got == {
        ("clientes_201011_r001.csv", 3): ("not_a_number", "age"),
        ("clientes_201011_r001.csv", 4): ("too_wide", "period"),
        ("clientes_201011_r001.csv", 5): ("field_count", None),
        ("clientes_201011_r001.csv", 6): ("before_cutoff", "period"),
        ("clientes_201011_r001.csv", 7): ("not_a_number", "age"),
        ("clientes_201011_r001.csv", 8): ("too_wide", "agency_code"),
        ("seguros_201011_r001.csv", 2): ("not_a_number", "premium"),
        ("seguros_201011_r001.csv", 3): ("field_count", None),
        ("seguros_201011_r001.csv", 4): ("not_a_number", "insured_capital"),
        ("productos_201011_r001.csv", 3): ("field_count", None),
    }


def test_raw_line_is_decoded(spark):
    raw = {r.line_no: r.raw_line for r in split_feed_rejects(feed_lines(spark))
           .where(F.col("file_name") == "seguros_201011_r001.csv").collect()}
    assert raw[2] == "0000000001; 201011;3;03;PEN;01/11/2010 ;;€12;100;1"
    holdings = split_feed_rejects(feed_lines(spark)).where(F.col("file_name").startswith("productos"))
    assert holdings.first().raw_line == "ÑÓ;201011;1;0;1;1;1"


def test_accepted_rows_use_the_newest_version(spark):
    rows = accepted_rows(feed_lines(spark), POLICIES).collect()
    assert [(r.file_name, r.line_no, r.premium) for r in rows] == [
        ("seguros_201011_r001_v2.csv", 2, "12.5")]


def test_current_rows_and_file_inventory(spark):
    lines = feed_lines(spark)
    names = {r.file_name for r in current_rows(lines).select("file_name").distinct().collect()}
    assert "seguros_201011_r001.csv" not in names and "seguros_201011_r001_v2.csv" in names
    files = list_feed_files([], lines)
    by_name = {r.file_name: r for r in files.collect()}
    assert by_name["clientes_201011_r001.csv"].data_lines == 7
    assert by_name["seguros_201011_r001_v2.csv"].version == 2
    assert by_name["seguros_201011_r001_v2.csv"].office == "001"
    latest = {(r.feed, r.month, r.office): (r.file_name, r.versions)
              for r in latest_file_per_month(files).collect()}
    assert latest[("policies", "201011", "001")] == ("seguros_201011_r001_v2.csv", 2)


def test_enforce_contract_fails_on_any_bad_line(spark):
    with pytest.raises(ContractError, match="field_count"):
        enforce_contract(feed_lines(spark))
    good = feed_lines(spark).where(F.col("line_no") == 1)
    enforce_contract(good)


@pytest.fixture
def no_broadcast_by_size(spark):
    """Spark broadcasts nothing by itself, as with large tables."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


def joins_without_moving_rows(df):
    """A shuffle by file name would put each file whole into one task."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_current_rows_are_not_moved_by_file(spark, no_broadcast_by_size):
    rows = current_rows(feed_lines(spark))
    assert joins_without_moving_rows(rows)
    assert rows.count() == 11


def test_rows_of_named_files_are_not_moved_by_file(spark, no_broadcast_by_size):
    names = spark.createDataFrame([("seguros_201011_r001.csv",)], "file_name string")
    for choose, n in ((rows_of, 3), (rows_of_others, 11)):
        rows = choose(feed_lines(spark), names)
        assert joins_without_moving_rows(rows)
        assert rows.count() == n


def test_checked_lines_keep_what_their_readers_need(spark):
    checked = {(r.file_name, r.line_no): r for r in checked_once(feed_lines(spark)).collect()}
    rejects = {(r.file_name, r.line_no): r.raw_line for r in split_feed_rejects(feed_lines(spark)).collect()}
    assert len(checked) == 13
    for key, row in checked.items():
        assert row.raw_line == rejects.get(key)
        assert (row.fields is None) == (key in rejects)
