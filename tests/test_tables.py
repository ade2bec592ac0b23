"""Catalog sources, declared schemas, dropped intermediates and the first rows of groups."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from premiumlake.operators.ranking import top_k
from premiumlake.plans import load, segment
from premiumlake.sources.lines import split_feed_rejects
from premiumlake.sources.sinks import intermediate_table, read_published, replace_table
from premiumlake.sources.tables import Inputs, checkpoint_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_inputs_can_be_catalog_tables(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS insurer")
    spark.read.parquet(f"{folder}/feed_lines.parquet").write.mode("overwrite").saveAsTable("insurer.feed_lines")
    assert rows(Inputs(spark, "catalog:insurer").feed_lines) == rows(Inputs(spark, folder).feed_lines)
    assert rows(load.validate_feed_files(spark, "catalog:insurer")) == rows(load.validate_feed_files(spark, folder))


def test_a_declared_schema_orders_columns_and_stops_others(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    assert replace_table(df, spark, str(tmp_path), "t", schema="s string, n bigint").dtypes == [("s", "string"), ("n", "bigint")]
    for wrong in ("s string, n int, more int not null", "s int, n int"):
        with pytest.raises(AnalysisException):
            replace_table(df, spark, str(tmp_path), "t", schema=wrong)
    assert rows(read_published(spark, str(tmp_path), "t")) == Counter([("a", 1)])


def test_the_mart_leaves_no_intermediate_table(spark, data_dir):
    segment.segment_customers(spark, str(data_dir / "sf0.001"))
    folder = checkpoint_dir(spark).removeprefix("file:")
    assert not [name for name in os.listdir(folder) if name.startswith("intermediate-")]
    with intermediate_table(spark.range(3)) as stored:
        assert stored.count() == 3
        assert [name for name in os.listdir(folder) if name.startswith("intermediate-")]


def test_first_rows_of_all_and_of_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("b", 5), ("b", 4)], "g string, n int")
    assert rows(top_k(df, 2, [F.desc("n")])) == Counter([("b", 5, 1), ("b", 4, 2)])
    assert rows(top_k(df, 1, [F.desc("n")], by=("g",))) == Counter([("a", 3, 1), ("b", 5, 1)])


def test_largest_numbers_and_files_without_data(spark):
    # Lines made up for the test: numbers at and beyond the limits of their columns, and a file that only has a header.
    def customer(age, income):
        return f"0000000001;17;310101;201011;M;{age};101001;{income};A;05/03/2010".encode()

    values = [("2147483647", "9999999999999999.99"), ("-2147483648", "-1234567890123456.00"), ("2147483648", "1"), ("-2147483649", "1"),
              ("1500000000", "9999999999999999.991"), ("1", "10000000000000000"), ("0002147483647", "09999999999999999.9900")]
    lines = [("clientes_201011_r001.csv", n, customer(*v)) for n, v in enumerate(values, 2)] + [("seguros_201011_r001.csv", 1, b"customer_id")]
    table = spark.createDataFrame([(f, n, None, bytearray(b)) for f, n, b in lines],
                                  "file_name string, line_no bigint, arrived_at timestamp, line binary")
    assert {(r.line_no, r.column_name) for r in split_feed_rejects(table).collect()} == {
        (4, "age"), (5, "age"), (6, "income"), (7, "income")}
    spark.sql("CREATE DATABASE IF NOT EXISTS limits")
    table.write.mode("overwrite").saveAsTable("limits.feed_lines")
    assert rows(load.validate_feed_files(spark, "catalog:limits")) == Counter(
        [("clientes_201011_r001.csv", "customers", 7, 4, False), ("seguros_201011_r001.csv", "policies", 0, 0, True)])
