"""Delivered files read from a folder give the same raw lines as the lines table."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd

from premiumlake.sources.delivered import read_feed_files
from premiumlake.sources.lines import split_feed_rejects


def test_files_round_trip_to_lines(spark, data_dir):
    lines = pd.read_parquet(data_dir / "sf0.01" / "feed_lines.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, part in lines.groupby("file_name"):
        path = os.path.join(folder, name)
        with open(path, "wb") as out:
            out.write(b"".join(bytes(b) + b"\r\n" for b in part.sort_values("line_no")["line"]))
        stamp = part["arrived_at"].iloc[0].timestamp()
        os.utime(path, (stamp, stamp))
    with open(os.path.join(folder, "notes.txt"), "wb") as out:
        out.write(b"not a feed file")
    got = read_feed_files(spark, folder)
    assert Counter((r.file_name, r.line_no, bytes(r.line)) for r in got.collect()) == Counter(
        (f, n, bytes(b)) for f, n, b in zip(lines.file_name, lines.line_no, lines.line))
    table = spark.read.parquet(str(data_dir / "sf0.01" / "feed_lines.parquet"))
    assert Counter(tuple(r) for r in split_feed_rejects(got).collect()) == Counter(
        tuple(r) for r in split_feed_rejects(table).collect())


def test_a_file_read_in_many_splits_keeps_its_line_numbers(spark, tmp_path):
    # Made-up lines of uneven length, some empty, with bytes that are not UTF-8.
    want = [b"\xd1\x80" * (n % 37) for n in range(5_000)]
    (tmp_path / "clientes_201011_r001.csv").write_bytes(b"\r\n".join(want))
    sizes = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "1"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        got = {r.line_no: bytes(r.line) for r in read_feed_files(spark, str(tmp_path)).collect()}
    finally:
        for name in sizes:
            spark.conf.unset(name)
    assert got == dict(enumerate(want, 1))


def test_code_page_and_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up holding file: a header, a line with code page 1252 bytes, a short line.
    with open(os.path.join(folder, "productos_201011_r001.csv"), "wb") as out:
        out.write(b"customer_id;period;flag_vip;flag_vph;flag_tc;flag_aho;flag_seg;flag_sbs\r\n"
                  b"\xd1\x80;201011;1;0;1;1;1;0\r\n"
                  b"0000000002;201011;1\r\n")
    got = {r.line_no: bytes(r.line) for r in read_feed_files(spark, folder).collect()}
    assert got[2] == b"\xd1\x80;201011;1;0;1;1;1;0" and len(got) == 3
    rejects = {r.line_no: (r.reason, r.raw_line) for r in
               split_feed_rejects(read_feed_files(spark, folder)).collect()}
    assert rejects == {3: ("field_count", "0000000002;201011;1")}


def test_histories_from_delivered_files_equal_the_table_load(spark, data_dir):
    from premiumlake.plans import common
    from premiumlake.sources.tables import Inputs
    source = data_dir / "sf0.001"
    lines = pd.read_parquet(source / "feed_lines.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, part in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "wb") as out:
            out.write(b"".join(bytes(b) + b"\r\n" for b in part.sort_values("line_no")["line"]))
    from_table = common.histories(Inputs(spark, str(source)))
    from_files = common.histories(Inputs(spark, str(source), lines_folder=folder))
    for feed in ("customers", "policies", "holdings"):
        assert Counter(tuple(r) for r in from_files[feed].collect()) == Counter(
            tuple(r) for r in from_table[feed].collect()), feed
