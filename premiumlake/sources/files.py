"""Delivered feed files: names, versions and the file inventory.

A file is named ``<prefix><yyyyMM>_r<office>[_v2].csv``.  A ``_v2`` file is a
corrected resend that replaces the file of the same name without ``_v2``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.config import FEEDS, FeedSpec

FILE_NAME_PATTERN = r"^([a-z]+_)([0-9]{6})_r([0-9]{3})(_v2)?\.csv$"
V2_ENDING = "_v2.csv"
V2_SUFFIX = r"_v2\.csv$"


def feed_of(file_name: str = "file_name") -> Column:
    """Feed name (customers, policies, holdings) from the file name prefix, NULL if unknown."""
    branches = " ".join(f"WHEN startswith({file_name}, '{spec.prefix}') THEN '{spec.name}'"
                        for spec in FEEDS)
    return F.expr(f"CASE {branches} END")


def file_month(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"_([0-9]{6})_", 1)


def file_office(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"_r([0-9]{3})(_v2)?\.csv$", 1)


def file_version(file_name: Column | str) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.rlike(V2_SUFFIX), F.lit(2)).otherwise(F.lit(1))


def superseded_files(df: DataFrame) -> DataFrame:
    """Names of files that a ``_v2`` file in ``df`` replaces (one column, ``file_name``).

    The distinct aggregation runs map-side first, so only one row per file and
    task crosses the network.
    """
    return (df.select("file_name").where(F.col("file_name").endswith(V2_ENDING)).distinct()
            .select(F.regexp_replace("file_name", V2_SUFFIX, ".csv").alias("file_name")))


def rows_of(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the named ``files`` (``file_name``).

    The names, one short text a file, are broadcast: a shuffle by file name
    would move every row and put each file, however large, into one task.
    """
    return df.join(F.broadcast(files), "file_name", "left_semi")


def rows_of_others(df: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of all files but the named ones; the names are broadcast as in :func:`rows_of`."""
    return df.join(F.broadcast(files), "file_name", "left_anti")


def current_rows(df: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Rows of the newest version of each file.

    ``delivered`` names all files that arrived (``file_name``), for a ``df`` that
    lacks files without accepted rows; these replace earlier versions too.
    """
    return rows_of_others(df, superseded_files(df if delivered is None else delivered))


def _file_stats(df: DataFrame, data_rows: Column) -> DataFrame:
    return (df.groupBy("file_name")
            .agg(F.max("arrived_at").alias("arrived_at"), data_rows.alias("data_lines")))


def list_feed_files(landed: list[DataFrame], feed_lines: DataFrame) -> DataFrame:
    """One row per delivered file, landed or raw, with feed, month, office, version,
    arrival and number of data lines (rows of landed files, lines after the header
    of raw files)."""
    parts = [_file_stats(df, F.count(F.lit(1)).cast("bigint")) for df in landed]
    parts.append(_file_stats(
        feed_lines, F.count(F.when(F.col("line_no") >= 2, F.lit(1))).cast("bigint")))
    files = reduce(DataFrame.unionByName, parts)
    files = files.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"), F.sum("data_lines").alias("data_lines"))
    return files.select(
        "file_name",
        feed_of("file_name").alias("feed"),
        file_month("file_name").alias("month"),
        file_office("file_name").alias("office"),
        file_version("file_name").cast("int").alias("version"),
        "arrived_at",
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def latest_file_per_month(files: DataFrame) -> DataFrame:
    """The version to load for each feed, month and office: latest arrival, ties to ``_v2``."""
    return (files.groupBy("feed", "month", "office")
            .agg(F.max_by(F.struct("file_name", "arrived_at"),
                          F.struct("arrived_at", "version")).alias("pick"),
                 F.count_distinct("file_name").cast("int").alias("versions"))
            .select("feed", "month", "office",
                    F.col("pick.file_name").alias("file_name"),
                    F.col("pick.arrived_at").alias("arrived_at"),
                    "versions"))


def spec_of(name: str) -> FeedSpec:
    for spec in FEEDS:
        if spec.name == name:
            return spec
    raise KeyError(name)
