"""Writing warehouse tables.

Tables are Parquet folders, as a rule partitioned by month.  A job that changes
several tables together writes each of them to a new folder of its run and then
appends one commit record for all of them.  Readers take, per table, the latest
commit, so a failed run leaves every table as it was.  The commit record is one
small DataFrame write; its job commit makes it all-or-nothing.

A commit names the run that wrote each month.  A run that changes some months
writes only these and refers to the folders of earlier runs for all others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from premiumlake.sources.tables import checkpoint_dir

COMMITS = "_commits"


def new_run_id() -> str:
    """Sortable id of one run: UTC time and a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_clustered(df: DataFrame, path: str, partition_by: str | None = "period",
                    cluster_by: tuple[str, ...] = ("customer_id",), by_range: bool = False,
                    append: bool = False) -> None:
    """Write ``df`` partitioned by month, each file sorted by month and ``cluster_by``.

    Without ``by_range`` every task sorts its own rows, unless they come in that
    order, and writes one file per month it holds: no extra shuffle.  With no ``cluster_by`` rows stay in their
    order and are never sorted, so a task needs no memory for all rows of its
    part of the input.  With ``by_range`` the rows are first
    range-partitioned on (month, *cluster_by), which costs a sampling pass but
    gives each file a disjoint range, so Parquet min/max statistics skip files
    on a customer lookup.  The rows are kept on the executors' disks meanwhile,
    so that ``df`` is not computed for the sample and again for the files.  Rows that agree in all these columns stay in one
    task; a customer with very many rows is split only by columns named after it.
    """
    if not cluster_by:
        with open_months(df.sparkSession):
            (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
        return
    keys = ([partition_by] if partition_by else []) + [c for c in cluster_by if c in df.columns]
    with kept_on_disk(df) if keys and by_range else nullcontext(df) as rows:
        out = rows
        if keys:
            out = (rows.repartitionByRange(*keys) if by_range else rows).sortWithinPartitions(*keys)
        writer = out.write.mode("append" if append else "error")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once for several reads; rows that the caller has cached already stay as they are."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def open_months(spark: SparkSession, months: int = 24) -> Iterator[None]:
    """Let each task keep the files of so many months open at once; Spark sorts only the rows of any further months."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(months, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@dataclass(frozen=True)
class Version:
    """One state of a table: which run wrote each month, and what that month was made from."""

    run_id: str
    table: str
    schema: str
    columns: list[str]
    partition_by: str | None
    months: dict[str, str] = field(default_factory=dict)
    made_from: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, area: str) -> DataFrame:
        """The table with its written schema and column order.

        Folders name an empty month like a NULL one; stored tables have no NULL
        there, so it is read as empty text.  Month filters still select folders.
        """
        schema, folder = StructType.fromJson(json.loads(self.schema)), f"{area}/{self.table}"
        if not self.partition_by:
            return spark.read.schema(schema).parquet(f"{folder}/run={self.run_id}").select(*self.columns)
        runs: dict[str, list[str]] = {self.run_id: []}
        for month, run in self.months.items():
            runs.setdefault(run, []).append(month)
        df = (spark.read.schema(schema.add("run", "string")).option("basePath", folder)
              .parquet(*[f"{folder}/run={run}" for run in runs]))
        month = F.coalesce(self.partition_by, F.lit(""))
        current = reduce(lambda a, b: a | b, [(F.col("run") == run) & month.isin(months) for run, months in runs.items()])
        return df.where(current).withColumn(self.partition_by, month).select(*self.columns)


COMMIT_SCHEMA = ("run_id string, table string, schema string, columns array<string>, partition_by string, "
                 "months map<string,string>, made_from map<string,string>")


def months_of(df: DataFrame, column: str = "period") -> list[str]:
    """The different months of a table, NULL as empty text; one value a month comes to the driver."""
    return sorted(r[0] for r in df.select(F.coalesce(column, F.lit(""))).distinct().collect())


@dataclass
class Staged:
    """Tables written to the folders of one run but not yet visible to readers."""

    spark: SparkSession
    area: str
    run_id: str = field(default_factory=new_run_id)
    versions: dict[str, Version] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame, partition_by: str | None = "period",
              cluster_by: tuple[str, ...] = ("customer_id",), by_range: bool = False,
              keep: dict[str, str] | None = None, made_from: Callable[[str], str] | None = None,
              schema: str | None = None, append: bool = False) -> None:
        """Write ``df`` as table ``name``, or with ``append`` add it to what this run has written of the table.

        ``schema`` declares the table's columns: they are put in this order, and
        a missing column or one that would lose values is an error before anything is written.

        ``keep`` names months of earlier runs that stay as they are; ``df`` has
        none of them.  ``made_from`` tells for each written month what it was
        made from, for later runs to see whether it must be made again.
        """
        if schema:
            df = df.to(StructType.fromDDL(schema))
        write_clustered(df, f"{self.area}/{name}/run={self.run_id}", partition_by, cluster_by, by_range, append)
        version = Version(self.run_id, name, df.schema.json(), list(df.columns), partition_by)
        if partition_by:
            written = months_of(self.spark.read.schema(df.schema).parquet(f"{self.area}/{name}/run={self.run_id}"), partition_by)
            version.months.update(keep or {}, **dict.fromkeys(written, self.run_id))
            if made_from:
                version.made_from.update({month: made_from(month) for month in version.months})
        self.versions[name] = version

    def read(self, name: str) -> DataFrame:
        """A staged table as readers will see it."""
        return self.versions[name].read(self.spark, self.area)

    def read_new(self, name: str) -> DataFrame:
        """Only what this run wrote of a staged table, for checks before the commit."""
        version = self.versions[name]
        months = {month: run for month, run in version.months.items() if run == self.run_id}
        return Version(**{**vars(version), "months": months}).read(self.spark, self.area)

    def commit(self) -> str:
        """Append the one commit record that makes every staged table visible."""
        log = self.spark.createDataFrame([tuple(vars(v).values()) for v in self.versions.values()], COMMIT_SCHEMA)
        log.coalesce(1).write.mode("append").json(f"{self.area}/{COMMITS}")
        return self.run_id


def stage(spark: SparkSession, area: str, tables: dict[str, DataFrame],
          partition_by: dict[str, str | None] | None = None,
          cluster_by: dict[str, tuple[str, ...]] | None = None) -> Staged:
    """Write every table of ``tables`` to a fresh folder of a new run."""
    staged = Staged(spark, area)
    for name, df in tables.items():
        staged.write(name, df, (partition_by or {}).get(name, "period"), (cluster_by or {}).get(name, ("customer_id",)))
    return staged


def publish(spark: SparkSession, area: str, tables: dict[str, DataFrame],
            partition_by: dict[str, str | None] | None = None,
            cluster_by: dict[str, tuple[str, ...]] | None = None) -> Staged:
    """Write every table of ``tables``, then commit them together.

    Nothing is visible to readers until the commit record is written, and
    that happens only after every table was written.  Returns the committed
    run, whose tables can be read back without consulting the commit log.
    """
    staged = stage(spark, area, tables, partition_by, cluster_by)
    staged.commit()
    return staged


def stored_versions(spark: SparkSession, area: str) -> dict[str, Version]:
    """The latest committed version of every table in ``area``, by name."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{area}/{COMMITS}")
    except AnalysisException:
        return {}
    latest = log.groupBy("table").agg(F.max_by(F.struct(*log.columns), "run_id").alias("v")).collect()
    return {r["table"]: Version(**{k: v if v is not None or k == "partition_by" else {} for k, v in r["v"].asDict().items()})
            for r in latest}


def is_published(spark: SparkSession, area: str, name: str) -> bool:
    return name in stored_versions(spark, area)


def read_published(spark: SparkSession, area: str, name: str) -> DataFrame:
    """The latest committed version of table ``name`` in ``area``, with its written schema."""
    version = stored_versions(spark, area).get(name)
    if version is None:
        raise FileNotFoundError(f"table {name} has not been published in {area}")
    return version.read(spark, area)


def published_tables(spark: SparkSession, area: str) -> dict[str, DataFrame]:
    """The latest committed version of every table in ``area``, by name."""
    return {name: version.read(spark, area) for name, version in stored_versions(spark, area).items()}


def replace_table(df: DataFrame, spark: SparkSession, area: str, name: str,
                  partition_by: str | None = None, schema: str | None = None) -> DataFrame:
    """Replace one table in full, with the declared ``schema`` if given, and return it as read back."""
    run = Staged(spark, area)
    run.write(name, df, partition_by, schema=schema)
    run.commit()
    return run.read(name)


@contextmanager
def intermediate_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once to a new folder on shared storage and read back; the folder is dropped at the end."""
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
