"""Input tables of the warehouse and where the warehouse writes.

Inputs are Parquet tables in one folder: the landed feeds (``customer_feed``,
``policy_feed``, ``holding_feed``), the raw lines of newer files
(``feed_lines``) and four master tables.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = {"customers": "customer_feed", "policies": "policy_feed", "holdings": "holding_feed"}
MASTER_TABLES = ("geo_master", "agency_master", "segment_master", "product_master")

# A source of this form is a schema of the session's catalog instead of a folder, such as catalog:insurer.
CATALOG = "catalog:"

# Session setting that names the folder the warehouse writes to.
WAREHOUSE_CONF = "spark.premiumlake.warehouse.dir"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of ``source_dir``: a Parquet table of the folder, or a table of the catalog."""
    if source_dir.startswith(CATALOG):
        return spark.read.table(f"{source_dir.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """Lazy handles on every input table of one source folder.

    Each table is opened once per ``Inputs`` (listing its files and reading
    its schema), however many plans of one job read it.
    """

    spark: SparkSession
    source_dir: str
    lines_folder: str | None = None   # delivered files to read instead of the feed_lines table
    lines: DataFrame | None = None    # raw lines to read instead of the feed_lines table
    warehouse: str | None = None      # folder of the warehouse, if not the one that belongs to source_dir
    staged: dict[str, DataFrame] | None = None   # accepted lines per feed, if they were checked before
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.source_dir, name)
        return self._opened[name]

    def landed(self, feed: str) -> DataFrame:
        return self.table(LANDED_TABLES[feed])

    @property
    def area(self) -> str:
        """Where the histories, fact, dimensions and mart are stored, so that they can be committed together."""
        return self.warehouse or warehouse_root(self.spark, self.source_dir) + "/warehouse"

    @property
    def feed_lines(self) -> DataFrame:
        if self.lines is not None:
            return self.lines
        if self.lines_folder:
            if "feed_lines" not in self._opened:
                from premiumlake.sources.delivered import read_feed_files
                self._opened["feed_lines"] = read_feed_files(self.spark, self.lines_folder)
            return self._opened["feed_lines"]
        return self.table("feed_lines")

    @property
    def geo_master(self) -> DataFrame:
        return self.table("geo_master")

    @property
    def agency_master(self) -> DataFrame:
        return self.table("agency_master")

    @property
    def segment_master(self) -> DataFrame:
        return self.table("segment_master")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, set on the context if needed.

    Takes the context's folder, else the session's ``spark.checkpoint.dir``,
    else a ``_checkpoints`` folder under ``spark.sql.warehouse.dir``, which a
    cluster keeps on shared storage.  Jobs cut lineage only with reliable
    checkpoints, never with local ones.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """Folder the warehouse built from ``source_dir`` is written to.

    ``spark.premiumlake.warehouse.dir`` names it; otherwise it lives under the
    checkpoint folder.  Each source folder gets its own namespace, so two
    sources never mix their histories.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/premiumlake"
    norm = os.path.normpath(source_dir)
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "source"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base.rstrip('/')}/{tail}-{digest}"
