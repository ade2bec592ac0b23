"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .appName("premiumlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.premiumlake.warehouse.dir", os.path.join(scratch, "lake"))
    yield session
    session.stop()


@pytest.fixture
def counted(spark):
    """A function that gives a DataFrame's rows with a counter of how many were computed."""
    def of(df):
        computed = spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                computed.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count, df.schema), computed
    return of
