"""Continuous loading of delivered feed files with Structured Streaming.

The jobs take a stream of raw lines (file name, line number, arrival, bytes),
such as :func:`read_drops` makes of the files that arrive in a folder, and each
micro-batch validates, cleans and commits its rows.

Exactly-once results rest on two pieces: the query's checkpoint records which
lines were processed, and every micro-batch writes to fresh folders and then
appends one commit record keyed by its batch id.  A batch replayed after a
crash writes again under the same id; readers keep one commit per id.  The
names of all processed files are committed too, so a ``_v2`` file replaces its
earlier version when the committed rows are read, even if none of its own rows
was accepted, exactly as in the batch load.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from premiumlake.config import CUSTOMERS, DEFAULT_CUTOFF, DEFAULT_RATES, HOLDINGS, MONEY, POLICIES
from premiumlake.functions.bands import to_base_or_zero
from premiumlake.functions.cleansing import parse_number
from premiumlake.operators import history as hist
from premiumlake.plans import common
from premiumlake.sources.delivered import stream_feed_files
from premiumlake.sources.files import V2_SUFFIX, current_rows, file_version
from premiumlake.sources.lines import REJECT_COLUMNS, check_lines, read_feed_lines
from premiumlake.sources.tables import checkpoint_dir

BATCH_LOG = "_batches"
BATCH_LOG_SCHEMA = "batch long, attempt string"
FILES = "files"


def read_drops(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw feed lines from the files arriving in ``landing_dir``, oldest first."""
    return stream_feed_files(spark, landing_dir, "*.csv", files_per_batch)


def commit_batch(spark: SparkSession, area: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write a micro-batch's tables to fresh folders, then append one commit record for all."""
    attempt = f"run-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("error").parquet(f"{area}/{name}/batch={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt)], BATCH_LOG_SCHEMA).coalesce(1).write.mode("append") \
        .json(f"{area}/{BATCH_LOG}")


def read_committed(spark: SparkSession, area: str, name: str, schema) -> DataFrame:
    """Rows of table ``name`` over all committed micro-batches, one commit per batch id."""
    empty = spark.createDataFrame([], schema)
    try:
        log = spark.read.schema(BATCH_LOG_SCHEMA).json(f"{area}/{BATCH_LOG}")
        rows = spark.read.schema(StructType(empty.schema.fields + log.schema.fields)).parquet(f"{area}/{name}")
    except AnalysisException:
        return empty
    committed = log.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(committed, ["batch", "attempt"], "left_semi").select(*empty.columns)


def processed_files(spark: SparkSession, area: str) -> DataFrame:
    """Names of the files of all committed micro-batches."""
    return read_committed(spark, area, FILES, "file_name string")


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job keeps its committed batches and its progress."""

    area: str
    checkpoint: str


def _run(lines: DataFrame, target: StreamTarget, tables_of) -> None:
    """Commit ``tables_of(batch)`` and the file names of every new micro-batch of ``lines``, then stop."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            files = batch.select("file_name").distinct()
            commit_batch(batch.sparkSession, target.area, batch_id, {FILES: files, **tables_of(batch)})
        finally:
            batch.unpersist()

    _process(lines, target, handler)


def _process(rows: DataFrame, target: StreamTarget, handler) -> None:
    """Hand every new micro-batch of ``rows`` to ``handler``, then stop."""
    query = (rows.writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", target.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# Feeds loaded into histories.

def _batch_histories(batch: DataFrame, cutoff: str, geo_mode: DataFrame) -> dict[str, DataFrame]:
    checked = check_lines(read_feed_lines(batch), cutoff)
    good = checked.where(F.col("reason").isNull())
    out = {}
    for spec in (CUSTOMERS, POLICIES, HOLDINGS):
        rows = good.where(F.col("feed") == spec.name).select(
            "file_name", "line_no", *[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(spec.fields)])
        if spec is CUSTOMERS:
            text = hist.as_text_rows(rows, CUSTOMERS)
            mode = hist.mode_with_fallback(geo_mode, text, primary_cleaned=True)
            out[spec.name] = hist.clean_customer_rows(text, mode)
        elif spec is POLICIES:
            out[spec.name] = hist.clean_policy_rows(rows)
        else:
            out[spec.name] = hist.clean_holding_rows(rows)
    out["quarantine"] = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return out


def ingest_new_files(spark: SparkSession, lines: DataFrame, source_dir: str, target: StreamTarget,
                     cutoff: str = DEFAULT_CUTOFF) -> None:
    """Process all of the stream ``lines`` that arrived since the last run, then stop.

    Blank geo codes take the mode of the landed history before the cutoff,
    which newer files do not change, so it is worked out once.  Call again
    after more lines arrive; the checkpoint makes each count once.
    """
    inputs = common.inputs_of(spark, source_dir)
    landed = hist.as_text_rows(common.landed_customers(inputs, cutoff), CUSTOMERS)
    checkpoint_dir(spark)
    geo_mode = hist.geo_code_mode(landed).checkpoint()
    _run(lines, target, lambda batch: _batch_histories(batch, cutoff, geo_mode))


def ingested_histories(spark: SparkSession, source_dir: str, target: StreamTarget,
                       cutoff: str = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    """Histories after the ingested files: landed months before the cutoff plus the
    committed rows of the newest version of each ingested file."""
    inputs = common.inputs_of(spark, source_dir)
    landed_customers = hist.as_text_rows(common.landed_customers(inputs, cutoff), CUSTOMERS)
    base = {
        "customers": hist.clean_customer_rows(landed_customers, hist.geo_code_mode(landed_customers)),
        "policies": hist.clean_policy_rows(current_rows(inputs.landed("policies"))
                                           .where(F.col("period") < F.lit(cutoff))
                                           .select("file_name", "line_no", *POLICIES.fields)),
        "holdings": hist.clean_holding_rows(current_rows(inputs.landed("holdings"))
                                            .where(F.col("period") < F.lit(cutoff))
                                            .select("file_name", "line_no", *HOLDINGS.fields)),
    }
    out = {}
    for feed, df in base.items():
        streamed = read_committed(spark, target.area, feed, df.schema)
        out[feed] = df.unionByName(current_rows(streamed, processed_files(spark, target.area)))
    return out


def ingested_counts(spark: SparkSession, source_dir: str, target: StreamTarget,
                    cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """History rows per feed and month after the ingested files."""
    parts = [df.groupBy("period").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(feed).alias("feed"), "period", "rows")
             for feed, df in ingested_histories(spark, source_dir, target, cutoff).items()]
    return reduce(DataFrame.unionByName, parts)


# Quarantine of rejected lines.

def quarantine_new_files(lines: DataFrame, target: StreamTarget, cutoff: str = DEFAULT_CUTOFF) -> None:
    """Append the rejected ones of all newly arrived lines to the quarantine, then stop."""
    def rejected(batch: DataFrame) -> dict[str, DataFrame]:
        rejects = check_lines(read_feed_lines(batch), cutoff).where(F.col("reason").isNotNull())
        return {"quarantine": rejects.select(*REJECT_COLUMNS)}

    _run(lines, target, rejected)


def quarantined(spark: SparkSession, target: StreamTarget) -> DataFrame:
    return read_committed(spark, target.area, "quarantine",
                          "file_name string, line_no bigint, reason string, column_name string, raw_line string")


# Converted premium per month from policy files.

CHANGES = "premium_changes"
CHANGE_SCHEMA = "period string, premium decimal(38,4), files int"
#: What the newest version of a file adds to each month.
STATE_SCHEMA = "version int, periods array<string>, premiums array<decimal(38,4)>"


def _sum_by_month(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up lines before they are sent to the task that keeps their file."""
    keys = ["file", "version", "period"]
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([("premium", "sum")])
        yield from sums.select([*keys, "premium_sum"]).rename_columns(batch.schema.names).cast(batch.schema).to_batches()


def _correct_file(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """How new lines of a file, or of its corrected version, change the months' premium and number of files."""
    version, periods, premiums = state.get if state.exists else (0, [], [])
    before = dict(zip(periods, premiums))
    now = dict(before)
    for frame in frames:
        for row in frame.itertuples():
            if row.version > version:
                version, now = int(row.version), {}
            if row.version == version and row.period is not None:
                now[row.period] = now.get(row.period, Decimal(0)) + (row.premium or Decimal(0))
    state.update((version, list(now), list(now.values())))
    months = sorted(before.keys() | now.keys())
    yield pd.DataFrame({"period": months,
                        "premium": [now.get(m, Decimal(0)) - before.get(m, Decimal(0)) for m in months],
                        "files": [(m in now) - (m in before) for m in months]})


def premium_from_new_files(lines: DataFrame, target: StreamTarget, cutoff: str = DEFAULT_CUTOFF) -> None:
    """Take the converted premium per month of all newly arrived policy lines into the totals, then stop.

    The stream's state keeps what each file adds to each month.  A corrected
    file replaces that, whichever version arrives first, and only the
    differences are committed; lines of earlier batches are not read again.
    """
    # One more, as line 1 would be left out: a header shows that a file came, even one without data.
    policies = lines.where(F.col("file_name").startswith(POLICIES.prefix)).withColumn("line_no", F.col("line_no") + 1)
    fields = {n: F.get(F.col("fields"), i) for i, n in enumerate(POLICIES.fields)}
    value = to_base_or_zero(parse_number(fields["premium"], MONEY), F.upper(F.trim(fields["currency"])), DEFAULT_RATES)
    good = F.col("reason").isNull() & (F.col("line_no") > 2)
    added = check_lines(read_feed_lines(policies), cutoff, feeds=(POLICIES,)).select(
        F.regexp_replace("file_name", V2_SUFFIX, ".csv").alias("file"), file_version("file_name").alias("version"),
        F.when(good, fields["period"]).alias("period"), F.when(good, value).cast("decimal(38,4)").alias("premium"))
    changes = (added.mapInArrow(_sum_by_month, "file string, version int, period string, premium decimal(38,4)")
               .groupBy("file").applyInPandasWithState(_correct_file, CHANGE_SCHEMA, STATE_SCHEMA, "append", "NoTimeout"))
    _process(changes, target, lambda batch, batch_id: commit_batch(batch.sparkSession, target.area, batch_id, {CHANGES: batch}))


def monthly_premium_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Premium of each month that the newest version of any file has lines of."""
    return (read_committed(spark, target.area, CHANGES, CHANGE_SCHEMA).groupBy("period")
            .agg(F.sum("premium").cast(MONEY).alias("premium"), F.sum("files").alias("files"))
            .where("files > 0").select("period", "premium"))
