"""Feed files to histories: inventory, contract checks, cleansing and the reload.

Every public function with the signature ``(spark, source_dir)`` is a job
over the input folder ``source_dir``; those that load write to the
warehouse folder of that source (see :func:`warehouse_root`).
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.config import CUSTOMERS, DEFAULT_CUTOFF, FEEDS, HOLDINGS, POLICIES
from premiumlake.functions.cleansing import is_blank, normalize_code
from premiumlake.operators import history as hist
from premiumlake.operators import warehouse as wh
from premiumlake.plans import common
from premiumlake.sources import files as feed_files
from premiumlake.sources import lines as feed_lines
from premiumlake.sources.sinks import (
    Staged,
    intermediate_table,
    months_of,
    publish,
    read_published,
    replace_table,
    stored_versions,
)
from premiumlake.sources.tables import LANDED_TABLES, Inputs

QUARANTINE = "quarantine"
LINES = "lines_"   # accepted lines are staged as lines_<feed>
TAKEN_FILES = "taken_files"   # names of the delivered files that the histories hold
FEED_NAMES = tuple(spec.name for spec in FEEDS)


def warehouse_area(spark: SparkSession, source_dir: str) -> str:
    return common.inputs_of(spark, source_dir).area


# Inventory and contract checks of delivered files.

def list_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered file, landed or raw: feed, month, office, version, arrival, data lines."""
    inputs = common.inputs_of(spark, source_dir)
    landed = [inputs.landed(feed).select("file_name", "arrived_at") for feed in LANDED_TABLES]
    return feed_files.list_feed_files(landed, inputs.feed_lines.select("file_name", "arrived_at", "line_no"))


def latest_file_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The file version to load for each feed, month and office."""
    return feed_files.latest_file_per_month(list_feed_files(spark, source_dir))


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of every raw file decoded from code page 1252 and split on ``;``."""
    lines = feed_lines.read_feed_lines(common.inputs_of(spark, source_dir).feed_lines)
    return lines.select("file_name", "line_no", "feed", "fields")


def split_feed_rejects(spark: SparkSession, source_dir: str,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store raw lines that break the file contract or fall before the reload window in the quarantine."""
    rejects = feed_lines.split_feed_rejects(common.inputs_of(spark, source_dir).feed_lines, cutoff)
    return replace_table(rejects, spark, warehouse_area(spark, source_dir), QUARANTINE)


def stage_lines(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> Staged:
    """Check all raw lines once; publish accepted ones as a text table per feed, and the quarantine.

    Only the newest version of a file is staged, also when all its lines are
    rejected.  The quarantine holds the rejected lines of every version.
    """
    raw = inputs.feed_lines
    with intermediate_table(feed_lines.checked_once(raw, cutoff)) as checked:
        accepted = feed_files.current_rows(checked.where("reason IS NULL"), delivered=raw)
        tables = {LINES + spec.name: accepted.where(F.col("feed") == spec.name).select(
            "file_name", "line_no", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(spec.fields)])
            for spec in FEEDS}
        tables[QUARANTINE] = checked.where("reason IS NOT NULL").select(*feed_lines.REJECT_COLUMNS)
        return publish(inputs.spark, inputs.area, tables, partition_by=dict.fromkeys(tables),
                       cluster_by=dict.fromkeys(tables, ()))


def stage_feeds(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Stage the accepted lines of all feeds and return them with their fields in file order."""
    run = stage_lines(common.inputs_of(spark, source_dir), cutoff)
    return reduce(DataFrame.unionByName, [run.read(LINES + spec.name).select(
        "file_name", "line_no", F.lit(spec.name).alias("feed"), F.array(*spec.fields).alias("fields"))
        for spec in FEEDS])


def validate_feed_files(spark: SparkSession, source_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per raw file and version: data lines, rejected lines and whether it may be loaded."""
    lines = common.inputs_of(spark, source_dir).feed_lines
    checked = feed_lines.check_lines(feed_lines.read_feed_lines(lines), cutoff).select(
        "file_name", "feed", F.lit(1).alias("data"), "reason")
    # A file without data lines is known by its header.
    headers = lines.where("line_no < 2").select(
        "file_name", feed_files.feed_of().alias("feed"), F.lit(0).alias("data"), F.lit(None).cast("string").alias("reason"))
    return (checked.unionByName(headers.where("feed IS NOT NULL")).groupBy("file_name", "feed")
            .agg(F.sum("data").cast("bigint").alias("data_lines"),
                 F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_lines"))
            .withColumn("passed", F.col("rejected_lines") == 0))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows delivered after their month, per file: the row's period is below its file's month."""
    inputs = common.inputs_of(spark, source_dir)
    parts = []
    for spec in FEEDS:
        landed = feed_files.current_rows(inputs.landed(spec.name).select("file_name", "period"))
        parts.append(landed.select("file_name", F.lit(spec.name).alias("feed"), "period"))
    raw = feed_files.current_rows(inputs.feed_lines.select("file_name", "line_no", "line"))
    decoded = feed_lines.read_feed_lines(raw.withColumn("arrived_at", F.lit(None)))
    pos = F.when(F.col("feed") == CUSTOMERS.name, F.lit(CUSTOMERS.fields.index("period")))\
        .otherwise(F.lit(POLICIES.fields.index("period")))
    parts.append(decoded.select("file_name", "feed",
                                F.trim(F.get(F.col("fields"), pos)).alias("period")))
    rows = reduce(DataFrame.unionByName, parts)
    month = feed_files.file_month("file_name")
    return (rows.where(F.col("period") < month)
            .groupBy("file_name", "feed").agg(F.count(F.lit(1)).cast("bigint").alias("late_rows"))
            .select("file_name", "feed", feed_files.file_month("file_name").alias("file_month"),
                    "late_rows"))


# Cleansing of the landed rows.

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current landed customer rows cleaned, blank geo codes filled with these rows' mode."""
    rows = hist.as_text_rows(
        feed_files.current_rows(common.inputs_of(spark, source_dir).landed("customers")), CUSTOMERS)
    return hist.clean_customer_rows(rows, hist.geo_code_mode(rows))


def clean_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current landed policy lines with numeric amounts, codes padded and amounts typed."""
    rows = feed_files.current_rows(common.inputs_of(spark, source_dir).landed("policies"))
    return hist.clean_policy_rows(rows)


def clean_holdings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current landed holding rows with the six flags cut to one character."""
    rows = feed_files.current_rows(common.inputs_of(spark, source_dir).landed("holdings"))
    return hist.clean_holding_rows(rows)


def geo_code_mode(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Most frequent repaired district code of the landed customers before the cutoff."""
    rows = feed_files.current_rows(common.inputs_of(spark, source_dir).landed("customers"))
    return hist.geo_code_mode(rows.where(F.col("period") < F.lit(cutoff)))


# Reload of the histories.

def landed_state(inputs: Inputs, feed: str, cutoff: str) -> str:
    """What the months before the cutoff are made from; it changes when files are landed or the cutoff moves.

    A delivered file never changes, as corrections arrive under a new name, so
    names and arrivals tell enough.  If no landed customer has a geo code,
    blank codes depend on newer files, and nothing made before can be kept.
    """
    n, mixed = inputs.landed(feed).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("file_name", "arrived_at").cast("decimal(38,0)"))).first()
    if feed == "customers" and common.landed_customers(inputs, cutoff).where(~is_blank("geo_code")).isEmpty():
        return uuid.uuid4().hex
    return f"{cutoff} {n} {mixed}"


def write_history(run: Staged, inputs: Inputs, feed: str, cutoff: str) -> None:
    """Write the months of one history that newer files can change, and all others if they are not stored yet.

    ``inputs`` has the accepted lines staged.  Months that were made from the
    same landed files and have no newer rows keep the files of the run that wrote them.
    """
    state, stored = landed_state(inputs, feed, cutoff), stored_versions(inputs.spark, inputs.area).get(feed)
    newer = set(months_of(inputs.staged[feed]))
    months = made_from = {}
    if stored:
        months, made_from = stored.months, stored.made_from
    keep = {month: by for month, by in months.items() if made_from.get(month) == state and month not in newer}
    # Landed rows of other months than these and the kept ones cannot exist while the landed files are the same.
    again = [month for month in months if month < cutoff and month not in keep] if keep else None
    if feed == "customers":
        closed = stored.read(inputs.spark, inputs.area).where(F.col("period").isin(list(keep))) if keep and not again else None
        history = common.customer_history(inputs, cutoff, again, closed)
    else:
        history = {"policies": common.policy_history, "holdings": common.holding_history}[feed](inputs, cutoff, again)
    run.write(feed, history, cluster_by=(), keep=keep, made_from=lambda month: "newer files" if month in newer else state)


def write_histories(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF, feeds: tuple[str, ...] = FEED_NAMES) -> Staged:
    """Stage the raw lines and write the reloaded histories from them, for the caller to commit."""
    staged = stage_lines(inputs, cutoff)
    inputs = replace(inputs, staged={feed: staged.read(LINES + feed) for feed in FEED_NAMES})
    run = Staged(inputs.spark, inputs.area)
    for feed in feeds:
        write_history(run, inputs, feed, cutoff)
    if feeds == FEED_NAMES:
        run.write(TAKEN_FILES, inputs.feed_lines.select("file_name").distinct(), partition_by=None)
    return run


def publish_histories(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                      feeds: tuple[str, ...] = FEED_NAMES) -> Staged:
    """Reload the histories and commit them together.

    Each history is partitioned by month; the months from the cutoff on are
    exactly the accepted rows of the newer files, so a rerun over the same
    input publishes the same tables.  Returns the committed run.
    """
    run = write_histories(common.inputs_of(spark, source_dir), cutoff, feeds)
    run.commit()
    return run


def published_history(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return read_published(spark, warehouse_area(spark, source_dir), feed)


def load_customer_history(spark: SparkSession, source_dir: str,
                          cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload and publish the customer history; returns it as written."""
    return publish_histories(spark, source_dir, cutoff, feeds=("customers",)).read("customers")


def load_policy_history(spark: SparkSession, source_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload and publish the policy history; returns it as written."""
    return publish_histories(spark, source_dir, cutoff, feeds=("policies",)).read("policies")


def load_holding_history(spark: SparkSession, source_dir: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload and publish the holding history; returns it as written."""
    return publish_histories(spark, source_dir, cutoff, feeds=("holdings",)).read("holdings")


def history_counts(h: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and month of the histories."""
    parts = [df.groupBy("period").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(feed).alias("feed"), "period", "rows") for feed, df in h.items()]
    return reduce(DataFrame.unionByName, parts)


def load_feeds(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload all three histories in one run and report their rows per feed and month."""
    run = publish_histories(spark, source_dir, cutoff)
    return history_counts({feed: run.read(feed) for feed in ("customers", "policies", "holdings")})


# Histories typed for the fact, and their data-quality reports.

def prepare_customers(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The customer history typed for the fact, with age and income band ids."""
    return wh.prepare_customers(common.customer_history(common.inputs_of(spark, source_dir), cutoff))


def rollup_policies(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Policy lines summed to the fact grain."""
    return wh.rollup_policies(common.policy_history(common.inputs_of(spark, source_dir), cutoff))


def duplicate_customer_months(spark: SparkSession, source_dir: str,
                              cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Customers with more than one history row in a month, which multiply fact rows."""
    history = common.customer_history(common.inputs_of(spark, source_dir), cutoff)
    return (history.groupBy(normalize_code("customer_id").alias("customer_id"), "period")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .where(F.col("rows") > 1))


def fact_join_losses(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """History rows per feed and month that the fact's inner join drops.

    Each history is reduced to its distinct customer months with row counts
    (map-side first); a full outer join of the three reduced tables then shows
    which months are missing from another feed.
    """
    h = common.histories(common.inputs_of(spark, source_dir), cutoff)
    keyed = {}
    for feed, df in h.items():
        keyed[feed] = (df.groupBy(normalize_code("customer_id").alias("customer_id"), "period")
                       .agg(F.count(F.lit(1)).alias(f"n_{feed}")))
    joined = (keyed["customers"].join(keyed["policies"], ["customer_id", "period"], "full")
              .join(keyed["holdings"], ["customer_id", "period"], "full"))
    present = {feed: F.col(f"n_{feed}").isNotNull() for feed in keyed}
    parts = []
    for feed in keyed:
        others = [present[o] for o in keyed if o != feed]
        lost = present[feed] & ~(others[0] & others[1])
        parts.append(joined.where(lost).select(F.lit(feed).alias("feed"), "period",
                                               F.col(f"n_{feed}").alias("n")))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("feed", "period").agg(F.sum("n").cast("bigint").alias("lost_rows")))
