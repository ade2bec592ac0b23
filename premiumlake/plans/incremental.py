"""Take newly arrived files into the stored warehouse by writing only the months they touch.

A new file adds rows to some months of its feed's history, and a corrected file
also takes away those of the version it replaces.  These months are written
anew, then the fact's months that depend on them; everything else stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_CUTOFF, DEFAULT_RATES, FEEDS
from premiumlake.functions.bands import to_base_or_zero
from premiumlake.operators import history as hist
from premiumlake.operators.warehouse import FACT_COLUMNS
from premiumlake.plans import common
from premiumlake.plans.build import FACT, write_changed_months
from premiumlake.plans.load import FEED_NAMES, QUARANTINE, TAKEN_FILES, write_histories
from premiumlake.sources import lines as feed_lines
from premiumlake.sources.files import rows_of, rows_of_others, superseded_files
from premiumlake.sources.sinks import Staged, Version, months_of, stored_versions
from premiumlake.sources.tables import Inputs, checkpoint_dir


def cleaned(feed: str, rows: DataFrame, stored: DataFrame, cutoff: str) -> DataFrame:
    """Accepted lines of one feed as history rows."""
    if feed == "policies":
        return hist.clean_policy_rows(rows)
    if feed == "holdings":
        return hist.clean_holding_rows(rows)
    # Newer files never decide the mode while there are older months.
    mode = hist.geo_code_mode(stored.where(F.col("period") < cutoff), cleaned=True)
    return hist.clean_customer_rows(rows, mode)


def take_new_files(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> Staged | None:
    """Bring histories and fact up to date with the files that are not in them yet; None if there are none.

    Afterwards both are equal to a full load and build over all files.  All
    tables are committed together after the new fact rows passed their checks,
    so a failed run changes nothing and can be repeated.  Rejected lines join the
    quarantine.  A warehouse that lacks older months is loaded in full.
    """
    spark, area = inputs.spark, inputs.area
    checkpoint_dir(spark)
    stored = stored_versions(spark, area)
    run = Staged(spark, area)
    dims = common.dimensions(inputs)
    if not {*FEED_NAMES, TAKEN_FILES} <= set(stored) or not any(month < cutoff for month in stored["customers"].months):
        run = write_histories(inputs, cutoff)
        write_changed_months(run, {feed: run.versions[feed] for feed in FEED_NAMES}, dims)
        run.commit()
        return run

    taken = stored[TAKEN_FILES].read(spark, area)
    new = inputs.feed_lines.select("file_name").distinct().join(taken, "file_name", "left_anti").checkpoint()
    if new.isEmpty():
        return None
    files = taken.union(new)
    run.write(TAKEN_FILES, files, partition_by=None)
    replaced = superseded_files(files).checkpoint()  # one name a corrected file
    lines = rows_of(inputs.feed_lines, new)
    checked = feed_lines.check_lines(feed_lines.read_feed_lines(lines), cutoff).checkpoint()
    rejected = checked.where("reason IS NOT NULL").select(*feed_lines.REJECT_COLUMNS)
    if QUARANTINE in stored:
        rejected = rejected.union(stored[QUARANTINE].read(spark, area))
    run.write(QUARANTINE, rejected, partition_by=None, cluster_by=())
    accepted = rows_of_others(checked.where("reason IS NULL"), replaced)

    histories: dict[str, Version] = {}
    for spec in FEEDS:
        before = stored[spec.name]
        history = before.read(spark, area)
        rows = accepted.where(F.col("feed") == spec.name).select(
            "file_name", "line_no", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(spec.fields)])
        touched = months_of(rows.select("period").union(rows_of(history, replaced).select("period")))
        if touched:
            kept_rows = rows_of_others(history.where(F.col("period").isin(touched)), replaced)
            keep = {month: by for month, by in before.months.items() if month not in touched}
            run.write(spec.name, kept_rows.unionByName(cleaned(spec.name, rows, history, cutoff)), cluster_by=(), keep=keep,
                      made_from=lambda month, old=before.made_from, keep=keep: old.get(month, "") if month in keep else "newer files")
        histories[spec.name] = run.versions.get(spec.name, before)
    write_changed_months(run, histories, dims)
    run.commit()
    return run


def month_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and converted premium of each month of two facts, and what happened to the month.

    ``change`` is ``added``, ``removed``, ``kept`` (the same rows as often, in any
    order) or ``changed``.  Months are compared by the sums of two hashes of all rows.
    """
    premium = to_base_or_zero(F.col("total_premium"), F.col("currency"), DEFAULT_RATES)
    # NULLs leave a hash as it was, so they are hashed as a sign of their own.
    values = [F.struct(F.col(c), F.col(c).isNull()) for c in FACT_COLUMNS]
    sums = []
    for name, fact in (("before", before), ("after", after)):
        sums.append(fact.groupBy("period").agg(
            F.count(F.lit(1)).alias(f"rows_{name}"), F.sum(premium).cast("decimal(28,4)").alias(f"premium_{name}"),
            F.struct(*[F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]).alias(f"all_{name}")))
    both = sums[0].join(sums[1], "period", "full")
    change = (F.when(F.col("rows_before").isNull(), "added").when(F.col("rows_after").isNull(), "removed")
              .when((F.col("all_before") == F.col("all_after")) & (F.col("rows_before") == F.col("rows_after")), "kept")
              .otherwise("changed"))
    zero = F.lit(0)
    return both.select("period", change.alias("change"),
                       *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("rows_before", "rows_after")],
                       *[F.coalesce(c, zero).cast("decimal(28,4)").alias(c) for c in ("premium_before", "premium_after")])


def incremental_refresh(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Take in the new files of ``inputs`` and report what changed in each month of the fact."""
    spark, area = inputs.spark, inputs.area
    before = stored_versions(spark, area)[FACT]
    run = take_new_files(inputs, cutoff)
    after = run.versions[FACT] if run else before
    return month_changes(before.read(spark, area), after.read(spark, area))
