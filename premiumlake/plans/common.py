"""Lazy plans shared by the jobs: histories, fact and dimensions of one source folder.

Nothing here writes; the jobs in ``load``, ``build`` and ``segment`` publish
what they compute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.config import CUSTOMERS, DEFAULT_CUTOFF, HOLDINGS, POLICIES, FeedSpec
from premiumlake.operators import dimensions as dims_ops
from premiumlake.operators import history as hist
from premiumlake.operators.warehouse import assemble_fact
from premiumlake.sources.files import current_rows
from premiumlake.sources.lines import accepted_rows, read_feed_lines
from premiumlake.sources.tables import Inputs


def landed_rows(inputs: Inputs, feed: str, cutoff: str, months: list[str] | None = None) -> DataFrame:
    """Current landed rows of a feed before the cutoff, of some ``months`` only if given."""
    rows = current_rows(inputs.landed(feed)).where(F.col("period") < F.lit(cutoff))
    return rows if months is None else rows.where(F.col("period").isin(months))


def landed_customers(inputs: Inputs, cutoff: str, months: list[str] | None = None) -> DataFrame:
    """Current landed customer rows before the cutoff with integer age and numeric income."""
    return hist.customers_with_numbers(landed_rows(inputs, "customers", cutoff, months))


def new_rows(inputs: Inputs, spec: FeedSpec, cutoff: str) -> DataFrame:
    """Accepted lines of the newer files of one feed: as staged, or checked now."""
    if inputs.staged is not None:
        return inputs.staged[spec.name]
    return accepted_rows(inputs.feed_lines, spec, cutoff)


# Each history function takes months: with it, only these landed months are read, as all others are stored already.

def customer_history(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF, months: list[str] | None = None,
                     stored: DataFrame | None = None) -> DataFrame:
    """Landed snapshots before the cutoff plus accepted rows of the newer files, cleaned.

    Blank geo codes take the mode of the history before the cutoff (the
    batch's own mode if that history is empty).  ``stored`` has these cleaned
    months if they need not be worked out again; filled blanks only raise the mode's count.
    """
    landed = hist.as_text_rows(landed_customers(inputs, cutoff, months), CUSTOMERS)
    batch = hist.as_text_rows(new_rows(inputs, CUSTOMERS, cutoff), CUSTOMERS)
    if stored is not None:
        mode = hist.mode_with_fallback(stored, batch, primary_cleaned=True)
    else:
        mode = hist.mode_with_fallback(hist.as_text_rows(landed_customers(inputs, cutoff), CUSTOMERS), batch)
    return hist.clean_customer_rows(hist.reload_periods(landed, batch, cutoff), mode)


def policy_history(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF, months: list[str] | None = None) -> DataFrame:
    """Landed policy lines before the cutoff plus accepted lines of the newer files, cleaned and typed."""
    landed = landed_rows(inputs, "policies", cutoff, months)
    batch = new_rows(inputs, POLICIES, cutoff)
    cols = ["file_name", "line_no", *POLICIES.fields]
    return hist.clean_policy_rows(hist.reload_periods(landed.select(*cols), batch.select(*cols), cutoff))


def holding_history(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF, months: list[str] | None = None) -> DataFrame:
    """Landed holding rows before the cutoff plus accepted rows of the newer files, cleaned."""
    landed = landed_rows(inputs, "holdings", cutoff, months)
    batch = new_rows(inputs, HOLDINGS, cutoff)
    cols = ["file_name", "line_no", *HOLDINGS.fields]
    return hist.clean_holding_rows(hist.reload_periods(landed.select(*cols), batch.select(*cols), cutoff))


def histories(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> dict[str, DataFrame]:
    return {
        "customers": customer_history(inputs, cutoff),
        "policies": policy_history(inputs, cutoff),
        "holdings": holding_history(inputs, cutoff),
    }


def fact_from_histories(h: dict[str, DataFrame], delivered: DataFrame | None = None) -> DataFrame:
    return assemble_fact(h["customers"], h["policies"], h["holdings"], delivered)


def delivered_policies(inputs: Inputs) -> DataFrame:
    """Customer and month of every delivered policy line, of all versions and unchecked, which is quick to read."""
    keys = ("customer_id", "period")
    lines = read_feed_lines(inputs.feed_lines.where(F.col("file_name").startswith(POLICIES.prefix)))
    return inputs.landed("policies").select(*keys).union(
        lines.select(*[F.get("fields", F.lit(POLICIES.fields.index(c))).alias(c) for c in keys]))


def fact(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The 26-column insurance fact, as a lazy plan over the inputs."""
    return fact_from_histories(histories(inputs, cutoff), delivered_policies(inputs))


@dataclass(frozen=True)
class Dimensions:
    """The ten dimensions, each with its key column."""

    tables: dict

    def df(self, name: str) -> DataFrame:
        return self.tables[name][0]

    def lookup(self, name: str) -> DataFrame:
        """A dimension for a lookup join.

        Not forced to broadcast: Spark's planner broadcasts a side only when
        its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
        (adaptive execution checks again at run time) and shuffles otherwise.
        """
        return self.df(name)


def dimensions(inputs: Inputs) -> Dimensions:
    return Dimensions(dims_ops.all_dimensions(
        inputs.spark, inputs.geo_master, inputs.agency_master, inputs.segment_master,
        inputs.product_master))


def inputs_of(spark: SparkSession, source_dir: str) -> Inputs:
    return Inputs(spark, source_dir)
