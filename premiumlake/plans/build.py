"""Histories to the validated star schema: ten dimensions and the insurance fact."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_CUTOFF, FACT_SCHEMA
from premiumlake.operators import dimensions as dims_ops
from premiumlake.operators import quality
from premiumlake.operators.warehouse import POLICY_GRAIN, REQUIRED_FACT_COLUMNS, fact_parts
from premiumlake.plans import common
from premiumlake.plans.load import FEED_NAMES, warehouse_area, write_histories
from premiumlake.sources.sinks import Staged, Version, publish, published_tables, read_published, stored_versions
from premiumlake.sources.tables import Inputs, checkpoint_dir

FACT = "fact"
DIMENSION = "dim_"   # a stored dimension is named dim_<name>
# Order of large customer months: by customer first; the other columns let a customer's month span several files.
FACT_ORDER = tuple(c for c in POLICY_GRAIN if c != "period")


def master_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four master dimensions as (dimension, code, name), storing each one that is not stored yet."""
    inputs = common.inputs_of(spark, source_dir)
    dims = common.dimensions(inputs)
    quality.fail_on_violations("dimension keys", quality.check_dimension_keys(dims.tables))
    area = warehouse_area(spark, source_dir)
    _, missing = dimensions_to_store(spark, area, dims)
    if missing:
        publish(spark, area, missing, partition_by=dict.fromkeys(missing))
    return dims_ops.master_members(spark, inputs.geo_master, inputs.agency_master,
                                   inputs.segment_master, inputs.product_master)


def dimensions_to_store(spark: SparkSession, area: str,
                        dims: common.Dimensions) -> tuple[common.Dimensions, dict[str, DataFrame]]:
    """The dimensions as they will be stored, and those of them that are not stored yet.

    Stored ones stay as they are; :func:`refresh_dimensions` brings them up to date.
    """
    stored = published_tables(spark, area)
    tables = {name: (stored.get(DIMENSION + name, df), key) for name, (df, key) in dims.tables.items()}
    missing = {DIMENSION + name: df for name, (df, _) in dims.tables.items() if DIMENSION + name not in stored}
    return common.Dimensions(tables), missing


def refresh_dimensions(spark: SparkSession, source_dir: str, area: str | None = None) -> DataFrame:
    """Bring the stored master dimensions up to date and list their members with what changed.

    New members are added, changed ones take their current attributes, and
    members that left the masters stay for the facts that refer to them.  The
    four dimensions are checked first and stored together.
    """
    area = area or warehouse_area(spark, source_dir)
    stored = published_tables(spark, area)
    current = common.dimensions(common.inputs_of(spark, source_dir)).tables
    checkpoint_dir(spark)
    refreshed = {}
    for name in dims_ops.MASTER_NAMES:
        df, key = current[name]
        refreshed[name] = (dims_ops.refresh_members(
            stored.get(DIMENSION + name, df.limit(0)), df, key, dims_ops.MASTER_NAMES[name]).checkpoint(), key)
    quality.fail_on_violations("dimension keys", quality.check_dimension_keys(refreshed))
    tables = {DIMENSION + name: df.drop("change") for name, (df, _) in refreshed.items()}
    publish(spark, area, tables, partition_by=dict.fromkeys(tables))
    return reduce(DataFrame.unionByName, [df.select(
        F.lit(name).alias("dimension"), F.col(key).alias("code"), F.col(dims_ops.MASTER_NAMES[name]).alias("name"),
        "change") for name, (df, key) in refreshed.items()])


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys that are NULL or repeated; any row stops the build."""
    return quality.check_dimension_keys(common.dimensions(common.inputs_of(spark, source_dir)).tables)


def check_fact_not_null(spark: SparkSession, source_dir: str,
                        cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """NULL count of each of the 25 required fact columns."""
    fact = common.fact(common.inputs_of(spark, source_dir), cutoff)
    return quality.check_not_null(fact, REQUIRED_FACT_COLUMNS)


def check_fact_foreign_keys(spark: SparkSession, source_dir: str,
                            cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fact key values missing from their dimensions; any row stops the build."""
    inputs = common.inputs_of(spark, source_dir)
    return quality.check_foreign_keys(common.fact(inputs, cutoff), common.dimensions(inputs).tables,
                                      dims_ops.FACT_RELATIONS)


def write_fact(run: Staged, fact: DataFrame, dims: common.Dimensions, keep: dict[str, str] | None = None,
               made_from: Callable[[str], str] | None = None, large: DataFrame | None = None) -> DataFrame:
    """Check the dimensions, write fact and missing dimensions, and check the fact before anyone sees it.

    Tasks write ``fact`` as they hold it, each file sorted by customer; only the
    rows of ``large`` customer months are first spread by range.  The checks then read the new rows as written and
    the dimensions that will be stored beside them.  A failed check raises, and
    without the commit, which is the caller's, the published warehouse stays as it was.
    """
    dims, missing = dimensions_to_store(run.spark, run.area, dims)
    quality.fail_on_violations("dimension keys", quality.check_dimension_keys(dims.tables))
    run.write(FACT, fact, keep=keep, made_from=made_from, schema=FACT_SCHEMA)
    if large is not None:
        run.write(FACT, large, cluster_by=FACT_ORDER, by_range=True, keep=keep, made_from=made_from, schema=FACT_SCHEMA, append=True)
    for name, df in missing.items():
        run.write(name, df, partition_by=None)
    written = run.read_new(FACT)
    quality.fail_on_violations("fact not null",
                               quality.check_not_null(written, REQUIRED_FACT_COLUMNS), "null_rows")
    quality.fail_on_violations("fact foreign keys",
                               quality.check_foreign_keys(written, dims.tables, dims_ops.FACT_RELATIONS))
    return run.read(FACT)


def write_changed_months(run: Staged, histories: dict[str, Version], dims: common.Dimensions) -> DataFrame:
    """Write the fact's months of which a history was written anew since; all others keep their files."""
    stored = stored_versions(run.spark, run.area).get(FACT)

    def made_from(month: str) -> str:
        return " ".join(histories[feed].months.get(month, "-") for feed in FEED_NAMES)

    # The fact joins the histories, so it has no month that one of them lacks.
    months = set.intersection(*(set(history.months) for history in histories.values()))
    keep = {month: by for month, by in stored.months.items()
            if month in months and stored.made_from.get(month) == made_from(month)} if stored else {}
    # A month that was made without giving any rows is made again; it costs no more than finding that out.
    changed = F.col("period").isin(sorted(months - set(keep)))
    fact, *large = fact_parts(*[histories[feed].read(run.spark, run.area).where(changed)
                                for feed in ("customers", "policies", "holdings")])
    return write_fact(run, fact, dims, keep, made_from, *large)


def load_and_build(inputs: Inputs, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload and store the histories, then bring the fact up to date with them and store it with the dimensions."""
    histories = write_histories(inputs, cutoff)
    histories.commit()
    run = Staged(inputs.spark, inputs.area)
    fact = write_changed_months(run, {feed: histories.versions[feed] for feed in FEED_NAMES}, common.dimensions(inputs))
    run.commit()
    return fact


def build_warehouse(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Reload the histories, then build, validate and publish the star schema; returns the fact."""
    return load_and_build(common.inputs_of(spark, source_dir), cutoff)


def published_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_published(spark, warehouse_area(spark, source_dir), FACT)
