"""Integrity checks of the star schema.

Each check returns a DataFrame of violations, empty when the check passes;
:func:`fail_on_violations` turns a non-empty result into an error before
anything is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.functions.cleansing import normalize_code


class ValidationError(RuntimeError):
    """A warehouse check found violations; nothing was published."""


def check_primary_key(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Key values of one dimension that are NULL or repeated: (dimension, code, rows)."""
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
        F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("code"),
        F.col("rows").cast("bigint").alias("rows"))


def check_dimension_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated or NULL keys over all dimensions."""
    parts = [check_primary_key(df, key, name) for name, (df, key) in dims.items()]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NULL count of each column in one pass: (column_name, null_rows).

    Only rows with a NULL are counted, so that Parquet files without any are
    skipped by their statistics.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    counts = df.where(any_null).agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows")


def check_foreign_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]],
                       relations: tuple[tuple[str, str], ...]) -> DataFrame:
    """Fact key values missing from their dimension: (relation, code, rows).

    One scan of the fact emits a (relation, code) pair per key column; the
    count per pair combines map-side, so only the few distinct codes meet the
    dimensions.  Codes compare upper-cased and without trailing blanks.  NULL
    keys are the not-null check's concern and are not reported here.
    """
    pairs = fact.select(F.explode(F.array(*[
        F.struct(F.lit(column).alias("relation"), F.col(column).cast("string").alias("code"))
        for column, _ in relations])).alias("p")).select("p.relation", "p.code")
    values = (pairs.where(F.col("code").isNotNull()).groupBy("relation", "code")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    keys = reduce(DataFrame.unionByName, [
        dims[dim_name][0].select(
            F.lit(column).alias("_relation"),
            normalize_code(F.col(dims[dim_name][1]).cast("string")).alias("_key"))
        for column, dim_name in relations]).distinct()
    cond = (F.col("relation") == F.col("_relation")) & (normalize_code("code") == F.col("_key"))
    return values.join(keys, cond, "left_anti").select("relation", "code", "rows")


def fail_on_violations(name: str, violations: DataFrame, count_col: str | None = None) -> None:
    """Raise :class:`ValidationError` if the check found anything."""
    bad = violations.where(F.col(count_col) > 0) if count_col else violations
    sample = bad.limit(10).collect()
    if sample:
        raise ValidationError(f"{name} failed: {[r.asDict() for r in sample]}")
