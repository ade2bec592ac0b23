"""Checks of what the feeds deliver beyond their format: unknown codes and shifted values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_CUTOFF, FLAG_COLUMNS
from premiumlake.functions.cleansing import normalize_code, parse_number
from premiumlake.operators.ranking import running_totals
from premiumlake.plans import common
from premiumlake.sources.tables import checkpoint_dir

#: Codes with more wrong characters than this get no suggestion.
MAX_DISTANCE = 2
# Delivered code columns: the feed, and the master table that lists the valid codes in its first column.
CODE_FIELDS = {"agency_code": ("customers", "agency_master"), "segment_code": ("customers", "segment_master"),
               "geo_code": ("customers", "geo_master"), "product_code": ("policies", "product_master")}


def shortened(code: Column | str, times: int = MAX_DISTANCE) -> Column:
    """All texts that remain when up to ``times`` characters are deleted from a code, itself included."""
    texts = F.array(F.col(code) if isinstance(code, str) else code)
    for _ in range(times):
        fewer = F.flatten(F.transform(texts, lambda t: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        texts = F.array_distinct(F.concat(texts, fewer))
    return texts


def nearest_codes(unknown: DataFrame, valid: DataFrame) -> DataFrame:
    """``unknown`` (field, code and others) with the nearest ``valid`` (field, suggestion) codes and their distance.

    Codes that are up to MAX_DISTANCE edits apart share a text when as many
    characters are deleted from each, so equal texts give all candidates
    without comparing every code with every other.
    """
    short = unknown.select("field", "code", F.explode(shortened("code")).alias("text"))
    candidates = short.join(valid.select("field", "suggestion", F.explode(shortened("suggestion")).alias("text")), ["field", "text"])
    near = (candidates.select("field", "code", "suggestion").distinct()
            .withColumn("distance", F.levenshtein("code", "suggestion", MAX_DISTANCE)).where("distance > 0"))
    least = near.groupBy("field", "code").agg(F.min("distance").alias("distance"))
    return unknown.join(near.join(least, ["field", "code", "distance"]), ["field", "code"], "left")


def suggest_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered codes that the masters lack, with the valid codes they are probably meant to be."""
    inputs = common.inputs_of(spark, source_dir)
    histories = {"customers": common.customer_history(inputs), "policies": common.policy_history(inputs)}
    delivered = []
    for feed, history in histories.items():
        fields = [name for name, (of, _) in CODE_FIELDS.items() if of == feed]
        codes = history.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), normalize_code(name).alias("code")) for name in fields])))
        delivered.append(codes.where("code IS NOT NULL").groupBy("field", "code").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    valid = []
    for name, (_, master) in CODE_FIELDS.items():
        table = inputs.table(master)
        valid.append(table.select(F.lit(name).alias("field"), normalize_code(F.col(table.columns[0]).cast("string")).alias("suggestion")))
    valid = reduce(DataFrame.unionByName, valid).distinct()
    unknown = reduce(DataFrame.unionByName, delivered).join(valid.withColumnRenamed("suggestion", "code"), ["field", "code"], "left_anti")
    return nearest_codes(unknown, valid).select("field", "code", "suggestion", "distance", "rows")


# Fields whose values are compared with earlier months; numbers compare by size, all others as text.
NUMBERS = ("age", "income", "premium", "insured_capital", "commission")
COMPARED = {"customers": ("agency_code", "segment_code", "sex", "age", "geo_code", "income", "employment_code"),
            "policies": ("product_code", "channel_code", "currency", "premium", "insured_capital", "commission"),
            "holdings": FLAG_COLUMNS}
#: Distances beyond this times sqrt((n + m) / (n m)) are very unlikely for n and m rows of the same distribution.
DRIFT_LIMIT = 1.95


def _field_values(history: DataFrame, fields: tuple[str, ...], cutoff: str) -> DataFrame:
    """Rows per field, file (NULL before the cutoff) and value."""
    values = [F.struct(F.lit(c).alias("field"),
                       (parse_number(F.col(c).cast("string"), "decimal(38,10)") if c in NUMBERS
                        else F.lit(0).cast("decimal(38,10)")).alias("number"),
                       (F.lit("") if c in NUMBERS else normalize_code(c)).alias("text")) for c in fields]
    file = F.when(F.trim("period") >= cutoff, F.col("file_name")).alias("file_name")
    return (history.select(file, F.inline(F.array(*values)))
            .groupBy("field", "file_name", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def value_drift(counts: DataFrame) -> DataFrame:
    """Largest difference between the running shares of each file and of the earlier rows, per field.

    ``counts`` has the rows ``n`` by field, file_name (NULL for earlier rows) and
    value.  Between two values of a file its share stays the same and that of the
    earlier rows only grows, so it is enough to compare just before and at each
    value of the file.
    """
    value = ["number", "text"]
    earlier = F.coalesce(F.sum(F.when(F.col("file_name").isNull(), F.col("n"))), F.lit(0))
    all_values = running_totals(counts.groupBy("field", *value).agg(earlier.alias("old")), ["field"], value, "old")
    old = all_values.select("field", *value, "old", F.col("_upto").alias("old_upto"))
    sizes = counts.groupBy("field", "file_name").agg(F.sum("n").alias("size"))
    old_sizes = sizes.where("file_name IS NULL").select("field", F.col("size").alias("m"))
    files = running_totals(counts.where("file_name IS NOT NULL"), ["field", "file_name"], value, "n")
    both = (files.join(old, ["field", *value]).join(sizes, ["field", "file_name"]).join(old_sizes, "field"))

    def apart(new: Column, old: Column) -> Column:
        return F.abs(new / F.col("size") - old / F.col("m"))

    new, old = F.col("_upto").cast("double"), F.col("old_upto").cast("double")
    distance = F.max(F.greatest(apart(new, old), apart(new - F.col("n"), old - F.col("old"))))
    limit = DRIFT_LIMIT * F.sqrt((F.col("size") + F.col("m")) / (F.col("size").cast("double") * F.col("m")))
    return (both.groupBy("file_name", "field", "size", "m").agg(distance.alias("distance"))
            .select("file_name", "field", "distance", (F.col("distance") > limit).alias("drifted")))


def feed_drift(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fields of newly delivered files that are distributed differently from the months before the cutoff."""
    checkpoint_dir(spark)
    histories = common.histories(common.inputs_of(spark, source_dir), cutoff)
    counts = reduce(DataFrame.unionByName, [_field_values(histories[feed], fields, cutoff) for feed, fields in COMPARED.items()])
    return value_drift(counts.checkpoint())
