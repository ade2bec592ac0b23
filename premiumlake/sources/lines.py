"""Raw feed lines: decoding, the file contract and the split into accepted and rejected lines.

A raw line is the bytes of one line of a delivered file in code page 1252,
without its terminator.  Line 1 is the header.  Fields are separated by ``;``
and there is no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_CUTOFF, FEEDS, FIELD_WIDTH, FeedSpec
from premiumlake.functions.cleansing import INTEGER_PATTERN, NUMBER_PATTERN
from premiumlake.functions.text import decode_cp1252, split_fields
from premiumlake.sources.files import current_rows, feed_of

# Reasons a line is rejected, in the order the rules are checked.
FIELD_COUNT, TOO_WIDE, NOT_A_NUMBER, BEFORE_CUTOFF = (
    "field_count", "too_wide", "not_a_number", "before_cutoff")

REJECT_COLUMNS = ("file_name", "line_no", "reason", "column_name", "raw_line")


def read_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Data lines (line 2 on) of every file and version, decoded and split.

    Columns: file_name, line_no, arrived_at, feed, raw_line, fields.  Lines of
    files with an unknown prefix belong to no feed and are left out.
    """
    raw_line = decode_cp1252("line")
    return (feed_lines.where((F.col("line_no") >= 2) & feed_of("file_name").isNotNull())
            .select("file_name", "line_no", "arrived_at",
                    feed_of("file_name").alias("feed"),
                    raw_line.alias("raw_line"),
                    split_fields(raw_line).alias("fields")))


def _field(i: int) -> Column:
    """The line's field ``i`` (0-based), NULL when the line is shorter."""
    return F.expr(f"try_element_at(fields, {i + 1})")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _per_feed(feeds: tuple[FeedSpec, ...], value) -> Column:
    """A per-feed constant chosen by the line's feed, as one SQL expression.

    ``value(spec)`` gives the SQL text of the feed's constant.
    """
    branches = " ".join(f"WHEN feed = {_sql_text(spec.name)} THEN {value(spec)}" for spec in feeds)
    return F.expr(f"CASE {branches} END")


def _names(spec: FeedSpec) -> str:
    return "array(" + ", ".join(_sql_text(n) for n in spec.fields) + ")"


def _widths(spec: FeedSpec) -> str:
    narrow = dict(spec.narrow_fields)
    return "array(" + ", ".join(str(min(FIELD_WIDTH, narrow.get(n, FIELD_WIDTH)))
                                for n in spec.fields) + ")"


def _kinds(spec: FeedSpec) -> str:
    """Per field: 0 free text, 1 integer, 2 decimal number."""
    return "array(" + ", ".join(
        "1" if n in spec.integer_fields else "2" if n in spec.number_fields else "0"
        for n in spec.fields) + ")"


def _quick_width_fault(spec: FeedSpec) -> str:
    """SQL that is true when a field of a line of ``spec`` is wider than the file allows."""
    narrow = dict(spec.narrow_fields)
    return "(" + " OR ".join(f"length(try_element_at(fields, {i + 1})) > {min(FIELD_WIDTH, narrow.get(name, FIELD_WIDTH))}"
                             for i, name in enumerate(spec.fields)) + ")"


def _quick_numeric_fault(spec: FeedSpec) -> str:
    """SQL that is true when a numeric field of a line of ``spec`` is not a number."""
    faults = ["false"]
    for i, name in enumerate(spec.fields):
        pattern = (INTEGER_PATTERN if name in spec.integer_fields
                   else NUMBER_PATTERN if name in spec.number_fields else None)
        if pattern is not None:
            t = f"trim(try_element_at(fields, {i + 1}))"
            faults.append(f"({t} != '' AND NOT {t} RLIKE {_sql_text(pattern)})")
    return "(" + " OR ".join(faults) + ")"


def check_lines(lines: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                feeds: tuple[FeedSpec, ...] = FEEDS) -> DataFrame:
    """Add ``reason`` and ``column_name`` of the first broken rule, NULL for a good line.

    Rules in order: wrong field count; a field wider than the file allows;
    a non-numeric value in a numeric field; a period before the reload cutoff.
    A cheap generated-code test finds the lines that break any rule; only
    those few then locate the first rule and column with array expressions
    over the line's fields and the feed's widths, kinds and names.
    """
    names = _per_feed(feeds, _names)
    width = _per_feed(feeds, lambda spec: str(spec.width))
    period = F.trim(F.element_at("fields", _per_feed(
        feeds, lambda spec: str(spec.fields.index(spec.period_field) + 1))))

    bad_count = F.size("fields") != width
    late = period < F.lit(cutoff)
    quick = (bad_count
             | _per_feed(feeds, _quick_width_fault)
             | _per_feed(feeds, _quick_numeric_fault)
             | late)

    def too_wide(x, limit):
        return F.length(x) > limit

    def not_numeric(x, kind):
        t = F.trim(x)
        return ((kind == 1) & (t != "") & ~t.rlike(INTEGER_PATTERN)) | \
               ((kind == 2) & (t != "") & ~t.rlike(NUMBER_PATTERN))

    wide_at = F.array_position(F.zip_with("fields", _per_feed(feeds, _widths), too_wide), True)
    nan_at = F.array_position(F.zip_with("fields", _per_feed(feeds, _kinds), not_numeric), True)
    reason = (F.when(bad_count, F.lit(FIELD_COUNT))
              .when(wide_at > 0, F.lit(TOO_WIDE))
              .when(nan_at > 0, F.lit(NOT_A_NUMBER))
              .when(late, F.lit(BEFORE_CUTOFF)))
    column = (F.when(bad_count, F.lit(None).cast("string"))
              .when(wide_at > 0, F.element_at(names, wide_at.cast("int")))
              .when(nan_at > 0, F.element_at(names, nan_at.cast("int")))
              .when(late, F.lit("period")))
    return lines.select("*", F.when(quick, reason).alias("reason"),
                        F.when(quick, column).alias("column_name"))


def checked_once(feed_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Checked data lines to store for several readers: the fields of good lines, the text of rejected ones."""
    good = F.col("reason").isNull()
    return check_lines(read_feed_lines(feed_lines), cutoff).select(
        "file_name", "line_no", "feed", F.when(good, F.col("fields")).alias("fields"),
        "reason", "column_name", F.when(~good, F.col("raw_line")).alias("raw_line"))


def split_feed_rejects(feed_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rejected data lines of every file and version with reason, first failing column
    and the decoded line."""
    checked = check_lines(read_feed_lines(feed_lines), cutoff)
    return checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


class ContractError(ValueError):
    """Delivered lines break the file contract."""


def enforce_contract(feed_lines: DataFrame, cutoff: str = DEFAULT_CUTOFF, sample: int = 10) -> None:
    """Fail when any data line breaks the file contract, naming the first few.

    For loads that must be all or nothing; the default loads quarantine
    rejected lines instead.  Every column of every line is checked, so
    column pruning cannot hide a malformed line.
    """
    found = split_feed_rejects(feed_lines, cutoff).limit(sample).collect()
    if found:
        raise ContractError("; ".join(
            f"{r.file_name}:{r.line_no} {r.reason} {r.column_name or ''}".rstrip() for r in found))


def accepted_rows(feed_lines: DataFrame, spec: FeedSpec,
                  cutoff: str = DEFAULT_CUTOFF, current_only: bool = True) -> DataFrame:
    """Accepted lines of one feed as text rows with the feed's columns, in header order.

    With ``current_only`` lines of a file that a ``_v2`` file replaces are left out.
    Columns: file_name, line_no, arrived_at and the feed's fields.
    """
    lines = feed_lines.where(F.col("file_name").startswith(spec.prefix))
    if current_only:
        lines = current_rows(lines)
    checked = check_lines(read_feed_lines(lines), cutoff, feeds=(spec,))
    good = checked.where(F.col("reason").isNull())
    return good.select("file_name", "line_no", "arrived_at",
                       *[_field(i).alias(name) for i, name in enumerate(spec.fields)])
