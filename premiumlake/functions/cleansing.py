"""Column expressions that clean delivered text values.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def up_to(limit: str) -> str:
    """A pattern for the digits of all whole numbers from 0 to ``limit``, without leading zeros."""
    lower = [f"{limit[:i]}[0-{int(d) - 1}][0-9]{{{len(limit) - i - 1}}}" for i, d in enumerate(limit) if d != "0"]
    return "(?:" + "|".join([f"[0-9]{{1,{len(limit) - 1}}}", *lower, limit]) + ")"


# An optional minus sign and digits, within the range of a 32-bit integer.
INTEGER_PATTERN = f"^(?:-?0*{up_to('2147483647')}|-0*2147483648)$"
# An optional minus sign, digits and optionally a point and digits, at most 9999999999999999.99 either way.
NUMBER_PATTERN = r"^(?!-?0*9{16}\.99[0-9]*[1-9])-?0*[0-9]{1,16}(\.[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_if_null(col: Column | str) -> Column:
    """NULL becomes the empty string, as delivered files have no NULL."""
    return F.coalesce(_c(col), F.lit(""))


def is_blank(col: Column | str) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.rtrim(_c(col)), F.lit("")) == ""


def pad_code(col: Column | str, width: int) -> Column:
    """Left-trim, zero-pad on the left and keep the rightmost ``width`` characters.

    Unlike ``lpad`` a long code keeps its right end: ``12345`` gives ``2345``.
    """
    return F.right(F.concat(F.lit("0" * width), F.ltrim(_c(col))), F.lit(width))


def repair_geo_code(col: Column | str, width: int = 7) -> Column:
    """Add exactly one leading zero to a code shorter than ``width``, ignoring trailing blanks."""
    c = _c(col)
    return F.when(F.length(F.rtrim(c)) < width, F.concat(F.lit("0"), c)).otherwise(c)


def first_char(col: Column | str) -> Column:
    """The first character; an empty or NULL value becomes one space."""
    return F.rpad(F.substring(empty_if_null(col), 1, 1), 1, " ")


def normalize_code(col: Column | str) -> Column:
    """Codes compare upper-cased and without trailing blanks."""
    return F.upper(F.rtrim(_c(col)))


def is_integer_text(col: Column | str) -> Column:
    """True for an empty or blank value or an integer, after trimming blanks."""
    t = F.trim(empty_if_null(col))
    return (t == "") | t.rlike(INTEGER_PATTERN)


def is_number_text(col: Column | str) -> Column:
    """True for an empty or blank value or a plain decimal number, after trimming blanks."""
    t = F.trim(empty_if_null(col))
    return (t == "") | t.rlike(NUMBER_PATTERN)


def parse_number(col: Column | str, data_type: str) -> Column:
    """Text to a number: blanks trimmed, empty is 0.

    Callers validate first with :func:`is_number_text`; the cast is exact for
    decimals and rounds half up to the scale of ``data_type``.
    """
    t = F.trim(empty_if_null(col))
    return F.when(t == "", F.lit(0).cast(data_type)).otherwise(t.cast(data_type))
