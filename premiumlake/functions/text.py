"""Decoding of raw feed bytes and date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters that code page 1252 puts at bytes 0x80-0x9F, where Latin-1 has controls.

    Built from Python's codec; the five bytes that code page 1252 leaves
    undefined keep their Latin-1 meaning.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


_CP1252_FROM, _CP1252_TO = _cp1252_upper_half()


def decode_cp1252(col: Column | str) -> Column:
    """Binary to text in code page 1252.

    Spark decodes ISO-8859-1 natively; code page 1252 differs from it only in
    bytes 0x80-0x9F, which ``translate`` maps.  Text that takes as many bytes
    as before is plain ASCII and has none of them.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.decode(c, "ISO-8859-1")
    return F.when(F.octet_length(text) == F.octet_length(c), text).otherwise(
        F.translate(text, _CP1252_FROM, _CP1252_TO))


def split_fields(text: Column | str, sep: str = ";") -> Column:
    """Split on every separator, keeping empty and trailing fields; there is no quoting."""
    c = F.col(text) if isinstance(text, str) else text
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    return F.split(c, pattern, -1)


def parse_dmy(col: Column | str, empty_date: str | None = "1900-01-01") -> Column:
    """Day/month/year text with one- or two-digit day and month to a date.

    Surrounding blanks are ignored, an empty value becomes ``empty_date`` and an
    unreadable value becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    parsed = F.try_to_date(t, "d/M/yyyy")
    if empty_date is None:
        return parsed
    return F.when(t == "", F.lit(empty_date).cast("date")).otherwise(parsed)


def month_of(period: Column | str) -> Column:
    """First day of a ``yyyyMM`` month."""
    c = F.col(period) if isinstance(period, str) else period
    return F.try_to_date(c, "yyyyMM")


def month_index(period: Column | str) -> Column:
    """Months since year 0 of a ``yyyyMM`` text, so consecutive months differ by one;
    NULL for text that is not a month."""
    c = F.col(period) if isinstance(period, str) else period
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 5, 2).try_cast("int") - 1


def period_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`month_index`."""
    c = F.col(idx) if isinstance(idx, str) else idx
    year = F.floor(c / 12).cast("int")
    month = (c - year * 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))
