"""Edge cases of the column functions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RATES, DEFAULT_RFM
from premiumlake.functions import (
    age_band_id,
    assign_tier,
    decode_cp1252,
    first_char,
    generation,
    income_band_id,
    pad_code,
    parse_dmy,
    parse_number,
    repair_geo_code,
    split_fields,
    to_base_currency,
    to_base_or_zero,
)
from premiumlake.functions.cleansing import is_integer_text, is_number_text


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pad_code_keeps_right_end(spark):
    got = one_column(spark, [" 12", "12345", "", "12 ", None], "string", lambda c: pad_code(c, 4))
    assert got == ["0012", "2345", "0000", "012 ", None]


def test_repair_geo_code_adds_one_zero(spark):
    got = one_column(spark, ["101001", "1501001", "1", None, "101001 "], "string", repair_geo_code)
    assert got == ["0101001", "1501001", "01", None, "0101001 "]


def test_first_char(spark):
    got = one_column(spark, ["PENSION", "1 ", "", None, "SÍ"], "string", first_char)
    assert got == ["P", "1", " ", " ", "S"]


def test_number_text_rules(spark):
    values = ["", " 12 ", "1,5", "25.0", "-3", "45.90", "S/ 45.9", '"45.90"', "€12", ".5", "5."]
    ints = one_column(spark, values, "string", is_integer_text)
    nums = one_column(spark, values, "string", is_number_text)
    assert ints == [True, True, False, False, True, False, False, False, False, False, False]
    assert nums == [True, True, False, True, True, True, False, False, False, False, False]


def test_parse_number(spark):
    got = one_column(spark, ["", " 12 ", "-7.5", "1234.567"], "string",
                     lambda c: parse_number(c, "decimal(18,2)"))
    assert got == [Decimal("0.00"), Decimal("12.00"), Decimal("-7.50"), Decimal("1234.57")]


def test_age_bands(spark):
    got = one_column(spark, [None, 0, -3, 1, 25, 26, 30, 65, 66], "int", age_band_id)
    assert got == [1, 1, 1, 2, 2, 3, 3, 10, 11]


def test_income_bands(spark):
    values = [None, "0", "-5", "1000", "1000.01", "10000", "10000.01"]
    got = one_column(spark, values, "string", lambda c: income_band_id(c.cast("decimal(18,2)")))
    assert got == [1, 1, 2, 2, 3, 6, 7]


def test_generation(spark):
    got = one_column(spark, [None, 11, 12, 27, 28, 96, 97], "int", generation)
    assert got == ["0. Desconocida", "0. Desconocida", "6. Z", "6. Z", "5. Millennial",
                   "2. Silenciosa", "1. G.I."]


def test_currency_conversion(spark):
    df = spark.createDataFrame([(Decimal("100.00"), "USD"), (Decimal("100.00"), "PEN"),
                                (Decimal("100.00"), "EUR")], "a decimal(18,2), c string")
    rows = df.select(to_base_currency("a", "c", DEFAULT_RATES).alias("mean_input"),
                     to_base_or_zero("a", "c", DEFAULT_RATES).alias("sum_input")).collect()
    assert [r.mean_input for r in rows] == [Decimal("379.0000"), Decimal("100.0000"), None]
    assert [r.sum_input for r in rows] == [Decimal("379.0000"), Decimal("100.0000"), Decimal("0")]


def test_tiers(spark):
    got = one_column(spark, [19, 20, 26, 27], "int", lambda c: assign_tier(c, DEFAULT_RFM))
    assert got == ["1. Bajo", "2. Medio", "2. Medio", "3. Alto"]


def test_decode_code_page_1252(spark):
    df = spark.createDataFrame([(bytes([0xD1, 0x80, 0xD3, 0x22, 0x41, 0x3B]),)], "b binary")
    assert df.select(decode_cp1252("b")).first()[0] == 'Ñ€Ó"A;'


def test_split_keeps_empty_fields(spark):
    got = one_column(spark, ["a;;b;", ";", ""], "string", split_fields)
    assert got == [["a", "", "b", ""], ["", ""], [""]]


@pytest.mark.parametrize("text, expected", [
    ("31/01/2009", "2009-01-31"), ("5/3/2010", "2010-03-05"), (" 05/03/2010 ", "2010-03-05"),
    ("", "1900-01-01"), ("32/01/2010", None)])
def test_parse_day_month_year(spark, text, expected):
    got = one_column(spark, [text], "string", parse_dmy)[0]
    assert (got.isoformat() if got else None) == expected
