"""A worked RFM example with exact answers, on a fact built by the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from premiumlake.config import DEFAULT_RFM
from premiumlake.operators import profile, rfm
from premiumlake.operators.warehouse import FACT_COLUMNS

ROWS = [
    # customer, period, sex, signup date, currency, channel, total premium
    ("K1", "201010", "M", "31/01/2009", "PEN", "01", "100.00"),
    ("K1", "201011", "M", "01/12/2010", "USD", "02", "100.00"),
    ("K1", "201011", "M", "01/12/2010", "PEN", "03", "50.00"),
    ("K2", "201011", "F", "15/06/2010", "EUR", "01", "80.00"),
    ("K3", "201011", "F", "15/06/2010", "PEN", "03", "20.00"),
    ("K3", "201011", "F", "15/06/2010", "PEN", "02", "25.00"),
    ("K4", "201009", "M", "01/01/2010", "USD", "02", "10.00"),
    ("K5", "201011", "F", "31/12/2010", "PEN", "01", "150.00"),
    ("K6", "201011", "M", "01/01/2005", "PEN", "03", "5.00"),
    ("K7", "201011", "X", "01/01/2010", "PEN", "01", "9000.00"),
]


@pytest.fixture(scope="module")
def fact(spark):
    full = []
    for cid, period, sex, signup, cur, chan, prem in ROWS:
        row = dict.fromkeys(FACT_COLUMNS, "")
        row.update(customer_id=cid, period=period, sex=sex, signup_date=signup, currency=cur,
                   channel_code=chan, total_premium=Decimal(prem), age=30,
                   income=Decimal("0"), age_band_id=3, income_band_id=1,
                   total_insured_capital=Decimal("0"), total_commission=Decimal("0"), end_date=None)
        full.append(tuple(row[c] for c in FACT_COLUMNS))
    schema = ", ".join(
        f"{c} {'int' if c in ('age', 'age_band_id', 'income_band_id') else 'decimal(18,2)' if c in ('income', 'total_premium', 'total_insured_capital', 'total_commission') else 'string'}"
        for c in FACT_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_scores(fact):
    scores = {r.customer_id: r for r in rfm.rfm_scores(rfm.rfm_metrics(fact)).collect()}
    expected = {
        "K1": (31, 3, Decimal("176.33"), 4, 5, 5, 29, "3. Alto"),
        "K2": (200, 1, None, 2, 1, 1, 7, "1. Bajo"),
        "K3": (200, 2, Decimal("22.50"), 3, 4, 2, 17, "1. Bajo"),
        "K4": (365, 1, Decimal("37.90"), 1, 1, 3, 12, "1. Bajo"),
        "K5": (1, 1, Decimal("150.00"), 5, 2, 4, 21, "2. Medio"),
        "K6": (2191, 1, Decimal("5.00"), 1, 3, 1, 10, "1. Bajo"),
    }
    assert set(scores) == set(expected)
    for cid, exp in expected.items():
        r = scores[cid]
        assert (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.score,
                r.tier) == exp, cid


def test_summaries(fact):
    scores = rfm.rfm_scores(rfm.rfm_metrics(fact))
    tiers = [tuple(r) for r in rfm.tier_summary(scores).collect()]
    assert tiers == [("1. Bajo", 4, 66.67, 739, 1, Decimal("21.80")),
                     ("2. Medio", 1, 16.67, 1, 1, Decimal("150.00")),
                     ("3. Alto", 1, 16.67, 31, 3, Decimal("176.33"))]
    overall = tuple(rfm.overall_summary(scores).first())
    assert overall == (498, 1, Decimal("78.35"))


def test_latest_totals_and_channel(fact):
    got = {r.customer_id: (r.total_premium, r.channel_code)
           for r in profile.latest_totals_and_channel(profile.latest_rows(fact)).collect()}
    assert got == {"K1": (Decimal("429.00"), "03"), "K2": (Decimal("0.00"), "01"),
                   "K3": (Decimal("45.00"), "02"), "K4": (Decimal("37.90"), "02"),
                   "K5": (Decimal("150.00"), "01"), "K6": (Decimal("5.00"), "03")}


def test_as_of_and_period_limit(fact):
    from dataclasses import replace
    cfg = replace(DEFAULT_RFM, as_of=date(2010, 11, 1), max_period="201010")
    got = {r.customer_id: r.recency for r in rfm.rfm_metrics(fact, cfg).collect()}
    assert got == {"K1": 639, "K4": 304}


def test_means_and_percentages_are_rounded_once(spark):
    # The mean is 12.34499975, just below the middle between two cents.
    premiums = spark.range(40_000).select(
        F.lit("K1").alias("customer_id"), F.lit("M").alias("sex"), F.lit("201011").alias("period"),
        F.lit("01/01/2010").alias("signup_date"), F.lit("PEN").alias("currency"),
        F.when(F.col("id") == 0, "12.33").when(F.col("id") % 2 == 0, "12.34").otherwise("12.35")
         .cast("decimal(18,2)").alias("total_premium"))
    assert rfm.rfm_metrics(premiums).first().monetary == Decimal("12.34")
    scores = premiums.select(F.col("total_premium").alias("monetary"), F.lit(1).alias("recency"),
                             F.lit(1).alias("frequency"), F.lit("t").alias("tier"))
    assert rfm.overall_summary(scores).first().monetary == Decimal("12.34")
    assert rfm.tier_summary(scores).first().monetary == Decimal("12.34")

    # 3,999,999 of 80,000,000,000 is 0.00499999875 percent.
    shares = spark.createDataFrame([(3_999_999, 80_000_000_000), (1, 20_000), (2, 3)], "part long, whole long")
    assert [r[0] for r in shares.select(rfm.percent_of("part", "whole")).collect()] == [0.0, 0.01, 66.67]
