"""Banding, generation, tier and currency expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from premiumlake.config import (
    AGE_BANDS,
    CHANNEL_MEMBERS,
    EMPLOYMENT_MEMBERS,
    GENERATIONS,
    INCOME_BANDS,
    SEX_MEMBERS,
    UNKNOWN_GENERATION,
    BandSpec,
    Rates,
    RfmConfig,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def band_id(col: Column | str, spec: BandSpec, first_when) -> Column:
    """Band id of a value: ``first_when(value)`` selects the first band, then
    inclusive upper limits in ascending order, the last band being open."""
    c = _c(col)
    expr = F.when(first_when(c), F.lit(spec.first.band_id))
    for band in spec.bands:
        if band.upper is None:
            return expr.otherwise(F.lit(band.band_id))
        expr = expr.when(c <= F.lit(band.upper), F.lit(band.band_id))
    return expr


def age_band_id(age: Column | str) -> Column:
    """NULL or below 1 is band 1, then inclusive limits 25, 30, ..., 65, then 11."""
    return band_id(age, AGE_BANDS, lambda c: c.isNull() | (c < 1))


def income_band_id(income: Column | str) -> Column:
    """NULL or 0 is band 1, then inclusive limits 1000 ... 10000 (negatives in band 2), then 7."""
    return band_id(income, INCOME_BANDS, lambda c: c.isNull() | (c == 0))


def _label_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def band_label(band: Column | str, spec: BandSpec) -> Column:
    pairs = [(spec.first.band_id, spec.first.label)] + [(b.band_id, b.label) for b in spec.bands]
    return F.element_at(_label_map(pairs), _c(band))


def age_band_label(band: Column | str) -> Column:
    return band_label(band, AGE_BANDS)


def income_band_label(band: Column | str) -> Column:
    return band_label(band, INCOME_BANDS)


def sex_label(code: Column | str) -> Column:
    return F.element_at(_label_map(SEX_MEMBERS), _c(code))


def employment_label(code: Column | str) -> Column:
    return F.element_at(_label_map(EMPLOYMENT_MEMBERS), _c(code))


def channel_label(code: Column | str) -> Column:
    return F.element_at(_label_map(CHANNEL_MEMBERS), _c(code))


def generation(age: Column | str) -> Column:
    """Generation label from the age in whole years; unknown when NULL or out of range."""
    c = _c(age)
    expr = None
    for lo, hi, label in GENERATIONS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_GENERATION))


def conversion_rate(currency: Column | str, rates: Rates) -> Column:
    """Rate to the base currency, NULL for a currency without a rate."""
    c = _c(currency)
    expr = None
    for code, rate in rates.to_base:
        r = F.lit(rate).cast("decimal(10,4)")
        expr = F.when(c == code, r) if expr is None else expr.when(c == code, r)
    return expr


def to_base_currency(amount: Column | str, currency: Column | str, rates: Rates) -> Column:
    """Amount in soles; NULL for a currency without a rate (left out of means)."""
    return _c(amount) * conversion_rate(currency, rates)


def to_base_or_zero(amount: Column | str, currency: Column | str, rates: Rates) -> Column:
    """Amount in soles; 0 for a currency without a rate (adds nothing to sums)."""
    return F.coalesce(to_base_currency(amount, currency, rates),
                      F.lit(0).cast("decimal(10,4)"))


def weighted_score(r: Column | str, f: Column | str, m: Column | str, weights=(1, 2, 3)) -> Column:
    wr, wf, wm = weights
    return _c(r) * wr + _c(f) * wf + _c(m) * wm


def assign_tier(score: Column | str, config: RfmConfig) -> Column:
    """Score below the first cut is the low tier, below the second the middle one, else high."""
    low, mid, high = config.tiers
    lo_cut, hi_cut = config.cuts
    s = _c(score)
    return F.when(s < lo_cut, F.lit(low)).when(s < hi_cut, F.lit(mid)).otherwise(F.lit(high))


def round_half_up(col: Column | str, scale: int = 2, data_type: str = "decimal(18,2)") -> Column:
    """Decimal rounding half away from zero, as business reports round money."""
    return F.round(_c(col), scale).cast(data_type)
