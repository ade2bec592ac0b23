"""Column-level functions: cleansing, banding, currency and decoding expressions."""

from premiumlake.functions.bands import (
    age_band_id,
    age_band_label,
    assign_tier,
    channel_label,
    employment_label,
    generation,
    income_band_id,
    income_band_label,
    round_half_up,
    sex_label,
    to_base_currency,
    to_base_or_zero,
    weighted_score,
)
from premiumlake.functions.cleansing import (
    empty_if_null,
    first_char,
    is_blank,
    is_integer_text,
    is_number_text,
    normalize_code,
    pad_code,
    parse_number,
    repair_geo_code,
)
from premiumlake.functions.text import decode_cp1252, parse_dmy, split_fields

__all__ = [
    "age_band_id", "age_band_label", "assign_tier", "channel_label", "employment_label",
    "generation", "income_band_id", "income_band_label", "round_half_up", "sex_label",
    "to_base_currency", "to_base_or_zero", "weighted_score",
    "empty_if_null", "first_char", "is_blank", "is_integer_text", "is_number_text",
    "normalize_code", "pad_code", "parse_number", "repair_geo_code",
    "decode_cp1252", "parse_dmy", "split_fields",
]
