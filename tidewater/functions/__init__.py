"""Column expressions that clean and conform raw feed text, built only from Spark functions."""

from tidewater.functions.codes import hs_prefix, hs_stat_code, pad_code, zero_fill, zero_fill_cut
from tidewater.functions.dates import (
    THAI_MONTHS,
    buddhist_label,
    month_start,
    parse_dmy,
    parse_iso_prefix,
    parse_mdy,
    parse_mixed_date,
    period_month,
    period_year,
    safe_date,
    thai_date,
)
from tidewater.functions.numbers import parse_decimal, parse_int, to_scale
from tidewater.functions.text import NULL_TOKENS, NULL_TOKENS_NO_NA, blank_to_null, clean_key, clean_text, strip

__all__ = [
    "NULL_TOKENS", "NULL_TOKENS_NO_NA", "THAI_MONTHS", "blank_to_null", "buddhist_label", "clean_key",
    "clean_text", "hs_prefix", "hs_stat_code", "month_start", "pad_code", "parse_decimal", "parse_dmy",
    "parse_int", "parse_iso_prefix", "parse_mdy", "parse_mixed_date", "period_month", "period_year",
    "safe_date", "strip", "thai_date", "to_scale", "zero_fill", "zero_fill_cut",
]
