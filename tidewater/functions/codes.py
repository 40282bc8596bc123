"""Tariff and other code normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col_of, strip


def pad_code(c: str | Column, length: int) -> Column:
    """Customs rule: text before the first '.', digits only, zero-padded, first ``length`` kept.

    A NULL code becomes all zeros.
    """
    digits = F.regexp_replace(F.substring_index(F.coalesce(col_of(c), F.lit("")), ".", 1), "[^0-9]", "")
    return F.lpad(digits, length, "0")


def zero_fill(c: str | Column, length: int) -> Column:
    """Export rule: strip and left-pad with zeros to ``length``, never cutting a longer code."""
    s = strip(c)
    return F.when(F.length(s) >= length, s).otherwise(F.lpad(s, length, "0"))


def zero_fill_cut(c: str | Column, length: int) -> Column:
    """Strip, left-pad with zeros and keep the first ``length`` characters."""
    return F.substring(zero_fill(c, length), 1, length)


def hs_prefix(c: str | Column, digits: int) -> Column:
    """The first ``digits`` characters of an 11-digit tariff code (levels 2, 4, 8)."""
    return F.substring(col_of(c), 1, digits)


def hs_stat_code(c: str | Column) -> Column:
    """Digits 9-11 of an 11-digit tariff code."""
    return F.substring(col_of(c), 9, 3)
