"""Numeric text parsing. Text is cast straight to decimal (never through double)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import strip

# Wide enough for any feed value; the final scale is applied afterwards.
WIDE = "decimal(38,10)"


def parse_decimal(c: str | Column, commas: bool = True) -> Column:
    """Stripped text as an exact decimal; NULL when not a number.

    With ``commas`` thousands separators are removed first; without, a comma makes the
    text invalid (the price feed's rule).
    """
    s = strip(c)
    if commas:
        s = F.regexp_replace(s, ",", "")
    return s.try_cast(WIDE)


def to_scale(c: Column, precision: int, scale: int, half_even: bool = True) -> Column:
    """Round to ``scale`` places (half-even by default) and fix the decimal type."""
    rounded = F.bround(c, scale) if half_even else F.round(c, scale)
    return rounded.try_cast(f"decimal({precision},{scale})")


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double: the exact decimal sum divided once by the
    count, so it does not depend on summation order (NULL when there are no values)."""
    col = F.col(c) if isinstance(c, str) else c
    n = F.count(col)
    return F.when(n > 0, F.sum(col).cast("double") / n)


def parse_int(c: str | Column) -> Column:
    """Text read as a number and truncated to an integer ('2568.0' gives 2568)."""
    return parse_decimal(c, commas=False).try_cast("int")
