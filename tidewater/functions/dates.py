"""Date parsing for the feeds' mixed formats, Buddhist-era years and monthly periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.numbers import parse_decimal
from tidewater.functions.text import clean_text, col_of, strip

# Buddhist Era = Common Era + 543.
BE_OFFSET = 543

# Thai month abbreviations, January to December, as the price portal writes them.
THAI_MONTHS = ["ม.ค.", "ก.พ.", "มี.ค.", "เม.ย.", "พ.ค.", "มิ.ย.", "ก.ค.", "ส.ค.", "ก.ย.", "ต.ค.", "พ.ย.", "ธ.ค."]

# Day-first and year-first layouts the historical price files mix; single letters take
# one or two digits, and impossible dates (Feb 31) do not parse.
PRICE_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "yyyy/M/d", "d-M-yyyy")


def try_date(c: Column, fmt: str) -> Column:
    return F.try_to_date(c, fmt)


def parse_mixed_date(c: str | Column, formats: tuple[str, ...] = PRICE_DATE_FORMATS) -> Column:
    """Strip, cut at the first 'T' or space, then try each layout in turn."""
    s = F.split(strip(c), "[T ]", 2).getItem(0)
    return F.coalesce(*[try_date(s, f) for f in formats])


def parse_mdy(c: str | Column) -> Column:
    """Month/day/year with one- or two-digit month and day (exchange-rate history)."""
    return try_date(strip(c), "M/d/yyyy")


def parse_dmy(c: str | Column) -> Column:
    """Day/month/year with one- or two-digit day and month (monthly rate files)."""
    return try_date(strip(c), "d/M/yyyy")


def parse_iso_prefix(c: str | Column) -> Column:
    """The first 10 characters of the stripped text read as year-month-day."""
    return try_date(F.substring(strip(c), 1, 10), "yyyy-M-d")


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, NULL when the parts do not form a real date."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, try_date(text, "yyyy-MM-dd"))


def thai_date(c: str | Column) -> Column:
    """'1 ก.ย. 2569' -> 2026-09-01: day, Thai month abbreviation, Buddhist year."""
    parts = F.split(strip(c), r"(?U)\s+")
    day = parts.getItem(0).try_cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in THAI_MONTHS]), parts.getItem(1)).cast("int")
    year = parts.getItem(2).try_cast("int") - BE_OFFSET
    return F.when(F.size(parts) == 3, safe_date(year, F.when(month > 0, month), day))


def buddhist_label(c: str | Column) -> Column:
    """2026-09-01 -> '01/09/2569' (day/month/Buddhist year)."""
    d = col_of(c)
    return F.format_string("%02d/%02d/%04d", F.dayofmonth(d), F.month(d), F.year(d) + BE_OFFSET)


def period_year(c: str | Column) -> Column:
    """Customs year text: a number ('2568.0' allowed), truncated; Buddhist years above 2400 lose 543."""
    y = parse_decimal(clean_text(c), commas=False).try_cast("int")
    return F.when(y > 2400, y - BE_OFFSET).otherwise(y)


def period_month(c: str | Column) -> Column:
    """Customs month text: a number, truncated; a missing month means January."""
    txt = clean_text(c)
    m = parse_decimal(txt, commas=False).try_cast("int")
    return F.when(txt.isNull(), F.lit(1)).otherwise(m)


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); NULL when the parts are out of range (checked before
    ``make_date`` runs, which raises on bad parts under ANSI mode)."""
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))
