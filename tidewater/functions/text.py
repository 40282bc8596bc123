"""Text cleaning expressions: trimming, null tokens, key normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for "no value" in the price and customs feeds (compared lower-cased).
NULL_TOKENS = ("nan", "none", "null", "n/a")
# The export feeds and the country master do not treat "n/a" as missing.
NULL_TOKENS_NO_NA = ("nan", "none", "null")

# Every Unicode white-space character (what Python's str.strip removes): ASCII controls
# tab to carriage return, the file/group/record/unit separators, space, next line,
# no-break space, ogham space, the en-quad to hair spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Trim every kind of Unicode white space from both ends (no regex; codegen-friendly)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def clean_text(c: str | Column, max_len: int | None = None, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Strip; NULL when empty or a null token in any case; cut to ``max_len`` characters."""
    s = strip(c)
    toks = list(tokens)
    bad = s == ""
    if toks:
        bad = bad | F.lower(s).isin(toks)
    out = F.when(bad, F.lit(None).cast("string")).otherwise(s)
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def clean_key(c: str | Column, max_len: int | None = None, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """A cleaned text key, upper-cased (product ids, country and currency codes)."""
    out = F.upper(clean_text(c, None, tokens))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def blank_to_null(c: str | Column) -> Column:
    """Strip and turn an empty string into NULL, with no null tokens."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
