"""Conforming rows to a declared table: types, defaults, NOT NULL, lengths and allowed values.

Stored tables are plain Parquet, so the constraints a database would enforce on write are
applied here: every row is either typed and accepted, or rejected with the first broken
rule. Accepted plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: str
    nullable: bool = True
    max_length: int | None = None
    default: object | None = None
    allowed: Sequence[object] = field(default_factory=tuple)


def conform_to_table(df: DataFrame, spec: Sequence[ColumnSpec]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the declared types and column order, rejected rows with a reason).

    A value that does not convert to its type is an error rather than a silent NULL;
    a missing value takes the column default first, then NOT NULL is checked.
    """
    typed, checks = [], []
    for c in spec:
        raw = F.col(c.name) if c.name in df.columns else F.lit(None)
        value = raw.try_cast(c.dtype)
        if c.default is not None:
            value = F.coalesce(value, F.lit(c.default).cast(c.dtype))
        typed.append(value.alias(c.name))
        checks.append(F.when(raw.isNotNull() & raw.try_cast(c.dtype).isNull(), F.lit(f"{c.name}: not {c.dtype}")))
        if not c.nullable:
            checks.append(F.when(value.isNull(), F.lit(f"{c.name}: NULL")))
        if c.max_length is not None:
            checks.append(F.when(F.length(value.cast("string")) > c.max_length, F.lit(f"{c.name}: longer than {c.max_length}")))
        if c.allowed:
            checks.append(F.when(value.isNotNull() & ~value.isin(list(c.allowed)), F.lit(f"{c.name}: not allowed")))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    rows = df.select(*typed, reason.alias("_reject_reason"), *[F.col(c).alias(f"_raw_{c}") for c in df.columns])
    accepted = rows.filter(F.col("_reject_reason").isNull()).select(*[c.name for c in spec])
    rejected = rows.filter(F.col("_reject_reason").isNotNull()).select(
        *[F.col(f"_raw_{c}").alias(c) for c in df.columns], F.col("_reject_reason").alias("reject_reason")
    )
    return accepted, rejected


# The customs trade-by-country fact as declared (key columns NOT NULL, an IMPORT/EXPORT enum).
TRADE_BY_COUNTRY = [
    ColumnSpec("period_date", "date", nullable=False),
    ColumnSpec("period_year", "int", nullable=False),
    ColumnSpec("period_month", "int", nullable=False),
    ColumnSpec("trade_type", "string", nullable=False, allowed=("IMPORT", "EXPORT")),
    ColumnSpec("country_code", "string", nullable=False, max_length=10),
    ColumnSpec("hs_code", "string", nullable=False, max_length=8),
    ColumnSpec("stat_code", "string", nullable=False, max_length=3),
    ColumnSpec("unit_code", "string", max_length=10, default=""),
    ColumnSpec("quantity", "decimal(18,4)"),
    ColumnSpec("value_thb", "decimal(20,2)", nullable=False, default=0),
]
