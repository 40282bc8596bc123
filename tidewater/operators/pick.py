"""Deterministic first/last row per key.

Winners are chosen with ``min_by``/``max_by`` over an explicit ordering struct inside a
hash aggregate, so a hot key is combined map-side (partial aggregation) instead of being
sorted in one task, and the result never depends on partitioning. ``first()`` and
``dropDuplicates(subset)`` are never used to pick winners.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str] | None, last: bool) -> DataFrame:
    vals = [c for c in df.columns if c not in keys] if values is None else list(values)
    chooser = F.max_by if last else F.min_by
    winner = chooser(F.struct(*[F.col(v) for v in vals]), F.struct(*_cols(order))).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{v}").alias(v) for v in vals])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    return _pick(df, keys, order, values, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order``."""
    return _pick(df, keys, order, values, last=True)


def last_non_null_per_column(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """Per key and per column independently, the value of the latest row where it is not NULL.

    The ordering key is NULLed where the value is NULL so ``max_by`` skips those rows.
    """
    ordering = F.struct(*_cols(order))
    aggs = [F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordering)).alias(v) for v in values]
    return df.groupBy(*keys).agg(*aggs)


# Room for any line number below a file's rank: more than a long can count.
LINES_OF_A_FILE = Decimal(10**19)


def with_arrival_ordinal(df: DataFrame, file_col: str = "source_file", line_col: str = "line_no", name: str = "ord") -> DataFrame:
    """Add a numeric arrival ordinal: the rank of the file name, then the line.

    Ordering winners by one number instead of a (file, line) struct keeps ``min_by`` /
    ``max_by`` buffers fixed-width, so Spark aggregates with a hash map (with map-side
    combine) instead of sorting. The file ranking runs over distinct file names only.
    """
    files = df.select(F.col(file_col).alias("_file")).distinct()
    ranked = with_known_size(files.withColumn("_file_rank", F.row_number().over(Window.orderBy(F.col("_file").asc_nulls_first())).cast("decimal(18,0)")))
    out = df.join(ranked, F.col(file_col).eqNullSafe(F.col("_file")), "left").drop("_file")
    return out.withColumn(name, F.col("_file_rank") * F.lit(LINES_OF_A_FILE) + F.coalesce(F.col(line_col).cast("long"), F.lit(0))).drop("_file_rank")


def last_per_key_by_number(df: DataFrame, keys: Sequence[str], ord_col: str, values: Sequence[str]) -> DataFrame:
    """Last row per key by a numeric ordinal, one ``max_by`` per column (the same ordinal
    picks the same row); stays a hash aggregate when the values are fixed-width."""
    return df.groupBy(*keys).agg(*[F.max_by(F.col(v), F.col(ord_col)).alias(v) for v in values])
