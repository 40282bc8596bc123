"""Table maintenance as pure functions: (stored table, incoming batch) -> new table.

Parquet has no row-level UPDATE/DELETE, so every load is expressed as a join that
produces the complete new content of the touched keys; ``storage`` then rewrites only
the partitions that changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.pick import first_per_key, last_non_null_per_column, last_per_key

_NEW = "_incoming_"
_HIT = "_incoming_present"


def _defaults(target: DataFrame, defaults: Mapping[str, object] | None, name: str) -> Column:
    dtype = target.schema[name].dataType
    if defaults and name in defaults:
        return F.lit(defaults[name]).cast(dtype)
    return F.lit(None).cast(dtype)


def upsert_overwrite(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Sequence[str | Column],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Insert new keys; on a match overwrite ``update_cols`` even with NULL.

    The last batch row per key (by ``order``) wins. Columns not listed survive on matched
    keys and take ``defaults`` (else NULL) on inserted keys.
    """
    incoming = last_per_key(batch, keys, order, values=list(update_cols))
    incoming = incoming.select(*keys, *[F.col(c).alias(_NEW + c) for c in update_cols]).withColumn(_HIT, F.lit(True))
    joined = target.withColumn("_stored_present", F.lit(True)).join(incoming, list(keys), "full_outer")
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in update_cols:
            out.append(F.when(F.col(_HIT), F.col(_NEW + name)).otherwise(F.col(name)).cast(target.schema[name].dataType).alias(name))
        else:
            out.append(F.when(F.col("_stored_present"), F.col(name)).otherwise(_defaults(target, defaults, name)).alias(name))
    return joined.select(*out)


def upsert_coalesce(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Sequence[str | Column],
    insert_filter: Column | None = None,
) -> DataFrame:
    """Like ``upsert_overwrite`` but an incoming NULL keeps the stored value.

    Per key and column the last non-NULL incoming value is used. ``insert_filter`` (over
    the merged incoming columns) decides which new keys may be inserted.
    """
    incoming = last_non_null_per_column(batch, keys, order, update_cols)
    if insert_filter is not None:
        incoming = incoming.withColumn("_may_insert", insert_filter)
    else:
        incoming = incoming.withColumn("_may_insert", F.lit(True))
    incoming = incoming.select(*keys, "_may_insert", *[F.col(c).alias(_NEW + c) for c in update_cols]).withColumn(_HIT, F.lit(True))
    joined = target.withColumn("_stored_present", F.lit(True)).join(incoming, list(keys), "full_outer")
    joined = joined.filter(F.col("_stored_present") | F.col("_may_insert"))
    out = []
    for name in target.columns:
        if name in keys:
            out.append(F.col(name))
        elif name in update_cols:
            out.append(F.coalesce(F.col(_NEW + name), F.col(name)).cast(target.schema[name].dataType).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Add batch keys the target lacks (first duplicate wins); stored rows never change."""
    fresh = first_per_key(batch, keys, order, values=[c for c in target.columns if c not in keys])
    fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def add_missing_columns(df: DataFrame, declared: Sequence[tuple[str, str]], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Bring a stored table up to a declared column list, in declared order.

    Present columns are kept as stored (cast to the declared type); missing ones are
    added as NULL or their default.
    """
    out = []
    for name, dtype in declared:
        if name in df.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        elif defaults and name in defaults:
            out.append(F.lit(defaults[name]).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def null_safe_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct members where NULL is a value of its own (grouping treats NULLs as equal)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).drop("_n")


def is_void(measures: Sequence[str]) -> Column:
    """True where all measures are zero, or all are NULL; any nonzero (even negative) is not void."""
    all_zero, all_null = F.lit(True), F.lit(True)
    for m in measures:
        all_zero = all_zero & F.coalesce(F.col(m) == 0, F.lit(False))
        all_null = all_null & F.col(m).isNull()
    return all_zero | all_null


def purge_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows whose measures are all zero, or all NULL."""
    return df.filter(~is_void(measures))


def with_surrogate_ids(new_members: DataFrame, order: Sequence[str | Column], id_col: str, start_after: Column | int = 0) -> DataFrame:
    """Number members 1, 2, ... (after ``start_after``) in ``order``.

    Member lists are dimension-sized; the numbering is a global ``row_number`` over the
    distinct members only, never over facts.
    """
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(o) if isinstance(o, str) else o for o in order])
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return new_members.withColumn(id_col, (F.row_number().over(w) + base).cast("bigint"))
