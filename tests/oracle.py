"""Compare a Spark job with a DuckDB statement over the same Parquet folder, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    got = rows_of(spark_df.collect())
    want = rows_of(con.execute(sql).fetchall())
    return got, want


def _close(a: tuple, b: tuple) -> bool:
    """Rows equal, with doubles (already cut to 9 significant digits) compared at a relative tolerance of 1e-7."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 1e-7 * max(1.0, abs(x), abs(y)):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, folder: str, sql: str) -> None:
    con = duck(folder)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c[0] for c in cols] == spark_df.columns, (spark_df.columns, [c[0] for c in cols])
    got, want = compare(spark_df, con, sql)
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    # rows that differ only in the last digits of a double are matched pairwise
    for m in list(missing):
        match = next((e for e in extra if _close(m, e)), None)
        if match is not None:
            missing.remove(m)
            extra.remove(match)
    assert not missing and not extra, f"missing {len(missing)} e.g. {missing[:3]}; extra {len(extra)} e.g. {extra[:3]}"
