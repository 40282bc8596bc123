"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.operators.storage import stage


def with_known_size(df: DataFrame) -> DataFrame:
    """Store a side that is expected to be small, so that Spark knows its size in bytes.

    Spark then broadcasts it if it is under the session's limit and shuffles it otherwise.
    """
    return stage(df.sparkSession, df, "join-side")
