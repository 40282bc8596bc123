"""Stored tables as partitioned Parquet folders, maintained without row-level DML.

Every rewrite is staged: the new content of the touched partitions is first written to a
fresh folder (which also cuts the lineage back to the table being rewritten), then copied
over the table with dynamic partition overwrite, so untouched partitions are never read
or written and no job ever overwrites a path its own plan still scans.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_run_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a Parquet table at ``path``; any other read error is raised."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(spark: SparkSession, df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder under the work root and read it back."""
    path = new_run_dir(spark, label)
    write_table(df, path, partition_by)
    # The schema is given so an empty stage (nothing to rewrite) reads back as no rows.
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(spark: SparkSession, new_content: DataFrame, path: str, partition_by: Sequence[str], emptied: DataFrame | None = None) -> None:
    """Replace exactly the partitions present in ``new_content`` (staged first).

    ``emptied`` lists partition values whose new content is empty; each is overwritten
    with an empty file so stale rows disappear (dynamic overwrite alone would keep them).
    """
    staged = stage(spark, new_content, "staged", partition_by)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    if emptied is not None:
        schema_df = staged.drop(*partition_by).limit(0)
        for row in emptied.collect():  # partition values only: at most one row per period
            sub = "/".join(f"{c}={row[c]}" for c in partition_by)
            schema_df.write.mode("overwrite").parquet(os.path.join(path, sub))


def only_partitions(stored: DataFrame, listed: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of the stored partitions that ``listed`` names, one row for each partition.

    Spark prunes partitions by a joined side only if that side has a comparison in a filter;
    without one it would scan the whole table. The list is stored, so that it is small and
    of known size when the scan is planned.
    """
    values = stage(stored.sparkSession, listed.select(*partition_by).withColumn("_listed", F.lit(1)), "partitions")
    return stored.join(values.where("_listed = 1"), list(partition_by), "left_semi")


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    partition_by: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    empty: DataFrame | None = None,
) -> None:
    """Merge a batch into the stored table, rewriting only the partitions it touches.

    The stored side is restricted to the batch's partition values; ``merge(stored_slice, batch)`` returns the complete
    new content of those partitions. ``empty`` (a DataFrame with the table's schema and no
    rows) lets the first merge create the table.
    """
    if not table_exists(spark, path):
        if empty is None:
            raise ValueError(f"no table at {path} and no empty schema to create it")
        write_table(merge(empty, batch), path, partition_by)
        return
    stored = spark.read.parquet(path)
    scoped = only_partitions(stored, batch.select(*partition_by).distinct(), partition_by)
    overwrite_partitions(spark, merge(scoped, batch), path, partition_by)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows (audit entries, failure ledger lines) to a stored table."""
    write_table(df, path, partition_by, mode="append")


def compact(spark: SparkSession, source: str, target: str, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Rewrite a table into a new folder with fewer, sorted files; rows are unchanged.

    Spark puts small table partitions together in one task and splits large ones, so the
    number of files follows the data's size; the source folder is only read.
    """
    if os.path.abspath(source) == os.path.abspath(target):
        raise ValueError("compaction writes a new folder; it never overwrites the table it reads")
    df = spark.read.parquet(source)
    out = df.hint("rebalance", *[F.col(c) for c in partition_by]).sortWithinPartitions(*partition_by, *sort_by)
    write_table(out, target, partition_by)
    return spark.read.parquet(target)


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files the table's scan would read (file listing only, no data)."""
    return len(spark.read.parquet(path).inputFiles())
