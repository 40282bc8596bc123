"""Comparing two stored versions of a table by reading only the parts that differ.

A version is stored in partitions, its branches, with a small table of their row counts and
checksums beside the rows. Branches with equal checksums hold the same rows in some order, so
a comparison never opens them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size
from tidewater.operators.storage import only_partitions, write_table

SUMS = ["n_rows", "sum_a", "sum_b"]


def branch_sums(rows: DataFrame, branch: Sequence[str]) -> DataFrame:
    """Row count and two sums of row hashes for each branch; the order of rows is no matter."""
    # A hash passes over NULLs, so it also takes which columns are NULL.
    cells = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    total = lambda *salt: F.sum(F.xxhash64(*salt, *cells).cast("decimal(20,0)"))
    return rows.groupBy(*branch).agg(F.count(F.lit(1)).alias("n_rows"), total().alias("sum_a"), total(F.lit(1)).alias("sum_b"))


def store_version(spark: SparkSession, rows: DataFrame, path: str, branch: Sequence[str]) -> None:
    """Store ``rows`` below ``path`` by the columns of ``branch``, which hold no NULL."""
    # Rows of a branch meet in few tasks, so it gets few files; large branches are split.
    write_table(rows.hint("rebalance", *[F.col(c) for c in branch]), os.path.join(path, "rows"), branch)
    stored = spark.read.schema(rows.schema).parquet(os.path.join(path, "rows"))
    write_table(branch_sums(stored.select(*rows.columns), branch), os.path.join(path, "sums"))


def changed_branches(spark: SparkSession, old: str, new: str, branch: Sequence[str]) -> DataFrame:
    """Branches that only one version has, or whose rows differ."""
    sides = [spark.read.parquet(os.path.join(path, "sums")) for path in (old, new)]
    both = sides[0].unionByName(sides[1]).groupBy(*branch, *SUMS).agg(F.count(F.lit(1)).alias("versions"))
    return both.where("versions = 1").select(*branch).distinct()


def changed_rows(spark: SparkSession, old: str, new: str, branch: Sequence[str]) -> DataFrame:
    """Rows that differ between two versions, with ``copies``: how many more the new one has.

    A row that the new version lacks has a negative number. NULLs are equal to each other.
    """
    changed = with_known_size(changed_branches(spark, old, new, branch))
    sides = [only_partitions(spark.read.parquet(os.path.join(path, "rows")), changed, branch).withColumn("copies", F.lit(sign)) for path, sign in ((old, -1), (new, 1))]
    names = [c for c in sides[0].columns if c != "copies"]
    return sides[0].unionByName(sides[1]).groupBy(*names).agg(F.sum("copies").alias("copies")).where("copies != 0")
