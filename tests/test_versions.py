"""Comparing stored versions: against plain multisets, and without opening equal branches."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators import merge, storage, versions
from tidewater.plans import customs, history

SCHEMA = "year int, name string, other string, n int"
OLD = [(1, "a", None, 1), (1, "a", None, 1), (2, "b", "x", 2), (3, "c", None, None), (4, "gone", "x", 1), (9, "same", "x", 1), (9, None, None, None)]
# Year 1 has one copy less; in year 3 a value moved to the other column; year 5 is new.
NEW = [(1, "a", None, 1), (2, "b", "x", 2), (3, None, "c", None), (5, "new", "x", 1), (9, None, None, None), (9, "same", "x", 1)]


def counts(df, names):
    return {tuple(r[n] for n in names): r["copies"] for r in df.collect()}


def difference(old, new):
    total = Counter(new)
    total.subtract(Counter(old))
    return {row: n for row, n in total.items() if n}


def test_changed_rows(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("old", "new", "none")]
    for path, rows in zip(paths, (OLD, NEW, []), strict=True):
        versions.store_version(spark, spark.createDataFrame(rows, SCHEMA), path, ["year"])
    assert {r["year"] for r in versions.changed_branches(spark, *paths[:2], ["year"]).collect()} == {1, 3, 4, 5}
    names = ["year", "name", "other", "n"]
    assert counts(versions.changed_rows(spark, *paths[:2], ["year"]), names) == difference(OLD, NEW)
    assert versions.changed_rows(spark, paths[0], paths[0], ["year"]).count() == 0


def test_equal_branches_are_not_opened(spark, tmp_path):
    """The files of an equal branch are spoilt on purpose; reading one would fail."""
    paths = [str(tmp_path / name) for name in ("old", "new")]
    for path, rows in zip(paths, (OLD, NEW), strict=True):
        versions.store_version(spark, spark.createDataFrame(rows, SCHEMA), path, ["year"])
        for file in (tmp_path / os.path.basename(path) / "rows" / "year=9").glob("*part-*"):
            file.write_bytes(b"spoilt" * 100)
    assert len(versions.changed_rows(spark, *paths, ["year"]).collect()) == len(difference(OLD, NEW))


def test_merge_reads_only_the_partitions_of_its_batch(spark, tmp_path):
    """The file of the other partition is spoilt on purpose; reading it would fail."""
    path = str(tmp_path / "t")
    storage.write_table(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "year int, name string, n int"), path, ["year"])
    for file in (tmp_path / "t" / "year=2").glob("*part-*"):
        file.write_bytes(b"spoilt" * 100)
    batch = spark.createDataFrame([(1, "a", 5), (1, "c", 6)], "year int, name string, n int")
    storage.merge_into(spark, path, batch, ["year"], lambda old, new: merge.upsert_overwrite(old, new, ["year", "name"], ["n"], ["n"]))
    stored = spark.read.schema("name string, n int, year int").parquet(path).where("year = 1")
    assert {tuple(r) for r in stored.collect()} == {("a", 5, 1), ("c", 6, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_newest_delivery(spark, root, folder):
    mapped = customs.load_mapped_lines(spark, os.path.join(root, folder))
    newest = max(r[0] for r in mapped.select(F.to_date("landed_at")).distinct().collect() if r[0])
    found = history.delivery_changes(spark, mapped)
    names = [c for c in found.columns if c != "copies"]
    before, after = ([tuple(r) for r in customs.restate(lines).select(*names).collect()] for lines in (mapped.where(F.to_date("landed_at") < F.lit(newest)), mapped))
    assert counts(found, names) == difference(before, after) != {}
