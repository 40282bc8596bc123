"""Folders of CSV files whose headers vary: every file's columns are found by their names.

Records may hold line breaks, quotes and commas, in headers and cells alike. Each file is
read by one task from its first record on, so its header is known where its rows are; no
list of files passes through Spark's driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns that a file may have at most.
MOST_COLUMNS = 64


def plain_name(header: str | None) -> str:
    """A header without case, white space, quotes, commas and byte-order mark."""
    return re.sub(r"[\s,\"'﻿]+", "", header or "").lower()


def match_header(headers: Sequence[str | None], candidates: Sequence[str]) -> int | None:
    """Place of a column: a header that equals a candidate, else one that contains it.

    The first candidate that any header fits wins, then the first such header.
    """
    names, wanted = [plain_name(h) for h in headers], [plain_name(c) for c in candidates]
    for fits in (lambda name, c: name == c, lambda name, c: c in name):
        for candidate in wanted:
            for place, name in enumerate(names):
                if fits(name, candidate):
                    return place
    return None


def csv_records(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Rows (path, cell_0, cell_1, ...) of all records, headers too, of the CSV files below a folder.

    Files have fewer columns than are read. Spark handles a record without some of its columns
    as malformed, which takes far longer than reading it, unless columns are pruned: missing
    cells then are NULL. For this one column more is declared, which nothing reads.
    """
    cells = [f"cell_{i}" for i in range(MOST_COLUMNS)]
    reader = spark.read.schema(", ".join(f"{c} string" for c in [*cells, "unread"])).option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    reader = reader.options(header=False, multiLine=True, columnPruning=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **options)
    return reader.csv(folder).select(F.col("_metadata.file_path").alias("path"), *cells)


def folder_rows(spark: SparkSession, folder: str, spec: Mapping[str, Sequence[str]], required: Sequence[str] = ()) -> DataFrame:
    """Rows (path, line_no, one text column for each entry of ``spec``) of all CSV files below a folder.

    ``spec`` names the headers that each column may have, best first. A missing column reads
    NULL, and so does an empty cell; a missing ``required`` column stops the job with an error
    that names the file. ``line_no`` counts a file's records from 1.
    """

    def places_of(path: str, headers: list[str | None]) -> list[int | None]:
        places = {name: match_header(headers, candidates) for name, candidates in spec.items()}
        if missing := [name for name in required if places[name] is None]:
            raise ValueError(f"{path}: no column for {', '.join(missing)} among {[h for h in headers if h]}")
        return list(places.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, places, line = None, [], 0
        for batch in batches:
            starts = 0
            while starts < batch.num_rows:
                # Rows of a file follow each other; the first of a new one is its header.
                here = batch.column(0)[starts].as_py()
                if here != path:
                    path, places, line = here, places_of(here, [c[starts].as_py() for c in batch.columns[1:]]), 0
                    starts += 1
                rest = batch.slice(starts)
                others = np.flatnonzero(pc.not_equal(rest.column(0), path).to_numpy(zero_copy_only=False))
                rows = rest.slice(0, int(others[0]) if len(others) else rest.num_rows)
                if rows.num_rows:
                    texts = [pa.nulls(rows.num_rows, pa.string()) if at is None else rows.column(at + 1) for at in places]
                    yield pa.record_batch([rows.column(0), pa.array(np.arange(line + 1, line + 1 + rows.num_rows)), *texts], ["path", "line_no", *spec])
                line += rows.num_rows
                starts += rows.num_rows

    rows = csv_records(spark, folder).mapInArrow(run, ", ".join(["path string", "line_no long", *(f"{name} string" for name in spec)]))
    return rows.select("path", "line_no", *[F.nullif(name, F.lit("")).alias(name) for name in spec])


def dataset_rows(spark: SparkSession, folders: Mapping[str, str], spec: Mapping[str, Sequence[str]], required: Mapping[str, Sequence[str]], file_name: Callable[[Column], Column]) -> DataFrame:
    """Rows of the folder of each dataset, tagged with dataset and source file.

    ``required`` has the columns that a dataset's files must have, and ``file_name`` turns a
    file's path into the name by which the warehouse knows it.
    """
    out = None
    for dataset, folder in folders.items():
        rows = folder_rows(spark, folder, spec, required[dataset])
        part = rows.select(F.lit(dataset).alias("dataset_id"), file_name(F.col("path")).alias("source_file"), "line_no", *spec)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no datasets given")
    return out
