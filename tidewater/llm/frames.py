"""Shared helpers of the corpus operators: reading, staging and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Characters (or bytes) of text that a Python worker handles at once.
BATCH_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_pieces(batches: Iterator[pa.RecordBatch], size_of: str = "text", most: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``most`` bytes of the column ``size_of``.

    A row is never cut, so a very long text makes a piece of its own.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(size_of))
        sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType, size_of: str = "text") -> DataFrame:
    """Apply ``step`` to every piece of every partition; the result has the given schema."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in in_pieces(batches, size_of):
            out = step(piece)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def columns(batch: pa.RecordBatch, *names: str) -> Sequence[pa.Array]:
    return [batch.column(batch.schema.get_field_index(n)) for n in names]


def spans(counts: np.ndarray) -> np.ndarray:
    """Start of each run when runs of the given lengths lie end to end."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64) if len(counts) else np.zeros(0, np.int64)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; an empty run sums to zero."""
    total = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    starts = spans(counts)
    return total[starts + counts] - total[starts]
