"""Token files: a corpus as Simple-8b coded ids in ascending document order.

A token file is a Parquet file whose rows are segments of neighbouring documents, with
columns ``shard``, ``segment``, ``docs``, ``lengths`` (ids of each document) and the binary
``words``, ``starts`` (first word of each block) and ``escaped``, all little-endian 64-bit.
Spark's committed writer makes the files, so a lost executor leaves no half-written one.

A null text has only its end id. Null ids sort first; rows that share an id stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import simple8b
from tidewater.llm.frames import columns, in_pieces
from tidewater.llm.tokens import TextEncoder


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every text, append ``end_id`` and write the ids under ``path``."""
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = TextEncoder(shared.value), TaskContext.get().partitionId()
        for segment, batch in enumerate(in_pieces(batches)):
            ids, texts = columns(batch, "doc", "text")
            tokens, lengths = encoder.encode(texts.to_pylist(), end_id)
            coded = [x.astype("<u8").tobytes() for x in simple8b.encode(tokens, lengths)]
            one = [pa.array([0, x]) for x in (len(ids), len(ids))]
            yield pa.record_batch(
                [pa.array([shard]), pa.array([segment]), pa.ListArray.from_arrays(one[0].cast(pa.int32()), ids), pa.ListArray.from_arrays(one[1].cast(pa.int32()), pa.array(lengths)), *(pa.array([x], pa.binary()) for x in coded)],
                ["shard", "segment", "docs", "lengths", "words", "starts", "escaped"],
            )

    ordered = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).repartitionByRange("doc").sortWithinPartitions("doc")
    rows = ordered.mapInArrow(run, f"shard long, segment long, docs array<{kind}>, lengths array<long>, words binary, starts binary, escaped binary")
    rows.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: (doc_id, shard, place, ids), ids as little-endian uint32."""
    files = spark.read.parquet(path)
    kind = files.schema["docs"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, segment, docs, lengths, words, escaped = (x[row] for x in columns(batch, "shard", "segment", "docs", "lengths", "words", "escaped"))
                ids = simple8b.decode(*(np.frombuffer(x.as_py(), "<u8") for x in (words, escaped))).astype("<u4")
                ends = np.concatenate(([0], np.cumsum(np.asarray(lengths.values)))) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)])
                place = (segment.as_py() << 32) + np.arange(len(packed))
                yield pa.record_batch([docs.values, pa.array(np.full(len(packed), shard.as_py())), pa.array(place), packed], ["doc_id", "shard", "place", "ids"])

    return files.mapInArrow(run, f"doc_id {kind}, shard long, place long, ids binary")


def shard_totals(spark: SparkSession, path: str) -> DataFrame:
    """Ids in each shard, from the lengths alone, so that no ids are decoded for it."""
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    return spark.read.parquet(path).groupBy("shard").agg(F.sum(ids).alias("total"))


def with_starts(rows: DataFrame, size: str, totals: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before each, from rows with their ``size``."""
    # One row for each file: few enough for a single ordered pass.
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    inside = F.sum(size).over(Window.partitionBy("shard").orderBy("place")) - F.col(size)
    return rows.withColumn("inside", inside).join(before, "shard").withColumn("start", F.col("before") + F.col("inside"))
