"""Removal of lines that recur across documents.

Each line becomes a row (hash, document, position). The rows are range-partitioned by hash
and document and sorted within partitions, so each task streams through them and flags
first occurrences with a constant amount of memory, however common a line is. Texts never
take part in that shuffle: the result is a compressed bitmap of kept lines per document.

A null or empty text is one empty line. Line keys ignore white space at the ends and the
case of A-Z. Rows without an id are left whole; rows that share an id count as one document
and share one bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.frames import columns, map_batches
from tidewater.operators.storage import stage

SPACES = b" \t\n\r\x0b\x0c"


def line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows (hash, doc, pos) of the lines whose key has at least ``min_chars`` characters."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = columns(batch, "doc", "text")
        hashes, counts, places = [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            keys = [x.strip(SPACES).lower() for x in (text or b"").split(b"\n")]
            found = [(i, xxhash.xxh3_64_intdigest(k)) for i, k in enumerate(keys) if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)]
            counts.append(len(found))
            places.extend(i for i, _ in found)
            hashes.extend(h for _, h in found)
        docs_of = ids.take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        return pa.record_batch([pa.array(np.array(hashes, np.uint64).view(np.int64)), docs_of, pa.array(places, pa.int32())], ["hash", "doc", "pos"])

    return map_batches(docs.where("doc is not null"), step, f"hash long, doc {docs.schema['doc'].dataType.simpleString()}, pos int")


def mark_first(rows: DataFrame) -> DataFrame:
    """Add ``first``: whether the row is its document's first with that hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, ids = columns(batch, "hash", "doc")
            same = np.zeros(batch.num_rows, bool)
            h = np.asarray(hashes)
            same[1:] = (h[1:] == h[:-1]) & np.asarray(pc.equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False), bool)
            same[0] = last == (hashes[0].as_py(), ids[0].as_py())
            last = (hashes[-1].as_py(), ids[-1].as_py())
            yield pa.record_batch([*batch.columns, pa.array(~same)], [*batch.schema.names, "first"])

    ordered = rows.repartitionByRange("hash", "doc").sortWithinPartitions("hash", "doc", "pos")
    return ordered.mapInArrow(run, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", first boolean")


def drop_bitmaps(spark: SparkSession, docs: DataFrame, min_chars: int, min_docs: int, keep_first: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bitmaps of the lines to drop: rows (doc, dropped), only for documents that lose any.

    A line goes if its key is found in at least ``min_docs`` documents; with ``keep_first``
    the first occurrence, by document and position, stays. ``dropped`` is a zlib-compressed
    bit string, one bit a line.
    """
    lines = line_rows(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), min_chars)
    rows = stage(spark, mark_first(lines), "lines")
    common = rows.where("first").groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "pos")).alias("origin")).where(F.col("n") >= min_docs)
    going = rows.join(common, "hash")
    if keep_first:
        going = going.where(F.struct("doc", "pos") != F.col("origin"))
    places = going.groupBy("doc").agg(F.collect_list("pos").alias("places"))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, lists = columns(batch, "doc", "places")
        packed = []
        for places in lists:
            at = np.asarray(places.values)
            bits = np.zeros(at.max() + 1, bool)
            bits[at] = True
            packed.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        return pa.record_batch([ids, pa.array(packed, pa.binary())], ["doc", "dropped"])

    kind = docs.schema[id_col].dataType.simpleString()
    return places.mapInArrow(lambda batches: (step(b) for b in batches if b.num_rows), f"doc {kind}, dropped binary")


def cut_lines(text: bytes, packed: bytes | None) -> tuple[bytes, int, int]:
    """A text without the lines of its bitmap, its number of lines and how many of them went."""
    lines = text.split(b"\n")
    if packed is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)].tolist()
    kept = [x for x, dropped in zip_longest(lines, bits, fillvalue=0) if not dropped]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply bitmaps: rows (doc, n_lines, n_dropped, kept), one for each row of ``docs``."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts, maps = columns(batch, "doc", "text", "dropped")
        total, gone, kept = [], [], []
        for text, packed in zip(texts.cast(pa.binary()).to_pylist(), maps.to_pylist(), strict=True):
            left, n_lines, n_dropped = cut_lines(text or b"", packed)
            total.append(n_lines)
            gone.append(n_dropped)
            kept.append(left)
        return pa.record_batch([ids, pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_lines", "n_dropped", "kept"])

    joined = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(bitmaps, "doc", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(joined, step, f"doc {kind}, n_lines long, n_dropped long, kept string")


def without_dropped_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the dropped lines taken out of every text.

    Each row stays one row, whatever its id, and all other columns keep names and values. A
    null text stays null, and so does any text that loses nothing.
    """
    at = docs.columns.index(text_col)
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names, so none can clash
    schema = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, docs.schema, strict=True)])

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, maps = columns(batch, names[at], "dropped")
        kept = [text if packed is None or text is None else cut_lines(text, packed)[0] for text, packed in zip(texts.cast(pa.binary()).to_pylist(), maps.to_pylist(), strict=True)]
        own = columns(batch, *names)
        own[at] = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.record_batch(own, names)

    joined = docs.toDF(*names).join(bitmaps, F.col(names[docs.columns.index(id_col)]) == F.col("doc"), "left")
    return map_batches(joined.drop("doc"), step, schema, names[at]).toDF(*docs.columns)
