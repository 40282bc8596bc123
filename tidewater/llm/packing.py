"""Packing documents into training sequences of a fixed length with few gaps.

How well pieces fit depends only on their lengths, and lengths are whole numbers up to the
sequence length. The packing problem is therefore solved on a histogram of lengths, whose
size does not grow with the corpus: first a Martello-Toth dominance reduction fixes small
sets that are certainly part of some best packing, then best fit places the rest. The
solution is a list of sequence patterns with counts. Each piece then looks up its place by
its rank among the pieces of its length, so no group of pieces is ever brought together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, in_pieces
from tidewater.llm.tokens import TextEncoder
from tidewater.operators.storage import stage


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise texts and cut long ones: rows (doc_id, piece, start, length, ids).

    Only the first piece of a cut document may be shorter than ``length``. ``ids`` are
    little-endian uint32. A null text is just the end id; every row gives its own pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        return (step(encoder, batch) for batch in in_pieces(batches))

    def step(encoder: TextEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = columns(batch, "doc", "text")
        tokens, sizes = encoder.encode(texts.to_pylist(), end_id)
        pieces = -(-sizes // length)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = (sizes - (pieces - 1) * length)[owner]
        start = np.where(piece == 0, 0, first + (piece - 1) * length)
        own = np.where(piece == 0, first, length)
        ends = np.concatenate(([0], np.cumsum(own))) * 4
        packed = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])
        return pa.record_batch([ids.take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(own), packed], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def dominating_sets(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix sets that some best packing contains; takes them out of ``counts``.

    For the longest item j with room r beside it, {j, k} with the longest k that fits
    dominates every other set with j if k fills the room, or if no two items fit into the
    room. If nothing fits, {j} stands alone.
    """
    fixed = []
    for j in sorted(counts, reverse=True):
        while counts[j]:
            room = capacity - j
            counts[j] -= 1  # one j is placed; what fits beside it comes from the rest
            k = max((x for x in range(min(room, capacity), 0, -1) if counts[x]), default=0)
            counts[j] += 1
            if not k:
                fixed.append(((j,), counts[j]))
                counts[j] = 0
                break
            smallest = sorted(x for x in counts if counts[x] - (x == j) > 0)[:2]
            two = 2 * smallest[0] if counts[smallest[0]] - (smallest[0] == j) > 1 else sum(smallest) if len(smallest) > 1 else capacity + 1
            if k != room and two <= room:
                break
            number = counts[j] // 2 if k == j else min(counts[j], counts[k])
            fixed.append(((j, k), number))
            counts[j] -= number
            counts[k] -= number
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: equal sequences are filled together."""
    open_sets: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for size in sorted((s for s in counts if counts[s]), reverse=True):
        left = counts[size]
        while left:
            room = next((r for r in range(size, capacity) if open_sets.get(r)), None)
            if room is None:
                each = capacity // size
                full, rest = divmod(left, each)
                if full:
                    open_sets.setdefault(capacity - each * size, []).append(((size,) * each, full))
                if rest:
                    open_sets.setdefault(capacity - rest * size, []).append(((size,) * rest, 1))
                break
            held, number = open_sets[room].pop()
            used = min(left, number)
            if number > used:
                open_sets[room].append((held, number - used))
            open_sets.setdefault(room - size, []).append(((*held, size), used))
            left -= used
    return [pattern for group in open_sets.values() for pattern in group]


def plan_sequences(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Where the pieces of each length go: rows (first rank, first sequence, offset).

    Pieces with consecutive ranks go to consecutive sequences at the same offset.
    """
    counts = Counter(histogram)
    patterns = dominating_sets(counts, capacity)
    patterns += best_fit(counts, capacity)
    places: dict[int, list[tuple[int, int, int]]] = {}
    rank: Counter[int] = Counter()
    sequence = 0
    for held, number in patterns:
        offset = 0
        for size in held:
            places.setdefault(size, []).append((rank[size], sequence, offset))
            rank[size] += number
            offset += size
        sequence += number
    return {size: np.array(rows, np.int64) for size, rows in places.items()}


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    All other columns are carried along. An empty table gives an empty result.
    """
    names = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = np.asarray(columns(batch, "length")[0])
            order = np.argsort(sizes, kind="stable")
            totals = np.bincount(sizes, minlength=capacity + 1)
            ranks = np.empty(len(sizes), np.int64)
            ranks[order] = np.arange(len(sizes)) - np.repeat(np.cumsum(totals) - totals, totals) + np.repeat(seen, totals)
            seen += totals
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(sizes), shard)), pa.array(ranks)], [*names, "_shard", "_rank"])

    rows = stage(spark, pieces.mapInArrow(number, fields + ", _shard long, _rank long"), "pieces")
    totals = rows.groupBy("_shard", "length").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("length").orderBy("_shard")) - F.col("_n")
    bases = stage(spark, totals.select("_shard", "length", "_n", earlier.alias("_before")), "ranks")
    histogram = {r["length"]: r["n"] for r in bases.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most ``capacity`` rows
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (np.asarray(x) for x in columns(batch, "length", "_rank"))
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                mine, table = np.flatnonzero(sizes == size), plan.value[int(size)]
                row = table[np.searchsorted(table[:, 0], ranks[mine], side="right") - 1]
                sequence[mine], offset[mine] = row[:, 1] + ranks[mine] - row[:, 0], row[:, 2]
            yield pa.record_batch([*columns(batch, *names), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    ranked = rows.join(bases.drop("_n"), ["_shard", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before")).select(*names, "_rank")
    return ranked.mapInArrow(place, fields + ", sequence_id long, offset long")
