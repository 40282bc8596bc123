"""Removal of long passages that repeat across documents, by level-wise doubling.

A passage of W words can only repeat if every shorter window inside it repeats. So windows
of a short length are looked up first, and only places where all of them repeat are looked
up again at twice the length, until length W is reached or no place is left. Of the shorter
windows inside a W-word stretch, the one with the smallest hash stands for the stretch: a
repeat of the stretch has the same one, and neighbouring stretches mostly share theirs, so
a level moves a few rows per hundred words. The last level compares whole W-word windows.

Words are runs without ASCII white space. A null or empty text has no words. Rows without
an id are left whole and remove nothing; rows that share an id count as one document, and
none of them removes words from another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, map_batches, run_sums
from tidewater.operators.storage import stage

U = np.uint64
FIRST_WORDS = 25
# Odd factors of polynomial hashes modulo 2^64; an odd number has an inverse there.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit word."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(29))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


def powers(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    inverse = pow(factor, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate((np.ones(1, U), np.full(n, f, U)))) for f in (factor, inverse))


class WordHashes:
    """Words of some texts end to end, with constant-time hashes of any stretch of them."""

    def __init__(self, texts: list[bytes | None]) -> None:
        self.flat = b"\n".join(t or b"" for t in texts) + b"\n"
        data = np.frombuffer(self.flat, np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        before = np.concatenate(([True], space[:-1]))
        self.starts, self.ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
        text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
        self.counts = np.diff(np.searchsorted(self.starts, np.concatenate(([0], text_ends))))
        up, down = powers(BYTE_FACTOR, len(data))
        total = np.concatenate((np.zeros(1, U), np.cumsum(mix(data.astype(U) + U(1)) * up[:-1])))
        words = mix((total[self.ends] - total[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(U))
        up, self.down = powers(WORD_FACTOR, len(words))
        self.total = np.concatenate((np.zeros(1, U), np.cumsum(words * up[:-1])))
        # Words left in each word's text, itself included.
        self.left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(words))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; those past the text's end mean nothing."""
        n = len(self.total) - 1
        at = np.arange(n)
        return mix((self.total[np.minimum(at + length, n)] - self.total[:-1]) * self.down[:-1] + U(length))

    def smallest(self, length: int, within: int) -> np.ndarray:
        """For each stretch of ``within`` words, the smallest hash of its ``length``-word windows."""
        low, reach, wanted = self.windows(length), 1, within - length + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            low = np.minimum(low, np.concatenate((low[step:], np.full(min(step, len(low)), ~U(0)))))[: len(low)]
            reach += step
        return low


def levels(window: int, first: int = FIRST_WORDS) -> list[int]:
    """Window lengths: each at most twice the one before, the last one ``window``."""
    lengths = [window]
    while lengths[0] > first:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def live_places(hashes: WordHashes, window: int, passed: list[tuple[int, list[np.ndarray]]]) -> np.ndarray:
    """Starts of windows whose representative repeated at every level so far."""
    live = hashes.left >= window
    owner = np.repeat(np.arange(len(hashes.counts)), hashes.counts)
    for length, repeated in passed:
        found = hashes.smallest(length, window)
        number = np.repeat(np.arange(len(repeated)), [len(r) for r in repeated])
        known = np.concatenate([r.view(U) for r in repeated]) if len(repeated) else np.zeros(0, U)
        # Hashes are looked up together with the text they belong to.
        live &= np.isin(mix(found + owner.astype(U)), mix(known + number.astype(U)))
    return live


def hash_lists(column: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x.values) if x.is_valid else np.zeros(0, np.int64) for x in column]


def window_rows(docs: DataFrame, window: int, length: int, passed: list[int]) -> DataFrame:
    """Distinct (hash, doc) of windows of ``length`` that stand for a live stretch."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = columns(batch, "doc", "text")
        hashes = WordHashes(texts.cast(pa.binary()).to_pylist())
        live = live_places(hashes, window, [(n, hash_lists(columns(batch, f"level_{n}")[0])) for n in passed])
        owner = np.repeat(np.arange(len(ids)), hashes.counts)[live]
        found = hashes.smallest(length, window)[live]
        # Neighbouring stretches share representatives: runs collapse before the full check.
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        order = np.lexsort((found[fresh], owner[fresh]))
        found, owner = found[fresh][order], owner[fresh][order]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        return pa.record_batch([pa.array(found[first].view(np.int64)), ids.take(pa.array(owner[first]))], ["hash", "doc"])

    return map_batches(docs, step, f"hash long, doc {docs.schema['doc'].dataType.simpleString()}")


def by_document(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("doc").agg(F.collect_list("hash").alias(name))


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int, first: int = FIRST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove words covered by a window that also starts in a document with a smaller id.

    Returns (doc_id, n_words, n_removed, kept) for every row, kept words joined by a space.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    live, passed = source.where("doc is not null"), []
    for length in levels(window, first):
        rows = stage(spark, window_rows(live, window, length, passed), "windows")
        shared = rows.groupBy("hash").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where("first_doc < last_doc")
        met = rows.join(shared, "hash")
        if length == window:
            removed = by_document(met.where("doc > first_doc").select("hash", "doc"), "removed")
            break
        repeated = stage(spark, by_document(met.select("hash", "doc"), f"level_{length}"), "repeated")
        live, passed = live.join(repeated, "doc"), [*passed, length]

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts, gone = columns(batch, "doc", "text", "removed")
        hashes = WordHashes(texts.cast(pa.binary()).to_pylist())
        starts = live_places(hashes, window, [(window, hash_lists(gone))])
        edges = np.zeros(len(starts) + window + 1, np.int64)
        np.add.at(edges, np.flatnonzero(starts), 1)
        np.add.at(edges, np.flatnonzero(starts) + window, -1)
        covered = np.cumsum(edges)[: len(starts)] > 0
        words = hashes.flat.split()
        at, kept = 0, []
        for count in hashes.counts.tolist():
            own = words[at : at + count]
            kept.append(b" ".join(own if not covered[at : at + count].any() else [w for w, c in zip(own, covered[at : at + count].tolist(), strict=True) if not c]))
            at += count
        return pa.record_batch([ids, pa.array(hashes.counts), pa.array(run_sums(covered.astype(np.int64), hashes.counts)), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(source.join(removed, "doc", "left"), step, f"doc_id {kind}, n_words long, n_removed long, kept string")
