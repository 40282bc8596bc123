"""Scoring texts by prediction by partial matching (PPM) over byte contexts.

The model counts which byte follows which context of up to ``ORDER`` bytes, across word
borders. A byte's probability comes from the longest context that has seen it. Each longer
context gives up an escape probability (half a count for each distinct follower), and the
bytes it has seen are excluded below.

What a byte costs depends on itself and the ``ORDER`` bytes before it alone. Such a run of
bytes, a gram, is therefore costed once for the whole corpus, and a text adds up its grams.
The corpus is split into shards by document. Each shard asks for its distinct grams and
words only, and gets their costs and counts back, so no model or vocabulary is ever held in
one place. Grams are dealt into buckets by the ``NEAR`` bytes before the last one, which
puts all longer contexts of a gram into its own bucket. Shorter contexts are at most
256 ** ``NEAR`` nodes whatever the corpus, and every worker has them.

Words are runs without ASCII white space, with A-Z lower-cased, and count as if one space
stood between them; each text ends with an end mark, which counts as a word. A null or empty
text is just that mark. Every row is scored on its own, so repeated rows get equal scores
and count repeatedly in training.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, in_pieces, run_sums, spans
from tidewater.operators.storage import stage

ORDER = 5
NEAR = 3
MOST_WORDS = 500_000  # distinct words and grams that a worker gathers before it passes them on
MOST_GRAMS = 6_000_000
MIX = 0x9E3779B97F4A7C15


def words_of(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), b""]


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of each byte of some texts, given as words, and the number of bytes of each text.

    A gram is a 1, the bytes before from the nearest to the farthest, and the byte itself.
    Spaces stand before a text, and each word has a closing space.
    """
    closed = [b" ".join(own) + b" " for own in texts]
    sizes = np.fromiter(map(len, closed), np.int64, len(closed))
    flat = np.frombuffer(b"".join(b" " * ORDER + text for text in closed), np.uint8).astype(np.int64)
    grams = flat[ORDER:] | (1 << 8 * ORDER + 8)
    for back in range(1, ORDER + 1):
        grams |= flat[ORDER - back : len(flat) - back] << 8 * (ORDER + 1 - back)
    real = np.ones(len(grams), bool)
    real[(spans(sizes + ORDER)[1:, None] + np.arange(-ORDER, 0)).ravel()] = False
    return grams[real], sizes


def shorter(keys: np.ndarray) -> np.ndarray:
    """The same bytes after contexts without their farthest byte."""
    return keys >> 16 << 8 | keys & 255


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte place by byte place."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=0))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.int64))


class Trie:
    """Followers of each context as sorted arrays, with what escapes need to know."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order].astype(np.float64)
        self.contexts, first = np.unique(self.keys >> 8, return_index=True)
        self.total = np.add.reduceat(self.counts, first) if len(first) else np.zeros(0)
        self.distinct = np.diff(np.append(first, len(self.keys))).astype(np.float64)
        # Occurrences, one context shorter, of the bytes that each context has seen.
        found, at = self.find(self.keys, shorter(self.keys))
        below = np.where(found, self.counts[at], 0.0) if len(self.keys) else np.zeros(0)
        self.excluded = np.add.reduceat(below, first) if len(first) else np.zeros(0)

    @staticmethod
    def find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return table[at] == wanted, at

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        cost = np.zeros(len(grams))
        open_at, keys = np.arange(len(grams)), grams
        seen = np.zeros(len(grams))  # distinct bytes excluded so far, and their occurrences below
        gone = np.zeros(len(grams))
        for _ in range(ORDER + 1):
            known, context = self.find(self.contexts, keys >> 8)
            at, context = open_at[known], context[known]
            met, node = self.find(self.keys, keys[known])
            rest, kinds = self.total[context] - gone[at], self.distinct[context] - seen[at]
            share = np.where(met, self.counts[node] - 0.5 if len(self.keys) else 0.0, np.where(rest > 0, kinds / 2, 1.0))
            cost[at] += np.log10(share / np.where(rest > 0, rest, 1.0))
            seen[at], gone[at] = self.distinct[context], self.excluded[context]
            left = np.ones(len(open_at), bool)
            left[np.flatnonzero(known)[met]] = False
            open_at, keys = open_at[left], shorter(keys[left])
        cost[open_at] -= np.log10(256.0 - np.minimum(seen[open_at], 255.0))
        return cost


class CostTable:
    """Costs by gram, found by hash and, where two grams share a slot, by search."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray) -> None:
        order = np.argsort(grams)
        self.grams, self.costs = grams[order], costs[order].astype(np.float64)
        self.shift = np.uint64(62 - len(grams).bit_length())
        self.slots = np.zeros(1 << 64 - int(self.shift), np.int32)
        self.slots[self.slot(self.grams)] = np.arange(len(grams))

    def slot(self, grams: np.ndarray) -> np.ndarray:
        return grams.view(np.uint64) * np.uint64(MIX) >> self.shift

    def find(self, grams: np.ndarray) -> np.ndarray:
        at = self.slots[self.slot(grams)]
        other = np.flatnonzero(self.grams[at] != grams)
        at[other] = np.searchsorted(self.grams, grams[other])
        return self.costs[at]


def count_parts(docs: DataFrame, buckets: int) -> DataFrame:
    """Distinct words and grams of each shard, with their counts in training texts.

    Rows are (shard, word, n) or (shard, bucket, grams, counts), other columns being null.
    """
    schema = pa.schema([("shard", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("bucket", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])

    def word_rows(held: dict[int, tuple[Counter, set]]) -> Iterator[pa.RecordBatch]:
        for shard, (trained, seen) in held.items():
            words = [*trained, *(seen - trained.keys())]
            totals = [*trained.values(), *[0] * (len(words) - len(trained))]
            for i in range(0, len(words), 50_000):
                part = words[i : i + 50_000]
                none = [None] * len(part)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(([shard] * len(part), part, totals[i : i + 50_000], none, none, none), schema, strict=True)], schema=schema)
        held.clear()

    def gram_rows(held: dict[int, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        for shard, parts in held.items():
            grams, counts = add_up(*map(np.concatenate, zip(*parts, strict=True)))
            near = (grams >> 8 * (ORDER - NEAR) + 8).view(np.uint64) * np.uint64(MIX) >> np.uint64(33)
            bucket = (near % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, first = np.unique(bucket[order], return_index=True)
            packed = [(pack_sorted(grams[at]), pack(counts[at])) for at in np.split(order, first[1:])]
            none = [None] * len(names)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(([shard] * len(names), none, none, names, *zip(*packed, strict=True)), schema, strict=True)], schema=schema)
        held.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[int, tuple[Counter, set]] = {}
        grams: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        loose = 0  # entries of ``grams`` since they were last added up
        for batch in in_pieces(batches):
            shards, training = (np.asarray(c) for c in (columns(batch, "shard")[0], columns(batch, "training")[0].cast(pa.int8())))
            own = [words_of(text) for text in columns(batch, "text")[0].cast(pa.binary()).to_pylist()]
            for shard, trains, text in zip(shards.tolist(), training.tolist(), own, strict=True):
                trained, seen = words.setdefault(shard, (Counter(), set()))
                (trained if trains else seen).update(text)
            for group in np.unique(shards * 2 + training).tolist():
                found, n = np.unique(grams_of([own[i] for i in np.flatnonzero(shards * 2 + training == group)])[0], return_counts=True)
                grams.setdefault(group // 2, []).append((found, n * (group % 2)))
                loose += len(found)
            if sum(len(a) + len(b) for a, b in words.values()) > MOST_WORDS:
                yield from word_rows(words)
            if loose > MOST_GRAMS // 2:
                grams = {shard: [add_up(*map(np.concatenate, zip(*parts, strict=True)))] for shard, parts in grams.items()}
                loose = 0
                if sum(len(parts[0][0]) for parts in grams.values()) > MOST_GRAMS:
                    yield from gram_rows(grams)
        yield from word_rows(words)
        yield from gram_rows(grams)

    return docs.repartition("shard").mapInArrow(run, "shard long, word binary, n long, bucket long, grams binary, counts binary")


def near_nodes(asked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all contexts shorter than ``NEAR`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, loose = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for grams, n in zip(*columns(batch, "grams", "counts"), strict=True):
                own, times = unpack_sorted(grams.as_py()), unpack(n.as_py(), np.int64)
                own, times = own[times > 0], times[times > 0]
                parts.append(add_up(own >> 8 * (ORDER - NEAR + 1) + 8 << 8 | own & 255, times))
                loose += len(parts[-1][0])
                if loose > MOST_GRAMS // 2:
                    parts, loose = [add_up(*map(np.concatenate, zip(*parts, strict=True)))], 0
        keys, counts = add_up(*map(np.concatenate, zip(*parts, strict=True)))
        yield pa.record_batch([pa.array(keys), pa.array(counts)], ["key", "n"])

    table = asked.select("grams", "counts").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    levels = [(table["key"].to_numpy(), table["n"].to_numpy())]
    for _ in range(NEAR - 1):
        levels.append(add_up(shorter(levels[-1][0]), levels[-1][1]))
    keys, counts = map(np.concatenate, zip(*levels, strict=True))
    return keys, counts


def cost_grams(asked: DataFrame) -> DataFrame:
    """Answer each request (shard, bucket, grams, counts) with (shard, grams, costs)."""
    near = asked.sparkSession.sparkContext.broadcast(near_nodes(asked))

    def answers(requests: list[tuple[int, bytes]], grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        levels = [(grams[counts > 0], counts[counts > 0])]
        for _ in range(ORDER - NEAR):
            levels.append(add_up(shorter(levels[-1][0]), levels[-1][1]))
        costs = Trie(*map(np.concatenate, zip(*levels, near.value, strict=True))).costs(grams).astype(np.float32)
        for shard, wanted in requests:
            yield pa.record_batch([pa.array([shard]), pa.array([wanted], pa.binary()), pa.array([pack(costs[np.searchsorted(grams, unpack_sorted(wanted))])], pa.binary())], ["shard", "grams", "costs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, requests, parts, loose = None, [], [], 0
        for batch in batches:
            for shard, bucket, grams, counts in zip(*(c.to_pylist() for c in columns(batch, "shard", "bucket", "grams", "counts")), strict=True):
                if bucket != now and requests:
                    yield from answers(requests, *add_up(*map(np.concatenate, zip(*parts, strict=True))))
                    requests, parts, loose = [], [], 0
                now = bucket
                requests.append((shard, grams))  # stays packed: a few bytes for each gram
                parts.append((unpack_sorted(grams), unpack(counts, np.int64)))
                loose += len(parts[-1][0])
                if loose > MOST_GRAMS // 2:
                    parts, loose = [add_up(*map(np.concatenate, zip(*parts, strict=True)))], 0
        if requests:
            yield from answers(requests, *add_up(*map(np.concatenate, zip(*parts, strict=True))))

    return asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "shard long, grams binary, costs binary")


def score_texts(spark: SparkSession, docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with models of the rows where ``training`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score). ``score`` is the
    log10 probability of the text under PPM, ``base_score`` under word frequencies with
    half a count added to each word and one for unknown words.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # Larger shards ask for fewer words and grams in all; each still has to fit into a worker.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, buckets // 2)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc", F.length("text")), F.lit(shards)).cast("long"))
    asked = stage(spark, count_parts(rows, buckets), "shard-parts")
    asked_words = asked.where("bucket is null").select("shard", "word", "n")
    words = stage(spark, asked_words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.when(F.col("n") > 0, 1)).alias("kinds")).first()
    tokens, kinds = sums["tokens"], sums["kinds"]

    none = F.lit(None)
    costs = cost_grams(asked.where("bucket is not null").select("shard", "bucket", "grams", "counts")).select("shard", F.lit(0).alias("part"), none.cast(kind).alias("doc"), F.col("grams").alias("bytes"), none.cast("long").alias("n"), "costs")
    known_words = asked_words.select("shard", "word").join(words, "word").select("shard", F.lit(1).alias("part"), none.cast(kind).alias("doc"), F.col("word").alias("bytes"), "n", none.cast("binary").alias("costs"))
    texts = rows.select("shard", F.lit(2).alias("part"), "doc", F.col("text").cast("binary").alias("bytes"), none.cast("long").alias("n"), none.cast("binary").alias("costs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's grams come first, then its words, then its texts."""
        now, place, known, packed, table = None, {}, [], [], None
        for batch in in_pieces(batches, "bytes"):
            shard, part = (np.asarray(c) for c in columns(batch, "shard", "part"))
            edges = np.flatnonzero(np.diff(shard * 3 + part, prepend=-1))
            for a, b in zip(edges, [*edges[1:], len(shard)], strict=True):
                ids, content, n, cost = columns(batch.slice(a, b - a), "doc", "bytes", "n", "costs")
                if now != shard[a]:
                    now, place, known, packed, table = shard[a], {}, [], [], None
                if part[a] == 0:
                    packed += [(unpack_sorted(x), unpack(y, np.float32)) for x, y in zip(content.to_pylist(), cost.to_pylist(), strict=True)]
                    continue
                if part[a] == 1:
                    before = sum(map(len, known))
                    place.update(zip(content.to_pylist(), range(before, before + len(content)), strict=True))
                    known.append(np.asarray(n))
                    continue
                if table is None:
                    table, packed = CostTable(*map(np.concatenate, zip(*packed, strict=True))), []
                    known = [np.concatenate(known)]
                own = [words_of(text) for text in content.to_pylist()]
                sizes = np.fromiter(map(len, own), np.int64, len(own))
                times = known[0][np.fromiter((place[w] for text in own for w in text), np.int64, int(sizes.sum()))]
                base = np.log10((times + 0.5) / (tokens + 0.5 * (kinds + 1)))
                grams, lengths = grams_of(own)
                yield pa.record_batch([ids, pa.array(sizes), pa.array(run_sums((times > 0).astype(np.int64), sizes)), pa.array(np.full(len(own), tokens)), pa.array(run_sums(base, sizes)), pa.array(run_sums(table.find(grams), lengths))], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    together = costs.unionByName(known_words).unionByName(texts).repartition("shard").sortWithinPartitions("shard", "part")
    return together.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
