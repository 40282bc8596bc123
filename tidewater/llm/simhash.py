"""Near-duplicate groups by SimHash fingerprints and the generalised pigeonhole principle.

The 64 bits are split into partitions of correlated bits and each partition gets its own
distance threshold, chosen by dynamic programming on candidate counts estimated from a
sample. If the thresholds add up to ``max_bits - partitions + 1``, every pair within
``max_bits`` agrees up to its threshold in some partition. Of the bits outside it, cut into
``max_bits + 1`` slices, one slice is equal too, so a probe asks for both. No pair is missed,
whatever the sample says; the sample only decides how much work is done.

Candidates are verified without listing pairs: two fingerprints differ in at most
``max_bits`` bits exactly if some value lies within half that distance of both. Each
candidate visits those values, and everyone who meets there is linked to one of them. A
group of n near copies thus costs n rows, not n squared.

A text without words has fingerprint zero. Rows without an id have a fingerprint but join
no group.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.frames import columns, map_batches, run_sums
from tidewater.operators.storage import stage

BITS = 64
SAMPLE_ROWS = 2000  # fingerprints that the partition planner looks at
MOST_PARTITIONS = 6


def fingerprints(docs: DataFrame, shingle: int, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc, fp): bit i of fp is set if it is set in over half of the shingle hashes."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = columns(batch, "doc", "text")
        hashes, counts = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            words = (text or b"").lower().split()
            flat = b" ".join(words)
            # Shingles are slices of the text joined by single spaces.
            breaks = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
            starts, ends = [0, *(breaks + 1).tolist()], [*breaks.tolist(), len(flat)]
            found = [xxhash.xxh64_intdigest(flat[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :])] if len(words) >= shingle else [xxhash.xxh64_intdigest(flat, seed)] if words else []
            hashes.extend(found)
            counts.append(len(found))
        values, sizes = np.array(hashes, np.uint64), np.array(counts, np.int64)
        fps = np.zeros(len(sizes), np.uint64)
        for bit in range(BITS):
            set_in = run_sums((values >> np.uint64(bit)) & np.uint64(1), sizes)
            fps |= (2 * set_in > sizes).astype(np.uint64) << np.uint64(bit)
        return pa.record_batch([ids, pa.array(fps.view(np.int64))], ["doc", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), step, f"doc {kind}, fp long")


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into ``parts`` equal groups, correlated bits together.

    ``bits`` has a row for each sampled fingerprint. Bits that move together tell little
    more than one of them; side by side they spoil one partition instead of all.
    """
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: (alike[b, sorted(left)].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def variants(width: int, radius: int) -> int:
    return sum(comb(width, r) for r in range(radius + 1))


def outer_slices(group: list[int], max_bits: int) -> list[list[int]]:
    """The bits outside a partition in ``max_bits + 1`` slices; a near pair has one in common."""
    rest = [b for b in range(BITS) if b not in group]
    return [rest[i :: max_bits + 1] for i in range(max_bits + 1)] if rest else [[]]


def plan_partitions(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Partitions and thresholds with the fewest estimated candidates: [(bits, threshold)].

    A threshold of -1 leaves its partition out of the probing.
    """
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    best = None
    for parts in range(1, min(MOST_PARTITIONS, max_bits + 1) + 1):
        groups = group_bits(bits, parts)
        cost = []
        for group in groups:
            own = bits[:, group]
            apart = own @ (1 - own).T
            apart = apart + apart.T
            off = apart[~np.eye(len(own), dtype=bool)]
            slices = outer_slices(group, max_bits)
            agree = sum(0.5 ** len(part) for part in slices)
            pairs = [0.0]
            for radius in range(max_bits + 1):
                near = max((off <= radius).mean() if len(off) else 0.0, variants(len(group), radius) / 2.0 ** len(group))
                pairs.append(near * agree * total * total / 2 + total * len(slices) * variants(len(group), radius))
            cost.append(pairs)
        # state: sum of thresholds so far -> (cost, thresholds)
        state = {0: (0.0, ())}
        for pairs in cost:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for spent, (so_far, chosen) in state.items():
                for radius, more in zip(range(-1, max_bits + 1), pairs, strict=True):
                    option = (so_far + more, (*chosen, radius))
                    if spent + radius not in step or option < step[spent + radius]:
                        step[spent + radius] = option
            state = step
        found = state[max_bits - parts + 1]
        if best is None or found[0] < best[0]:
            best = (found[0], list(zip(groups, found[1], strict=True)))
    return best[1]


def flips(positions: list[int], radius: int) -> np.ndarray:
    """Masks with at most ``radius`` of the given bits set."""
    masks = [sum(1 << p for p in chosen) for r in range(radius + 1) for chosen in combinations(positions, r)]
    return np.array(masks, np.uint64)


def within(fps: DataFrame, masks: np.ndarray, keep: int = (1 << BITS) - 1) -> DataFrame:
    """Rows (fp, at, own): each fingerprint, cut to the bits of ``keep``, under every mask."""
    signed = [int(x) for x in masks.view(np.int64)]
    cut = F.col("fp").bitwiseAND(F.lit(int(np.uint64(keep).view(np.int64))))
    return fps.select("fp", F.explode(F.array(*[F.lit(x) for x in signed])).alias("mask")).select("fp", cut.bitwiseXOR(F.col("mask")).alias("at"), (F.col("mask") == 0).alias("own"))


def candidates(fps: DataFrame, plan: list[tuple[list[int], int]], max_bits: int) -> DataFrame:
    """Distinct fingerprints that agree with another up to the threshold of some partition."""
    asked = [(positions, radius, part) for positions, radius in plan if radius >= 0 for part in outer_slices(positions, max_bits)]
    rows = [within(fps, flips(positions, radius), sum(1 << p for p in [*positions, *part])).withColumn("part", F.lit(number)) for number, (positions, radius, part) in enumerate(asked)]
    probes = reduce(DataFrame.unionByName, rows)
    met = probes.groupBy("part", "at").agg(F.min("fp").alias("low"), F.max("fp").alias("high"), F.max("own").alias("own")).where("low != high and own").select("part", "at")
    return probes.join(met, ["part", "at"], "left_semi").select("fp").distinct()


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join exactly the fingerprints within ``max_bits`` of one another.

    The pairs themselves aren't listed: those who meet at a value are linked to the smallest
    of them that lies within the shorter half of the distance.
    """
    short, long = max_bits // 2, max_bits - max_bits // 2
    visits = within(fps, flips(list(range(BITS)), long)).select("fp", "at").withColumn("close", F.bit_count(F.col("fp").bitwiseXOR(F.col("at"))) <= short)
    hosts = visits.groupBy("at").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("host"), F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high and host is not null").select("at", "host")
    return visits.join(hosts, "at").where("fp != host").select(F.col("fp").alias("a"), F.col("host").alias("b")).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: (doc_id, fp, component_id), the smallest id its links reach."""
    own = stage(spark, fingerprints(docs, shingle, id_col=id_col, text_col=text_col), "fingerprints")
    distinct = stage(spark, own.where("doc is not null").groupBy("fp").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    total = distinct.count()
    sample = [r.fp for r in distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE_ROWS).collect()]
    if total > 1 and max_bits > 0:
        plan = plan_partitions(np.array(sample, np.int64).view(np.uint64), total, max_bits)
        near = stage(spark, candidates(distinct, plan, max_bits), "candidates")
        groups = components(spark, near_links(near, max_bits))
        roots = distinct.join(groups, distinct["fp"] == groups["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    else:
        roots = distinct.withColumn("root", F.col("fp"))
    lowest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    members = roots.join(lowest, "root").select("fp", "component_id")
    joined = own.join(members, "fp", "left")
    return joined.select(F.col("doc").alias("doc_id"), "fp", F.when(F.col("doc").isNotNull(), F.col("component_id")).alias("component_id"))
