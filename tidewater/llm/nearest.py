"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns each
unit vector, and the nearest signed axis is its bucket. Every table has its own rotation.
A query looks into the buckets of its ``PROBES`` nearest axes in each of ``TABLES`` tables;
the candidates there are ranked by their exact inner product on the original vectors.

Equal vectors are hashed once, and of each set only the smallest ids that can still appear
in a result are kept, so a much repeated vector costs no more than a few rows. Buckets are
cut into blocks of bounded size. A query that finds too few candidates looks into every
bucket of one table, which holds all vectors.

Vectors that are null, zero, of another size than most, or that hold null or non-finite
components take no part, as do rows without an id. Rows that repeat an id and its vector
count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import columns
from tidewater.operators.storage import stage

TABLES = 8
PROBES = 16
BLOCK_ROWS = 4000  # vectors of an average bucket that one task compares at once
SEED = 20


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-rotation of rows whose width is a power of two."""
    rows, width = vectors.shape
    for flip in signs:
        vectors, half = vectors * flip, 1
        while half < width:
            pairs = vectors.reshape(rows, -1, 2, half)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, number: int) -> np.ndarray:
    """The ``number`` nearest signed axes of each row in a table, nearest first."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    padded = np.pad(unit, ((0, 0), (0, width - vectors.shape[1])))
    turned = rotate(padded, np.random.default_rng((SEED, table)).choice([-1.0, 1.0], (3, width)))
    return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :number]


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def bucket_rows(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row (tab, axis, key, first, vector) for each bucket that a vector belongs to or probes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, firsts, held = columns(batch, "key", "first", "vector")
                values = matrix(held)
                for table in range(tables):
                    axes = nearest_axes(values, table, probes)
                    rows = pa.array(np.repeat(np.arange(len(keys)), axes.shape[1]))
                    yield pa.record_batch([pa.array(np.full(axes.size, table), pa.int32()), pa.array(axes.ravel(), pa.int32()), keys.take(rows), firsts.take(rows), held.take(rows)], ["tab", "axis", "key", "first", "vector"])

    kind = vectors.schema["first"].dataType.simpleString()
    return vectors.select("key", "first", "vector").mapInArrow(run, f"tab int, axis int, key string, first {kind}, vector array<float>")


def best_pairs(q: np.ndarray, x: np.ndarray, order: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of ``q`` the ``number`` rows of ``x`` with the largest inner product: (row, place, score).

    Equal scores go by ``order``. A matrix product rounds differently for each layout, so it
    only finds what may be among the best; those are scored again, each in the same way.
    """
    rough = q @ x.T
    edge = np.partition(rough, len(x) - number, axis=1)[:, len(x) - number]
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    rows, places = np.nonzero(rough >= (edge - slack)[:, None])
    scores = np.concatenate([(q[rows[i : i + 50_000]] * x[places[i : i + 50_000]]).sum(axis=1) for i in range(0, len(rows), 50_000)])
    ranked = np.lexsort((order[places], -scores, rows))
    rows, places, scores = rows[ranked], places[ranked], scores[ranked]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < number
    return rows[kept], places[kept], scores[kept]


def compare(queries: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The k best (query, key, first, score) of each query in each block that it looks into."""
    kind = index.schema["first"].dataType.simpleString()

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        number = min(k, len(held))
        if not len(asked) or not number:
            return pa.table({"query": asked.column("key").slice(0, 0), "key": held.column("key").slice(0, 0), "first": held.column("first").slice(0, 0), "score": pa.array([], pa.float64())})
        q, x = (matrix(t.column("vector").combine_chunks()) for t in (asked, held))
        order = np.unique(held.column("first").to_numpy(), return_inverse=True)[1]
        parts = [(i, *best_pairs(q[i : i + 256], x, order, number)) for i in range(0, len(q), 256)]
        rows, near = pa.array(np.concatenate([i + rows for i, rows, _, _ in parts])), pa.array(np.concatenate([places for _, _, places, _ in parts]))
        return pa.table({"query": asked.column("key").take(rows), "key": held.column("key").take(near), "first": held.column("first").take(near), "score": np.concatenate([scores for *_, scores in parts])})

    where = ("tab", "axis", "block", "asking")
    return queries.groupBy(*where).cogroup(index.groupBy(*where)).applyInArrow(best, f"query string, key string, first {kind}, score double")


def top(rows: DataFrame, by: str, k: int, *order: str | F.Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def search(spark: SparkSession, vectors: DataFrame, is_query: F.Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row: (query_id, rank, vec_id, score).

    Nearness is the largest inner product, ties go to the smaller id. With fewer than k
    candidates all of them are returned.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    same = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.hash("vector")))
    rows = stage(spark, rows.where(F.size("vector") == F.lit(width or 0)).withColumn("key", same), "vectors")
    # A result shows at most k others of a set of equal vectors, besides the query itself.
    members = stage(spark, top(rows.select("key", "id", "vector").distinct(), "key", k + 1, "id"), "members")
    kinds = members.where("rank = 1").select("key", F.col("id").alias("first"), "vector")
    asking = rows.where("asks").select("key").distinct()
    queries = stage(spark, kinds.join(asking, "key", "left_semi"), "queries")
    total, buckets = kinds.count(), 2 * (width or 1)

    def split(count: int, name: str) -> tuple[F.Column, F.Column]:
        """Blocks of an average bucket with ``count`` rows: a row's own one, and all of them."""
        blocks = max(1, round(count / BLOCK_ROWS))
        return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias(name), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    in_block, every_block = split(total // buckets, "block")
    in_asking, every_asking = split(queries.count() * PROBES // buckets, "asking")
    index = bucket_rows(kinds, TABLES, 1).select("*", in_block).select("*", every_asking)
    asked = bucket_rows(queries, TABLES, PROBES).select("*", in_asking).select("*", every_block)
    found = stage(spark, top(compare(asked, index, k + 1).distinct(), "query", k + 1, F.desc("score"), "first"), "found")
    enough = found.groupBy("query").count().where(F.col("count") >= min(k + 1, total)).select(F.col("query").alias("key"))
    short = queries.join(enough, "key", "left_anti")
    rest = compare(bucket_rows(short, 1, 1 << 30).select("*", in_asking).select("*", every_block), index.where("tab = 0"), k + 1)
    near = found.select("query", "key", "score").join(short, found["query"] == short["key"], "left_anti").unionByName(rest.drop("first"))
    # Back from sets of equal vectors to ids: k + 1 for each set of equal queries, then each query drops itself.
    shown = top(near.join(members.select("key", "id"), "key"), "query", k + 1, F.desc("score"), "id").drop("rank", "key")
    answers = rows.where("asks").select(F.col("id").alias("query_id"), F.col("key").alias("query")).distinct().join(shown, "query").where("id != query_id")
    return top(answers, "query_id", k, F.desc("score"), "id").select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
