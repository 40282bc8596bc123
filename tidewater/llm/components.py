"""Connected components of a link table, by alternating star contractions.

Every round is a few shuffles of the remaining links; each vertex hangs on the smallest
neighbour known so far, so long chains halve and hubs are pre-aggregated. Links live in
stored tables between rounds, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.storage import stage


def _lowest_neighbour(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Join every link (a, b) to the smallest vertex next to ``a``, itself included."""
    side = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = side.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return side.join(lowest, "a")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Rows (node, root) for every vertex of ``links`` (a, b); root is the smallest it reaches."""
    links = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        # Large star: larger neighbours move to the smallest neighbour.
        large = _lowest_neighbour(links, False).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        # Small star: smaller neighbours, and the vertex itself, move to the smallest one.
        near = _lowest_neighbour(large, True)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(near.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        links = stage(spark, small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
