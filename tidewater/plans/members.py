"""Which facts use which dimension members, and what small monthly summaries tell of them."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.storage import stage, write_table
from tidewater.plans import countries, exports, fx, tariffs
from tidewater.session import new_run_dir

# Size of the distinct-count sketches: 2 ** 14 buckets keep the error below 1%.
SKETCH_BITS = 14


def usage_index(facts: DataFrame, dimension: str, code: str, date: str) -> DataFrame:
    """Per member and year, how many fact rows use it and when: the years hold its blockers."""
    uses = facts.groupBy(F.upper(code).alias("member_key"), F.year(date).alias("fact_year"))
    return uses.agg(F.count(F.lit(1)).alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date")).select(F.lit(dimension).alias("dimension"), "*")


def delete_members(spark: SparkSession, dimensions: Mapping[str, tuple[DataFrame, str]], index: DataFrame, warehouse: str, requested: DataFrame | None = None) -> DataFrame:
    """Delete members that no fact uses and refuse the others; returns what became of each.

    ``dimensions`` has each dimension's rows and the name of its code column. ``requested``
    (dimension, member_code) limits the delete; without it every member is tried. What blocks
    a member is read from the usage index alone, so no fact is scanned or changed.
    """
    members = None
    for name, (rows, code) in dimensions.items():
        part = rows.select(F.lit(name).alias("dimension"), F.col(code).alias("member_code"))
        members = part if members is None else members.unionByName(part)
    if requested is not None:
        members = members.join(requested.select("dimension", "member_code").distinct(), ["dimension", "member_code"], "left_semi")
    blockers = index.groupBy("dimension", "member_key").agg(F.sum("rows").alias("rows"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    found = members.withColumn("member_key", F.upper("member_code")).join(blockers, ["dimension", "member_key"], "left")
    rows = F.coalesce("rows", F.lit(0))
    found = stage(spark, found.select("dimension", "member_code", rows.alias("blocking_rows"), "first_date", "last_date", (rows == 0).alias("deleted")), "deleted_members")
    for name, (rows, code) in dimensions.items():
        gone = found.where(F.col("deleted") & (F.col("dimension") == name)).select(F.col("member_code").alias(code))
        write_table(stage(spark, rows.join(gone, code, "left_anti"), "kept_members"), os.path.join(warehouse, f"dim_{name}"), mode="overwrite")
    return found


def unused_member_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Delete currency, country and tariff members without facts; list what blocks the rest."""
    traded = stage(spark, exports.export_warehouse_refresh(spark, folder).select(*exports.FACT_KEY), "export_keys")
    index = usage_index(fx.load_history_fact(spark, folder), "currency", "currency_code", "rate_date")
    for dimension, code in (("country", "country_code"), ("tariff", "hs_11_code")):
        index = index.unionByName(usage_index(traded, dimension, code, "export_date"))
    dimensions = {
        "currency": (fx.load_currency_dimension(spark, folder), "currency_code"),
        "country": (countries.country_dimension_sync(spark, folder), "country_code"),
        "tariff": (tariffs.load_hs11_dimension(spark, folder), "hs_11_code"),
    }
    # Stored, so that deleting never reads what it rewrites.
    dimensions = {name: (stage(spark, rows, f"dim_{name}"), code) for name, (rows, code) in dimensions.items()}
    return delete_members(spark, dimensions, stage(spark, index, "member_usage"), new_run_dir(spark, "warehouse"))


def monthly_reach(facts: DataFrame) -> DataFrame:
    """One small row per month: its fact rows, and sketches of its codes, countries and lanes."""
    sketch = lambda value, name: F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
    return facts.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("row_count"), sketch("hs_11_code", "codes"), sketch("country_code", "countries"), sketch(F.xxhash64("country_code", "hs_11_code"), "lanes")
    )


def trailing_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Counts over each month and those before it, from the monthly summaries alone."""
    served = summaries.withColumn("at", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("export_date", n))))
    served = served.drop("export_date").withColumnRenamed("at", "export_date").join(summaries.select("export_date"), "export_date", "left_semi")
    distinct = [F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"distinct_{name}") for name in ("codes", "countries", "lanes")]
    return served.groupBy("export_date").agg(F.sum("row_count").alias("row_count"), *distinct)


def export_trailing_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Codes, countries and trade lanes active in the last twelve months, for each month."""
    return trailing_reach(stage(spark, monthly_reach(exports.export_warehouse_refresh(spark, folder)), "monthly_reach"))
