"""Ingestion audit, failure ledger and warehouse quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size
from tidewater.sources.tables import read_table


def audit_rollup_of(log: DataFrame) -> DataFrame:
    """Per (dataset, trade type): entries, successes, rows over all and over successes,
    value over successes and the latest time. Restated files count every time."""
    ok = F.col("status") == "SUCCESS"
    return log.groupBy("dataset_name", "trade_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(ok).alias("success_entries"),
        F.sum("total_rows").cast("bigint").alias("rows_all"),
        F.sum(F.when(ok, F.col("total_rows"))).cast("bigint").alias("rows_success"),
        F.sum(F.when(ok, F.col("total_value_thb"))).cast("decimal(38,2)").alias("value_success"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def audit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up of the ingestion log per dataset and trade type."""
    return audit_rollup_of(read_table(spark, folder, "ingestion_log"))


def recent_ingestions(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest ingestion log entries."""
    log = read_table(spark, folder, "ingestion_log", ["log_id", "dataset_name", "file_or_source", "status", "total_rows", "ingested_at"])
    return log.orderBy(F.col("log_id").desc()).limit(5)


def failure_breakdown_of(failures: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` error messages (ties by text) and failures per (year, month)."""
    messages = (
        failures.groupBy("error_msg").agg(F.count(F.lit(1)).alias("failures"))
        .orderBy(F.col("failures").desc(), F.col("error_msg").asc())
        .limit(k)
        .select(F.lit("message").alias("kind"), "error_msg", F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "failures")
    )
    periods = (
        failures.filter(F.col("year").isNotNull())
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("period").alias("kind"), F.lit(None).cast("string").alias("error_msg"), F.col("year").cast("int"), F.col("month").cast("int"), "failures")
    )
    return messages.unionByName(periods)


def failure_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent failure messages and failures per period."""
    return failure_breakdown_of(read_table(spark, folder, "fetch_failures"))


def warehouse_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each built dimension and fact."""
    from tidewater.plans import countries, customs, exports, fx, prices, tariffs

    tables = [
        ("dim_currency", fx.load_currency_dimension(spark, folder)),
        ("fact_daily_exchange_rate", fx.load_history_fact(spark, folder)),
        ("dim_product", prices.load_product_dimension(spark, folder)),
        ("fact_daily_product_price", prices.load_backfill_fact(spark, folder)),
        ("dim_hs11_code", tariffs.load_hs11_dimension(spark, folder)),
        ("fact_food_export", exports.load_history_facts(spark, folder)),
        ("dim_country", countries.load_country_dimension(spark, folder)),
        ("fact_trade", customs.load_restated(spark, folder)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def measure_sanity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations in the loaded facts, each with a pass flag."""
    from tidewater.plans import fx, prices

    rates = fx.load_monthly_fact(spark, folder)
    fact = prices.load_backfill_fact(spark, folder)
    dim = prices.load_product_dimension(spark, folder)
    fx_null = rates.agg(F.count_if(F.col("buying_sight_bill").isNull() & F.col("buying_transfer").isNull() & F.col("selling").isNull()).alias("violations"))
    inverted = fact.agg(F.count_if(F.col("price_min") > F.col("price_max")).alias("violations"))
    orphans = fact.join(dim.select("product_id"), "product_id", "left_anti").agg(F.count(F.lit(1)).alias("violations"))
    parts = [("fx_all_null", fx_null), ("price_inverted", inverted), ("price_orphan", orphans)]
    out = None
    for name, df in parts:
        df = df.select(F.lit(name).alias("rule"), "violations", (F.col("violations") == 0).alias("passed"))
        out = df if out is None else out.unionByName(df)
    return out


def orphan_count(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose key has no dimension member; a NULL key is an orphan."""
    members = dim.select(F.col(dim_key).alias(key)).distinct()
    return fact.select(key).join(members, key, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))


def orphan_fact_count(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan fact rows per fact and key."""
    from tidewater.plans import countries, customs, exports, prices

    # The lines are conformed once, down to a row for each code; fact and dimension both use that.
    codes = customs.accepted(customs.load_mapped_lines(spark, folder), "country").groupBy("fact", "reject_reason", "hs_code", "stat_code").agg(F.count(F.lit(1)).alias("rows"))
    codes = with_known_size(codes)
    members = customs.hs_dimension(read_table(spark, folder, "hs_master"), codes).select("hs_11_code")
    unknown = codes.withColumn("hs_11_code", F.concat("hs_code", "stat_code")).join(members, "hs_11_code", "left_anti")
    checks = [
        ("price_product", orphan_count(prices.load_backfill_fact(spark, folder), "product_id", prices.load_product_dimension(spark, folder), "product_id")),
        ("customs_hs", unknown.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans"))),
        ("export_country", orphan_count(exports.load_history_facts(spark, folder), "country_code", countries.load_country_dimension(spark, folder), "country_code")),
    ]
    out = None
    for name, df in checks:
        df = df.select(F.lit(name).alias("check_name"), "orphans", (F.col("orphans") == 0).alias("passed"))
        out = df if out is None else out.unionByName(df)
    return out
