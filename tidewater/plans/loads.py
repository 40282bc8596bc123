"""Loads into stored warehouse tables: dimensions first, facts by touched partition, the
audit log last. A re-run with nothing new leaves every table as it was.

Tables live as Parquet folders under a warehouse folder chosen by the caller (a shared
path on a cluster). Run state is never kept on the driver.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size
from tidewater.operators.merge import add_missing_columns, insert_if_absent, is_void, upsert_coalesce, upsert_overwrite
from tidewater.operators.storage import append_rows, compact, merge_into, only_partitions, overwrite_partitions, stage, table_exists, write_table
from tidewater.plans import combined, countries, customs, exports, prices
from tidewater.sources.folders import dataset_rows
from tidewater.sources.tables import read_table

AUDIT_SCHEMA = (
    "dataset_name string, file_or_source string, trade_type string, period_start date, period_end date, "
    "period_year int, period_month int, total_rows bigint, total_value_thb decimal(20,2), file_hash string, "
    "status string, message string, ingested_at timestamp"
)

EXPORT_FACT_COLUMNS = [
    ("export_date", "date"), ("export_year", "int"), ("export_month", "int"), ("country_code", "string"),
    ("hs_11_code", "string"), ("quantity", "decimal(24,4)"), ("value_usd", "decimal(24,4)"), ("value_thb", "decimal(24,4)"),
    ("acc_quantity", "decimal(24,4)"), ("acc_value_usd", "decimal(24,4)"), ("acc_value_thb", "decimal(24,4)"), ("unit_code", "string"),
]
EXPORT_PARTITIONS = ["export_year", "export_month"]
ACC_DEFAULTS = {"acc_quantity": 0, "acc_value_usd": 0, "acc_value_thb": 0}


def _empty(spark: SparkSession, columns: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in columns))


def _audit_row(df: DataFrame, **fixed) -> DataFrame:
    """Shape one-row aggregates into the audit log's columns (missing ones NULL)."""
    out = []
    for spec in AUDIT_SCHEMA.split(", "):
        name, dtype = spec.split(" ")
        if name in fixed:
            out.append(F.lit(fixed[name]).cast(dtype).alias(name))
        elif name in df.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def load_export_history(spark: SparkSession, folder: str, warehouse: str, cutoff: str = exports.DEFAULT_CUTOFF, now: dt.datetime | None = None) -> DataFrame:
    """Load the long export history into the stored export fact; returns the yearly summary.

    1. Codes the facts use but the stored country dimension lacks are inserted first
       (existing members untouched). 2. Facts are upserted on (date, country, code) into the
    touched (year, month) partitions; year-to-date columns of new keys default to 0 and
    stored ones survive. 3. One audit row is appended last.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    facts = exports.load_history_facts(spark, folder, cutoff)
    dim_path = os.path.join(warehouse, "dim_country_export")
    fact_path = os.path.join(warehouse, "fact_food_export")
    log_path = os.path.join(warehouse, "data_ingestion_log")

    if not table_exists(spark, dim_path):
        write_table(countries.load_export_country_dimension(spark, folder), dim_path)
    dim = spark.read.parquet(dim_path)
    api_rows = exports.api_facts_with_position(read_table(spark, folder, "landed_responses"))
    new_members = countries.inferred_members(dim, facts.select("country_code"), api_rows)
    grown = insert_if_absent(dim, add_missing_columns(new_members, countries.EXPORT_COUNTRY_COLUMNS), ["country_code"], ["country_code"])
    staged = stage(spark, grown, "dim_country_export")
    write_table(staged, dim_path, mode="overwrite")

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        # Facts without a country or code match nothing; the history brings them all again.
        stored = stored.dropna(subset=exports.FACT_KEY).select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_FACT_COLUMNS])
        out = upsert_overwrite(stored, batch, exports.FACT_KEY, exports.MEASURES, exports.FACT_KEY, ACC_DEFAULTS)
        # Partition columns follow the key's date, also for inserted keys.
        return out.withColumn("export_year", F.year("export_date")).withColumn("export_month", F.month("export_date"))

    merge_into(spark, fact_path, facts, EXPORT_PARTITIONS, merge, empty=_empty(spark, EXPORT_FACT_COLUMNS))

    summary = facts.agg(F.count(F.lit(1)).alias("total_rows"), F.min("export_date").alias("period_start"), F.max("export_date").alias("period_end"))
    append_rows(_audit_row(summary, dataset_name="export_history", file_or_source=folder, status="SUCCESS", ingested_at=now), log_path)
    return exports.yearly_summary(spark.read.parquet(fact_path))


def load_price_api(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Upsert API price rows into the stored price fact, rewriting only touched years.

    The stored fact is created from the historical backfill on first use. Loading the same
    answers twice gives the same table as loading them once.
    """
    fact_path = os.path.join(warehouse, "fact_daily_product_price")
    if not table_exists(spark, fact_path):
        write_table(prices.load_backfill_fact(spark, folder).withColumn("price_year", F.year("price_date")), fact_path, ["price_year"])
    responses = read_table(spark, folder, "landed_responses")
    batch = prices.price_json_rows(responses).select(
        "response_id", "position", prices.product_key("product_id").alias("product_id"), "price_date", "price_min", "price_max"
    ).filter(F.col("price_date").isNotNull() & F.col("product_id").isNotNull())
    batch = prices.repair_band(batch).withColumn("price_year", F.year("price_date"))

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        stored = stored.select(*prices.PRICE_KEY, *prices.BAND, "price_year")
        out = upsert_overwrite(stored.drop("price_year"), incoming, prices.PRICE_KEY, prices.BAND, ["response_id", "position"])
        return out.withColumn("price_year", F.year("price_date"))

    merge_into(spark, fact_path, batch, ["price_year"], merge)
    return spark.read.parquet(fact_path).drop("price_year")


LEDGER_COLUMNS = [
    ("feed", "string"), ("year", "int"), ("month", "int"), ("hs_code", "string"), ("product_id", "string"),
    ("from_date", "date"), ("to_date", "date"), ("error_msg", "string"), ("failed_at", "timestamp"),
]


def record_failures(spark: SparkSession, failures: DataFrame, warehouse: str) -> None:
    """Append failed requests to the failure ledger, leaving out entries it already has."""
    path = os.path.join(warehouse, "fetch_failures")
    rows = add_missing_columns(failures, LEDGER_COLUMNS)
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        same = F.lit(True)
        for name, _ in LEDGER_COLUMNS:
            same = same & rows[name].eqNullSafe(stored[name])
        rows = stage(spark, rows.join(stored, same, "left_anti"), "new_failures")
    append_rows(rows, path)


def sync_prices(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """Upsert the chosen portal and API price answers into the stored price fact; returns it.

    The rows taken from the answers are kept beside the fact as a snapshot, requests still in
    error go to the failure ledger once, and one audit row, PARTIAL if any failed, comes last.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fact_path = os.path.join(warehouse, "fact_daily_product_price")
    if not table_exists(spark, fact_path):
        write_table(prices.load_backfill_fact(spark, folder).withColumn("price_year", F.year("price_date")), fact_path, ["price_year"])
    responses = read_table(spark, folder, "landed_responses")
    snapshot = os.path.join(warehouse, "price_answer_rows")
    write_table(prices.sync_rows(responses).withColumn("price_year", F.year("price_date")), snapshot, mode="overwrite")
    rows = spark.read.parquet(snapshot)

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        out = upsert_overwrite(stored.select(*prices.PRICE_KEY, *prices.BAND), incoming, prices.PRICE_KEY, prices.BAND, ["received_at", "response_id", "position"])
        return out.withColumn("price_year", F.year("price_date"))

    merge_into(spark, fact_path, rows, ["price_year"], merge)
    failures = stage(spark, prices.request_failures(responses), "price_failures")
    record_failures(spark, failures, warehouse)
    summary = rows.agg(F.count(F.lit(1)).alias("total_rows"), F.min("price_date").alias("period_start"), F.max("price_date").alias("period_end"))
    status = "SUCCESS" if failures.isEmpty() else "PARTIAL"
    append_rows(_audit_row(summary, dataset_name="price_monthly", file_or_source=folder, status=status, ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    return spark.read.parquet(fact_path).drop("price_year")


def purge_export_facts(spark: SparkSession, warehouse: str, now: dt.datetime | None = None) -> int:
    """Remove stored export facts without any value and return how many there were.

    Only months that hold such rows are rewritten, each into as few files as its size asks for.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = os.path.join(warehouse, "fact_food_export")
    stored = spark.read.parquet(path)
    void = is_void(exports.MEASURES)
    months = stage(spark, stored.groupBy(*EXPORT_PARTITIONS).agg(F.count_if(void).alias("void"), F.count_if(~void).alias("kept")).filter("void > 0"), "purged_months")
    removed = months.agg(F.coalesce(F.sum("void"), F.lit(0))).first()[0]
    if removed:
        kept = only_partitions(stored, months, EXPORT_PARTITIONS).filter(~void)
        compacted = kept.hint("rebalance", *[F.col(c) for c in EXPORT_PARTITIONS])
        overwrite_partitions(spark, compacted, path, EXPORT_PARTITIONS, months.filter("kept = 0"))
    summary = spark.range(1).select(F.lit(removed).alias("total_rows"))
    append_rows(_audit_row(summary, dataset_name="export_purge", file_or_source=path, status="SUCCESS", ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    return removed


def update_members(spark: SparkSession, path: str, members: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Store a dimension after ``merge(stored, members)``; the first run starts from no members."""
    stored = spark.read.parquet(path) if table_exists(spark, path) else members.limit(0)
    write_table(stage(spark, merge(stored, members), "members"), path, mode="overwrite")


def store_customs_members(spark: SparkSession, master: DataFrame, mapped: DataFrame, warehouse: str) -> None:
    """Bring the tariff, transport, port and office dimensions up to date with customs lines.

    A missing text never replaces a stored one. Tariff members are added from the master list
    and from the lines; their texts and unit follow the lines.
    """
    found = stage(spark, customs.axis_dims(mapped), "customs_members")

    def members(dim: str, *names: str) -> DataFrame:
        return found.filter(F.col("dim") == dim).select(*names)

    def grow_codes(stored: DataFrame, codes: DataFrame) -> DataFrame:
        grown = insert_if_absent(stored, codes, ["hs_11_code"], ["hs_8_code"])
        texts = ["desc_11_th", "desc_11_en", "unit_code"]
        return upsert_coalesce(grown, customs.hs_from_facts(mapped), ["hs_11_code"], texts, ["hs_8_code"], insert_filter=F.lit(False))

    codes = customs.hs_dimension(master, mapped).withColumn("unit_code", F.lit(None).cast("string"))
    update_members(spark, os.path.join(warehouse, "dim_customs_hs"), codes, grow_codes)
    update_members(
        spark, os.path.join(warehouse, "dim_transport"), members("transport", "transport_code", "transport_name"),
        lambda stored, new: upsert_coalesce(stored, new, ["transport_code"], ["transport_name"], ["transport_name"]),
    )
    update_members(spark, os.path.join(warehouse, "dim_port"), members("port", "port_name", "office_name"), lambda stored, new: stored.union(new).distinct())
    update_members(spark, os.path.join(warehouse, "dim_office"), members("office", "office_name"), lambda stored, new: stored.union(new).distinct())


CUSTOMS_PARTITIONS = ["fact", "trade_type", "period_year"]


def sync_customs(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """Bring the stored customs facts up to date with the landed files; returns the facts.

    The result is what ``customs.restate`` gives for all landed files, in whatever order
    they arrive: a late file that landed before a stored one does not replace it, and when a
    restated file gives up a period, the file it had replaced there comes back. Which file
    holds which period is kept in the small table ``customs_file_periods``, so only lines of
    changed files and of periods that change hands are loaded, and only partitions (fact,
    trade type, year) that they touch are rewritten. Tariff, transport, port and office
    members are stored before the facts. The log is written last: a run that broke off is
    repeated in full.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fact_path, periods_path, log_path = (os.path.join(warehouse, name) for name in ("fact_trade", "customs_file_periods", "customs_ingestion_log"))
    mapped = customs.mapped_lines(read_table(spark, folder, "customs_lines"))
    # Only this warehouse's own log tells which files it holds; a new one loads them all.
    known = table_exists(spark, periods_path) and table_exists(spark, log_path)
    log = spark.read.parquet(log_path) if known else _empty(spark, [tuple(column.split(" ")) for column in AUDIT_SCHEMA.split(", ")])
    found = stage(spark, customs.changed_files(mapped, log.withColumn("log_id", F.lit(None).cast("bigint"))), "customs_changes")
    changed = found.filter("status != 'unchanged'").select("source_file")
    fresh = mapped.join(changed, "source_file", "left_semi")

    incoming = stage(spark, customs.file_periods(fresh), "customs_periods")
    before = spark.read.parquet(periods_path) if known else incoming.limit(0)
    periods = stage(spark, before.join(changed, "source_file", "left_anti").unionByName(incoming), "customs_periods")
    held = customs.with_winner(before).filter("ord = winner")
    wins = customs.with_winner(periods).filter("ord = winner")
    stays = held.join(changed, "source_file", "left_anti").join(wins, customs.FILE_PERIOD, "left_semi")
    gained = wins.join(stays, customs.FILE_PERIOD, "left_anti")
    lost = held.join(stays, customs.FILE_PERIOD, "left_anti")

    store_customs_members(spark, read_table(spark, folder, "hs_master"), fresh, warehouse)
    rows = customs.lines_of(mapped, gained, "unit_code").withColumn("period_year", F.year("period_date"))
    if not table_exists(spark, fact_path):
        write_table(rows, fact_path, CUSTOMS_PARTITIONS)
    else:
        partition = [F.col("file_trade_type").alias("trade_type") if c == "trade_type" else F.col(c) for c in CUSTOMS_PARTITIONS]
        touched = stage(spark, gained.select(*partition).union(lost.select(*partition)).distinct(), "customs_touched")
        kept = only_partitions(spark.read.parquet(fact_path), touched, CUSTOMS_PARTITIONS).withColumn("period_month", F.month("period_date"))
        kept = kept.join(with_known_size(stays.select(*customs.FILE_PERIOD)), customs.FILE_PERIOD, "left_semi").drop("period_month")
        emptied = touched.join(wins.select(*partition), CUSTOMS_PARTITIONS, "left_anti")
        overwrite_partitions(spark, kept.unionByName(rows), fact_path, CUSTOMS_PARTITIONS, emptied)
    write_table(periods, periods_path, mode="overwrite")

    entries = customs.audit_entries(fresh, found).withColumns({"dataset_name": F.col("dataset_id"), "file_or_source": F.col("source_file"), "total_rows": F.col("rows_loaded")})
    append_rows(_audit_row(entries, ingested_at=now), log_path)
    return spark.read.parquet(fact_path)


def backfill_customs_folders(spark: SparkSession, folders: Mapping[str, str], master: DataFrame, warehouse: str, file_name: Callable[[Column], Column], now: dt.datetime | None = None) -> DataFrame:
    """Load the customs facts from the folder of CSV files of each dataset; returns the facts.

    This is the first load of a warehouse: the folders hold all there is. A dataset's files
    apply in the order of their names, each replacing the periods it covers. Members are
    stored before the facts, rejected lines go to ``customs_rejects`` with their reason, and
    each file with accepted lines gets one audit row. Loading again gives the same tables,
    and one more audit row for each file.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lines = dataset_rows(spark, folders, customs.CSV_HEADERS, customs.CSV_DATASETS, file_name).withColumns({
        "trade_type": F.upper(F.split_part("dataset_id", F.lit("_"), F.lit(2))),
        "file_md5": F.lit(None).cast("string"),
        "landed_at": F.lit(None).cast("timestamp"),
    })
    # The files are read once; everything else works on the stored lines.
    mapped = stage(spark, customs.mapped_lines(lines), "customs_folder_lines")
    store_customs_members(spark, master, mapped, warehouse)
    write_table(customs.rejects(mapped), os.path.join(warehouse, "customs_rejects"), mode="overwrite")

    fact_path = os.path.join(warehouse, "fact_trade")
    rows = customs.restate(mapped, "unit_code").withColumn("period_year", F.year("period_date"))
    write_table(rows.hint("rebalance", *[F.col(c) for c in CUSTOMS_PARTITIONS]), fact_path, CUSTOMS_PARTITIONS, mode="overwrite")

    files = customs.accepted(mapped).groupBy(F.col("dataset_id").alias("dataset_name"), F.col("source_file").alias("file_or_source"), "trade_type").agg(
        F.min("period_date").alias("period_start"),
        F.last_day(F.max("period_date")).alias("period_end"),
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("value_thb").alias("total_value_thb"),
    )
    append_rows(_audit_row(files, status="SUCCESS", ingested_at=now), os.path.join(warehouse, "customs_backfill_log"))
    return spark.read.parquet(fact_path)


def compact_export_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the export fact as scattered small files (up to three per month), then compact
    it into a new folder of one sorted file per (year, month) partition; the rows are
    unchanged and the file count drops."""
    from tidewater.session import new_run_dir

    scattered = new_run_dir(spark, "fact_food_export")
    facts = exports.load_history_facts(spark, folder).select(*exports.FACT_KEY, *exports.MEASURES, *EXPORT_PARTITIONS)
    write_table(facts.repartition(3), scattered, EXPORT_PARTITIONS)
    compacted = compact(spark, scattered, new_run_dir(spark, "fact_food_export_compact"), EXPORT_PARTITIONS, exports.FACT_KEY)
    return compacted.select(*exports.FACT_KEY, *exports.MEASURES)


# ---------------------------------------------------------------- exchange rates

FX_PARTITIONS = ["rate_year"]


def _with_rate_year(df: DataFrame) -> DataFrame:
    return df.withColumn("rate_year", F.year("rate_date"))


def file_fingerprint_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """An order-independent content fingerprint per source file: row count and the sum of
    row hashes (no row list is ever gathered)."""
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\\u0000")) for c in columns]).cast("decimal(38,0)")
    return df.groupBy("source_file").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(h).cast("string")).alias("file_hash"))


def load_fx_history(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the long rate history: currency dimension (members overwritten), the daily
    fact upserted by touched year, one audit row per source file. Returns the fact."""
    from tidewater.plans import fx

    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    history = read_table(spark, folder, "fx_history_long")
    dim_path, fact_path = os.path.join(warehouse, "dim_currency"), os.path.join(warehouse, "fact_daily_exchange_rate")
    dim = fx.currency_dimension(history)
    if table_exists(spark, dim_path):
        stored = spark.read.parquet(dim_path)
        dim = upsert_overwrite(stored, dim.withColumn("_o", F.lit(0)), ["currency_code"], ["country_name", "currency_name", "unit_multiplier"], ["_o"])
    write_table(stage(spark, dim, "dim_currency"), dim_path, mode="overwrite")

    fact = _with_rate_year(fx.history_fact(history))
    empty = _with_rate_year(fact.limit(0))

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        out = upsert_overwrite(stored.drop("rate_year"), batch.drop("rate_year").withColumn("_o", F.lit(0)), fx.FX_KEY, fx.RATES, ["_o"])
        return _with_rate_year(out)

    merge_into(spark, fact_path, fact, FX_PARTITIONS, merge, empty=empty)
    per_file = history.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"), F.min(fx.parse_mdy("rate_date")).alias("period_start"), F.max(fx.parse_mdy("rate_date")).alias("period_end")
    ).join(file_fingerprint_rows(history, history.columns), "source_file")
    audit = per_file.withColumn("file_or_source", F.col("source_file"))
    append_rows(_audit_row(audit, dataset_name="fx_history", status="SUCCESS", ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    return spark.read.parquet(fact_path).drop("rate_year")


def load_fx_monthly(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply monthly wide files over the stored rate fact, skipping files already loaded
    with the same content fingerprint. Returns (fact, unknown currencies per file)."""
    from tidewater.plans import fx

    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_path = os.path.join(warehouse, "data_ingestion_log")
    fact_path = os.path.join(warehouse, "fact_daily_exchange_rate")
    dim = spark.read.parquet(os.path.join(warehouse, "dim_currency"))
    monthly = read_table(spark, folder, "fx_monthly_wide")
    prints = file_fingerprint_rows(monthly, monthly.columns)
    if table_exists(spark, log_path):
        done = spark.read.parquet(log_path).filter((F.col("dataset_name") == "fx_monthly") & (F.col("status") == "SUCCESS"))
        prints = prints.join(done.select(F.col("file_or_source").alias("source_file"), "file_hash"), ["source_file", "file_hash"], "left_anti")
    fresh = monthly.join(prints.select("source_file"), "source_file", "left_semi")
    unknown = fx.unknown_currencies(fresh, dim)
    rows = _with_rate_year(fx.monthly_rows(fresh).join(dim.select("currency_code"), "currency_code", "left_semi"))

    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return _with_rate_year(upsert_overwrite(stored.drop("rate_year"), batch.drop("rate_year"), fx.FX_KEY, fx.RATES, ["source_file", "line_no"]))

    merge_into(spark, fact_path, rows, FX_PARTITIONS, merge)
    per_file = fresh.groupBy("source_file").agg(F.count(F.lit(1)).alias("total_rows")).join(prints, "source_file")
    append_rows(_audit_row(per_file.withColumn("file_or_source", F.col("source_file")), dataset_name="fx_monthly", status="SUCCESS", ingested_at=now), log_path)
    return spark.read.parquet(fact_path).drop("rate_year"), unknown


# ---------------------------------------------------------------- prices


def load_price_history(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """Backfill daily prices: products named on price lines join the stored product
    dimension first (existing members untouched), then facts are upserted by touched
    year, then one audit row records the rows submitted and the date span."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    dim_path = os.path.join(warehouse, "dim_product")
    fact_path = os.path.join(warehouse, "fact_daily_product_price")
    lines = read_table(spark, folder, "price_lines")
    master = read_table(spark, folder, "product_master")
    built = prices.product_dimension(master, lines)
    if table_exists(spark, dim_path):
        built = insert_if_absent(spark.read.parquet(dim_path), built.withColumn("_o", F.lit(0)), ["product_id"], ["_o"])
    write_table(stage(spark, built, "dim_product"), dim_path, mode="overwrite")

    conformed = prices.conformed_lines(lines).filter(F.col("price_date").isNotNull() & F.col("product_id").isNotNull())
    batch = prices.repair_band(conformed.select("source_file", "line_no", *prices.PRICE_KEY, "price_min", "price_max")).withColumn("price_year", F.year("price_date"))
    empty = batch.select(*prices.PRICE_KEY, *prices.BAND, "price_year").limit(0)

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        out = upsert_overwrite(stored.select(*prices.PRICE_KEY, *prices.BAND), incoming, prices.PRICE_KEY, prices.BAND, ["source_file", "line_no"])
        return out.withColumn("price_year", F.year("price_date"))

    merge_into(spark, fact_path, batch, ["price_year"], merge, empty=empty)
    summary = conformed.agg(F.count(F.lit(1)).alias("total_rows"), F.min("price_date").alias("period_start"), F.max("price_date").alias("period_end"))
    append_rows(_audit_row(summary, dataset_name="price_history", file_or_source=folder, status="SUCCESS", ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    return spark.read.parquet(fact_path).drop("price_year")


# ---------------------------------------------------------------- monthly export answers

def ingest_export_month(spark: SparkSession, folder: str, warehouse: str, year: int, month: int, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Load one month of export answers into the stored fact.

    Countries first; then quantity, value_usd and value_thb are upserted (year-to-date
    twins and unit survive on stored keys); requests with no valid answer are appended to
    the failure ledger; one audit row, PARTIAL when failures remain. Returns
    (period verification, scorecard) of the month.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    responses = read_table(spark, folder, "landed_responses").filter((F.col("request_year") == year) & (F.col("request_month") == month))
    rows = exports.monthly_ingest_rows(responses, year, month)
    dim_path = os.path.join(warehouse, "dim_country_export")
    fact_path = os.path.join(warehouse, "fact_food_export")
    if not table_exists(spark, dim_path):
        write_table(countries.load_export_country_dimension(spark, folder), dim_path)
    dim = spark.read.parquet(dim_path)
    new_members = countries.inferred_members(dim, rows.select("country_code"), exports.api_facts_with_position(responses))
    grown = insert_if_absent(dim, add_missing_columns(new_members, countries.EXPORT_COUNTRY_COLUMNS), ["country_code"], ["country_code"])
    write_table(stage(spark, grown, "dim_country_export"), dim_path, mode="overwrite")

    batch = rows.withColumn("export_year", F.year("export_date")).withColumn("export_month", F.month("export_date")).withColumn("_o", F.lit(0))

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        stored = stored.select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_FACT_COLUMNS])
        out = upsert_overwrite(stored, incoming, exports.FACT_KEY, exports.MEASURES, ["_o"], ACC_DEFAULTS)
        return out.withColumn("export_year", F.year("export_date")).withColumn("export_month", F.month("export_date"))

    merge_into(spark, fact_path, batch, EXPORT_PARTITIONS, merge, empty=_empty(spark, EXPORT_FACT_COLUMNS))

    outcomes = exports.request_outcomes(responses)
    failed = outcomes.filter(F.col("first_valid_attempt").isNull()).select(
        F.lit("export_api").alias("feed"), F.col("request_year").cast("int").alias("year"), F.col("request_month").cast("int").alias("month"),
        "hs_code", F.lit("no valid answer").alias("error_msg"), F.lit(now).cast("timestamp").alias("failed_at"),
    )
    record_failures(spark, failed, warehouse)
    card = exports.scorecard(responses)
    unresolved = card.agg(F.coalesce(F.sum("unresolved"), F.lit(0))).scalar()
    summary = rows.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("unresolved", unresolved)
    audit = summary.withColumn("status", F.when(F.col("unresolved") > 0, "PARTIAL").otherwise("SUCCESS"))
    append_rows(_audit_row(audit, dataset_name="export_monthly", file_or_source=f"{year:04d}-{month:02d}", period_year=year, period_month=month, ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    verification = exports.period_verification(spark.read.parquet(fact_path), year, month)
    return verification, card


def write_chapter_extract(spark: SparkSession, folder: str, path: str, chapters: list[str] | None = None) -> None:
    """Write the enriched chapter extract as a header CSV folder, ordered by date,
    country and code (a range-partitioned sort, then one part file per range)."""
    from tidewater.sources.files import write_csv_extract

    write_csv_extract(exports.chapter_export_extract(spark, folder, chapters), path)


def backup_hs11_dimension(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Build the 11-digit tariff dimension, keep a CSV backup of it, and return it."""
    from tidewater.plans import tariffs
    from tidewater.sources.files import write_csv_extract

    dim = tariffs.load_hs11_dimension(spark, folder)
    write_csv_extract(dim, path, ["hs_11_code"])
    return dim


# ---------------------------------------------------------------- checked facts, members and extracts

def store_checked_facts(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Store facts that keep their tables' rules apart from those that don't; returns the counts.

    Each table below ``checked_facts`` has a part ``accepted=true`` and a part
    ``accepted=false`` with the broken rules. Rows are counted on their way through the one
    write, before the check and after it, and a difference stops the load.
    """
    counts = []
    for name, (facts, members, key) in combined.facts_to_check(spark, folder).items():
        before, after = Observation(f"{name} facts"), Observation(f"{name} facts checked")
        checked = combined.with_broken_rules(facts.observe(before, F.count(F.lit(1)).alias("facts")), members, key)
        good = F.size("broken_rules") == 0
        checked = checked.withColumn("accepted", good).observe(after, F.count_if("accepted").alias("stored"), F.count_if(~F.col("accepted")).alias("rejected"))
        write_table(checked, os.path.join(warehouse, "checked_facts", name), ["accepted"], mode="overwrite")
        row = (name, before.get["facts"], after.get["stored"], after.get["rejected"])
        if row[1] != row[2] + row[3]:
            raise RuntimeError(f"{row[1]} {name} facts became {row[2]} stored and {row[3]} rejected ones")
        counts.append(row)
    return spark.createDataFrame(counts, "fact string, facts bigint, stored bigint, rejected bigint")


def load_tariff_members(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Upsert the 11-digit tariff dimension, all columns, and keep a CSV backup; returns it."""
    path, key = os.path.join(warehouse, "dim_hs11_code"), ["hs_11_code"]
    members = stage(spark, backup_hs11_dimension(spark, folder, os.path.join(warehouse, "dim_hs11_code_backup")), "dim_hs11_code")
    update_members(spark, path, members, lambda stored, new: upsert_overwrite(stored, new, key, [c for c in new.columns if c not in key], key))
    return spark.read.parquet(path)


def load_country_members(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Upsert the customs country dimension, all columns; returns it.

    A table from before some columns were declared gets them first.
    """
    path, key = os.path.join(warehouse, "dim_country"), ["country_code"]

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return upsert_overwrite(add_missing_columns(stored, countries.COUNTRY_COLUMNS), new, key, [c for c in new.columns if c not in key], key)

    update_members(spark, path, countries.load_country_dimension(spark, folder), merge)
    return spark.read.parquet(path)


def load_import_extract(spark: SparkSession, folder: str, warehouse: str) -> DataFrame:
    """Bring the stored import extract up to date with the landed answers; returns its rows.

    The extract is stored by month: first its rows, then the answers that they come from,
    which mark the month as finished (``import_answers``). While an answer in force lacks its
    mark, the whole month is replaced, so a run that broke off anywhere is made good by the
    next one and no row is stored twice.
    """
    path, marks = os.path.join(warehouse, "import_extract"), os.path.join(warehouse, "import_answers")
    responses = read_table(spark, folder, "landed_responses")
    answers = exports.answers_in_force(responses, "import_api", ["attempt", "received_at", "response_id"])
    answered = answers.where(F.col("request_month").between(1, 12)).select("hs_code", "response_id", F.make_date("request_year", "request_month", F.lit(1)).alias("import_date"))
    answered = stage(spark, answered.where("import_date is not null"), "import_answers")
    pending = answered if not table_exists(spark, marks) else answered.join(spark.read.parquet(marks), ["import_date", "hs_code", "response_id"], "left_anti")
    months = stage(spark, pending.select("import_date").distinct(), "import_months")
    if not months.isEmpty():
        rows = stage(spark, exports.import_monthly_extract(spark, folder).join(months, "import_date", "left_semi"), "import_rows")
        without = months.join(rows, "import_date", "left_anti") if table_exists(spark, path) else None
        overwrite_partitions(spark, rows, path, ["import_date"], without)
        overwrite_partitions(spark, answered.join(months, "import_date", "left_semi"), marks, ["import_date"])
    # Answers without any trade leave no file.
    return spark.read.parquet(path) if table_exists(spark, path) else exports.import_monthly_extract(spark, folder).limit(0)


def refresh_export_warehouse(spark: SparkSession, folder: str, warehouse: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the export history, then every landed monthly answer over it; returns the fact.

    Countries are stored before the facts, requests without a valid answer go to the failure
    ledger once, and each answered month gets one audit row, PARTIAL if failures remain.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fact_path = os.path.join(warehouse, "fact_food_export")
    load_export_history(spark, folder, warehouse, now=now)
    responses = read_table(spark, folder, "landed_responses")
    batch = exports.monthly_ingest_rows(responses).where("export_date is not null and hs_11_code is not null").withColumn("_o", F.lit(0))
    batch = stage(spark, batch.withColumns({"export_year": F.year("export_date"), "export_month": F.month("export_date")}), "export_answers")
    dim_path = os.path.join(warehouse, "dim_country_export")
    unseen = countries.inferred_members(spark.read.parquet(dim_path), batch, exports.api_facts_with_position(responses))
    update_members(spark, dim_path, add_missing_columns(unseen, countries.EXPORT_COUNTRY_COLUMNS), lambda stored, new: insert_if_absent(stored, new, ["country_code"], ["country_code"]))

    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        out = upsert_overwrite(stored.select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_FACT_COLUMNS]), incoming, exports.FACT_KEY, exports.MEASURES, ["_o"], ACC_DEFAULTS)
        return out.withColumns({"export_year": F.year("export_date"), "export_month": F.month("export_date")})

    merge_into(spark, fact_path, batch, EXPORT_PARTITIONS, merge)
    outcomes = exports.request_outcomes(responses).where("request_year is not null and request_month between 1 and 12 and hs_code is not null")
    outcomes = stage(spark, outcomes.select("hs_code", F.col("request_year").cast("int").alias("year"), F.col("request_month").cast("int").alias("month"), F.col("first_valid_attempt").isNull().alias("failed")), "export_outcomes")
    # A request fails once, however often it is looked at: the ledger takes the answers' time, not this run's.
    last_try = responses.where("feed = 'export_api'").groupBy("hs_code", F.col("request_year").cast("int").alias("year"), F.col("request_month").cast("int").alias("month")).agg(F.max("received_at").alias("failed_at"))
    failures = outcomes.where("failed").join(last_try, ["hs_code", "year", "month"]).select(F.lit("export_api").alias("feed"), "year", "month", "hs_code", F.lit("no valid answer").alias("error_msg"), "failed_at")
    record_failures(spark, failures, warehouse)

    loaded = batch.groupBy(F.col("export_year").alias("year"), F.col("export_month").alias("month")).agg(F.count(F.lit(1)).alias("total_rows"))
    by_month = outcomes.groupBy("year", "month").agg(F.bool_or("failed").alias("failed")).join(loaded, ["year", "month"], "left")
    audit = by_month.select(
        F.format_string("%04d-%02d", "year", "month").alias("file_or_source"), F.col("year").alias("period_year"), F.col("month").alias("period_month"),
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"), F.when(F.col("failed"), "PARTIAL").otherwise("SUCCESS").alias("status"),
    )
    append_rows(_audit_row(audit, dataset_name="export_monthly", ingested_at=now), os.path.join(warehouse, "data_ingestion_log"))
    return spark.read.parquet(fact_path)
