"""Structured Streaming loads over landing folders.

Each stream reads newly landed files (``trigger(availableNow=True)``, checkpointed, so a
restart neither loses nor repeats a file). What is in force for each key is kept in Spark's
keyed state store, and a micro-batch writes only the keys that it changed, so total work
follows the input. Its rows go to a folder named after the batch id: a batch replayed after
a failure writes that folder again instead of applying twice. The results don't depend on
the order in which files arrive; they equal the batch jobs over all files.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size
from tidewater.operators.merge import upsert_overwrite
from tidewater.operators.pick import last_per_key
from tidewater.operators.storage import table_exists
from tidewater.plans import customs, exports, fx

# Size of the files that a micro-batch reads. Each batch has a fixed cost, so their number
# must follow the size of the data and not the number of files.
BATCH_BYTES = 1 << 30


def _landed(spark: SparkSession, landing: str, raw_schema, batch_bytes: int) -> DataFrame:
    return spark.readStream.schema(raw_schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing)


def _batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _changes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows that the batches of a stream have written, with their ``batch``."""
    reader = spark.read.schema(f"{schema}, batch bigint")
    return reader.parquet(root) if table_exists(spark, root) else spark.createDataFrame([], f"{schema}, batch bigint")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    query = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def follow_latest(stream: DataFrame, keys: Sequence[str], order: Sequence[str], root: str, checkpoint: str) -> None:
    """Keep the last row per key by ``order``, and write each key whose last row changes.

    The state store holds one row for each key. Spark hands on every key with new input;
    those whose last row came with an earlier batch are unchanged and are not written.
    """
    values = [c for c in stream.columns if c not in keys]
    arrived = stream.withColumn("arrived", F.current_timestamp())  # the same within a batch
    last = F.max_by(F.struct(*values, "arrived"), F.struct(*order)).alias("last")
    latest = arrived.groupBy(*keys).agg(last, F.max("arrived").alias("seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.where("last.arrived = seen").select(*keys, *[f"last.{c}" for c in values])
        changed.write.mode("overwrite").parquet(_batch_folder(root, batch_id))

    _run(latest, write, checkpoint, "update")


# ---------------------------------------------------------------- monthly rate files

_FX_OVERRIDE_SCHEMA = (
    "rate_date date, currency_code string, buying_sight_bill decimal(12,4), buying_transfer decimal(12,4), "
    "selling decimal(12,4), source_file string, line_no bigint"
)


def fx_monthly_stream(
    spark: SparkSession, landing: str, raw_schema, history_fact: DataFrame, currencies: DataFrame, work: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream monthly wide rate files into the daily rate fact.

    Per (date, currency) the last monthly row by (source_file, line_no) is in force, so a
    later file always beats an earlier one regardless of arrival. Each file gets one audit
    row. Returns the fact: history with those rows laid over it.
    """
    state_root = os.path.join(work, "fx_overrides")
    audit_root = os.path.join(work, "fx_monthly_audit")
    landed = _landed(spark, landing, raw_schema, batch_bytes)
    # Stored once: every batch would work the currencies out anew.
    known = with_known_size(currencies.select("currency_code"))
    rows = fx.monthly_rows(landed).join(known, "currency_code", "left_semi")
    follow_latest(rows, fx.FX_KEY, ["source_file", "line_no"], state_root, os.path.join(work, "fx_monthly_checkpoint"))

    def audit(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.min(fx.parse_dmy("rate_date")).alias("period_start"),
            F.max(fx.parse_dmy("rate_date")).alias("period_end"),
        )
        files.select("*", F.lit("fx_monthly").alias("dataset_name"), F.lit("SUCCESS").alias("status")).write.mode("overwrite").parquet(_batch_folder(audit_root, batch_id))

    _run(landed.select("source_file", "rate_date"), audit, os.path.join(work, "fx_monthly_audit_checkpoint"))
    return upsert_overwrite(history_fact, _changes(spark, state_root, _FX_OVERRIDE_SCHEMA), fx.FX_KEY, fx.RATES, ["source_file", "line_no"])


# ---------------------------------------------------------------- export answers


def export_response_stream(spark: SparkSession, landing: str, raw_schema, work: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream landed export answers; per request the last valid answer by (received_at,
    response_id) is in force, and the facts are derived from it."""
    root = os.path.join(work, "export_answers_in_force")
    stream = _landed(spark, landing, raw_schema, batch_bytes)
    valid = stream.filter((F.col("feed") == "export_api") & exports.valid_answer(exports.body_kind("body")))
    key, order = ["request_year", "request_month", "hs_code"], ["received_at", "response_id"]
    follow_latest(valid.select(*key, *order, "body"), key, order, root, os.path.join(work, "export_answers_checkpoint"))
    schema = "request_year int, request_month int, hs_code string, received_at timestamp, response_id bigint, body string"
    answers = last_per_key(_changes(spark, root, schema).drop("batch"), key, order)
    return exports.nonzero_rows(answers).select(*exports.FACT_KEY, *exports.MEASURES)


# ---------------------------------------------------------------- customs files

_CUSTOMS_STATE = [
    "fact", "source_file", "line_no", "period_date", "period_year", "period_month", "trade_type", "country_code",
    "transport_code", "port_name", "office_name", "hs_code", "stat_code", "quantity", "value_thb", "landed_at",
]


def customs_new_file_stream(spark: SparkSession, landing: str, raw_schema, work: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream newly landed customs files; each restates its period scope.

    Each batch stores the accepted lines of its own files only; the restatement is worked
    out over the stored lines, which the file-sized scope table keeps cheap. A file delivered
    again in another place replaces its own lines. A file re-landed under a known name is not
    re-read by the file source; such restatements go through the changed-file sync instead.
    """
    state_root = os.path.join(work, "customs_lines_state")
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("fact", "string"), ("source_file", "string"), ("line_no", "bigint"), ("period_date", "date"), ("period_year", "int"),
        ("period_month", "int"), ("trade_type", "string"), ("country_code", "string"), ("transport_code", "int"),
        ("port_name", "string"), ("office_name", "string"), ("hs_code", "string"), ("stat_code", "string"),
        ("quantity", "decimal(18,4)"), ("value_thb", "decimal(20,2)"), ("landed_at", "timestamp"),
    ])

    def handle(batch: DataFrame, batch_id: int) -> None:
        customs.accepted(customs.mapped_lines(batch)).select(*_CUSTOMS_STATE).write.mode("overwrite").parquet(_batch_folder(state_root, batch_id))

    stream = _landed(spark, landing, raw_schema, batch_bytes)
    _run(stream, handle, os.path.join(work, "customs_checkpoint"))
    stored = _changes(spark, state_root, schema)
    newest = with_known_size(stored.groupBy("source_file").agg(F.max("batch").alias("batch")))
    lines = stored.join(newest, ["source_file", "batch"], "left_semi").drop("batch")
    restated = customs.restate(lines.withColumn("reject_reason", F.lit(None).cast("string")).withColumn("dataset_id", F.lit("")))
    return restated.select("fact", "source_file", "line_no", "period_date", "trade_type", "hs_code", "value_thb")
