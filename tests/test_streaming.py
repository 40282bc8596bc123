"""Stream loads over a landing folder built here: batch equality, restart, new files."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tidewater.plans import fx
from tidewater.streaming import ingest

MONTHLY = "source_file string, line_no bigint, currency_code string, buying_sight_bill string, buying_transfer string, selling string, rate_date string"


def land(df, folder):
    df.write.mode("append").partitionBy("source_file").parquet(folder)


def test_fx_stream_restart_and_new_file(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    history = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "USD", Decimal("1.0000"), Decimal("2.0000"), Decimal("3.0000"))],
        "rate_date date, currency_code string, buying_sight_bill decimal(12,4), buying_transfer decimal(12,4), selling decimal(12,4)",
    )
    currencies = spark.createDataFrame([("USD",), ("EUR",)], "currency_code string")
    first = spark.createDataFrame(
        [
            ("m_2024_01.csv", 1, " usd", "1.1", "2.1", "3.1", "5/1/2024"),
            ("m_2024_01.csv", 2, "EUR", "", "", "", "6/1/2024"),
            ("m_2024_01.csv", 3, "XXX", "9", "9", "9", "6/1/2024"),
            ("m_2024_01.csv", 4, "EUR", "1", "1", "1", "31/2/2024"),
        ],
        MONTHLY,
    )
    land(first, landing)
    schema = spark.read.parquet(landing).schema
    out1 = Counter(tuple(r) for r in ingest.fx_monthly_stream(spark, landing, schema, history, currencies, work).collect())
    want1 = Counter(tuple(r) for r in fx.apply_monthly(history, first, currencies).collect())
    assert out1 == want1
    assert len(out1) == 2  # USD replaced, EUR inserted with all rates NULL; unknown and impossible dates dropped

    # restart with nothing new: same result, no batch replays the file
    again = Counter(tuple(r) for r in ingest.fx_monthly_stream(spark, landing, schema, history, currencies, work).collect())
    assert again == out1

    # a later file lands: it wins over the earlier one for the same key
    second = spark.createDataFrame([("m_2024_02.csv", 1, "USD", None, "2.5", "3.5", "05/01/2024")], MONTHLY)
    land(second, landing)
    out3 = {r["currency_code"]: r for r in ingest.fx_monthly_stream(spark, landing, schema, history, currencies, work).collect()}
    assert out3["USD"]["buying_transfer"] == Decimal("2.5000") and out3["USD"]["buying_sight_bill"] is None


def test_a_batch_writes_changed_keys_only_and_can_be_replayed(spark, tmp_path):
    """Made-up rows: the second batch brings an older row for one key and a newer one for another."""
    landing, root, checkpoint = (str(tmp_path / name) for name in ("landing", "changes", "checkpoint"))

    def run(*rows):
        if rows:
            spark.createDataFrame(rows, "key string, at int, value string").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("key string, at int, value string").parquet(landing)
        ingest.follow_latest(stream, ["key"], ["at"], root, checkpoint)
        return sorted(tuple(r) for r in spark.read.parquet(root).select("batch", "key", "value").collect())

    first = run(("a", 5, "a5"), ("b", 5, "b5"), ("a", 4, "a4"))
    assert first == [(0, "a", "a5"), (0, "b", "b5")]
    second = run(("a", 1, "a1"), ("b", 6, "b6"), ("c", 1, "c1"))
    assert second == [*first, (1, "b", "b6"), (1, "c", "c1")]
    assert run() == second
    # As if the job had stopped before it noted that the last batch was done.
    commits = tmp_path / "checkpoint" / "commits"
    for path in [commits / "1", commits / ".1.crc"]:
        path.unlink(missing_ok=True)
    assert run() == second


def test_customs_stream_restates_across_batches(spark, tmp_path):
    from tests.test_literal_cases import CUSTOMS_COLS, customs_line
    from tidewater.plans import customs

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    first = spark.createDataFrame(
        [customs_line("customs_import_country", "y.csv", i, t1, "IMPORT", "2568", str(i)) for i in (1, 2, 3)]
        + [customs_line("customs_export_country", "e.csv", 1, t1, "EXPORT", "2568", "2")],
        CUSTOMS_COLS,
    )
    land(first, landing)
    schema = spark.read.parquet(landing).schema
    out1 = ingest.customs_new_file_stream(spark, landing, schema, work)
    assert sorted((r["source_file"], r["line_no"]) for r in out1.collect()) == [("e.csv", 1), ("y.csv", 1), ("y.csv", 2), ("y.csv", 3)]

    # a single-month file for February lands later: only that month of imports is replaced
    second = spark.createDataFrame([customs_line("customs_import_country", "m.csv", 1, t2, "IMPORT", "2568", "2")], CUSTOMS_COLS)
    land(second, landing)
    out2 = ingest.customs_new_file_stream(spark, landing, schema, work)
    got = sorted((r["source_file"], r["line_no"]) for r in out2.collect())
    assert got == [("e.csv", 1), ("m.csv", 1), ("y.csv", 1), ("y.csv", 3)]
    both = first.unionByName(second)
    want = sorted((r["source_file"], r["line_no"]) for r in customs.restate(customs.mapped_lines(both)).collect())
    assert got == want


def batches_of(folder):
    return len(list(folder.glob("batch=*")))


def test_small_answers_share_a_batch_whatever_their_number(spark, tmp_path):
    """Made-up answers, each in a file of its own: 300 files, few bytes."""
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    body = '[{"country_code": "JP", "quantity": "1", "value_usd": "2", "value_baht": "3"}]'
    rows = spark.range(300).selectExpr(
        "id AS response_id", "'export_api' AS feed", "2024 AS request_year", "1 AS request_month", "lpad(string(id), 11, '0') AS hs_code",
        f"'{body}' AS body", "200 AS http_status", "timestamp'2026-01-01 00:00:00' AS received_at",
    )
    rows.repartition(300, "response_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    facts = ingest.export_response_stream(spark, landing, rows.schema, str(work))
    assert facts.select("hs_11_code").distinct().count() == 300
    assert batches_of(work / "export_answers_in_force") == 1


def test_small_rate_files_share_a_batch_whatever_their_number(spark, tmp_path):
    """Made-up rates: twenty files, first read at once, then one by one with the same result."""
    landing = str(tmp_path / "landing")
    rows = spark.createDataFrame([(f"m_{i:02d}.csv", 1, "USD", "1", "2", str(i), f"{i % 7 + 1}/1/2024") for i in range(20)], MONTHLY)
    land(rows, landing)
    schema = spark.read.parquet(landing).schema
    currencies = spark.createDataFrame([("USD",)], "currency_code string")
    history = spark.createDataFrame([], "rate_date date, currency_code string, buying_sight_bill decimal(12,4), buying_transfer decimal(12,4), selling decimal(12,4)")
    found = []
    for name, size, batches in [("at_once", {}, 1), ("one_by_one", {"batch_bytes": 1}, 20)]:
        found.append(sorted(tuple(r) for r in ingest.fx_monthly_stream(spark, landing, schema, history, currencies, str(tmp_path / name), **size).collect()))
        assert batches_of(tmp_path / name / "fx_monthly_audit") == batches
        assert spark.read.parquet(str(tmp_path / name / "fx_monthly_audit")).count() == 20
    assert found[0] == found[1]
    assert len(found[0]) == 7


def test_small_customs_files_share_a_batch_whatever_their_number(spark, tmp_path):
    from tests.test_literal_cases import CUSTOMS_COLS, customs_line

    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    landed = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([customs_line("customs_import_country", f"{i}.csv", 1, landed, "IMPORT", "2568", str(i)) for i in range(1, 13)], CUSTOMS_COLS)
    land(rows, landing)
    facts = ingest.customs_new_file_stream(spark, landing, spark.read.parquet(landing).schema, str(work))
    assert facts.count() == 12
    assert batches_of(work / "customs_lines_state") == 1
