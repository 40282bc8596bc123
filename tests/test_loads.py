"""Stored-table loads: idempotence, restatement and compaction on real files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidewater.plans import customs, exports, loads, prices
from tidewater.sources.tables import read_table


def _folder(root):
    return os.path.join(root, "sf0.001")


def test_export_history_load_twice_equals_once(spark, root, tmp_path):
    wh = str(tmp_path)
    first = rows_of(loads.load_export_history(spark, _folder(root), wh).collect())
    fact1 = rows_of(spark.read.parquet(os.path.join(wh, "fact_food_export")).collect())
    second = rows_of(loads.load_export_history(spark, _folder(root), wh).collect())
    fact2 = rows_of(spark.read.parquet(os.path.join(wh, "fact_food_export")).collect())
    assert first == second and fact1 == fact2
    expected = exports.load_history_facts(spark, _folder(root)).count()
    assert sum(fact1.values()) == expected
    stored = spark.read.parquet(os.path.join(wh, "fact_food_export"))
    assert stored.filter(F.col("acc_quantity") != 0).count() == 0
    # every fact country is a member after the load
    dim = spark.read.parquet(os.path.join(wh, "dim_country_export"))
    assert stored.join(dim, "country_code", "left_anti").count() == 0
    assert spark.read.parquet(os.path.join(wh, "data_ingestion_log")).count() == 2


def test_price_api_load_is_idempotent_and_matches_pure_job(spark, root, tmp_path):
    wh = str(tmp_path)
    once = rows_of(loads.load_price_api(spark, _folder(root), wh).collect())
    twice = rows_of(loads.load_price_api(spark, _folder(root), wh).collect())
    assert once == twice
    assert once == rows_of(prices.price_api_upsert(spark, _folder(root)).collect())


def test_customs_sync_rerun_changes_nothing(spark, root, tmp_path):
    wh = str(tmp_path)
    first = rows_of(loads.sync_customs(spark, _folder(root), wh).drop("period_year").collect())
    log1 = spark.read.parquet(os.path.join(wh, "customs_ingestion_log")).count()
    second = rows_of(loads.sync_customs(spark, _folder(root), wh).drop("period_year").collect())
    log2 = spark.read.parquet(os.path.join(wh, "customs_ingestion_log")).count()
    assert first == second
    assert log1 == log2
    # Every fact finds its members.
    facts = spark.read.parquet(os.path.join(wh, "fact_trade"))
    codes = spark.read.parquet(os.path.join(wh, "dim_customs_hs")).select("hs_11_code")
    country = facts.filter("fact = 'country'").withColumn("hs_11_code", F.concat("hs_code", "stat_code"))
    assert country.join(codes, "hs_11_code", "left_anti").isEmpty()
    transport = spark.read.parquet(os.path.join(wh, "dim_transport"))
    assert facts.filter("fact = 'transport' AND transport_code > 0").join(transport, "transport_code", "left_anti").isEmpty()
    office = spark.read.parquet(os.path.join(wh, "dim_office"))
    assert facts.filter("fact = 'office'").join(office, "office_name", "left_anti").isEmpty()
    assert office.count() == office.distinct().count()


def test_price_sync_matches_the_pure_job_and_keeps_its_rows(spark, root, tmp_path):
    wh = str(tmp_path)
    once = rows_of(loads.sync_prices(spark, _folder(root), wh).collect())
    twice = rows_of(loads.sync_prices(spark, _folder(root), wh).collect())
    assert once == twice == rows_of(prices.price_monthly_sync(spark, _folder(root)).collect())
    snapshot = spark.read.parquet(os.path.join(wh, "price_answer_rows"))
    assert snapshot.count() == prices.sync_rows(read_table(spark, _folder(root), "landed_responses")).count()


def test_failed_requests_enter_the_ledger_once(spark, tmp_path):
    # Made-up answers: one request failed twice, one was answered at the second try.
    answers = [
        (1, "price_portal", "P1", 500, "", "2024-01-01 08:00:00"), (2, "price_api", "P1", 0, "", "2024-01-01 09:00:00"),
        (3, "price_portal", None, 502, "", "2024-01-01 08:00:00"), (4, "price_api", None, 200, "{}", "2024-01-01 09:00:00"),
    ]
    landed = spark.createDataFrame(answers, "response_id long, feed string, product_id string, http_status int, body string, at string")
    failures = prices.request_failures(landed.withColumns({"received_at": F.to_timestamp("at"), "from_date": F.lit(None).cast("date"), "to_date": F.lit(None).cast("date")}))
    for _ in range(2):
        loads.record_failures(spark, failures, str(tmp_path))
    (entry,) = spark.read.parquet(os.path.join(str(tmp_path), "fetch_failures")).collect()
    assert (entry.feed, entry.product_id, entry.from_date, entry.failed_at.hour) == ("price_api", "P1", None, 9)
    assert "no connection" in entry.error_msg


def test_purge_rewrites_only_months_with_void_facts(spark, tmp_path):
    path = os.path.join(str(tmp_path), "fact_food_export")
    rows = [(2020, 1, "A", 0, 0, 0), (2020, 1, "B", 1, 0, 0), (2020, 2, "C", None, None, None), (2020, 3, "D", -1, 0, 0)]
    table = spark.createDataFrame(rows, "export_year int, export_month int, country_code string, quantity int, value_usd int, value_thb int")
    table.write.partitionBy("export_year", "export_month").parquet(path)
    untouched = [f for f in spark.read.parquet(path).inputFiles() if "export_month=3" in f]
    assert loads.purge_export_facts(spark, str(tmp_path)) == 2
    left = spark.read.parquet(path)
    assert sorted(r.country_code for r in left.collect()) == ["B", "D"]
    assert untouched == [f for f in left.inputFiles() if "export_month=3" in f]
    assert loads.purge_export_facts(spark, str(tmp_path)) == 0


def test_compaction_keeps_rows_and_reduces_files(spark, root):
    folder = os.path.join(root, "sf0.01")
    compacted = loads.compact_export_facts(spark, folder)
    assert rows_of(compacted.collect()) == rows_of(exports.load_history_facts(spark, folder).select(*compacted.columns).collect())
    months = exports.load_history_facts(spark, folder).select("export_year", "export_month").distinct().count()
    assert len(compacted.inputFiles()) < 2 * months  # up to three a month before


def test_fx_loads_rerun_change_nothing(spark, root, tmp_path):
    from tidewater.plans import fx

    wh = str(tmp_path)
    folder = _folder(root)
    hist = rows_of(loads.load_fx_history(spark, folder, wh).collect())
    assert hist == rows_of(fx.fx_history_load(spark, folder).collect())
    fact1, unknown = loads.load_fx_monthly(spark, folder, wh)
    fact1 = rows_of(fact1.collect())
    assert fact1 == rows_of(fx.fx_monthly_ingest(spark, folder).collect())
    assert rows_of(unknown.collect()) == rows_of(fx.fx_unknown_currencies(spark, folder).collect())
    fact2, unknown2 = loads.load_fx_monthly(spark, folder, wh)
    assert rows_of(fact2.collect()) == fact1 and unknown2.count() == 0


def test_price_history_load_matches_job(spark, root, tmp_path):
    wh = str(tmp_path)
    folder = _folder(root)
    once = rows_of(loads.load_price_history(spark, folder, wh).collect())
    assert once == rows_of(prices.price_history_backfill(spark, folder).collect())
    assert rows_of(loads.load_price_history(spark, folder, wh).collect()) == once
    dim = spark.read.parquet(os.path.join(wh, "dim_product"))
    assert rows_of(dim.collect()) == rows_of(prices.dim_product_build(spark, folder).collect())


def test_export_month_ingest(spark, root, tmp_path):
    wh = str(tmp_path)
    folder = os.path.join(root, "sf0.01")
    month = spark.read.parquet(os.path.join(folder, "landed_responses.parquet")).filter("feed = 'export_api'").groupBy("request_year", "request_month").count().orderBy(F.col("count").desc(), "request_year", "request_month").first()
    y, m = month["request_year"], month["request_month"]
    verification, card = loads.ingest_export_month(spark, folder, wh, y, m)
    v = verification.first()
    expected = exports.monthly_ingest_rows(exports.read_table(spark, folder, "landed_responses"), y, m).count()
    assert v["row_count"] == expected
    assert card.count() == 1
    log = spark.read.parquet(os.path.join(wh, "data_ingestion_log")).first()
    assert log["status"] in ("SUCCESS", "PARTIAL")


def test_csv_sinks_round_trip(spark, root, tmp_path):
    from tidewater.sources.files import read_csv_text

    folder = _folder(root)
    out = str(tmp_path / "extract")
    loads.write_chapter_extract(spark, folder, out)
    back = read_csv_text(spark, out).drop("source_file")
    want = exports.chapter_export_extract(spark, folder)
    assert back.columns == want.columns
    assert back.count() == want.count()
    dim = loads.backup_hs11_dimension(spark, folder, str(tmp_path / "hs11"))
    assert read_csv_text(spark, str(tmp_path / "hs11")).count() == dim.count()


def test_compaction_reduces_file_count(spark, root, tmp_path):
    from tidewater.operators.storage import compact, count_files, write_table

    facts = exports.load_history_facts(spark, os.path.join(root, "sf0.001"))
    scattered = str(tmp_path / "scattered")
    write_table(facts.repartition(3), scattered, ["export_year", "export_month"])
    out = compact(spark, scattered, str(tmp_path / "compact"), ["export_year", "export_month"], exports.FACT_KEY)
    assert count_files(spark, str(tmp_path / "compact")) < count_files(spark, scattered)
    assert rows_of(out.collect()) == rows_of(spark.read.parquet(scattered).select(*out.columns).collect())


def test_customs_sync_of_an_empty_warehouse_loads_what_restatement_gives(spark, root, tmp_path):
    folder = os.path.join(root, "sf0.001")
    key = ["fact", "source_file", "line_no", "period_date"]
    stored = loads.sync_customs(spark, folder, str(tmp_path / "warehouse")).select(*key)
    expected = customs.restate(customs.mapped_lines(read_table(spark, folder, "customs_lines"))).select(*key)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0


def test_customs_sync_follows_landing_order_whatever_arrives_first(spark, tmp_path):
    """Made-up country files: a late older file, then a newer one that gives up a period."""
    def line(file, landed, month, value, md5="a"):
        return ("customs_import_country", file, 1 + month, md5, dt.datetime(2024, 1, landed), "IMPORT", "2023", str(month), "01012100", "000", str(value))

    names = ["dataset_id", "source_file", "line_no", "file_md5", "landed_at", "trade_type", "year_text", "month_text", "hs8_text", "stat_code", "value_thb_text"]
    others = ["unit_text", "quantity_text", "country_code", "transport_code", "transport_name", "port_name", "office_name", "desc_th", "desc_en"]
    master = ", ".join([*(f"hs_{n}_digit string" for n in (11, 8, 4, 2)), "desc_11_en string, desc_11_th string, desc_8_en string, desc_8_th string, desc_4_en string, desc_2_en string, line_no long"])
    warehouse = str(tmp_path / "warehouse")

    def sync(step, rows):
        lines = spark.createDataFrame(rows, ", ".join(f"{n} {'int' if n == 'line_no' else 'timestamp' if n == 'landed_at' else 'string'}" for n in names))
        folder = str(tmp_path / step)
        lines.select("*", *[F.lit(None).cast("string").alias(n) for n in others]).write.parquet(os.path.join(folder, "customs_lines.parquet"))
        spark.createDataFrame([], master).write.parquet(os.path.join(folder, "hs_master.parquet"))
        stored = loads.sync_customs(spark, folder, warehouse)
        found = sorted((r["source_file"], r["period_date"].month, int(r["value_thb"])) for r in stored.collect())
        assert len(found) == customs.customs_sync_restate(spark, folder).count()
        return found

    new = [line("new.csv", 20, 1, 10), line("new.csv", 20, 2, 20)]
    old = [line("old.csv", 10, 1, 1), line("old.csv", 10, 3, 3)]
    assert sync("first", new) == [("new.csv", 1, 10), ("new.csv", 2, 20)]
    assert sync("late", new + old) == [("new.csv", 1, 10), ("new.csv", 2, 20)]
    # The restated file now covers February only, so the older file's other months return.
    restated = [line("new.csv", 21, 2, 25, "b")]
    assert sync("restated", restated + old) == [("new.csv", 2, 25), ("old.csv", 1, 1), ("old.csv", 3, 3)]
    assert sync("again", restated + old) == [("new.csv", 2, 25), ("old.csv", 1, 1), ("old.csv", 3, 3)]
