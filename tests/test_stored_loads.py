"""Stored loads: the tables equal the jobs' results, and a second run changes nothing."""

import datetime as dt
import os
from collections import Counter

import pytest

from tidewater.plans import combined, exports, loads

NOW = dt.datetime(2026, 7, 1)


def rows_of(df, columns=None):
    return Counter(tuple(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, root):
    return os.path.join(root, request.param)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_import_extract_survives_a_run_that_broke_off(spark, root, name, tmp_path, monkeypatch):
    folder, warehouse, write = os.path.join(root, name), str(tmp_path), loads.overwrite_partitions
    want = exports.import_monthly_extract(spark, folder)

    def breaks(spark, rows, path, *rest):
        if path.endswith("import_answers"):
            raise OSError("stopped")
        write(spark, rows, path, *rest)

    monkeypatch.setattr(loads, "overwrite_partitions", breaks)
    with pytest.raises(OSError, match="stopped"):
        loads.load_import_extract(spark, folder, warehouse)
    monkeypatch.setattr(loads, "overwrite_partitions", write)
    assert rows_of(loads.load_import_extract(spark, folder, warehouse), want.columns) == rows_of(want)
    monkeypatch.setattr(loads, "overwrite_partitions", None)  # nothing is left to write
    assert rows_of(loads.load_import_extract(spark, folder, warehouse), want.columns) == rows_of(want)


def test_checked_facts_add_up(spark, folder, tmp_path):
    counts = {r["fact"]: r for r in loads.store_checked_facts(spark, folder, str(tmp_path)).collect()}
    rejected = combined.rejected_facts(combined.checked_facts(spark, folder)).groupBy("fact").count().collect()
    for name, row in counts.items():
        stored = spark.read.parquet(str(tmp_path / "checked_facts" / name))
        assert stored.where("accepted = 'true'").count() == row["stored"] and stored.where("accepted = 'false'").count() == row["rejected"]
        assert row["facts"] == row["stored"] + row["rejected"] > 0
    assert {r["fact"] for r in rejected} == {name for name, row in counts.items() if row["rejected"]}


def test_export_refresh_stores_fact_ledger_and_audit(spark, folder, tmp_path):
    warehouse = str(tmp_path)
    want = exports.export_warehouse_refresh(spark, folder)
    for run in (1, 2):
        fact = loads.refresh_export_warehouse(spark, folder, warehouse, NOW)
        assert rows_of(fact, want.columns) == rows_of(want)
        ledger = spark.read.parquet(os.path.join(warehouse, "fetch_failures"))
        assert ledger.count() == ledger.select("year", "month", "hs_code").distinct().count()
        log = spark.read.parquet(os.path.join(warehouse, "data_ingestion_log")).where("dataset_name = 'export_monthly'")
        months = log.groupBy("period_year", "period_month").count().collect()
        assert months and all(r["count"] == run for r in months)
        partial = {tuple(r) for r in log.where("status = 'PARTIAL'").select("period_year", "period_month").collect()}
        assert partial == {tuple(r) for r in ledger.select("year", "month").collect()}
    members = spark.read.parquet(os.path.join(warehouse, "dim_country_export"))
    assert fact.dropna(subset=["country_code"]).join(members, "country_code", "left_anti").count() == 0
