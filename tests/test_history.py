"""Versions, restated figures, growth and member use: against SQL, a replay, and literal rows."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.oracle import assert_same
from tidewater.plans import customs, exports, history, history_sql, members

CASES = [
    (history.export_tariff_history, history_sql.EXPORT_TARIFF_HISTORY_SQL),
    (history.export_growth_drivers, history_sql.EXPORT_GROWTH_DRIVERS_SQL),
    (history.price_inflation_report, history_sql.PRICE_INFLATION_REPORT_SQL),
    (members.unused_member_cleanup, history_sql.UNUSED_MEMBER_CLEANUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, folder, job, sql):
    path = os.path.join(root, folder)
    assert_same(job(spark, path), path, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_equal_a_replay_of_all_files(spark, root, folder):
    mapped = customs.load_mapped_lines(spark, os.path.join(root, folder))
    files = defaultdict(list)
    axis = {"country": [0], "transport": [1], "port": [2, 3], "office": [3]}
    for r in customs.accepted(mapped).collect():
        places = (r["country_code"], r["transport_code"], r["port_name"], r["office_name"])
        key = tuple(p if i in axis[r["fact"]] else None for i, p in enumerate(places))
        files[r["landed_at"], r["source_file"]].append((r["fact"], r["trade_type"], r["period_date"], (*key, r["hs_code"], r["stat_code"]), r["value_thb"]))
    held, expected = {}, set()
    for (_, name), lines in sorted(files.items()):
        fact, trade = lines[0][:2]
        months = {line[2] for line in lines}
        scope = months if len({m.month for m in months}) == 1 else {dt.date(m.year, i, 1) for m in months for i in range(1, 13)}
        for month in scope:
            new = defaultdict(Decimal)
            for *_, date, key, value in lines:
                if date == month:
                    new[key] += value
            old = held.get((fact, trade, month), {})
            if old:
                expected |= {(name, fact, trade, month, *k, old.get(k), new.get(k)) for k in {*old, *new} if old.get(k) != new.get(k)}
            held[fact, trade, month] = dict(new)
    found = [tuple(r) for r in history.revisions(mapped).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_tariff_versions_end_with_a_change_or_a_gap(spark):
    """Made-up revisions: text kept, text changed, and a code that was away for one revision."""
    rows = [(11, "701", r, 1, t, None, "KG", " ") for r, t in ((2007, "a"), (2012, "a"), (2017, "b"), (2022, "b"))]
    rows += [(11, "702", r, 1, "c", None, None, None) for r in (2007, 2017)] + [(11, "702", 2017, 2, "d", None, None, None), (8, "703", 2007, 1, "x", None, None, None)]
    structure = spark.createDataFrame(rows, "level int, hs_code string, revision int, line_no long, description_th string, description_en string, unit_code string, unit_name string")
    found = sorted((r["hs_11_code"][-3:], r["description_th"], r["valid_from"].year, r["valid_to"].year) for r in history.tariff_versions(structure).collect())
    assert found == [("701", "a", 2007, 2017), ("701", "b", 2017, 9999), ("702", "c", 2007, 2012), ("702", "d", 2017, 2022)]


def test_growth_splits_into_volume_price_and_currency(spark):
    """Made-up exports: twice the quantity at 1.5 times the price and 0.9 times the rate; one new code."""
    rows = [(dt.date(2020, 3, 1), "01A", 10, 100, 3000), (dt.date(2021, 3, 1), "01A", 20, 300, 8100), (dt.date(2021, 3, 1), "01B", 0, 5, 150), (dt.date(2022, 1, 1), "01A", 1, 1, 1)]
    facts = spark.createDataFrame([(d, c, *map(Decimal, n)) for d, c, *n in rows], "export_date date, hs_11_code string, quantity decimal(24,4), value_usd decimal(24,4), value_thb decimal(24,4)")
    assert [tuple(r) for r in history.growth_drivers(facts).collect()] == [(dt.date(2021, 3, 1), "01", 8250, 3000, 3000.0, 3000.0, -900.0, 150.0)]


def test_members_in_use_are_refused_and_a_second_run_deletes_nothing(spark, tmp_path):
    facts = spark.createDataFrame([("us", dt.date(2020, 1, 1)), ("US", dt.date(2021, 5, 1))], "code string, day date")
    rows = spark.createDataFrame([("US", "a"), ("FR", "b"), ("DE", "c")], "code string, name string")
    index, asked = members.usage_index(facts, "country", "code", "day"), spark.createDataFrame([("country", "US"), ("country", "FR"), ("country", "XX")], "dimension string, member_code string")
    found = sorted(tuple(r) for r in members.delete_members(spark, {"country": (rows, "code")}, index, str(tmp_path), asked).collect())
    assert found == [("country", "FR", 0, None, None, True), ("country", "US", 2, dt.date(2020, 1, 1), dt.date(2021, 5, 1), False)]
    kept = spark.read.parquet(str(tmp_path / "dim_country"))
    assert sorted(r["code"] for r in kept.collect()) == ["DE", "US"]
    assert members.delete_members(spark, {"country": (kept, "code")}, index, str(tmp_path), asked).where("deleted").isEmpty()


def test_trailing_counts_come_within_five_percent(spark, root):
    folder = os.path.join(root, "sf0.01")
    facts = [tuple(r) for r in exports.export_warehouse_refresh(spark, folder).select(*exports.FACT_KEY).collect()]
    months = {f[0] for f in facts}
    found = members.export_trailing_reach(spark, folder).collect()
    assert {r["export_date"] for r in found} == months and len(found) == len(months)
    for row in found:
        at = row["export_date"]
        window = [f for f in facts if 0 <= (at.year - f[0].year) * 12 + at.month - f[0].month < 12]
        assert row["row_count"] == len(window)
        for name, exact in (("codes", {f[2] for f in window}), ("countries", {f[1] for f in window}), ("lanes", {f[1:] for f in window})):
            assert abs(row[f"distinct_{name}"] - len(exact)) <= 0.05 * len(exact)
