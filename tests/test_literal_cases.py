"""Worked examples of the cleaning rules, the operators and the jobs on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import clean_text, pad_code, parse_decimal, parse_mixed_date, thai_date, to_scale
from tidewater.functions.text import NULL_TOKENS_NO_NA
from tidewater.operators.merge import insert_if_absent, purge_rows, upsert_coalesce, upsert_overwrite
from tidewater.operators.pick import first_per_key
from tidewater.plans import customs, exports, fx, prices, staff
from tidewater.sources import payloads
from tidewater.sources.payloads import body_kind, price_html_rows


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_text_tokens_and_na(spark):
    df = one_col(spark, [" N/A ", "NA", "\t nan ", "ok "])
    rows = df.select(clean_text("v").alias("a"), clean_text("v", tokens=NULL_TOKENS_NO_NA).alias("b")).collect()
    assert [tuple(r) for r in rows] == [(None, "N/A"), ("NA", "NA"), (None, None), ("ok", "ok")]


def test_decimals_with_and_without_commas(spark):
    df = one_col(spark, ["1,234.5", "x", " 12.345 ", None])
    rows = df.select(parse_decimal("v", commas=False).alias("p"), parse_decimal("v").alias("c")).collect()
    assert rows[0]["p"] is None and rows[0]["c"] == Decimal("1234.5")
    assert rows[1]["p"] is None and rows[1]["c"] is None
    assert rows[2]["c"] == Decimal("12.345") and rows[3]["c"] is None
    # half-even rounding of an exact decimal tie
    assert spark.range(1).select(to_scale(F.lit("2.675").cast("decimal(10,3)"), 10, 2).alias("r")).first()["r"] == Decimal("2.68")
    assert spark.range(1).select(to_scale(F.lit("2.665").cast("decimal(10,3)"), 10, 2).alias("r")).first()["r"] == Decimal("2.66")


def test_pad_code(spark):
    df = one_col(spark, ["1061900", "1061900.0", "123456789", None])
    assert [r[0] for r in df.select(pad_code("v", 8)).collect()] == ["01061900", "01061900", "12345678", "00000000"]


def test_mixed_dates(spark):
    df = one_col(spark, ["2026-01-05T00:00:00", "05/01/2026", "2026-02-31", "2026/1/5", "5-1-2026 00:00:00", "n/a", None])
    got = [r[0] for r in df.select(parse_mixed_date("v")).collect()]
    d = dt.date(2026, 1, 5)
    assert got == [d, d, None, d, d, None, None]


def test_thai_dates(spark):
    df = one_col(spark, ["1 ก.ย. 2569", "29 ก.พ. 2567", "31 ก.พ. 2567", "1 xx 2569"])
    assert [r[0] for r in df.select(thai_date("v")).collect()] == [dt.date(2026, 9, 1), dt.date(2024, 2, 29), None, None]


CUSTOMS_COLS = (
    "dataset_id string, source_file string, line_no bigint, file_md5 string, landed_at timestamp, trade_type string, "
    "year_text string, month_text string, hs8_text string, stat_code string, quantity_text string, value_thb_text string, "
    "unit_text string, country_code string, transport_code string, transport_name string, port_name string, "
    "office_name string, desc_th string, desc_en string"
)


def customs_line(ds, file, line, landed, tt, year, month, value="1,000.50", country="TH", hs="1061900.0"):
    return (ds, file, line, "h", landed, tt, year, month, hs, "1", "5", value, None, country, None, None, None, None, None, None)


def test_customs_periods_and_rejects(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        customs_line("customs_import_country", "a.csv", 1, t, "IMPORT", "2568", "3"),
        customs_line("customs_import_country", "a.csv", 2, t, "IMPORT", "2025", None),
        customs_line("customs_import_country", "a.csv", 3, t, "IMPORT", "x", "3"),
        customs_line("customs_import_country", "a.csv", 4, t, "IMPORT", "2568.0", "13", country=None),
    ]
    mapped = customs.mapped_lines(spark.createDataFrame(rows, CUSTOMS_COLS))
    got = {r["line_no"]: r for r in mapped.collect()}
    assert got[1]["period_date"] == dt.date(2025, 3, 1) and got[1]["hs_code"] == "01061900" and got[1]["stat_code"] == "001"
    assert got[1]["value_thb"] == Decimal("1000.50")
    assert got[2]["period_date"] == dt.date(2025, 1, 1)
    assert got[3]["reject_reason"] == "bad_year" and got[4]["reject_reason"] == "bad_month"
    assert customs.accepted(mapped).count() + customs.rejects(mapped).count() == 4


def test_restatement_replaces_scope_only(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        # first file: Jan-Mar 2025 imports (whole year scope: several months)
        customs_line("customs_import_country", "y.csv", 1, t1, "IMPORT", "2568", "1"),
        customs_line("customs_import_country", "y.csv", 2, t1, "IMPORT", "2568", "2"),
        customs_line("customs_import_country", "y.csv", 3, t1, "IMPORT", "2568", "3"),
        # an export file and an earlier year stay untouched
        customs_line("customs_export_country", "e.csv", 1, t1, "EXPORT", "2568", "3"),
        customs_line("customs_import_country", "old.csv", 1, t1, "IMPORT", "2567", "3"),
        # the later file has Jan and Feb only: it replaces the whole of 2025 for imports
        customs_line("customs_import_country", "z.csv", 1, t2, "IMPORT", "2568", "1"),
        customs_line("customs_import_country", "z.csv", 2, t2, "IMPORT", "2568", "2"),
    ]
    out = customs.restate(customs.mapped_lines(spark.createDataFrame(rows, CUSTOMS_COLS)))
    kept = sorted((r["source_file"], r["line_no"]) for r in out.collect())
    assert kept == [("e.csv", 1), ("old.csv", 1), ("z.csv", 1), ("z.csv", 2)]


def test_single_month_file_replaces_only_its_month(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        customs_line("customs_import_country", "y.csv", 1, t1, "IMPORT", "2568", "1"),
        customs_line("customs_import_country", "y.csv", 2, t1, "IMPORT", "2568", "2"),
        customs_line("customs_import_country", "m.csv", 1, t2, "IMPORT", "2568", "02"),
        customs_line("customs_import_country", "m.csv", 1, t2, "IMPORT", "2568", "02"),  # a repeated line is kept
    ]
    out = customs.restate(customs.mapped_lines(spark.createDataFrame(rows, CUSTOMS_COLS)))
    assert sorted((r["source_file"], r["line_no"]) for r in out.collect()) == [("m.csv", 1), ("m.csv", 1), ("y.csv", 1)]


def test_changed_files_compare_latest_success(spark):
    lines = spark.createDataFrame([("f.csv", "aaa"), ("g.csv", "ccc"), ("n.csv", "x")], "source_file string, file_md5 string")
    log = spark.createDataFrame(
        [
            (1, "f.csv", "AAA", "SUCCESS", 5, dt.datetime(2026, 1, 1)),
            (2, "f.csv", "bbb", "SUCCESS", 5, dt.datetime(2026, 2, 1)),
            (3, "g.csv", "ccc", "SUCCESS", 5, dt.datetime(2026, 1, 1)),
            (4, "n.csv", "x", "FAILED", 0, dt.datetime(2026, 1, 1)),
        ],
        "log_id bigint, file_or_source string, file_hash string, status string, total_rows bigint, ingested_at timestamp",
    )
    got = {r["source_file"]: r["status"] for r in customs.changed_files(lines, log).collect()}
    assert got == {"f.csv": "restated", "g.csv": "unchanged", "n.csv": "new"}


def test_rolling_window_names(spark):
    files = spark.createDataFrame([(n,) for n in ["b/x_2568_05.csv", "b/x_6803.csv", "b/x_2560.csv", "b/x_latest.csv", "b/x_125680.csv"]], "source_file string")
    got = {r["source_file"]: r["matched_year_be"] for r in customs.rolling_window(files, F.lit(dt.date(2025, 6, 1))).collect()}
    assert got == {"b/x_2568_05.csv": 2568, "b/x_6803.csv": 2568}


def test_currency_label(spark):
    # made-up labels in the rate history's layout
    rows = [("f", 1, "JPY", "ญี่ปุ่น : เยน (100 เยน) (JPY)"), ("f", 2, "USD", "สหรัฐ : ดอลลาร์ (USD)"), ("f", 3, "XXX", "NoSeparator (XXX)"), ("f", 4, None, "x")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, currency_id string, currency_label string")
    got = {r["currency_code"]: tuple(r)[1:] for r in fx.currency_dimension(df).collect()}
    assert got["JPY"] == ("ญี่ปุ่น", "เยน", 100)
    assert got["USD"] == ("สหรัฐ", "ดอลลาร์", 1)
    assert got["XXX"] == ("NoSeparator (XXX)", "NoSeparator", 1)
    assert len(got) == 3


def test_first_non_null_rate_in_file_order(spark):
    rows = [("f", 1, "USD", "ซื้อเงินโอน", "", "1/5/2026"), ("f", 2, "USD", "ซื้อเงินโอน 1/", "35.1", "1/5/2026"), ("f", 3, "USD", "ซื้อ", "35.2", "1/5/2026"), ("f", 4, "USD", "อัตรากลาง", "9", "1/5/2026")]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, currency_id string, type_label string, rate_value string, rate_date string")
    r = fx.history_fact(df).collect()
    assert len(r) == 1 and r[0]["buying_transfer"] == Decimal("35.1000") and r[0]["selling"] is None


def test_history_pivot_sums_positive_values(spark):
    rows = [("th ", "1234567890", "Quantity", "2", "2019-01-01"), ("TH", "01234567890", "quantity", "3", "2019-01-01 00:00:00"), ("TH", "01234567890", "quantity", "-1", "2019-01-01"), ("TH", "01234567890", "value_baht", "1,000", "2017-12-01"), ("NA", "01234567890", "value_baht", "x", "2019-01-01")]
    df = spark.createDataFrame(rows, "country_code string, hs_11_digit string, type string, value string, date string")
    got = exports.history_facts(df).collect()
    assert [(r["country_code"], r["hs_11_code"], r["quantity"], r["value_usd"], r["value_thb"]) for r in got] == [("TH", "01234567890", Decimal("5.0000"), Decimal("0.0000"), Decimal("0.0000"))]


def test_price_band_repair(spark):
    df = spark.createDataFrame([(Decimal("20"), Decimal("10")), (None, Decimal("8")), (None, None), (Decimal("1.00"), Decimal("1.05"))], "price_min decimal(10,2), price_max decimal(10,2)")
    got = [tuple(r) for r in prices.repair_band(df).collect()]
    assert got == [(Decimal("10.00"), Decimal("20.00"), Decimal("15.00")), (None, Decimal("8.00"), Decimal("8.00")), (None, None, None), (Decimal("1.00"), Decimal("1.05"), Decimal("1.02"))]


def test_nonzero_rule_differs_from_purge(spark):
    df = spark.createDataFrame([(Decimal(-1), Decimal(0), Decimal(0)), (Decimal(0), Decimal(0), Decimal(0)), (None, None, None)], "quantity decimal(24,4), value_usd decimal(24,4), value_thb decimal(24,4)")
    assert purge_rows(df, exports.MEASURES).count() == 1
    assert df.filter((F.col("quantity") > 0) | (F.col("value_usd") > 0) | (F.col("value_thb") > 0)).count() == 0


def test_upsert_flavours(spark):
    target = spark.createDataFrame([("k", "a", "b")], "key string, x string, y string")
    batch = spark.createDataFrame([("k", None, "c", 1)], "key string, x string, y string, o int")
    assert tuple(upsert_overwrite(target, batch, ["key"], ["x", "y"], ["o"]).first()) == ("k", None, "c")
    assert tuple(upsert_coalesce(target, batch, ["key"], ["x", "y"], ["o"]).first()) == ("k", "a", "c")
    assert tuple(insert_if_absent(target, batch.drop("o"), ["key"], ["x"]).first()) == ("k", "a", "b")


def test_salary_raise_half_even(spark):
    employees = spark.createDataFrame([(1, dt.date(1996, 1, 1)), (2, dt.date(1996, 2, 1)), (3, dt.date(2001, 1, 1))], "emp_no int, hire_date date")
    salaries = spark.createDataFrame([(1, 50000, dt.date(1996, 1, 1), staff.OPEN_END), (2, 30, dt.date(1996, 2, 1), staff.OPEN_END), (3, 100, dt.date(2001, 1, 1), staff.OPEN_END)], "emp_no int, salary bigint, from_date date, to_date date")
    out = staff.salary_raise(employees, salaries, dt.date(1995, 1, 1), dt.date(1999, 12, 31), dt.date(2026, 7, 1))
    opened = {r["emp_no"]: r["salary"] for r in out.filter(F.col("to_date") == staff.OPEN_END).collect()}
    assert opened == {1: 57500, 2: 34, 3: 100}
    assert out.count() == 5


def test_first_per_key_ignores_partitioning(spark):
    rows = [(k % 3, i, f"v{i}") for i, k in enumerate(range(60))]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    a = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o"]).collect())
    b = sorted(tuple(r) for r in first_per_key(df.repartition(7, "v"), ["k"], ["o"]).collect())
    assert a == b == [(0, 0, "v0"), (1, 1, "v1"), (2, 2, "v2")]


def test_next_period_and_top_commodities(spark):
    facts = spark.createDataFrame([(dt.date(2025, 12, 1),)], "export_date date")
    r = exports.next_period(facts, "export_date").first()
    assert (r["period_start"], r["period_end"]) == (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
    empty = spark.createDataFrame([], "export_date date")
    assert exports.next_period(empty, "export_date").first()["period_start"] == dt.date(2026, 7, 1)
    restated = spark.createDataFrame([("country", "EXPORT", "12345678", Decimal("10.00"))], "fact string, trade_type string, hs_code string, value_thb decimal(20,2)")
    dim = spark.createDataFrame([("12345678001", "12345678", "first"), ("12345678002", "12345678", "second")], "hs_11_code string, hs_8_code string, desc_8_th string")
    top = customs.top_commodities(restated, dim).collect()
    assert [(r["rank"], r["desc_8_th"], r["export_value_thb"]) for r in top] == [(1, "first", Decimal("10.00"))]


def test_body_kinds_and_html_rows(spark):
    bodies = ["[]", '{"data": []}', "", "<html>", '{"error": "x"}', "[1,"]
    kinds = [r[0] for r in one_col(spark, bodies).select(body_kind("v")).collect()]
    assert kinds == ["list", "object", "blank", "other", "object", "other"]
    # a made-up portal page: header row, one full row with a missing average, one short row
    page = (
        "<html><body><table><tr><th>d</th></tr>"
        "<tr><td> 2 เม.ย. 2566 </td><td> หมวด&nbsp;ก </td><td> x &amp; y </td><td>u</td><td> 1,115.26 </td><td>128.17</td><td> - </td></tr>"
        "<tr><td>3 เม.ย. 2566</td><td>a</td></tr></table></body></html>"
    )
    resp = spark.createDataFrame([(1, "price_portal", "P1", 200, page)], "response_id bigint, feed string, product_id string, http_status int, body string")
    rows = price_html_rows(resp).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["price_date"] == dt.date(2023, 4, 2) and r["category_name"] == "หมวด ก" and r["product_name"] == "x & y"
    assert r["price_min"] == Decimal("1115.26") and r["price_avg"] == Decimal("621.72")


def test_conform_to_table_accepts_or_rejects_every_row(spark):
    from tidewater.operators.conform import ColumnSpec, conform_to_table

    spec = [ColumnSpec("k", "int", nullable=False), ColumnSpec("t", "string", allowed=("IMPORT", "EXPORT")), ColumnSpec("u", "string", max_length=3, default="")]
    df = spark.createDataFrame([("1", "IMPORT", "KGM"), ("x", "IMPORT", None), ("2", "OTHER", None), ("3", "EXPORT", "TOOLONG"), (None, None, None)], "k string, t string, u string")
    ok, bad = conform_to_table(df, spec)
    assert [tuple(r) for r in ok.collect()] == [(1, "IMPORT", "KGM")]
    reasons = sorted(r["reject_reason"] for r in bad.collect())
    assert reasons == ["k: NULL", "k: not int", "t: not allowed", "u: longer than 3"]
    assert ok.count() + bad.count() == df.count()


def test_folders_of_csv_files_with_varying_headers(spark, tmp_path):
    """Made-up customs files: headers padded, reordered and broken over lines, and odd cells."""
    from tidewater.sources.folders import folder_rows

    (tmp_path / "f1.csv").write_text('ปีแม่แบบ,เดือนแม่แบบ,มูลค่า\n2568,1,"1,0""0\n5"\n2568,,\n', encoding="utf-8")
    (tmp_path / "f2.csv").write_text('\ufeff"มูลค่านำเข้า\r\nเงินบาท, ""THB""", ปีแม่แบบ ,Month\r\n20,2568,2\r\n', encoding="utf-8")
    (tmp_path / "f3.csv").write_text("ปีแม่แบบ,เดือนแม่แบบ,มูลค่า\n", encoding="utf-8")
    spec = {"year": ["ปีแม่แบบ"], "month": ["เดือนแม่แบบ", "mont"], "value": ["มูลค่านำเข้าเงินบาท", "มูลค่า"], "unit": ["หน่วย"]}
    found = sorted((r["path"][-6:], *r[1:]) for r in folder_rows(spark, str(tmp_path), spec, ["year"]).collect())
    assert found == [("f1.csv", 1, "2568", "1", '1,0"0\n5', None), ("f1.csv", 2, "2568", None, None, None), ("f2.csv", 1, "2568", "2", "20", None)]
    with pytest.raises(Exception, match=r"f\d.csv: no column for unit"):
        folder_rows(spark, str(tmp_path), spec, ["unit"]).collect()


def test_numbers_of_answers_stay_as_written(spark):
    """The answer is made up; parsing through a double would change each of these numbers."""
    numbers = ["10.50", "1.0E3", "48322645.0", "12345678901234567.89", "-7"]
    body = '{"data": [' + ", ".join(f'{{"country_code": "A\\":1,", "quantity": {n}, "value_usd" : "{n}"}}' for n in numbers) + "]}"
    row = [(1, "export_api", 2020, 1, "0701", body)]
    answers = spark.createDataFrame(row, "response_id long, feed string, request_year int, request_month int, hs_code string, body string")
    found = payloads.trade_json_rows(answers).orderBy("position").collect()
    assert [(r["quantity"], r["value_usd"]) for r in found] == [(n, n) for n in numbers] and found[0]["country_code"] == 'A":1,'


def test_entities_in_cells(spark):
    cases = {
        "&#160;115.26": "115.26", "a&#x27;s &ndash; b&#3585;": "a's \u2013 b\u0e01", "&amp;nbsp; &#; 1,000": "&nbsp; &#; 1000", "&#38;nbsp;": "&nbsp;",
        "&#xD83D;&#55296;&#0;&#99999999999999999999;": "\ufffd" * 4, "&#128512;&#x1F600;": "\U0001f600" * 2, "&eacute;&Eacute;&nothing;": "éÉ&nothing;", "a & b &": "a & b &", "&#000065;": "A", None: None,
    }
    cells = spark.createDataFrame([(c,) for c in cases], "c string")
    assert {r["c"]: r["text"] for r in cells.select("c", payloads.html_cell_text(F.col("c")).alias("text")).collect()} == cases


def test_buddhist_labels_read_back(spark):
    from tidewater.functions.dates import buddhist_label

    days = spark.createDataFrame([(dt.date(2026, 9, 1),), (dt.date(2024, 2, 29),)], "d date")
    assert [r[0] for r in days.select(buddhist_label("d")).collect()] == ["01/09/2569", "29/02/2567"]


def test_short_csv_records_are_not_malformed(spark, tmp_path):
    """Made-up files: handling a record as malformed takes far longer than reading it."""
    from tidewater.sources.folders import MOST_COLUMNS, csv_records

    (tmp_path / "a.csv").write_text('x,"y\n,""z"""\n1,\n\n2\n"",3, 4 \n')
    (tmp_path / "b.csv").write_text(",".join(map(str, range(MOST_COLUMNS + 3))) + "\n")
    records = csv_records(spark, str(tmp_path), mode="FAILFAST").drop("path")
    found = {tuple(r)[:4] for r in records.collect()}
    assert found == {("x", 'y\n,"z"', None, None), ("1", None, None, None), ("2", None, None, None), (None, "3", " 4 ", None), ("0", "1", "2", "3")}
    assert records.where(f"cell_{MOST_COLUMNS - 1} = '{MOST_COLUMNS - 1}'").count() == 1
