"""Jobs with no plain-SQL statement, checked against brute force, bounds or round trips."""

import datetime as dt
import hashlib
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.plans import customs, exports, prices
from tidewater.sources import files


def test_approx_breakdown_within_five_percent(spark, root):
    folder = os.path.join(root, "sf0.1")
    exact = {(r[0], r[1]): r for r in exports.monthly_export_breakdown(spark, folder).collect()}
    approx = exports.approx_monthly_breakdown(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r[0], r[1])]
        assert r["row_count"] == e["row_count"]
        assert abs(r["distinct_codes"] - e["distinct_codes"]) <= 0.05 * e["distinct_codes"]
        assert abs(r["distinct_countries"] - e["distinct_countries"]) <= 0.05 * e["distinct_countries"]


def test_approx_median_rank_within_one_percent(spark, root):
    folder = os.path.join(root, "sf0.01")
    fact = prices.load_backfill_fact(spark, folder).filter(F.col("price_avg").isNotNull())
    values = {}
    for r in fact.select("product_id", F.year("price_date").alias("y"), "price_avg").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for r in prices.approx_price_median(spark, folder).collect():
        vs = sorted(values[(r["product_id"], r["year"])])
        assert r["n"] == len(vs)
        below = sum(1 for v in vs if v < r["median_avg"])
        upto = sum(1 for v in vs if v <= r["median_avg"])
        middle = (len(vs) - 1) / 2
        slack = 0.01 * len(vs) + 1
        assert below - slack <= middle <= upto - 1 + slack


def test_fingerprints_match_hashlib(spark, tmp_path):
    # made-up file contents for the test
    contents = {"a.csv": b"x,y\n1,2\n", "b.csv": "ปี,เดือน\n2568,3\n".encode(), "empty.csv": b""}
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    got = {os.path.basename(r["path"]): (r["sha256"], r["md5"], r["length"]) for r in files.fingerprint(spark, str(tmp_path), "*.csv").collect()}
    want = {n: (hashlib.sha256(d).hexdigest(), hashlib.md5(d).hexdigest(), len(d)) for n, d in contents.items()}
    assert got == want


def test_customs_rejects_partition_the_lines(spark, root):
    folder = os.path.join(root, "odd")
    mapped = customs.load_mapped_lines(spark, folder)
    total = spark.read.parquet(os.path.join(folder, "customs_lines.parquet")).count()
    assert customs.accepted(mapped).count() + customs.customs_line_rejects(spark, folder).count() == total


def test_rekey_cascade_literal(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    band = (Decimal("1.00"), Decimal("2.00"), Decimal("1.50"))
    fact = spark.createDataFrame(
        [(d1, "OLD", *band), (d1, "NEW", Decimal("9.00"), Decimal("9.00"), Decimal("9.00")), (d2, "OLD", *band), (d1, "GONE", *band), (d1, "KEEP", *band)],
        "price_date date, product_id string, price_min decimal(10,2), price_max decimal(10,2), price_avg decimal(10,2)",
    )
    rekey = spark.createDataFrame([("OLD", "NEW")], "old_id string, new_id string")
    removed = spark.createDataFrame([("GONE",)], "product_id string")
    got = sorted((r["price_date"], r["product_id"], r["price_min"]) for r in prices.rekey_cascade(fact, rekey, removed).collect())
    assert got == [(d1, "KEEP", Decimal("1.00")), (d1, "NEW", Decimal("1.00")), (d2, "NEW", Decimal("1.00"))]
    blockers = prices.blockers(fact, removed, "product_id")
    assert blockers.count() == 1


def test_resource_manifest_rules(spark):
    # made-up package listing for the test
    body = (
        '{"success": true, "result": {"resources": ['
        '{"name": "import 2568/05", "format": "CSV", "url": "https://x/a.csv"},'
        '{"name": "Data Dictionary", "format": "XLSX", "url": "https://x/dict.xlsx"},'
        '{"name": "no url", "format": "CSV", "url": "  "},'
        '{"name": "report", "format": "PDF", "url": "https://x/r.pdf"},'
        '{"name": "raw", "format": "", "url": "https://x/raw.csv"}]}}'
    )
    df = spark.createDataFrame([("pkg", body)], "package string, body string")
    got = [(r["kind"], r["file_name"]) for r in files.resource_manifest(df).orderBy("position").collect()]
    assert got == [("csv", "import_2568_05.csv"), ("dictionary", "Data_Dictionary.xlsx"), ("csv", "raw.csv")]


def test_catalog_last_entry_wins(spark):
    groups = spark.createDataFrame([(1, '[{"group_id": "G1", "group_name": "one"}]', 1), (2, '[{"group_id": "G2", "group_name": "two"}]', 2)], "product_type int, body string, ord int")
    products = spark.createDataFrame(
        [("G1", '[{"product_id": "P1", "product_name": "a"}, {"product_id": null, "product_name": "x"}]', 1), ("G2", '[{"product_id": "P1", "product_name": "b"}]', 2)],
        "group_id string, body string, ord int",
    )
    got = [tuple(r) for r in files.catalog_routes(groups, products).collect()]
    assert got == [("P1", 2, "G2", "two", "b")]
