"""Customs trade warehouse: eight landed import/export CSV datasets mapped to four facts
(by country, transport, port and office), restated period by period as files land.

Restatement is expressed as a join rather than a replay: a fact line survives exactly
when its file is the last one, in landing order, whose period scope covers the line's
(fact, trade type, year, month). The scope table is file-sized, never line-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.codes import pad_code
from tidewater.functions.dates import BE_OFFSET, month_start, period_month, period_year
from tidewater.functions.numbers import parse_decimal, parse_int, to_scale
from tidewater.functions.text import NULL_TOKENS, clean_text
from tidewater.operators.joins import with_known_size
from tidewater.operators.merge import null_safe_distinct, with_surrogate_ids
from tidewater.operators.pick import first_per_key
from tidewater.sources.tables import read_table

# Header names of the datasets' CSV files, best first.
CSV_HEADERS = {
    "year_text": ["ปีแม่แบบ"],
    "month_text": ["เดือนแม่แบบ"],
    "hs8_text": ["พิกัดศุลกากร 8 หลัก"],
    "stat_code": ["รหัสสถิติ"],
    "quantity_text": ["น้ำหนัก/ปริมาณสถิติ"],
    "value_thb_text": ["มูลค่านำเข้าเงินบาท", "มูลค่าส่งออกเงินบาท", "มูลค่า"],
    "unit_text": ["หน่วยตามรหัสสถิติ", "หน่วยตามรหัสสถิต", "หน่วย"],
    "country_code": ["รหัสประเทศกำเนิด", "รหัสประเทศปลายทาง", "รหัสประเทศ"],
    "transport_code": ["รหัสการขนส่ง"],
    "transport_name": ["ชื่อการขนส่ง"],
    "port_name": ["ชื่อท่า"],
    "office_name": ["ชื่อด่าน"],
    "desc_th": ["คำอธิบายภาษาไทย"],
    "desc_en": ["คำอธิบายภาษาอังกฤษ"],
}
# Every file needs these, and its dataset's own columns; the others may be missing.
CSV_NEEDS = ["year_text", "month_text", "hs8_text", "stat_code", "quantity_text", "value_thb_text"]
CSV_DATASETS = {
    f"customs_{trade}_{axis}": [*CSV_NEEDS, *columns]
    for trade in ("import", "export")
    for axis, columns in {"country": ["country_code"], "transport": ["transport_code"], "port": ["port_name"], "office": ["office_name"]}.items()
}

UNSPECIFIED = "ไม่ระบุ"  # "not specified", the feeds' label for a missing transport, port or office
UNKNOWN_COUNTRY = "UNKNOWN"
FACTS = ["country", "transport", "port", "office"]
FILE_ORDER = ["landed_at", "source_file"]
FILE_PERIOD = ["source_file", "period_year", "period_month"]

FACT_COLUMNS = [
    "fact", "source_file", "line_no", "period_date", "trade_type", "country_code", "transport_code",
    "port_name", "office_name", "hs_code", "stat_code", "quantity", "value_thb",
]


def _text(c: str | Column, n: int | None = None) -> Column:
    return clean_text(c, n, NULL_TOKENS)


def mapped_lines(lines: DataFrame) -> DataFrame:
    """Every customs line conformed once: fact name, period, padded codes, measures, axis
    columns and a reject reason (NULL when the line is accepted)."""
    year = period_year("year_text")
    month = period_month("month_text")
    fact = F.regexp_extract("dataset_id", r"_(country|transport|port|office)$", 1)
    reason = (
        F.when(F.col("fact") == "", F.lit("unknown_dataset"))
        .when(F.col("period_year").isNull(), F.lit("bad_year"))
        .when(F.col("period_month").isNull() | ~F.col("period_month").between(1, 12), F.lit("bad_month"))
    )
    out = lines.select(
        "dataset_id",
        "source_file",
        "line_no",
        "file_md5",
        "landed_at",
        "trade_type",
        fact.alias("fact"),
        year.alias("period_year"),
        month.alias("period_month"),
        pad_code("hs8_text", 8).alias("hs_code"),
        pad_code("stat_code", 3).alias("stat_code"),
        F.coalesce(_text("unit_text", 10), F.lit("")).alias("unit_code"),
        to_scale(parse_decimal("quantity_text", commas=True), 18, 4).alias("quantity"),
        F.coalesce(to_scale(parse_decimal("value_thb_text", commas=True), 20, 2), F.lit(0).cast("decimal(20,2)")).alias("value_thb"),
        F.coalesce(_text("country_code", 10), F.lit(UNKNOWN_COUNTRY)).alias("country_code"),
        F.coalesce(parse_int(_text("transport_code")), F.lit(0)).alias("transport_code"),
        F.coalesce(_text("transport_name"), F.lit(UNSPECIFIED)).alias("transport_name"),
        F.coalesce(_text("port_name"), F.lit(UNSPECIFIED)).alias("port_name"),
        _text("office_name").alias("office_name_raw"),
        _text("desc_th", 500).alias("desc_th"),
        _text("desc_en", 500).alias("desc_en"),
    )
    out = out.withColumn("reject_reason", reason)
    out = out.withColumn("period_date", F.when(F.col("reject_reason").isNull(), month_start(F.col("period_year"), F.col("period_month"))))
    office = F.when(F.col("fact") == "office", F.coalesce("office_name_raw", F.lit(UNSPECIFIED))).otherwise(F.col("office_name_raw"))
    return out.withColumn("office_name", office).drop("office_name_raw")


def load_mapped_lines(spark: SparkSession, folder: str) -> DataFrame:
    return mapped_lines(read_table(spark, folder, "customs_lines"))


def accepted(mapped: DataFrame, fact: str | None = None) -> DataFrame:
    rows = mapped.filter(F.col("reject_reason").isNull())
    return rows.filter(F.col("fact") == fact) if fact else rows


def rejects(mapped: DataFrame) -> DataFrame:
    """Lines that cannot become facts, with their reason; accepted + rejected = input."""
    return mapped.filter(F.col("reject_reason").isNotNull()).select("dataset_id", "source_file", "line_no", "reject_reason")


_BASE = ["source_file", "line_no", "period_date"]
_TAIL = ["hs_code", "stat_code", "unit_code", "quantity", "value_thb"]


def country_facts(mapped: DataFrame) -> DataFrame:
    return accepted(mapped, "country").select(*_BASE, "period_year", "period_month", "trade_type", "country_code", *_TAIL)


def transport_facts(mapped: DataFrame) -> DataFrame:
    return accepted(mapped, "transport").select(*_BASE, "trade_type", "transport_code", "transport_name", *_TAIL)


def port_facts(mapped: DataFrame) -> DataFrame:
    return accepted(mapped, "port").select(*_BASE, "trade_type", "port_name", "office_name", *_TAIL)


def office_facts(mapped: DataFrame) -> DataFrame:
    return accepted(mapped, "office").select(*_BASE, "trade_type", "office_name", *_TAIL)


def customs_country_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-by-country fact rows of the country datasets."""
    return country_facts(load_mapped_lines(spark, folder))


def customs_transport_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-by-transport fact rows of the transport datasets."""
    return transport_facts(load_mapped_lines(spark, folder))


def customs_port_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-by-port fact rows (port and nullable office) of the port datasets."""
    return port_facts(load_mapped_lines(spark, folder))


def customs_office_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Trade-by-office fact rows of the office datasets."""
    return office_facts(load_mapped_lines(spark, folder))


def customs_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Customs lines rejected by the fact mappings, with the reason."""
    return rejects(load_mapped_lines(spark, folder))


# ---------------------------------------------------------------- scope and restatement


def file_periods(mapped: DataFrame) -> DataFrame:
    """One row per (file, year, month) with accepted lines: the file's fact, trade type,
    dataset and landing order. File-sized, so every scope decision is made on it.

    Fact, trade type, dataset and landing time are constant within a landed file, so they
    are grouping keys rather than aggregates, which keeps the aggregate hash-based.
    """
    keys = ["source_file", "period_year", "period_month", "fact", "trade_type", "dataset_id", "landed_at"]
    periods = accepted(mapped).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    return periods.select(
        "source_file", "period_year", "period_month", "fact",
        F.col("trade_type").alias("file_trade_type"), "dataset_id", F.struct(*FILE_ORDER).alias("ord"), "lines",
    )


def scope_of(periods: DataFrame) -> DataFrame:
    """Per file and year present: the single month of the file, or NULL (whole year)."""
    per_file = periods.groupBy("source_file").agg(
        F.count_distinct("period_month").alias("months"), F.min("period_month").alias("only_month")
    )
    per_year = periods.groupBy("source_file", "period_year").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.min("file_trade_type").alias("trade_type"),
        F.min("fact").alias("fact"),
        F.min("ord").alias("ord"),
    )
    out = per_year.join(per_file, "source_file")
    return out.select(
        "source_file",
        F.col("period_year").cast("int").alias("period_year"),
        "dataset_id",
        "trade_type",
        F.when(F.col("months") == 1, F.col("only_month")).cast("int").alias("scope_month"),
        "fact",
        "ord",
    )


def batch_scope(mapped: DataFrame) -> DataFrame:
    """Per file and year present: the month replaced, or NULL for the whole year."""
    return scope_of(file_periods(mapped)).drop("fact", "ord")


def customs_batch_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Period scope each landed customs file replaces."""
    return batch_scope(load_mapped_lines(spark, folder))


def with_winner(periods: DataFrame) -> DataFrame:
    """Each file's periods with the latest file, in landing order, whose scope covers them.

    Works on the period table of ``file_periods`` alone; a NULL scope month covers all twelve.
    """
    months = F.when(F.col("scope_month").isNull(), F.sequence(F.lit(1), F.lit(12))).otherwise(F.array("scope_month"))
    cover = scope_of(periods).select("fact", F.col("trade_type").alias("file_trade_type"), "period_year", F.explode(months).alias("period_month"), "ord")
    keys = ["fact", "file_trade_type", "period_year", "period_month"]
    return periods.join(cover.groupBy(*keys).agg(F.max("ord").alias("winner")), keys)


def lines_of(mapped: DataFrame, periods: DataFrame, *more: str) -> DataFrame:
    """Fact rows of the accepted lines that belong to the given (file, year, month) rows.

    ``more`` names further columns of the lines to keep.

    ``periods`` is small; with its size known, Spark broadcasts it and does not shuffle the lines.
    """
    kept = accepted(mapped).join(with_known_size(periods.select(*FILE_PERIOD)), FILE_PERIOD, "left_semi")
    return kept.select(
        "fact",
        "source_file",
        "line_no",
        "period_date",
        "trade_type",
        F.when(F.col("fact") == "country", F.col("country_code")).alias("country_code"),
        F.when(F.col("fact") == "transport", F.col("transport_code")).alias("transport_code"),
        F.when(F.col("fact") == "port", F.col("port_name")).alias("port_name"),
        F.when(F.col("fact").isin("port", "office"), F.col("office_name")).alias("office_name"),
        "hs_code",
        "stat_code",
        "quantity",
        "value_thb",
        *more,
    )


def restate(mapped: DataFrame, *more: str) -> DataFrame:
    """Final rows of the four facts after applying every file's scope in landing order.

    The lines are read twice: once for the period table, which is stored, and once for the
    rows of the periods that each file wins. No line is ever compared with another line.
    """
    periods = with_known_size(file_periods(mapped))
    return lines_of(mapped, with_winner(periods).filter("ord = winner"), *more)


def superseded(mapped: DataFrame) -> DataFrame:
    """Restatement lineage: per file and period whose lines a later file replaced, the
    number of replaced lines and the file whose scope won that period."""
    return with_winner(with_known_size(file_periods(mapped))).filter("ord != winner").select(
        "source_file",
        "fact",
        F.col("period_year").cast("int").alias("period_year"),
        F.col("period_month").cast("int").alias("period_month"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("winner.source_file").alias("superseded_by"),
    )


def customs_superseded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which loaded customs lines later files replaced, per file and period, and by whom."""
    return superseded(load_mapped_lines(spark, folder))


def load_restated(spark: SparkSession, folder: str) -> DataFrame:
    return restate(load_mapped_lines(spark, folder))


def customs_sync_restate(spark: SparkSession, folder: str) -> DataFrame:
    """The four customs facts rebuilt by applying every landed file in landing order."""
    return load_restated(spark, folder)


def changed_files(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Each landed file as 'new', 'restated' or 'unchanged' against its latest successful load."""
    landed = lines.select("source_file", "file_md5").distinct()
    ok = log.filter((F.col("status") == "SUCCESS") & (F.col("total_rows") > 0))
    last = ok.groupBy(F.col("file_or_source").alias("source_file")).agg(
        F.max_by("file_hash", F.struct("ingested_at", "log_id")).alias("last_logged_hash"), F.lit(True).alias("logged")
    )
    out = landed.join(last, "source_file", "left")
    same = F.lower(F.col("last_logged_hash")).eqNullSafe(F.lower(F.col("file_md5")))
    status = F.when(F.col("logged").isNull(), "new").when(same, "unchanged").otherwise("restated")
    return out.select("source_file", "file_md5", "last_logged_hash", status.alias("status"))


def customs_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """New, restated and unchanged landed customs files."""
    return changed_files(read_table(spark, folder, "customs_lines", ["source_file", "file_md5"]), read_table(spark, folder, "ingestion_log"))


def rolling_window(files: DataFrame, as_of: Column, years: int = 2) -> DataFrame:
    """Files whose name carries a Buddhist year in [Y - years, Y + 1] (Y = as-of year + 543),
    as a 4-digit year or as a 2-digit year followed by a 2-digit month."""
    files = files.withColumn("_lo", F.year(as_of) + BE_OFFSET - years).withColumn("_hi", F.year(as_of) + BE_OFFSET + 1)
    lo, hi = F.col("_lo"), F.col("_hi")
    name = F.regexp_extract("source_file", r"([^/]*)$", 1)
    tokens = F.filter(F.regexp_extract_all(name, F.lit(r"(\d+)"), 1), lambda t: F.length(t) == 4)

    def candidate(t: Column) -> Column:
        full = t.cast("int")
        yy = F.substring(t, 1, 2).cast("int")
        mm = F.substring(t, 3, 2).cast("int")
        short = lo + F.pmod(yy - F.pmod(lo, F.lit(100)), F.lit(100))
        as_full = F.when(full.between(lo, hi), full)
        as_short = F.when(mm.between(1, 12) & (short <= hi), short)
        return F.greatest(as_full, as_short)

    best = F.array_max(F.transform(tokens, candidate))
    return files.select("source_file", best.alias("matched_year_be")).filter(F.col("matched_year_be").isNotNull())


def customs_rolling_window_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files inside the two-year window around the newest landing date."""
    lines = read_table(spark, folder, "customs_lines", ["source_file", "landed_at"])
    files = lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    newest = lines.agg(F.max("landed_at")).scalar()
    return rolling_window(files, F.to_date(newest)).select(
        "source_file", F.col("matched_year_be").cast("int").alias("matched_year_be")
    )


# ---------------------------------------------------------------- dimensions from facts


def axis_dims(mapped: DataFrame) -> DataFrame:
    """Distinct transport (code > 0, earliest line's name), port+office and office members."""
    t = transport_facts(mapped).filter(F.col("transport_code") > 0)
    t = first_per_key(t, ["transport_code"], ["source_file", "line_no"], ["transport_name"])
    transport = t.select(F.lit("transport").alias("dim"), "transport_code", "transport_name", F.lit(None).cast("string").alias("port_name"), F.lit(None).cast("string").alias("office_name"))
    p = null_safe_distinct(port_facts(mapped), ["port_name", "office_name"])
    port = p.select(F.lit("port").alias("dim"), F.lit(None).cast("int").alias("transport_code"), F.lit(None).cast("string").alias("transport_name"), "port_name", "office_name")
    o = office_facts(mapped).select("office_name").distinct()
    office = o.select(F.lit("office").alias("dim"), F.lit(None).cast("int").alias("transport_code"), F.lit(None).cast("string").alias("transport_name"), F.lit(None).cast("string").alias("port_name"), "office_name")
    return transport.unionByName(port).unionByName(office)


def customs_axis_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Transport, port and office members seen in customs facts."""
    return axis_dims(load_mapped_lines(spark, folder))


def port_office_keys(dims: DataFrame) -> DataFrame:
    """Surrogate ids: offices by name, ports by (name, office) with NULL office first."""
    ports = dims.filter(F.col("dim") == "port").select("port_name", "office_name")
    offices = (
        dims.filter(F.col("dim") == "office").select("office_name")
        .union(ports.filter(F.col("office_name").isNotNull()).select("office_name"))
        .distinct()
    )
    office_ids = with_surrogate_ids(offices, [F.col("office_name").asc()], "office_id")
    port_ids = with_surrogate_ids(ports, [F.col("port_name").asc(), F.col("office_name").asc_nulls_first()], "port_id")
    out = port_ids.join(office_ids, "office_name", "left")
    return out.select("port_id", "port_name", "office_name", "office_id")


def customs_port_office_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Port members with their surrogate id and their office's id."""
    return port_office_keys(axis_dims(load_mapped_lines(spark, folder)))


def hs_from_facts(mapped: DataFrame) -> DataFrame:
    """One tariff member per 11-digit code from country lines with texts, Thai text preferred."""
    rows = accepted(mapped, "country").filter(F.col("desc_th").isNotNull() | F.col("desc_en").isNotNull())
    rows = rows.select(
        F.concat("hs_code", "stat_code").alias("hs_11_code"),
        F.col("hs_code").alias("hs_8_code"),
        "stat_code",
        F.col("desc_th").alias("desc_11_th"),
        F.col("desc_en").alias("desc_11_en"),
        "unit_code",
        F.col("desc_th").isNull().alias("no_th"),
        "source_file",
        "line_no",
    )
    return first_per_key(rows, ["hs_11_code"], ["no_th", "source_file", "line_no"], ["hs_8_code", "stat_code", "desc_11_th", "desc_11_en", "unit_code"])


def customs_hs_from_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Tariff members harvested from customs country lines with descriptions."""
    return hs_from_facts(load_mapped_lines(spark, folder))


HS_DIM_COLUMNS = [
    "hs_11_code", "hs_8_code", "stat_code", "hs_4_code", "hs_2_code",
    "desc_11_th", "desc_11_en", "desc_8_th", "desc_8_en", "desc_4_en", "desc_2_en",
]


def master_rows(master: DataFrame) -> DataFrame:
    return master.select(
        pad_code("hs_11_digit", 11).alias("hs_11_code"),
        pad_code("hs_8_digit", 8).alias("hs_8_code"),
        pad_code("hs_4_digit", 4).alias("hs_4_code"),
        pad_code("hs_2_digit", 2).alias("hs_2_code"),
        _text("desc_11_th", 500).alias("desc_11_th"),
        _text("desc_11_en", 500).alias("desc_11_en"),
        _text("desc_8_th", 500).alias("desc_8_th"),
        _text("desc_8_en", 500).alias("desc_8_en"),
        _text("desc_4_en", 500).alias("desc_4_en"),
        _text("desc_2_en", 500).alias("desc_2_en"),
        "line_no",
    )


def hs_dimension(master: DataFrame, mapped: DataFrame) -> DataFrame:
    """Master members, plus fact codes the master lacks inheriting from their 8-digit
    (else 4- and 2-digit) prefix. Rebuilt whole on every run."""
    m = master_rows(master)
    members = first_per_key(m, ["hs_11_code"], ["line_no"], [c for c in HS_DIM_COLUMNS if c not in ("hs_11_code", "stat_code")])
    members = members.withColumn("stat_code", F.substring("hs_11_code", 9, 3)).select(*HS_DIM_COLUMNS)
    by8 = first_per_key(m, ["hs_8_code"], ["line_no"], ["hs_4_code", "hs_2_code", "desc_8_th", "desc_8_en", "desc_4_en", "desc_2_en"])
    by4 = first_per_key(m, ["hs_4_code"], ["line_no"], ["desc_4_en"])
    by2 = first_per_key(m, ["hs_2_code"], ["line_no"], ["desc_2_en"])

    fact_codes = accepted(mapped, "country").select(F.concat("hs_code", "stat_code").alias("hs_11_code")).distinct()
    new = fact_codes.join(members.select("hs_11_code"), "hs_11_code", "left_anti").withColumn("p8", F.substring("hs_11_code", 1, 8))
    inherit = new.join(by8.withColumnRenamed("hs_8_code", "p8"), "p8", "inner").select(
        "hs_11_code",
        F.col("p8").alias("hs_8_code"),
        F.substring("hs_11_code", 9, 3).alias("stat_code"),
        "hs_4_code",
        "hs_2_code",
        F.col("desc_8_th").alias("desc_11_th"),
        F.col("desc_8_en").alias("desc_11_en"),
        "desc_8_th",
        "desc_8_en",
        "desc_4_en",
        "desc_2_en",
    )
    orphan = new.join(by8.select(F.col("hs_8_code").alias("p8")), "p8", "left_anti").select(
        "hs_11_code",
        F.col("p8").alias("hs_8_code"),
        F.substring("hs_11_code", 9, 3).alias("stat_code"),
        F.substring("hs_11_code", 1, 4).alias("hs_4_code"),
        F.substring("hs_11_code", 1, 2).alias("hs_2_code"),
    )
    orphan = orphan.join(by4, "hs_4_code", "left").join(by2, "hs_2_code", "left")
    orphan = orphan.select(
        "hs_11_code", "hs_8_code", "stat_code", "hs_4_code", "hs_2_code",
        F.lit(None).cast("string").alias("desc_11_th"),
        F.lit(None).cast("string").alias("desc_11_en"),
        F.lit(None).cast("string").alias("desc_8_th"),
        F.lit(None).cast("string").alias("desc_8_en"),
        "desc_4_en",
        "desc_2_en",
    )
    return members.unionByName(inherit).unionByName(orphan)


def load_hs_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return hs_dimension(read_table(spark, folder, "hs_master"), load_mapped_lines(spark, folder))


def customs_hs_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The customs tariff dimension: master list plus codes inherited for customs facts."""
    return load_hs_dimension(spark, folder)


# ---------------------------------------------------------------- reports


def trade_flow_totals(restated: DataFrame) -> DataFrame:
    """Per fact (all four always present): rows, year span, IMPORT and EXPORT totals."""
    spark = restated.sparkSession
    names = spark.createDataFrame([(f,) for f in FACTS], "fact string")
    agg = restated.groupBy("fact").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.year("period_date")).alias("first_year"),
        F.max(F.year("period_date")).alias("last_year"),
        F.sum(F.when(F.col("trade_type") == "IMPORT", F.col("value_thb"))).alias("imp"),
        F.sum(F.when(F.col("trade_type") == "EXPORT", F.col("value_thb"))).alias("exp"),
    )
    out = names.join(agg, "fact", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return out.select(
        "fact",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.coalesce(F.col("imp").cast("decimal(38,2)"), zero).alias("import_value_thb"),
        F.coalesce(F.col("exp").cast("decimal(38,2)"), zero).alias("export_value_thb"),
    )


def customs_trade_flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, year spans and IMPORT/EXPORT totals of the four restated facts."""
    return trade_flow_totals(load_restated(spark, folder))


def top_commodities(restated: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` 8-digit codes by EXPORT value of the country fact, with one Thai text per code."""
    totals = restated.filter((F.col("fact") == "country") & (F.col("trade_type") == "EXPORT")).groupBy("hs_code").agg(
        F.sum("value_thb").cast("decimal(38,2)").alias("export_value_thb")
    )
    texts = first_per_key(dim, ["hs_8_code"], ["hs_11_code"], ["desc_8_th"]).withColumnRenamed("hs_8_code", "hs_code")
    ranked = totals.join(texts, "hs_code", "left").orderBy(F.col("export_value_thb").desc(), F.col("hs_code").asc()).limit(k)
    w = Window.orderBy(F.col("export_value_thb").desc(), F.col("hs_code").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "hs_code", "desc_8_th", "export_value_thb")


def top_export_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Top five 8-digit export codes of the restated country fact."""
    mapped = load_mapped_lines(spark, folder)
    return top_commodities(restate(mapped), hs_dimension(read_table(spark, folder, "hs_master"), mapped))


def chapter_balance(restated: DataFrame) -> DataFrame:
    """Per chapter and year of the country fact: import, export and their balance."""
    rows = restated.filter(F.col("fact") == "country")
    agg = rows.groupBy(F.substring("hs_code", 1, 2).alias("chapter"), F.year("period_date").alias("year")).agg(
        F.sum(F.when(F.col("trade_type") == "IMPORT", F.col("value_thb"))).alias("imp"),
        F.sum(F.when(F.col("trade_type") == "EXPORT", F.col("value_thb"))).alias("exp"),
    )
    zero = F.lit(0).cast("decimal(38,2)")
    imp = F.coalesce(F.col("imp").cast("decimal(38,2)"), zero)
    exp = F.coalesce(F.col("exp").cast("decimal(38,2)"), zero)
    return agg.select("chapter", F.col("year").cast("int"), imp.alias("import_value_thb"), exp.alias("export_value_thb"), (exp - imp).cast("decimal(38,2)").alias("balance_thb"))


def customs_chapter_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Import, export and balance per tariff chapter and year."""
    return chapter_balance(load_restated(spark, folder))


def region_report(restated: DataFrame, countries: DataFrame) -> DataFrame:
    """Imports and exports of the country fact per year and region, with subtotals and shares.

    A NULL sub-region marks a region's subtotal, a NULL region the total of its year and
    trade type. Facts without a known region count as 'Unknown', so the total is whole.
    """
    flow = ["period_year", "trade_type"]
    facts = restated.filter(F.col("fact") == "country").groupBy(F.year("period_date").alias("period_year"), "trade_type", F.upper("country_code").alias("country_code")).agg(F.sum("value_thb").alias("value"))
    known = facts.join(countries.select("country_code", "iso_region", "iso_sub_region"), "country_code", "left")
    known = known.fillna("Unknown", ["iso_region", "iso_sub_region"])
    sets = [[*flow, "iso_region", "iso_sub_region"], [*flow, "iso_region"], flow]
    sums = known.groupingSets([[F.col(c) for c in s] for s in sets], *sets[0]).agg(F.sum("value").cast("decimal(38,2)").alias("value_thb"))
    total = F.max(F.when(F.col("iso_region").isNull(), F.col("value_thb"))).over(Window.partitionBy(*flow)).cast("double")
    return sums.select(*sets[0], "value_thb", F.when(total != 0, F.col("value_thb").cast("double") / total).alias("share"))


def customs_region_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly customs trade by world region and sub-region."""
    from tidewater.plans.countries import load_country_dimension

    return region_report(load_restated(spark, folder), load_country_dimension(spark, folder))


def audit_entries(mapped: DataFrame, changed: DataFrame) -> DataFrame:
    """One audit row per file the sync loads (new or restated)."""
    to_load = changed.filter(F.col("status").isin("new", "restated")).select("source_file")
    ok = F.col("reject_reason").isNull()
    # One pass over the lines; what follows has a row for each file and period.
    periods = mapped.groupBy(
        "source_file", "dataset_id", "file_md5", "trade_type", F.when(ok, F.col("period_year")).alias("year"), F.when(ok, F.col("period_month")).alias("month")
    ).agg(F.count_if(ok).alias("lines"), F.sum(F.when(ok, F.col("value_thb"))).alias("value"))
    files = periods.groupBy("source_file").agg(
        F.min("dataset_id").alias("dataset_id"),
        F.min("file_md5").alias("file_hash"),
        F.min("trade_type").alias("trade_type"),
        F.min("year").alias("period_year"),
        F.when(F.min("month") == F.max("month"), F.min("month")).alias("period_month"),
        F.sum("lines").alias("rows_loaded"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("total_value_thb"),
    )
    out = files.join(to_load, "source_file", "left_semi")
    rows = F.coalesce("rows_loaded", F.lit(0)).cast("bigint")
    return out.select(
        "dataset_id",
        "source_file",
        "file_hash",
        "trade_type",
        F.col("period_year").cast("int").alias("period_year"),
        F.col("period_month").cast("int").alias("period_month"),
        rows.alias("rows_loaded"),
        "total_value_thb",
        F.when(rows > 0, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(rows > 0, F.lit(None).cast("string")).otherwise(F.lit("no accepted lines in file")).alias("message"),
    )


def customs_audit_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of the files the customs sync would load now."""
    lines = read_table(spark, folder, "customs_lines")
    changed = changed_files(lines, read_table(spark, folder, "ingestion_log"))
    return audit_entries(mapped_lines(lines), changed)
