"""Daily commodity-price warehouse: the price-band fact, the product dimension, the
portal/API answer fallback and the reports over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_mixed_date
from tidewater.functions.numbers import exact_mean, parse_decimal, to_scale
from tidewater.functions.text import NULL_TOKENS, clean_key, clean_text, strip
from tidewater.operators.merge import insert_if_absent, upsert_coalesce, upsert_overwrite
from tidewater.operators.pick import first_per_key, last_per_key_by_number, with_arrival_ordinal
from tidewater.plans.exports import next_period
from tidewater.sources.payloads import body_kind, price_band_average, price_html_rows, price_json_rows
from tidewater.sources.tables import read_table

PRICE_KEY = ["price_date", "product_id"]
BAND = ["price_min", "price_max", "price_avg"]
PRODUCT_TEXT = [("product_name", 255), ("category_name", 100), ("group_name", 100), ("unit", 50)]
PRODUCT_COLUMNS = ["product_id", "product_name", "category_name", "group_name", "unit"]


def product_key(c: str | Column) -> Column:
    """Product id: stripped, null tokens NULL, upper-cased, cut to 20 characters."""
    return clean_key(c, 20, NULL_TOKENS)


def request_product_key(c: str | Column) -> Column:
    """Product id of service answers: stripped, upper-cased, cut to 20 (no null tokens)."""
    return F.substring(F.upper(strip(c)), 1, 20)


def price_value(c: str | Column) -> Column:
    """Band side: decimal with 2 places; commas, '-' and other text give NULL."""
    return to_scale(parse_decimal(c, commas=False), 10, 2)


def repair_band(df: DataFrame) -> DataFrame:
    """Swap an inverted band and recompute the average (midpoint half-even, else the side present)."""
    lo, hi = F.col("price_min"), F.col("price_max")
    inverted = lo.isNotNull() & hi.isNotNull() & (lo > hi)
    df = df.withColumn("_lo", F.when(inverted, hi).otherwise(lo)).withColumn("_hi", F.when(inverted, lo).otherwise(hi))
    df = df.withColumn("price_min", F.col("_lo").cast("decimal(10,2)")).withColumn("price_max", F.col("_hi").cast("decimal(10,2)"))
    return df.withColumn("price_avg", price_band_average(F.col("price_min"), F.col("price_max"))).drop("_lo", "_hi")


def conformed_lines(lines: DataFrame) -> DataFrame:
    """Historical price lines with cleaned key columns and band, raw columns kept alongside."""
    return lines.select(
        "source_file",
        "line_no",
        F.col("price_date").alias("raw_price_date"),
        F.col("product_id").alias("raw_product_id"),
        parse_mixed_date("price_date").alias("price_date"),
        product_key("product_id").alias("product_id"),
        price_value("price_min").alias("price_min"),
        price_value("price_max").alias("price_max"),
    )


def backfill_fact(lines: DataFrame) -> DataFrame:
    """One row per (date, product): the last line in file order, band repaired."""
    rows = conformed_lines(lines).filter(F.col("price_date").isNotNull() & F.col("product_id").isNotNull())
    rows = with_arrival_ordinal(rows)
    last = last_per_key_by_number(rows, PRICE_KEY, "ord", ["price_min", "price_max"])
    return repair_band(last).select(*PRICE_KEY, *BAND)


def load_backfill_fact(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["source_file", "line_no", "price_date", "product_id", "price_min", "price_max"]
    return backfill_fact(read_table(spark, folder, "price_lines", cols))


def price_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The daily price fact from the historical price lines."""
    return load_backfill_fact(spark, folder)


def row_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become facts, with the reason (bad_date, no_product or both)."""
    c = conformed_lines(lines)
    bad_date, no_product = F.col("price_date").isNull(), F.col("product_id").isNull()
    reason = F.when(bad_date & no_product, "both").when(bad_date, "bad_date").when(no_product, "no_product")
    return c.filter(bad_date | no_product).select(
        "source_file", "line_no", F.col("raw_price_date").alias("price_date"), F.col("raw_product_id").alias("product_id"), reason.alias("reason")
    )


def price_row_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined historical price lines."""
    return row_rejects(read_table(spark, folder, "price_lines", ["source_file", "line_no", "price_date", "product_id", "price_min", "price_max"]))


def _product_fields(df: DataFrame) -> list[Column]:
    return [product_key("product_id").alias("product_id")] + [clean_text(c, n).alias(c) for c, n in PRODUCT_TEXT]


def product_dimension(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Master products (first line per id), then products only named on price lines."""
    m = master.select(*_product_fields(master), "line_no").filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    dim = first_per_key(m, ["product_id"], ["line_no"], PRODUCT_COLUMNS[1:])
    p = lines.select(*_product_fields(lines), "source_file", "line_no").filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    return insert_if_absent(dim, p.select(*PRODUCT_COLUMNS, "source_file", "line_no"), ["product_id"], ["source_file", "line_no"])


def load_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "price_lines", ["source_file", "line_no", *PRODUCT_COLUMNS])
    return product_dimension(read_table(spark, folder, "product_master"), lines)


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension from the master list and named price lines."""
    return load_product_dimension(spark, folder)


def refresh_products(dim: DataFrame, responses: DataFrame) -> DataFrame:
    """Merge product fields of API answers; an incoming NULL keeps the stored value."""
    ok = responses.filter((F.col("feed") == "price_api") & (F.col("http_status") == 200) & (body_kind("body") == "object"))
    schema = "struct<product_id:string,product_name:string,category_name:string,group_name:string,unit:string>"
    o = F.from_json(strip(F.col("body")), schema)
    incoming = ok.select(
        "response_id",
        request_product_key(F.coalesce(o.getField("product_id"), F.col("product_id"))).alias("product_id"),
        *[clean_text(o.getField(c)).alias(c) for c in PRODUCT_COLUMNS[1:]],
    ).filter(F.col("product_id").isNotNull())
    return upsert_coalesce(dim, incoming, ["product_id"], PRODUCT_COLUMNS[1:], ["response_id"], insert_filter=F.col("product_name").isNotNull())


def product_dimension_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension refreshed from the price API's product fields."""
    return refresh_products(load_product_dimension(spark, folder), read_table(spark, folder, "landed_responses"))


def fetch_routes(dim: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Portal type and group per product: catalog values if known, else defaults from the id.

    Defaults: ids starting with 'P' are retail (1), others wholesale (2); the group is the
    id's first three characters followed by '000'.
    """
    base = dim.select("product_id")
    default_type = F.when(F.col("product_id").startswith("P"), F.lit(1)).otherwise(F.lit(2))
    default_group = F.concat(F.substring("product_id", 1, 3), F.lit("000"))
    if catalog is not None:
        base = base.join(catalog.select("product_id", F.col("product_type").alias("_t"), F.col("group_id").alias("_g")), "product_id", "left")
        return base.select("product_id", F.coalesce("_t", default_type).cast("int").alias("product_type"), F.coalesce("_g", default_group).alias("group_id"))
    return base.select("product_id", default_type.cast("int").alias("product_type"), default_group.alias("group_id"))


def product_fetch_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch route per product of the dimension (no catalog among the tables: defaults)."""
    return fetch_routes(load_product_dimension(spark, folder))


# ---------------------------------------------------------------- answer fallback

SOURCE_RANK = {"price_portal": 0, "price_api": 1}
REQUEST = ["product_id", "from_date", "to_date"]


def answer_rows(responses: DataFrame) -> DataFrame:
    """Rows of every successful portal and API answer, tagged with the answer's id."""
    html = price_html_rows(responses).select("response_id", F.col("row_index").alias("position"), "product_id", "price_date", "price_min", "price_max")
    api = price_json_rows(responses).select("response_id", "position", "product_id", "price_date", "price_min", "price_max")
    return html.unionByName(api)


def price_answers(responses: DataFrame) -> DataFrame:
    """Answers of both price services, with ``ok`` where the request succeeded."""
    portal = F.col("feed") == "price_portal"
    ok = (F.col("http_status") == 200) & F.when(portal, F.octet_length("body") >= 100).otherwise(body_kind("body") == "object")
    return responses.filter(F.col("feed").isin(*SOURCE_RANK)).withColumn("ok", ok)


def request_failures(responses: DataFrame) -> DataFrame:
    """Price requests that neither service answered at any attempt, as failure ledger rows.

    The last response tells the service, the time and what went wrong.
    """
    asked = price_answers(responses).groupBy(*REQUEST).agg(
        F.max(F.coalesce("ok", F.lit(False))).alias("answered"), F.count(F.lit(1)).alias("tries"),
        F.max_by(F.struct("feed", "http_status", "received_at"), F.struct("received_at", "response_id")).alias("last"),
    )
    status = F.col("last.http_status")
    cause = F.when(status == 200, F.lit("answer without price data")).when(status == 0, F.lit("no connection")).otherwise(F.concat(F.lit("HTTP status "), status.cast("string")))
    return asked.filter(~F.col("answered")).select(
        "last.feed", F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), F.lit(None).cast("string").alias("hs_code"), *REQUEST,
        F.concat(F.coalesce(cause, F.lit("no status")), F.lit(" at the last of "), F.col("tries").cast("string"), F.lit(" tries")).alias("error_msg"),
        F.col("last.received_at").alias("failed_at"),
    )


def price_api_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Price requests still in error after every attempt and the fallback service."""
    return request_failures(read_table(spark, folder, "landed_responses"))


def fallback_choice(responses: DataFrame) -> DataFrame:
    """Per request: the successful answer with the smallest (attempt, portal-before-API, id)."""
    rank = F.when(F.col("feed") == "price_portal", 0).otherwise(1)
    cand = price_answers(responses)
    requests = cand.groupBy(*REQUEST).agg(
        F.min_by(F.struct("response_id", "feed", "received_at"), F.when(F.col("ok"), F.struct("attempt", rank, "response_id"))).alias("c"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
    )
    chosen = requests.select(
        *REQUEST,
        F.when(F.col("any_ok") == 1, F.col("c.response_id")).alias("chosen_response_id"),
        F.when(F.col("any_ok") == 1, F.col("c.feed")).alias("chosen_feed"),
        F.when(F.col("any_ok") == 1, F.col("c.received_at")).alias("chosen_received_at"),
    )
    counts = answer_rows(responses).groupBy("response_id").agg(F.count(F.lit(1)).alias("n"))
    out = chosen.join(counts, chosen.chosen_response_id == counts.response_id, "left")
    outcome = F.when(F.col("chosen_response_id").isNull(), "error").when(F.coalesce("n", F.lit(0)) > 0, "rows").otherwise("empty")
    return out.select(*REQUEST, "chosen_response_id", "chosen_feed", "chosen_received_at", outcome.alias("outcome"))


def price_source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The answer the fallback order picks for every price request."""
    return fallback_choice(read_table(spark, folder, "landed_responses")).drop("chosen_received_at")


def sync_rows(responses: DataFrame) -> DataFrame:
    """Repaired daily rows of the chosen answers, ordered by (received_at, response_id)."""
    chosen = fallback_choice(responses).filter(F.col("chosen_response_id").isNotNull())
    rows = answer_rows(responses).join(
        chosen.select(F.col("chosen_response_id").alias("response_id"), F.col("chosen_received_at").alias("received_at")), "response_id", "inner"
    )
    rows = rows.select("response_id", "received_at", "position", request_product_key("product_id").alias("product_id"), "price_date", "price_min", "price_max")
    rows = rows.filter(F.col("price_date").isNotNull())
    # An exact repeat within one answer counts once: keep its first position.
    rows = rows.groupBy("response_id", "received_at", "product_id", "price_date", "price_min", "price_max").agg(F.min("position").alias("position"))
    return repair_band(rows)


def monthly_sync(fact: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the chosen answers' rows over the fact; the latest answer replaces all three values."""
    rows = sync_rows(responses)
    return upsert_overwrite(fact, rows, PRICE_KEY, BAND, ["received_at", "response_id", "position"])


def price_monthly_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The price fact after the monthly portal/API sync over the backfill."""
    return monthly_sync(load_backfill_fact(spark, folder), read_table(spark, folder, "landed_responses"))


def api_upsert(fact: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert every API price row; the last by (response_id, position) wins, NULLs included."""
    rows = price_json_rows(responses).select(
        "response_id", "position", product_key("product_id").alias("product_id"), "price_date", "price_min", "price_max"
    ).filter(F.col("price_date").isNotNull() & F.col("product_id").isNotNull())
    return upsert_overwrite(fact, repair_band(rows), PRICE_KEY, BAND, ["response_id", "position"])


def price_api_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The backfilled price fact with every API answer upserted."""
    return api_upsert(load_backfill_fact(spark, folder), read_table(spark, folder, "landed_responses"))


def price_html_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows extracted from the portal's HTML answers."""
    return price_html_rows(read_table(spark, folder, "landed_responses"))


def price_json_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list items of the API's JSON answers."""
    return price_json_rows(read_table(spark, folder, "landed_responses"))


# ---------------------------------------------------------------- reports


def fact_coverage(fact: DataFrame, date_col: str = "price_date", key_col: str = "product_id") -> DataFrame:
    """Rows, first and last date, distinct dates and distinct keys (one row, even when empty)."""
    return fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(date_col).alias("distinct_dates"),
        F.count_distinct(key_col).alias("distinct_products"),
    )


def price_fact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage summary of the daily price fact."""
    return fact_coverage(load_backfill_fact(spark, folder))


def latest_prices(fact: DataFrame, dim: DataFrame, products: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` newest observations (date descending, then product) of the listed products."""
    joined = fact.join(dim.select("product_id", "product_name"), "product_id", "inner")
    if products is not None:
        joined = joined.filter(F.col("product_id").isin(list(products)))
    return joined.select("price_date", "product_id", "product_name", *BAND).orderBy(F.col("price_date").desc(), F.col("product_id").asc()).limit(k)


def latest_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest price observations of the dimension's first five products."""
    dim = load_product_dimension(spark, folder).orderBy("product_id").limit(5)
    return latest_prices(load_backfill_fact(spark, folder), dim)


def monthly_stats(fact: DataFrame) -> DataFrame:
    """Per product and month: days, priced days, mean/min/max average price."""
    return fact.groupBy("product_id", F.trunc("price_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("price_avg").alias("priced_days"),
        exact_mean("price_avg").alias("mean_avg"),
        F.min("price_avg").alias("min_avg"),
        F.max("price_avg").alias("max_avg"),
    )


def price_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price statistics per product."""
    return monthly_stats(load_backfill_fact(spark, folder))


def approx_median(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product and year: exact count and a sketch median (rank error ~1/accuracy)."""
    priced = fact.filter(F.col("price_avg").isNotNull())
    return priced.groupBy("product_id", F.year("price_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_avg", 0.5, accuracy).cast("decimal(10,2)").alias("median_avg"),
    )


def approx_price_median(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median daily average price per product and year."""
    return approx_median(load_backfill_fact(spark, folder))


def date_range(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Facts with start <= price_date <= end, labelled like '05 Mar 2019'."""
    kept = fact.filter(F.col("price_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return kept.select("price_date", "product_id", "price_avg", F.date_format("price_date", "dd MMM yyyy").alias("date_label"))


def price_date_range_select(spark: SparkSession, folder: str) -> DataFrame:
    """Price facts of 2020 through 2024 with a day-month-year label."""
    return date_range(load_backfill_fact(spark, folder), "2020-01-01", "2024-12-31")


def price_next_period(spark: SparkSession, folder: str) -> DataFrame:
    """The month the next price sync should fetch."""
    return next_period(load_backfill_fact(spark, folder), "price_date").select("period_start", "period_end")


def group_top(dim: DataFrame, k: int = 10) -> DataFrame:
    """Largest (category, group) combinations; NULL labelled 'Other' after grouping."""
    counts = dim.groupBy("category_name", "group_name").agg(F.count(F.lit(1)).alias("products"))
    labelled = counts.select(
        F.coalesce("category_name", F.lit("Other")).alias("category_name"),
        F.coalesce("group_name", F.lit("Other")).alias("group_name"),
        "products",
    )
    return labelled.orderBy(F.col("products").desc(), "category_name", "group_name").limit(k)


def product_group_top(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest category/group combinations of the product dimension."""
    return group_top(load_product_dimension(spark, folder))


def rekey_cascade(fact: DataFrame, rekey: DataFrame, removed: DataFrame) -> DataFrame:
    """Apply product key changes to the fact and delete facts of removed products.

    ``rekey`` has (old_id, new_id); ``removed`` has (product_id). A re-keyed row replaces
    an existing row with the same (date, new id).
    """
    kept = fact.join(removed, "product_id", "left_anti")
    moved = kept.join(rekey, kept.product_id == rekey.old_id, "inner").select(
        "price_date", F.col("new_id").alias("product_id"), *BAND
    )
    unmoved = kept.join(rekey, kept.product_id == rekey.old_id, "left_anti")
    unmoved = unmoved.join(moved.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    return unmoved.unionByName(moved)


def blockers(fact: DataFrame, removed: DataFrame, key: str) -> DataFrame:
    """Fact rows that refuse the delete of a referenced member (restricting references)."""
    return fact.join(removed.select(F.col("product_id").alias(key)), key, "left_semi")
