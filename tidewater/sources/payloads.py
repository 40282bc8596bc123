"""Parsing landed service answers (JSON and HTML bodies) into rows with built-in functions.

Bodies stay in Spark the whole way: JSON is read with ``from_json`` against explicit
schemas, HTML tables with ``regexp_extract_all``; no Python parser runs per row.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import thai_date
from tidewater.functions.numbers import parse_decimal, to_scale
from tidewater.functions.text import strip

# Fields of one country record in the export/import services' answers.
TRADE_RECORD_FIELDS = [
    "country_code", "country_name_th", "country_name_en", "quantity", "acc_quantity",
    "value_usd", "acc_value_usd", "value_baht", "acc_value_baht", "unit_code",
]
_TRADE_RECORD_SCHEMA = "struct<" + ",".join(f"{f}:string" for f in TRADE_RECORD_FIELDS) + ">"


def quote_numbers(json: Column) -> Column:
    """Turn number fields into text fields, because parsing would pass them through a double."""
    return F.regexp_replace(json, r'((?<!\\)"\s*:\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}\]])', '$1"$2"')


def body_kind(body: str | Column) -> Column:
    """'list', 'object', 'blank' or 'other' for a trimmed JSON body."""
    b = strip(F.col(body) if isinstance(body, str) else body)
    return (
        F.when(F.coalesce(b, F.lit("")) == "", F.lit("blank"))
        .when(b.startswith("[") & F.json_array_length(b).isNotNull(), F.lit("list"))
        .when(b.startswith("{") & F.json_object_keys(b).isNotNull(), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def json_list_items(body: str | Column) -> Column:
    """The raw JSON text of each element of a list body, or of an object's ``data`` list.

    Branches on the first character so an object is never read as a one-row array.
    Anything else gives NULL (no rows).
    """
    b = quote_numbers(strip(F.col(body) if isinstance(body, str) else body))
    data = F.get_json_object(b, "$.data")
    text = F.when(b.startswith("["), b).when(b.startswith("{") & strip(data).startswith("["), data)
    return F.from_json(text, "array<string>")


def trade_json_rows(responses: DataFrame) -> DataFrame:
    """One row per object element of export/import answers, fields as text."""
    exploded = (
        responses.filter(F.col("feed").isin("export_api", "import_api"))
        .select("response_id", "request_year", "request_month", "hs_code", F.posexplode(json_list_items("body")).alias("position", "item"))
        .filter(strip(F.col("item")).startswith("{"))
    )
    rec = F.from_json(F.col("item"), _TRADE_RECORD_SCHEMA)

    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.col("request_year").cast("int").alias("request_year"),
        F.col("request_month").cast("int").alias("request_month"),
        "hs_code",
        *[rec.getField(f).alias(f) for f in TRADE_RECORD_FIELDS],
    )


def measure_or_zero(c: str | Column, scale: int = 4) -> Column:
    """Decimal text with commas removed, half-even to ``scale`` places; missing or bad is 0."""
    return F.coalesce(to_scale(parse_decimal(c, commas=True), 24, scale), F.lit(0).cast(f"decimal(24,{scale})"))


# ---------------------------------------------------------------- price answers

_PRICE_OBJECT_SCHEMA = (
    "struct<product_id:string,product_name:string,category_name:string,group_name:string,unit:string,"
    "price_list:array<struct<date:string,price_min:string,price_max:string>>>"
)


def price_json_rows(responses: DataFrame) -> DataFrame:
    """One row per ``price_list`` item of the price API's JSON objects.

    Blank or non-object bodies are errors (no rows); an object with a missing or empty
    list is a valid empty answer.
    """
    ok = responses.filter((F.col("feed") == "price_api") & (F.col("http_status") == 200) & (body_kind("body") == "object"))
    obj = F.from_json(strip(F.col("body")), _PRICE_OBJECT_SCHEMA)
    parsed = ok.select("response_id", F.col("product_id").alias("_request_product"), obj.alias("o"))
    items = parsed.select(
        "response_id",
        F.coalesce(F.col("o.product_id"), F.col("_request_product")).alias("product_id"),
        F.col("o.product_name").alias("product_name"),
        F.col("o.category_name").alias("category_name"),
        F.col("o.group_name").alias("group_name"),
        F.coalesce(F.col("o.unit"), F.lit("")).alias("unit"),
        F.posexplode(F.col("o.price_list")).alias("position", "item"),
    )
    return items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "product_id", "product_name", "category_name", "group_name", "unit",
        F.try_to_date(F.split(strip(F.col("item.date")), "T", 2).getItem(0), "yyyy-M-d").alias("price_date"),
        to_scale(parse_decimal(F.col("item.price_min"), commas=False), 10, 2).alias("price_min"),
        to_scale(parse_decimal(F.col("item.price_max"), commas=False), 10, 2).alias("price_max"),
    )


# Entities with a name, as HTML defines them.
ENTITIES = json.dumps({name.removesuffix(";"): char for name, char in html5.items() if name.endswith(";")})


def _decode_entity(part: Column) -> Column:
    """The text behind an '&', with the entity that it may start with decoded.

    A number that stands for no character becomes the replacement character.
    """
    name = F.regexp_extract(part, r"^(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);", 1)
    digits = F.concat(F.lit("0"), F.ltrim(F.regexp_replace(name, "^#[xX]?", ""), F.lit("0")))
    code = F.when(F.length(digits) < 9, F.when(F.lower(name).startswith("#x"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("long"))
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    numbered = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")
    char = F.when(name.startswith("#"), numbered).otherwise(F.try_element_at(F.from_json(F.lit(ENTITIES), "map<string,string>"), name))
    return F.coalesce(F.concat(char, F.substr(part, F.length(name) + 2)), F.concat(F.lit("&"), part))


def _decode_entities(c: Column) -> Column:
    """Decode each entity once, so that '&amp;nbsp;' becomes '&nbsp;'."""
    parts = F.split(c, "&")
    decoded = F.concat(parts[0], F.array_join(F.transform(F.slice(parts, F.lit(2), F.size(parts)), _decode_entity), ""))
    return F.when(F.contains(c, F.lit("&")), decoded).otherwise(c)


def html_cell_text(c: Column) -> Column:
    """Cell content: inner tags removed, entities decoded, trimmed, commas removed."""
    no_tags = F.regexp_replace(c, "<[^>]*>", "")
    return F.regexp_replace(strip(_decode_entities(no_tags)), ",", "")


def price_band_average(lo: Column, hi: Column) -> Column:
    """Midpoint half-even to 2 places, else whichever side exists, else NULL."""
    mid = F.bround((lo + hi) / 2, 2)
    return F.when(lo.isNotNull() & hi.isNotNull(), mid).when(lo.isNotNull(), lo).otherwise(hi).cast("decimal(10,2)")


def price_html_rows(responses: DataFrame) -> DataFrame:
    """One row per data row of the portal's HTML price table (header row skipped).

    Rows with fewer than 7 cells or an unparseable Thai date are skipped; a missing
    average is filled from the band.
    """
    pages = responses.filter(
        (F.col("feed") == "price_portal") & (F.col("http_status") == 200) & (F.octet_length(F.col("body")) >= 100)
    )
    rows = pages.select(
        "response_id",
        "product_id",
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1)).alias("row_index", "tr"),
    ).filter(F.col("row_index") > 0)
    cells = rows.withColumn("cells", F.transform(F.regexp_extract_all(F.col("tr"), F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1), html_cell_text))
    cells = cells.filter(F.size("cells") >= 7)

    def cell(i: int) -> Column:
        return F.col("cells").getItem(i)

    def money(i: int) -> Column:
        v = cell(i)
        return F.when((v == "") | (v == "-"), None).otherwise(to_scale(parse_decimal(v, commas=False), 10, 2))

    out = cells.select(
        "response_id",
        F.col("row_index").cast("int").alias("row_index"),
        "product_id",
        thai_date(cell(0)).alias("price_date"),
        cell(1).alias("category_name"),
        cell(2).alias("product_name"),
        cell(3).alias("unit"),
        money(4).alias("price_min"),
        money(5).alias("price_max"),
        money(6).alias("_avg"),
    ).filter(F.col("price_date").isNotNull())
    return out.withColumn("price_avg", F.coalesce(F.col("_avg"), price_band_average(F.col("price_min"), F.col("price_max")))).drop("_avg")
