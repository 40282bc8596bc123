"""File-level sources and sinks: landed-file fingerprints, CSV extracts,
open-data package listings and the price portal's catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import strip


def fingerprint(spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = True) -> DataFrame:
    """SHA-256 and MD5 of every file's bytes (MD5 is what the customs log records).

    The ``binaryFile`` source reads each file on an executor; only the digests travel.
    A zero-length file yields no split, so the scan's file listing (one name per file)
    supplies those with the digests of empty content. One file must stay under 2 GB.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", str(recursive).lower())
    files = reader.load(folder)
    digests = files.select(
        F.regexp_replace("path", "^file:/+", "file:/").alias("path"),
        F.col("length"),
        F.col("modificationTime").alias("modified_at"),
        F.sha2(F.col("content"), 256).alias("sha256"),
        F.md5(F.col("content")).alias("md5"),
    )
    listed = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string").select(
        F.regexp_replace("path", "^file:/+", "file:/").alias("path")
    )
    empty = F.lit(b"").cast("binary")
    out = listed.join(digests, "path", "left")
    return out.select(
        "path",
        F.coalesce("length", F.lit(0).cast("long")).alias("length"),
        "modified_at",
        F.coalesce("sha256", F.sha2(empty, 256)).alias("sha256"),
        F.coalesce("md5", F.md5(empty)).alias("md5"),
    )


def write_csv_extract(df: DataFrame, path: str, order: Sequence[str] | None = None) -> None:
    """A header CSV folder of ``df`` (sorted when ``order`` is given; a folder of parts)."""
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV read entirely as text exactly as written (no inference, no trimming),
    with the source file name. Line breaks inside quotes belong to their cell."""
    df = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False).option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return df.withColumn("source_file", F.col("_metadata.file_name"))


# ---------------------------------------------------------------- catalogs and listings

_RESOURCES = "struct<success:boolean,result:struct<resources:array<struct<name:string,format:string,url:string>>>>"


def resource_manifest(packages: DataFrame) -> DataFrame:
    """Downloadable resources of open-data package listings (``package``, ``body``).

    Blank URLs are dropped; 'dict' in the name or URL marks a data dictionary, otherwise a
    resource is CSV by its format or its URL suffix; the safe file name keeps letters,
    digits, '-', '_' and '.', and gains the extension when missing.
    """
    res = packages.select("package", F.posexplode(F.from_json(strip("body"), _RESOURCES).getField("result").getField("resources")).alias("position", "r"))
    res = res.select("package", "position", F.col("r.name").alias("name"), F.lower(strip(F.col("r.format"))).alias("format"), strip(F.col("r.url")).alias("url"))
    res = res.filter(F.col("url").isNotNull() & (F.col("url") != ""))
    is_dict = F.lower(F.coalesce("name", F.lit(""))).contains("dict") | F.lower("url").contains("dict")
    is_csv = (F.col("format") == "csv") | F.lower("url").endswith(".csv")
    kind = F.when(is_dict, "dictionary").when(is_csv, "csv")
    ext = F.when(is_dict, F.coalesce(F.nullif(F.regexp_extract("url", r"\.([A-Za-z0-9]+)$", 1), F.lit("")), F.lit("xlsx"))).otherwise(F.lit("csv"))
    base = F.regexp_replace(F.coalesce(F.nullif(strip("name"), F.lit("")), F.regexp_extract("url", r"([^/]+)$", 1)), r"[^0-9A-Za-z฀-๿._-]+", "_")
    safe = F.when(F.lower(base).endswith(F.concat(F.lit("."), ext)), base).otherwise(F.concat(base, F.lit("."), ext))
    return res.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select("package", "position", "name", "url", "kind", safe.alias("file_name"))


_GROUPS = "array<struct<group_id:string,group_name:string>>"
_PRODUCTS = "array<struct<product_id:string,product_name:string>>"


def catalog_routes(groups: DataFrame, products: DataFrame) -> DataFrame:
    """Flatten the portal catalog into one route per product.

    ``groups``: (product_type, body = JSON list of groups, ord); ``products``: (group_id,
    body = JSON list of products, ord). Products join their group; when a product appears
    under several, the last catalog entry (by (ord, position)) wins. NULL ids are dropped.
    """
    g = groups.select("product_type", F.explode(F.from_json("body", _GROUPS)).alias("g")).select(
        "product_type", F.col("g.group_id").alias("group_id"), F.col("g.group_name").alias("group_name")
    )
    p = products.select("group_id", "ord", F.posexplode(F.from_json("body", _PRODUCTS)).alias("position", "p")).select(
        "group_id", "ord", "position", F.col("p.product_id").alias("product_id"), F.col("p.product_name").alias("product_name")
    ).filter(F.col("product_id").isNotNull())
    joined = p.join(g, "group_id", "inner")
    return joined.groupBy("product_id").agg(
        F.max_by(F.struct("product_type", "group_id", "group_name", "product_name"), F.struct("ord", "position", "product_type")).alias("w")
    ).select("product_id", F.col("w.product_type").cast("int").alias("product_type"), "w.group_id", "w.group_name", "w.product_name")
