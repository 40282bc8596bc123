"""The corpus operators applied to whole tables, with production settings.

Each function takes a session and a folder of ``<table>.parquet`` and returns one row per
document, page or query with counts, decisions and digests of what the operator produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, lines, nearest, packing, personal_data, phrase_index, ppm, repeats, simhash, source_audit, token_files, warc
from tidewater.llm.frames import read_table
from tidewater.llm.tokens import tokenizer_file
from tidewater.session import new_run_dir

WINDOW_WORDS = 10
REPEAT_WORDS = 50
LINE_DOCS = 10
SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2
SEQUENCE_TOKENS = 1024
TERM_DOCS = 10
TOP_TERMS = 10
# Kinds of personal data that a check alone confirms.
CHECKED_KINDS = ("email", "ip", "card", "phone")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number of a row, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def capture_number(name: str) -> Column:
    """The page id inside a record's name."""
    return F.regexp_extract(name, r"^<urn:capture:(-?\d+)>$", 1).try_cast("long")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and how much of them."""
    found = phrase_index.contamination(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), WINDOW_WORDS)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a fifty-word passage of an earlier document."""
    kept = repeats.remove_repeats(spark, read_table(spark, folder, "documents"), REPEAT_WORDS)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents")
    kept = lines.keep_lines(docs, lines.drop_bitmaps(spark, docs, 1, LINE_DOCS))
    return kept.select(F.col("doc").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(spark, read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and describe every document as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_token_files(spark, path).select("doc_id", "shard", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(rows, "n_tokens", token_files.shard_totals(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models of four fifths of the corpus."""
    docs = read_table(spark, folder, "documents")
    scores = ppm.score_texts(spark, docs, fold("doc_id", 5) != 1)
    return scores.select("doc_id", F.coalesce(fold("doc_id", 5) == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest.search(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the crawled pages as WARC archives and describe every record read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    records = warc.read_archives(spark, path).where("record_type is not null")
    return records.select(
        capture_number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type",
        capture_number("refers_to").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    pieces = packing.cut_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS)
    described = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(spark, described, SEQUENCE_TOKENS)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the checked kinds, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        F.col("doc").alias("doc_id"),
        *[number(kind).alias(f"n_{kind}") for kind in CHECKED_KINDS],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*CHECKED_KINDS))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in word use, and by which words."""
    return source_audit.audit_sources(spark, read_table(spark, folder, "documents"), TERM_DOCS, TOP_TERMS)
