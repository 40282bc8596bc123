"""Corpus preparation from raw documents to packed training sequences.

Every stage takes the documents its predecessor kept and returns those that it keeps, with
the columns of ``documents``; the last one returns the place of each document piece in the
training sequences. Between stages the documents are stored, so a stage can be run again
alone and lost executors cost no more than their own tasks.

Documents are dropped by their id. Rows that share an id go together, and only if none of
them is worth keeping; a benchmark passage in one of them drops them all. Rows without an id
stay to the end. Other columns than ``doc_id``, ``text`` and ``lang`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language, lines, packing, phrase_index, queries, simhash
from tidewater.llm.frames import read_table
from tidewater.llm.tokens import tokenizer_file
from tidewater.session import new_run_dir


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters.

    Without any labelled document no language has a name, but texts with letters stay.
    """
    found = language.identify(docs.select("doc_id", "text"), language.train(docs))
    rejected = found.groupBy("doc_id").agg(F.max("n_words").alias("most")).where("most = 0")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that ten or more documents share out of every text.

    ``n_chars``, where there is such a column, follows the new text.
    """
    kept = lines.without_dropped_lines(docs, lines.drop_bitmaps(spark, docs, 1, queries.LINE_DOCS))
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    groups = simhash.near_duplicate_groups(spark, docs, queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)
    later = groups.groupBy("doc_id").agg(F.max("component_id").alias("highest")).where("highest < doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = phrase_index.contaminated_ids(spark, docs, read_table(spark, folder, "benchmark"), queries.WINDOW_WORDS)
    return docs.join(found, docs["doc_id"] == found["doc"], "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 1,024 tokens."""
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, queries.SEQUENCE_TOKENS)
    return packing.pack(spark, pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("identify languages", keep_identified),
    ("drop common lines", drop_common_lines),
    ("keep one near-duplicate", keep_one_of_each_group),
    ("drop benchmark passages", drop_contaminated),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing the rows between them."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
