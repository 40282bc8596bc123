"""Benchmark decontamination over a distributed positional inverted index.

The index holds one posting (term, document, position) per training word that a test text
also uses. It is sharded by document: each task writes the postings of its own documents,
sorted by term, so a lookup of rare terms skips most row groups and building it moves no
rows between machines. A phrase search starts at the rarest terms of each phrase. Their
posting lists, shifted by the terms' places in the phrase, are intersected; only alignments
that survive are compared with the lists of all the other terms. Everything is built from
DataFrame functions.

Words are runs of ASCII letters and digits and of any non-ASCII characters, with A-Z
lower-cased. A null or wordless text has no words: it is never hit, and as a test item it
hits nothing. Rows without an id match nothing. Rows that share an id are read as one
document laid on top of itself, so exact repeats get the same answer as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.storage import stage

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Rarest terms of a phrase whose lists are intersected before all others are looked at.
RAREST_TERMS = 3


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII texts take Spark's fast path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column) -> Column:
    """Words of a text; the first and last element may be empty."""
    return F.split(lower_ascii(text), WORD_BREAK)


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(split_words(text), "")), F.lit(0)).cast("long")


def word_rows(df: DataFrame, key: str, text: str, out_key: str) -> DataFrame:
    """One row (out_key, pos, word) per word; positions of neighbours differ by one."""
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias(out_key), F.posexplode(split_words(F.col(text))).alias("pos", "word"))
    return rows.where("word != ''")


def build_index(spark: SparkSession, docs: DataFrame, vocabulary: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings (term, doc, pos) of ``docs`` and return the stored table.

    With a ``vocabulary`` (column ``word``) only the terms that searches will ask for are
    stored. Spark broadcasts the vocabulary if its stored size is under the broadcast limit.
    """
    words = word_rows(docs, id_col, text_col, "doc")
    if vocabulary is not None:
        words = words.join(vocabulary.select("word"), "word", "left_semi")
    postings = words.select(F.xxhash64("word").alias("term"), "doc", "pos")
    return stage(spark, postings.sortWithinPartitions("term"), "postings")


def phrase_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Test words as rows (item, pos, word, term), positions counted from 0 in each item."""
    rows = word_rows(items, id_col, text_col, "item")
    first = F.min("pos").over(Window.partitionBy("item"))
    return rows.select("item", (F.col("pos") - first).alias("pos"), "word", F.xxhash64("word").alias("term")).distinct()


def rarest_terms(index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Of every window of each item, its rarest terms: rows (item, pos, term, needed).

    A window with a term that the index lacks cannot occur and names none.
    """
    seen = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    by_item = Window.partitionBy("item")
    ahead = by_item.orderBy("pos").rowsBetween(0, window - 1)
    counted = (
        terms.join(seen, "term", "left")
        .withColumn("place", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "pos", "term"))
        .withColumn("length", F.count(F.lit(1)).over(by_item))
        .withColumn("places", F.sort_array(F.collect_list("place").over(ahead)))
        .where(F.size("places") == F.least(F.lit(window), "length"))
        .where(F.col("places")[0]["n"] > 0)
    )
    chosen = counted.select("item", F.explode(F.slice("places", 1, RAREST_TERMS)).alias("p"), F.least(F.lit(min(RAREST_TERMS, window)), "length").alias("needed"))
    return chosen.select("item", "p.pos", "p.term", "needed").distinct()


def phrase_matches(spark: SparkSession, index: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Maximal exact matches of at least one window: rows (doc, item, start, end, item_start).

    ``start`` and ``end`` (exclusive) are positions in the document. An item shorter than
    ``window`` matches only as a whole.
    """
    rare = rarest_terms(index, terms, window)
    aligned = (
        index.join(rare, "term")
        .select("doc", "item", (index["pos"] - rare["pos"]).alias("shift"), rare["pos"].alias("place"), "needed")
        .groupBy("doc", "item", "shift")
        .agg(F.count_distinct("place").alias("met"), F.min("needed").alias("needed"))
        .where("met >= needed")
        .select("doc", "item", "shift")
    )
    aligned = stage(spark, aligned, "alignments")
    expected = aligned.join(terms, "item").select("doc", "item", "shift", (F.col("shift") + F.col("pos")).alias("pos"), "term")
    nearby = index.join(aligned.select("doc").distinct(), "doc", "left_semi").distinct()
    found = expected.join(nearby, ["doc", "pos", "term"])
    order = Window.partitionBy("doc", "item", "shift").orderBy("pos")
    runs = found.withColumn("run", F.col("pos") - F.row_number().over(order)).groupBy("doc", "item", "shift", "run").agg(F.min("pos").alias("start"), (F.max("pos") + 1).alias("end"))
    lengths = terms.groupBy("item").agg(F.least(F.lit(window), F.count(F.lit(1))).alias("least"))
    return runs.join(lengths, "item").where("end - start >= least").select("doc", "item", "start", "end", (F.col("start") - F.col("shift")).alias("item_start"))


def proximity_matches(index: DataFrame, terms: DataFrame, span: int) -> DataFrame:
    """Places where all the distinct terms of an item lie, in any order, within ``span`` words.

    Returns (doc, item, start): every start of such a stretch around the item's rarest term.
    """
    wanted = terms.select("item", "term").distinct()
    seen = index.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    ranked = wanted.join(seen, "term", "left")
    rare = ranked.groupBy("item").agg(F.min_by("term", F.struct(F.coalesce("count", F.lit(0)), "term")).alias("term"), F.count(F.lit(1)).alias("needed"))
    # Stretches are laid on a grid of cells of ``span`` words, so each join has equal keys.
    anchors = index.join(rare, "term").select("doc", "item", "needed", F.col("pos").alias("anchor"), F.explode(F.array(*[F.floor(F.col("pos") / span) + i for i in (-1, 0, 1)])).alias("cell"))
    others = index.join(wanted, "term").select("doc", "item", "term", "pos", F.floor(F.col("pos") / span).alias("cell"))
    near = anchors.join(others, ["doc", "item", "cell"]).where(F.abs(F.col("pos") - F.col("anchor")) < span)
    starts = near.select("doc", "item", "needed", "term", F.explode(F.sequence(F.greatest("pos", "anchor") - span + 1, F.least("pos", "anchor"))).alias("start"))
    return starts.groupBy("doc", "item", "start", "needed").agg(F.count_distinct("term").alias("met")).where("met = needed and start >= 0").select("doc", "item", "start")


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its words, how many lie in a test window, and which items it holds.

    Returns (doc_id, n_words, n_hit, items) with ``items`` the sorted ids as strings.
    """
    terms = stage(spark, phrase_terms(items), "phrases")
    index = build_index(spark, docs, terms.select("word").distinct(), id_col, text_col)
    matches = stage(spark, phrase_matches(spark, index, terms, window), "matches")
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = matches.select("doc", "start", "end").distinct().withColumn("fresh", F.greatest(F.lit(0), F.col("end") - reached)).groupBy("doc").agg(F.sum("fresh").alias("hit"))
    held = matches.groupBy("doc").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("held"))
    found = covered.join(held, "doc")
    return (
        docs.select(F.col(id_col).alias("doc"), word_count(F.col(text_col)).alias("n_words"))
        .join(found, "doc", "left")
        .select(F.col("doc").alias("doc_id"), "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("held", F.array().cast("array<string>")).alias("items"))
    )


def contaminated_ids(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Ids (``doc``) of the documents that hold at least one test window."""
    terms = stage(spark, phrase_terms(items), "phrases")
    index = build_index(spark, docs, terms.select("word").distinct())
    return phrase_matches(spark, index, terms, window).select("doc").distinct()
