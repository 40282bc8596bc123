"""How the word use of a corpus differs between the sources of each language.

Many rows of a crawl are copies. Identical texts of a language are collapsed first: each
different text is kept once, with the number of copies that each source holds, and is split
into terms once; its document frequencies and term counts are then multiplied by its copies.

Each source gets a smoothed share (in parts of ``SCALE``) of every term that enough
documents of its language use. Two sources differ by the sum over all those terms of
``(p - q) ** 2 / (p + q)``, each rounded down. Most terms are missing from most sources, and
all missing terms of a source have one share. So only terms that both sources use are
compared one by one; the rest follows from the counts that occur in either. All numbers are
exact integers.

Terms are runs of ASCII letters and non-ASCII characters with A-Z lower-cased. A null text,
language or source counts as an empty one. Ids are not read, so rows that share one are
separate documents, and further columns don't matter.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, in_pieces
from tidewater.operators.storage import stage

SCALE = 10**9
# Everything but ASCII letters and non-ASCII bytes becomes a space, capitals become small.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Terms that a task counts before it hands them on.
MOST_HELD = 500_000


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Rows (lang, text, copies): each different text of a language, and who has how many of it."""
    same = ["lang", "hash_a", "hash_b"]
    rows = docs.select("lang", "source", "text", F.xxhash64("text").alias("hash_a"), F.hash("text").alias("hash_b"))
    by_source = rows.groupBy(*same, "source").agg(F.count(F.lit(1)).alias("n"))
    copies = by_source.groupBy(*same).agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return rows.groupBy(*same).agg(F.any_value("text").alias("text")).join(copies, same).select("lang", "text", "copies")


def count_terms(texts: DataFrame) -> DataFrame:
    """Rows (lang, source, term, n, docs) summed over the texts, copies included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        docs: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                size, seen = len(terms), docs[lang, source]
                names = [pa.array([name] * size, pa.string()) for name in (lang, source)]
                held = [*names, pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64()), pa.array([seen[t] for t in terms], pa.int64())]
                yield pa.record_batch(held, ["lang", "source", "term", "n", "docs"])
            uses.clear()
            docs.clear()

        for piece in in_pieces(batches):
            langs, texts, copies = columns(piece, "lang", "text", "copies")
            for lang, text, held in zip(langs.to_pylist(), texts.cast(pa.binary()).to_pylist(), copies.to_pylist(), strict=True):
                terms = text.translate(TERM_BYTES).split()
                for copy in held:
                    group, times = (lang, copy["source"]), copy["n"]
                    if times == 1:
                        uses[group].update(terms)
                        docs[group].update(set(terms))
                    else:
                        for term, n in Counter(terms).items():
                            uses[group][term] += n * times
                            docs[group][term] += times
            if sum(map(len, uses.values())) > MOST_HELD:
                yield from counted()
        yield from counted()

    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str, kinds: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` uses among ``kinds`` terms."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20)) * {SCALE}) div ({total} + 2 * {kinds})")


def gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def shares(n: np.ndarray, total: np.ndarray, kinds: int) -> np.ndarray:
    """As ``share``, by long division in steps that fit 64 bits."""
    whole = total + 2 * kinds
    out, left = np.divmod(n + 2, whole)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def used_terms(kept: DataFrame, groups: dict[str, tuple[int, dict[str, int]]]) -> DataFrame:
    """What used terms add to the gap of two sources that use none: rows (lang, a, b, value), a < b.

    ``groups`` has, for each language, the number of its kept terms and its sources' totals.
    """

    def compare(lang: str, places: np.ndarray, sources: list[str], n: np.ndarray) -> pa.RecordBatch:
        kinds, totals = groups[lang]
        names = sorted(totals)
        number = {name: i for i, name in enumerate(names)}
        of = np.fromiter((number[s] for s in sources), np.int64, len(sources))
        all_totals, size = np.array([totals[s] for s in names], np.int64), len(names)
        none = shares(np.zeros(size, np.int64), all_totals, kinds)
        value = np.zeros((size, size), np.int64)
        # One source uses the term: equal counts of a source are taken together.
        (who, uses), times = np.unique(np.stack((of, n)), axis=1, return_counts=True)
        for i in range(0, len(who), 4096):
            own = who[i : i + 4096]
            p = shares(uses[i : i + 4096], all_totals[own], kinds)
            np.add.at(value, own, times[i : i + 4096, None] * (gaps(p[:, None], none) - gaps(none[own][:, None], none)))
        value = value + value.T
        # Both use it: every entry meets the later ones of its term.
        ends = np.searchsorted(places, places, side="right")
        later = ends - np.arange(len(places)) - 1
        p = shares(n, all_totals[of], kinds)
        left = np.repeat(np.arange(len(places)), later)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)
        g, h = of[left], of[right]
        both = gaps(p[left], p[right]) - gaps(p[left], none[h]) - gaps(none[g], p[right]) + gaps(none[g], none[h])
        np.add.at(value, (np.minimum(g, h), np.maximum(g, h)), both)
        a, b = np.triu_indices(size, 1)
        labels = pa.array(names, pa.string())
        return pa.record_batch([pa.array([lang] * len(a), pa.string()), labels.take(pa.array(a)), labels.take(pa.array(b)), pa.array(value[a, b])], ["lang", "a", "b", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, held = columns(batch, "lang", "held")
            entries, places = held.flatten(), held.value_parent_indices().to_numpy(zero_copy_only=False)
            sources, n = entries.field("source").to_pylist(), entries.field("n").to_numpy(zero_copy_only=False)
            own = np.array(langs.to_pylist(), object)[places]
            for lang in set(own.tolist()):
                at = np.flatnonzero(own == lang)
                yield compare(lang, places[at], [sources[i] for i in at.tolist()], n[at])

    return kept.select("lang", "held").mapInArrow(run, "lang string, a string, b string, value long")


def audit_sources(spark: SparkSession, docs: DataFrame, min_docs: int, top_terms: int, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare every source with all others of its language, and list its typical terms.

    Returns (lang, source, part, item, value, rank). Part ``pair`` has a row for each other
    source of the language, the most different first. Part ``term`` has the ``top_terms``
    terms that the source uses more than its language does. Terms count if at least
    ``min_docs`` documents of the language use them. Ties go by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = count_terms(distinct_texts(docs)).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # At most one entry for each source of a language, whatever the number of documents.
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("uses"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = stage(spark, kept.where(F.col("docs") >= min_docs).select("lang", "term", "uses", "held"), "terms")
    entries = kept.select("lang", "term", "uses", F.inline("held"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("uses").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["kinds", "lang_total", "total"])
    groups = stage(spark, groups, "groups")

    # The result has a row for each pair of groups, so the groups themselves are few.
    known: dict[str, tuple[int, dict[str, int]]] = {}
    for row in groups.collect():
        known.setdefault(row["lang"], (row["kinds"], {}))[1][row["source"]] = row["total"]
    added = used_terms(kept, known).groupBy("lang", "a", "b").agg(F.sum("value").alias("added"))
    unused = groups.where("kinds > 0").select("lang", "kinds", "source", share("0", "total", "kinds").alias("p"))
    pairs = (
        unused.join(unused.select("lang", F.col("source").alias("item"), F.col("p").alias("q")), "lang")
        .where("source != item")
        .withColumns({"a": F.least("source", "item"), "b": F.greatest("source", "item")})
        .join(added, ["lang", "a", "b"], "left")
        .select("lang", "source", "item", (F.col("kinds") * gap("p", "q") + F.coalesce("added", F.lit(0))).alias("value"))
    )
    silent = groups.where("kinds = 0").select("lang", "source")
    pairs = pairs.unionByName(silent.join(silent.select("lang", F.col("source").alias("item")), "lang").where("source != item").withColumn("value", F.lit(0).cast("long")))

    terms = entries.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share("n", "total", "kinds").alias("p"), share("uses", "lang_total", "kinds").alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", gap("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [("pair", pairs.withColumn("rank", rank)), ("term", terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))]
    first, second = (rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"), "rank") for part, rows in parts)
    return first.unionByName(second)
