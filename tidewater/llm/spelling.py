"""Groups of spelling variants: words that differ by one character, under their common form.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased. To find
the pairs one edit apart, words are cut into grams of variable length. A gram starts at each
place of a word and grows while the gram dictionary has it, that is, while too many words
share it; the dictionary holds only frequent grams and has a fixed largest size.

One edit spoils only the grams that lie over it. A word picks the two rarest grams that
don't overlap, of which an edit spoils one at most, and looks into the lists of both: each
word one edit away is in one of them, at the same place or moved by the difference in
length. All that is found there is compared in full.

Null and empty texts have no words, and ids are not read, so repeated rows count again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, in_pieces
from tidewater.operators.storage import stage

# Latin-1 bytes of a text: letters stay, capitals become small, all else becomes a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Distinct words that a task counts before it hands them on.
MOST_HELD = 500_000
# Entries of the gram dictionary at most: grams must be so frequent that no more can be.
MOST_GRAMS = 200_000
SHORTEST = 2
# A word picks its grams among these first places, so long words take few rows.
PLACES = 24


def count_words(docs: DataFrame, min_chars: int) -> DataFrame:
    """Rows (word, n) of the words with at least ``min_chars`` characters in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        counted = lambda: pa.record_batch([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for piece in in_pieces(batches):
            for text in columns(piece, "text")[0].to_pylist():
                # Characters beyond Latin-1 become question marks, which part words too.
                words = (text or "").encode("latin-1", "replace").translate(LETTER_BYTES).split()
                held.update([w for w in words if len(w) >= min_chars])
            if len(held) > MOST_HELD:
                yield counted()
                held.clear()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of up to ``longest`` characters that many words share, with their number.

    A gram enters if it is above its fair share of ``MOST_GRAMS`` entries. Ends of words count
    as characters.
    """
    padded = words.select(F.concat(F.lit("^"), F.left("word", F.lit(PLACES + longest)), F.lit("$")).alias("word"))
    cut = lambda size: F.transform(F.sequence(F.lit(1), F.char_length("word") - size + 1), lambda i: F.substring("word", i, F.lit(size)))
    grams = padded.select(F.explode(F.concat(*[cut(size) for size in range(SHORTEST, longest + 1)])).alias("gram"))
    total = padded.agg(F.sum(F.char_length("word"))).first()[0] or 0
    least = total * (longest - SHORTEST + 1) // MOST_GRAMS
    return {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max(least, 1)).collect()}


def cut_grams(padded: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each of the first places of a word with its end marks."""
    grams = []
    for i in range(min(PLACES + 1, len(padded) - SHORTEST + 1)):
        size = SHORTEST
        while size < longest and i + size < len(padded) and padded[i : i + size] in frequent:
            size += 1
        grams.append(padded[i : i + size])
    return grams


def rarest_apart(grams: list[str], frequent: dict[str, int]) -> tuple[int, int]:
    """Places of the two grams with the shortest lists that don't overlap."""
    costs = [frequent.get(gram, 0) for gram in grams[:PLACES]]
    best, behind = (math.inf, 0, 0), [(math.inf, 0)] * (len(costs) + 1)
    for i in range(len(costs) - 1, -1, -1):
        behind[i] = min(behind[i + 1], (costs[i], i))
    for i, cost in enumerate(costs):
        after = behind[min(i + len(grams[i]), len(costs))]
        best = min(best, (cost + after[0], i, after[1]))
    return best[1], best[2]


def list_keys(grams: list[str], places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One number for a gram of up to five characters, its place and its word's length."""
    letters = np.array([int.from_bytes(gram.encode("latin-1")) for gram in grams], np.uint64)
    return ((letters << np.uint64(24)) | ((lengths.astype(np.uint64) & np.uint64(0x7FFFF)) << np.uint64(5)) | places.astype(np.uint64)).view(np.int64)


def gram_lists(words: DataFrame, frequent: dict[str, int], longest: int, asking: bool) -> DataFrame:
    """Rows (key, word, n): the lists that hold a word, or those that it looks into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, n = columns(batch, "word", "n")
            rows, grams, places, lengths = [], [], [], []
            for row, word in enumerate(own.to_pylist()):
                held, size = cut_grams(f"^{word}$", frequent, longest), len(word)
                if asking:
                    wanted = [(i, at, size + more) for i in rarest_apart(held, frequent) for more in (-1, 0, 1) for at in {i, i + more} if at >= 0]
                else:
                    wanted = [(i, i, size) for i in range(len(held))]
                rows += [row] * len(wanted)
                grams += [held[i] for i, _, _ in wanted]
                places += [at for _, at, _ in wanted]
                lengths += [size for _, _, size in wanted]
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([pa.array(list_keys(grams, np.array(places, np.int64), np.array(lengths, np.int64))), own.take(at), n.take(at)], ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key long, word string, n long")


def near_words(words: DataFrame, min_chars: int) -> DataFrame:
    """Pairs (word, near, near_n) of words (word, n) that are exactly one edit apart."""
    longest = min(min_chars, 5)  # so that the shortest words have two grams apart
    frequent = frequent_grams(words, longest)
    asked = gram_lists(words, frequent, longest, asking=True).select("key", "word")
    held = gram_lists(words, frequent, longest, asking=False).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_apart = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Spark takes the lists for as small as the words' files and would send them whole to every task.
    return asked.hint("merge").join(held, "key").where(one_apart).select("word", "near", "near_n").distinct()


def group_variants(spark: SparkSession, docs: DataFrame, min_chars: int = 5, min_uses: int = 3, ratio: int = 2, text_col: str = "text") -> DataFrame:
    """Every word with its common form: (word, form, root, n, n_near, form_n).

    Words have ``min_chars`` characters, five or more, and ``min_uses`` uses in all texts.
    The form of a word is the most used word one edit away, if it has at least ``ratio``
    times the word's own uses; ties go to the first in code-point order. The root is where
    following forms ends: the word itself if it has none.
    """
    if min_chars < 5 or ratio < 2:
        raise ValueError("words need five characters or more, and forms twice the uses or more")
    words = stage(spark, count_words(docs.select(F.col(text_col).alias("text")), min_chars).where(F.col("n") >= min_uses), "words")
    best = near_words(words, min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    fits = -F.col("best.less") >= ratio * F.col("n")
    # Tables of all words are joined by sorting: they grow with the texts.
    found = words.hint("merge").join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n"))
    found = stage(spark, found, "forms")

    # Uses double at each step to a form, so a chain has few steps, and each round halves them.
    steps = math.log2(max(2, words.agg(F.max("n")).first()[0] or 0))
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, steps)))):
        roots = stage(spark, roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.hint("merge").join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.hint("merge").join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
