"""Language identification of whole texts, span by span.

Each word is scored for each language by its letter trigrams. The script of a word narrows
the candidates: a language takes part only if its training texts use that script. A Viterbi
pass over the word scores then labels spans, paying a penalty for each switch of language,
so a foreign name stays inside its sentence while a quoted paragraph becomes its own span.

The model is fitted on a bounded sample of different labelled texts (``SAMPLE_ROWS`` for each
language, all if there are fewer) and has a fixed size whatever the corpus. Texts that
are null or have no letter get the language ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import columns, map_batches, run_sums, spans

UNKNOWN = "und"
SAMPLE_ROWS = 2000
SWITCH_PENALTY = 15.0  # natural log units: about three clearly foreign words
BINS = 1 << 16
SMOOTHING = 0.05
MIN_SCRIPT_SHARE = 0.01

# Unicode ranges of scripts; letters outside them count as "other".
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F),
    ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F),
    ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF),
    ("ethiopic", 0x1200, 0x137F), ("khmer", 0x1780, 0x17FF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x2FFFF),
)
SCRIPT_NAMES = ("other", *dict.fromkeys(name for name, _, _ in SCRIPTS))


@cache
def letter_scripts() -> np.ndarray:
    """For each code point 0 if it is no letter, else 1 + the number of its script."""
    kinds = np.zeros(0x110000, np.uint8)
    for name, first, last in SCRIPTS:
        kinds[first : last + 1] = SCRIPT_NAMES.index(name)
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, kinds + 1, 0).astype(np.uint8)


@dataclass
class Words:
    """Words of some texts, end to end, with the trigrams that end in each of them."""

    grams: np.ndarray  # trigram bin at each letter and at the end of each word
    sizes: np.ndarray  # trigrams of each word
    scripts: np.ndarray  # script of each word's first letter
    counts: np.ndarray  # words of each text
    first: np.ndarray  # place of each word in its text, in characters
    last: np.ndarray


def find_words(texts: list[str | None]) -> Words:
    """Split texts into runs of letters, lower-cased."""
    # Lower-casing may change a text's length; then its places refer to the lower-case text.
    raw = [np.frombuffer((t.lower() if t else "").encode("utf-32-le", "replace"), np.uint32) for t in texts]
    lengths = np.array([len(r) + 1 for r in raw], np.int64)
    codes = np.zeros(int(lengths.sum()), np.int64)
    starts = spans(lengths)
    for start, own in zip(starts.tolist(), raw, strict=True):
        codes[start : start + len(own)] = own
    kinds = letter_scripts()[codes]
    letter = kinds > 0
    before = np.concatenate(([False], letter[:-1]))
    used = letter | before  # letters, and one break after each word
    at = np.flatnonzero(used)
    code = np.where(letter[at], codes[at], 0)
    one = np.concatenate(([0], code[:-1]))
    two = np.where(one == 0, 0, np.concatenate(([0, 0], code[:-2]))[: len(code)])
    grams = ((code * 0x9E3779B1 + one * 0x85EBCA77 + two * 0xC2B2AE3D) >> 7) & (BINS - 1)
    begins = np.flatnonzero(letter & ~before)
    ends = np.flatnonzero(~letter & before)
    owner = np.searchsorted(starts, begins, side="right") - 1
    return Words(grams, ends - begins + 1, kinds[begins] - 1, np.bincount(owner, minlength=len(texts)), begins - starts[owner], ends - starts[owner])


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # log probability by trigram bin and language
    allowed: np.ndarray  # by script and language

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of each word in each language; excluded candidates get a low floor."""
        own = np.stack([run_sums(self.scores[words.grams, k], words.sizes) for k in range(len(self.languages))], axis=1)
        fit = self.allowed[words.scripts]
        floor = own.min(axis=1, initial=0.0)[:, None] - 2 * SWITCH_PENALTY
        return np.where(fit.any(axis=1)[:, None], np.where(fit, own, floor), 0.0)


def viterbi(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best label of each word; texts lie end to end and are solved side by side."""
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    starts = spans(counts)
    totals = np.stack([run_sums(scores[:, k], counts) for k in range(scores.shape[1])], axis=1)
    main = totals.argmax(axis=1)
    labels[:] = np.repeat(main, counts)
    # A switch pays only if some stretch gains more than half the penalty over the main label.
    gain = scores - np.take_along_axis(scores, labels[:, None], axis=1)
    mixed = np.zeros(len(counts), bool)
    lift = np.repeat(np.arange(len(counts)), counts) * (2 * np.abs(gain).sum() + 1)
    for k in range(scores.shape[1]):
        total = np.cumsum(gain[:, k])
        lowest = np.minimum.accumulate(np.concatenate(([0.0], total[:-1])) - lift)
        mixed |= np.bincount(np.repeat(np.arange(len(counts)), counts), weights=total - lift - lowest > penalty / 2, minlength=len(counts)) > 0
    live = np.flatnonzero(mixed)
    live = live[np.argsort(-counts[live], kind="stable")]
    begin, size = starts[live], counts[live]
    if not len(live):
        return labels
    origin = np.zeros(len(scores), np.int64)
    switched = np.zeros(scores.shape, bool)
    state = np.zeros((len(live), scores.shape[1]))
    active = np.searchsorted(-size, -np.arange(int(size[0])), side="left")  # texts longer than each step
    for t, n in enumerate(active.tolist()):
        at, now = begin[:n] + t, state[:n]
        top = now.max(axis=1)
        origin[at] = now.argmax(axis=1)
        change = now < (top - penalty)[:, None]
        switched[at] = change
        state[:n] = np.where(change, (top - penalty)[:, None], now) + scores[at]
    label = state.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = int(active[t])
        at, now = begin[:n] + t, label[:n]
        labels[at] = now
        label[:n] = np.where(switched[at, now], origin[at], now)
    return labels


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Fit the model on rows with a text and a label; about ``sample_rows`` different texts for each label."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.select("label", F.xxhash64("text")).distinct().groupBy("label").count().collect()}  # one row for each language
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0)), np.zeros((len(SCRIPT_NAMES), 0), bool))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, sample_rows / n)))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.element_at(share, F.col("label")) * (1 << 30)).distinct()

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, labels = columns(batch, "text", "label")
        words = find_words(texts.to_pylist())
        names, number = np.unique(np.array(labels.to_pylist(), object), return_inverse=True)
        owner = np.repeat(number, words.counts)
        grams = np.repeat(owner, words.sizes) * (BINS + len(SCRIPT_NAMES)) + words.grams
        kinds = owner * (BINS + len(SCRIPT_NAMES)) + BINS + words.scripts
        keys, totals = np.unique(np.concatenate((grams, kinds)), return_counts=True)
        return pa.record_batch([pa.array(names[keys // (BINS + len(SCRIPT_NAMES))].tolist(), pa.string()), pa.array(keys % (BINS + len(SCRIPT_NAMES)), pa.int64()), pa.array(totals, pa.int64())], ["label", "bin", "n"])

    # At most BINS + scripts rows for each language reach the driver.
    counted = map_batches(drawn, count, "label string, bin long, n long").groupBy("label", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    table = np.zeros((BINS + len(SCRIPT_NAMES), len(languages)))
    place = {name: k for k, name in enumerate(languages)}
    table[counted["bin"].to_numpy(), [place[x] for x in counted["label"].to_pylist()]] = counted["n"].to_numpy()
    grams, kinds = table[:BINS], table[BINS:]
    scores = np.log((grams + SMOOTHING) / (grams.sum(axis=0) + SMOOTHING * BINS))
    return LanguageModel(languages, scores, kinds > MIN_SCRIPT_SHARE * np.maximum(kinds.sum(axis=0), 1))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: (doc_id, lang, score, spans, n_words).

    ``lang`` is the language of most words and ``score`` its share of them. ``spans`` lists
    (first, last, lang) in characters, ``last`` exclusive. ``n_words`` counts runs of letters,
    also when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], object)
    kind = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("lang", pa.string())])

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, texts = columns(batch, "doc", "text")
        words = find_words(texts.to_pylist())
        number = len(model_of().languages)
        if number:
            labels = viterbi(model_of().word_scores(words), words.counts)
            owner = np.repeat(np.arange(len(ids)), words.counts)
            votes = np.bincount(owner * number + labels, minlength=len(ids) * number).reshape(len(ids), number)
            found, score = np.where(words.counts > 0, votes.argmax(axis=1), number), votes.max(axis=1) / np.maximum(words.counts, 1)
            opens = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(labels, prepend=-1))
            closes = np.append(opens[1:], len(labels))[: len(opens)] - 1
            parts = pa.StructArray.from_arrays([pa.array(words.first[opens]), pa.array(words.last[closes]), pa.array(names[labels[opens]].tolist(), pa.string())], fields=list(kind))
            sizes = np.bincount(owner[opens], minlength=len(ids))
        else:
            found, score = np.zeros(len(ids), np.int64), np.zeros(len(ids))
            parts, sizes = pa.array([], kind), np.zeros(len(ids), np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), parts)
        return pa.record_batch([ids, pa.array(names[found].tolist(), pa.string()), pa.array(score), lists, pa.array(words.counts, pa.int64())], ["doc_id", "lang", "score", "spans", "n_words"])

    def model_of() -> LanguageModel:
        return shared.value

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return map_batches(source, step, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang string, score double, spans array<struct<first:long,last:long,lang:string>>, n_words long")
