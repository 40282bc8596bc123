"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling
from tidewater.operators.storage import stage


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def plain_variants(texts):
    runs = (r.translate({c: c + 32 for c in range(65, 91)}) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in Counter(runs).items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in uses if one_edit(w, x)] for w in uses}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-uses[x], x), default=None)
        form[word] = best if best and uses[best] >= 2 * uses[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), uses[w], len(near[w]), uses.get(form[w])) for w in uses}


def made_up_texts():
    """Few letters, so that many words are near, in chains and with ties; odd characters and long words."""
    draw = random.Random(11)
    parts = ["an", "na", "ana", "é", "ing", "tion", "n", "th", "×"]
    words = ["".join(draw.choices(parts, k=draw.randint(1, 5))) for _ in range(900)]
    words += ["x" * 40, "x" * 41, "x" * 39 + "y", "ab" * 3000, "ab" * 3000 + "c", "abcde", "abcdef", "abcdeg", "bcde", "xabcde", "abXde"]
    texts = [draw.choice([" ", "中", "1", "\n", "Ā"]).join(draw.choices(words, k=60)).replace("an", draw.choice(["an", "AN"])) for _ in range(300)]
    chain = [" ".join(["letters"] * 40 + ["leters"] * 20 + ["leter"] * 10 + ["lete"] * 9 + ["letar"] * 5 + ["letat"] * 3)]
    return [*texts, *chain, " ".join(words[900:] * 3), None, "", "..."]


def test_forms_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    found = spelling.group_variants(spark, docs).collect()
    assert len(found) == len({r["word"] for r in found})
    assert {tuple(r) for r in found} == plain_variants(texts)


def test_a_small_dictionary_and_small_tasks_change_nothing(spark, monkeypatch):
    texts = made_up_texts()[:80]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    monkeypatch.setattr(spelling, "MOST_GRAMS", 200)
    monkeypatch.setattr(spelling, "MOST_HELD", 50)
    assert {tuple(r) for r in spelling.group_variants(spark, docs).collect()} == plain_variants(texts)


def test_grams_grow_only_while_they_are_frequent():
    frequent = {"^a": 9, "^ab": 9, "bc": 9}
    assert spelling.cut_grams("^abcd$", frequent, 5) == ["^abc", "ab", "bcd", "cd", "d$"]


def test_no_table_of_words_is_sent_whole_to_every_task(spark, capsys):
    words = stage(spark, spark.createDataFrame([("letter", 4), ("leter", 1)], "word string, n long"), "words")
    spelling.near_words(words, 5).explain()
    spelling.group_variants(spark, stage(spark, spark.createDataFrame([("letter leter " * 3,)], "text string"), "texts")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 2
    assert "Broadcast" not in plans


def test_empty_tables_and_too_short_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spark, empty).count() == 0
    with pytest.raises(ValueError, match="five characters"):
        spelling.group_variants(spark, empty, min_chars=4)
