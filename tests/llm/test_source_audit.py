"""Differences between sources against a plain version, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm import plain
from tidewater.llm import queries, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, n long, copies string"


def made_up_docs():
    """Texts with many copies, groups without kept terms, nulls, ties and repeated rows."""
    draw = random.Random(9)
    words = ["Ab", "ÀÉ", "été", "x1y", "o'er", "ты", "zz", "the", "THE", "of"] + [f"w{chr(97 + i)}" for i in range(20)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(60)] + [None, "", "123 ...", "rare" * 3000]
    rows = [(draw.choice(texts), draw.choice(["en", "fr", None]), draw.choice(["a", "B", "é", "😀", None, "s5"])) for _ in range(900)]
    rows += [(texts[0], "en", "a")] * 300 + [("only here", "de", "x"), (None, "de", "y"), ("alone", "it", "z")]
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sources"))
    rows = [(i % 500, text, lang, source, 1, "c") for i, (text, lang, source) in enumerate(made_up_docs())]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    return path


def test_every_source_pair_and_top_term_is_exact(spark, folder):
    found = sorted(tuple(r) for r in queries.source_differences(spark, folder).collect())
    assert found == plain.source_audit(made_up_docs())


def test_shares_are_exact_for_counts_beyond_the_range_of_a_product():
    n, total, kinds = np.array([0, 10**12 + 7, 5 * 10**14]), np.array([3, 10**13, 10**15 - 1]), 10**9
    assert source_audit.shares(n, total, kinds).tolist() == [1 + 10**9 * (a + 2) // (b + 2 * kinds) for a, b in zip(n.tolist(), total.tolist(), strict=True)]


def test_long_term_lists_are_handed_on_in_parts(spark, folder, monkeypatch):
    texts = source_audit.distinct_texts(spark.read.parquet(f"{folder}/documents.parquet").na.fill(""))
    whole = source_audit.count_terms(texts).groupBy("lang", "source", "term").sum("n", "docs")
    monkeypatch.setattr(source_audit, "MOST_HELD", 3)
    parts = source_audit.count_terms(texts).groupBy("lang", "source", "term").sum("n", "docs")
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_an_empty_table_gives_no_rows(spark):
    assert source_audit.audit_sources(spark, spark.createDataFrame([], SCHEMA), 10, 10).count() == 0
