"""Personal data spans against a plain version. All names and numbers here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tidewater.llm import personal_data, queries

PIECES = ["a", "Zé", "9", "12", "255", "256", "000", ".", "..", "@", "+", "-", " ", "(", ")", "%", "_", "x.org", "me@x.org", "4539578763621486", "+1 (743) 555-3824", "10.0.0.1", "\n", "😀"]


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " ", "a@b.c_d@e.f", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "0255.0.0.0000001", "+1-2", "+12345678 9)", "٣.٣.٣.٣"]
    texts += ["a" * 9_000, "1" * 9_000, "1." * 5_000, "a@b" + ".c" * 5_000, "+" + "1 " * 5_000, "é me@x.org, " * 5_000]
    return texts + ["".join(draw.choice(PIECES) for _ in range(draw.randint(1, 60))) for _ in range(600)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The texts as a table, with an extra column whose name the operator also uses and a repeated row."""
    path = str(tmp_path_factory.mktemp("personal"))
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    spark.createDataFrame([*rows, rows[3], (None, "me@x.org", "y")], "doc_id long, text string, spans string").write.parquet(f"{path}/documents.parquet")
    return path


def test_checked_kinds_are_those_of_plain_patterns(spark, folder):
    rows = queries.personal_spans(spark, folder).collect()
    texts = made_up_texts()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == sorted([*range(len(texts)), 3])
    for row in rows:
        expected = plain.personal_data("me@x.org" if row["doc_id"] is None else texts[row["doc_id"]])
        assert row["base_sha256"] == plain.sha256(",".join(expected)), row["doc_id"]
        assert [row[f"n_{kind}"] for kind in queries.CHECKED_KINDS] == [sum(x.startswith(f"{kind}:") for x in expected) for kind in queries.CHECKED_KINDS]
        assert [x for x in row["spans"].split(",") if x.split(":")[0] in queries.CHECKED_KINDS] == expected


def test_checks_and_context_words_decide_on_other_kinds(spark):
    cases = [
        ("pay to DE89 3704 0044 0532 0130 00 today", ["iban"]),
        ("pay to GB82WEST12345698765432", ["iban"]),
        ("pay to DE89 3704 0044 0532 0130 01 today", []),
        ("Tel: (743) 555-3824", ["local_phone"]),
        ("part 743-555-3824", []),
        ("her SSN is 123-45-6789", ["identity_number"]),
        ("her SSN is 000-45-6789", []),
        ("row 123-45-6789", []),
    ]
    docs = spark.createDataFrame(list(enumerate(t for t, _ in cases)), "doc_id long, text string")
    found = {r["doc"]: r["kinds"] for r in personal_data.find_personal_data(docs).select("doc", F.col("spans.kind").alias("kinds")).collect()}
    assert found == {i: kinds for i, (_, kinds) in enumerate(cases)}


def test_context_raises_a_score(spark):
    docs = spark.createDataFrame([(1, "10.0.0.1"), (2, "host 10.0.0.1")], "doc_id long, text string")
    scores = {r["doc"]: r["score"] for r in personal_data.find_personal_data(docs).select("doc", F.col("spans.score")[0].alias("score")).collect()}
    assert scores == {1: pytest.approx(0.7), 2: pytest.approx(1.0)}


def test_an_empty_table_gives_no_rows(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
