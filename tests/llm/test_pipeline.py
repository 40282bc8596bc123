"""Every stage of the corpus pipeline on small tables with odd rows; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, _kept string, dropped int"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdegiklmnorstu") for _ in range(6)) for _ in range(words))


def table(spark, rows):
    """Rows (doc_id, text) with further columns whose names the stages also use."""
    return spark.createDataFrame([(i, text, None, "x", 7) for i, text in rows], SCHEMA)


def texts_of(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_common_lines_leave_every_row_once(spark):
    shared = [(i, f"{sentence(i, 5)}\n Terms APPLY\nend {i}") for i in range(12)]
    odd = [(3, "terms apply"), (3, "terms apply"), (None, "terms apply\nx"), (50, None), (51, ""), (52, "alone\n")]
    kept = corpus_pipeline.drop_common_lines(spark, table(spark, shared + odd), "")
    expected = [(i, f"{sentence(i, 5)}\nend {i}") for i in range(12)]
    # Rows that share an id share a bitmap: it marks the first line, or the second, of each.
    assert len(kept.collect()) == len(shared + odd) and kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    found = texts_of(kept)
    assert all(found[row] == 1 for row in expected if row[0] != 3)
    assert all(found[row] == 1 for row in odd[2:])
    assert {(r["_kept"], r["dropped"]) for r in kept.collect()} == {("x", 7)}


def test_length_column_follows_the_text(spark):
    docs = table(spark, [(i, f"é{i}\nshared") for i in range(10)] + [(10, None)]).selectExpr("*", "99 as n_chars")
    kept = {r["doc_id"]: r for r in corpus_pipeline.drop_common_lines(spark, docs, "").collect()}
    assert [kept[i]["n_chars"] for i in range(11)] == [2] * 10 + [None]


def test_one_document_of_each_group_stays(spark):
    rows = [(5, sentence(1, 80)), (2, sentence(1, 80)), (9, sentence(1, 80)), (7, sentence(2, 80)), (None, sentence(1, 80)), (9, sentence(3, 80)), (7, sentence(2, 80))]
    kept = texts_of(corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), ""))
    # 9 also names a text of its own, so it stays; 5 is a copy of 2 and nothing else.
    assert kept == Counter(row for row in rows if row[0] != 5)


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    item = sentence(4, 15)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{sentence(5, 9)} {item.upper()} {sentence(6, 9)}"), (2, " ".join(item.split()[:9])), (3, None), (4, ""), (None, item), (5, sentence(7, 30))]
    kept = texts_of(corpus_pipeline.drop_contaminated(spark, table(spark, rows), str(tmp_path)))
    assert kept == Counter(row for row in rows if row[0] != 1)


def test_a_language_keeps_ids_with_any_words(spark):
    rows = [(1, "words"), (1, "..."), (2, "..."), (2, None), (3, None)]
    assert texts_of(corpus_pipeline.keep_identified(spark, table(spark, rows), "")) == Counter(rows[:2])


@pytest.mark.parametrize("stage", [function for _, function in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tmp_path, stage):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(spark, table(spark, []), str(tmp_path)).collect() == []


def test_whole_run(spark, tmp_path):
    """Copies, junk and a benchmark passage go, and what stays is packed without gaps."""
    item = sentence(100, 20)
    clean = [(i, f"{sentence(i, 60 + 40 * i)}\nread more") for i in range(12)]
    rows = [*clean, (20, clean[3][1]), (21, "123 !"), (22, None), (23, f"{item} {sentence(30, 40)}")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} == {i for i, _ in clean}
    ends: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024
