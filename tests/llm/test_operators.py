"""Corpus operators against plain versions, on rows that the tests make up."""

from __future__ import annotations

import gzip
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import plain
from tidewater.llm import components, language, lines, nearest, packing, phrase_index, ppm, repeats, simhash, simple8b, token_files, warc
from tidewater.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, n_words long, doc string"


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented texts with copies, shared passages and lines, odd spaces, and empty ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["ba", "Ko", "én", "ti", "ßu", "ра", "x9"]) for _ in range(draw.randint(1, 4)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    passage, line = sentence(70), " \tShared LINE here "
    texts = [None, "", " ", "\n\n", "one", "one\ttwo\x0bthree", "É É É", "a " * 300, "a " * 301, sentence(3000)]
    texts += [f"{sentence(30)} {passage} {sentence(20)}\n{line}\n{sentence(9)}" for _ in range(14)]
    texts += [sentence(60) for _ in range(20)]
    texts += [texts[20], texts[20] + " more", texts[30], texts[30], texts[9]]
    return list(enumerate(texts, start=-3))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_contamination_counts_words_inside_windows(spark, docs, texts, empty):
    passage = texts[12][1].split()
    items = [(1, " ".join(passage[30:60])), (2, " ".join(passage[40:55]).upper()), (3, "one"), (4, None), (5, "..."), (None, "one"), (7, "not there at all"), (10, "a a a"), (1, " ".join(passage[30:60]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.contamination(spark, docs, table, 10).select("doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.concat_ws(",", "items"), 256), F.col("n_hit") > 0)
    assert by_id(found) == plain.contamination(texts, [x for x in items if x[0] is not None])
    assert phrase_index.contamination(spark, docs, table.limit(0), 10).where("n_hit > 0").count() == 0
    assert phrase_index.contamination(spark, empty, table, 10).count() == 0


@pytest.mark.parametrize("window", [1, 2])
def test_short_windows_of_longer_items_are_found(spark, window):
    docs = [(1, "x red green y"), (2, "blue z"), (3, "green red"), (4, "none here")]
    items = [(7, "red green blue grey")]
    found = phrase_index.contamination(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window)
    assert by_id(found.select("doc_id", "n_words", "n_hit")) == {doc: row[:2] for doc, row in plain.contamination(docs, items, window).items()}


def test_proximity_finds_terms_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x green y blue"), (2, "blue green red"), (3, "red a b c d e green blue")], "doc_id long, text string")
    terms = phrase_index.phrase_terms(spark.createDataFrame([(9, "red green blue")], "item_id long, text string"))
    near = phrase_index.proximity_matches(phrase_index.build_index(spark, docs), terms, 5)
    assert {r["doc"] for r in near.collect()} == {1, 2}


def test_repeated_passages(spark, docs, texts, empty):
    for first in (25, 7):
        kept = repeats.remove_repeats(spark, docs, 50, first)
        assert by_id(kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256))) == plain.repeats(texts)
    assert repeats.remove_repeats(spark, empty, 50).count() == 0
    assert repeats.levels(50, 7) == [7, 13, 25, 50]


def test_common_lines(spark, docs, texts, empty):
    for chars, number in ((1, 10), (0, 2), (5, 3)):
        kept = lines.keep_lines(docs, lines.drop_bitmaps(spark, docs, chars, number))
        assert by_id(kept.select("doc", "n_lines", "n_dropped", F.sha2("kept", 256))) == plain.common_lines(texts, chars, number)
    assert lines.keep_lines(empty, lines.drop_bitmaps(spark, empty, 1, 10)).count() == 0


def test_common_lines_can_keep_the_first(spark):
    docs = spark.createDataFrame([(2, "x\ny"), (1, "z\n X "), (3, "x\nx"), (None, "x")], "doc_id long, text string")
    kept = lines.keep_lines(docs, lines.drop_bitmaps(spark, docs, 1, 2, keep_first=True))
    assert by_id(kept.select("doc", "kept")) == {1: ("z\n X ",), 2: ("y",), 3: ("",), None: ("x",)}


def test_near_duplicate_groups(spark, docs, texts, empty):
    found = simhash.near_duplicate_groups(spark, docs, 3, 2)
    assert by_id(found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")), "component_id")) == plain.near_duplicates(texts)
    assert simhash.near_duplicate_groups(spark, empty, 3, 2).count() == 0


@pytest.mark.parametrize("most", [1, 2, 3])
def test_fingerprint_links_miss_no_pair(spark, most):
    draw = np.random.default_rng(most)
    base = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 40, dtype=np.uint64)) for _ in range(4)]))
    fps = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    plan = simhash.plan_partitions(values, len(values), most)
    assert sum(radius for _, radius in plan) == most - len(plan) + 1
    near = simhash.candidates(fps, plan, most)
    found = {r["node"]: r["root"] for r in components.components(spark, simhash.near_links(near, most)).collect()}
    group = {int(v): int(v) for v in values.view(np.int64)}
    for _ in values:
        for i, v in enumerate(values):
            close = values[np.bitwise_count(values ^ v) <= most].view(np.int64)
            group[int(v.view(np.int64))] = min(group[int(c)] for c in close)
    assert {v: found.get(v, v) for v in group} == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.components(spark, links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_codec_round_trip():
    draw = np.random.default_rng(1)
    lengths = np.array([0, 1, 127, 128, 129, 0, 5000, 3])
    ids = draw.integers(0, 1 << 62, lengths.sum(), dtype=np.uint64) >> draw.integers(0, 62, lengths.sum(), dtype=np.uint64)
    words, starts, escaped = simple8b.encode(ids, lengths)
    assert len(escaped) and (simple8b.decode(words, escaped) == ids).all()
    ends = np.cumsum(lengths)
    for i, end in enumerate(ends):
        assert (simple8b.decode_one(i, lengths, words, starts, escaped) == ids[end - lengths[i] : end]).all()
    assert len(simple8b.encode(np.zeros(600, np.uint64), np.array([600]))[0]) == 15


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_stretches_give_the_same_ids(texts, name):
    odd = ["YENİ!", "BİLGİ, SERGİ.", "İ", "a  b\n\n c ", " lead", "tab\t x", "it's  so y", "x \n", "é ́"]
    own = [*(t for _, t in texts), *odd]
    definition = tokenizer_file(name)
    ids, lengths = TextEncoder(definition).encode(own)
    plainly = Tokenizer.from_str(definition)
    for text, part in zip(own, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert part.tolist() == plainly.encode(text or "", add_special_tokens=False).ids


def test_token_files(spark, docs, texts, empty, tmp_path):
    definition = tokenizer_file("word_bpe_49k.json")
    for table, rows, name in ((docs, texts, "full"), (empty, [], "empty")):
        token_files.write_token_files(table, str(tmp_path / name), definition, 1)
        back = token_files.read_token_files(spark, str(tmp_path / name)).withColumn("n", (F.octet_length("ids") / 4).cast("long"))
        assert by_id(token_files.with_starts(back, "n", token_files.shard_totals(spark, str(tmp_path / name))).select("doc_id", "start", "n", F.crc32("ids"))) == plain.token_ids(rows, Tokenizer.from_str(definition))


def test_word_scores(spark, docs, texts, empty):
    found = by_id(ppm.score_texts(spark, docs, F.pmod("doc_id", F.lit(4)) != 1))
    expected = plain.word_scores(texts, lambda i: i % 4 != 1)
    matched = plain.match_scores(texts, lambda i: i % 4 != 1)
    for doc, row in found.items():
        assert row[:3] == expected[doc][:3] and row[3] == pytest.approx(expected[doc][3]) and row[4] < 0
        assert row[4] == pytest.approx(matched[doc], rel=1e-6)
    assert len(found) == len(texts) and ppm.score_texts(spark, empty, F.lit(True)).count() == 0
    assert ppm.score_texts(spark, docs, F.lit(False)).where("n_known > 0").count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    rows = [(i, "red fox ran far off") for i in range(4)] + [(9, "far ran off red fox")]
    found = by_id(ppm.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 9))
    assert found[9][3] == pytest.approx(found[0][3]) and found[9][4] < found[0][4] - 1


def test_rare_contexts_of_a_large_corpus_count(spark):
    """Random letters: almost every long context occurs once, and there are millions of them."""
    draw = np.random.default_rng(6)
    rows = [(i, draw.integers(97, 123, 20_000, dtype=np.uint8).tobytes().decode()) for i in range(60)]
    found = by_id(ppm.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)))
    # Half a count out of one is 0.3 for each letter; without long contexts it is log10(26), 1.4.
    assert all(-0.4 * 20_000 < row[4] < 0 for row in found.values())


def test_trie_gives_a_probability_to_every_byte():
    words = [b"banana", b"band", b"ban", b"", b"nab", b"\xc3\xa9a"]
    levels = [ppm.grams_of([[w] for w in words])[0]]
    for _ in range(ppm.ORDER):
        levels.append(ppm.shorter(levels[-1]))
    found = Counter(np.concatenate(levels).tolist())
    trie = ppm.Trie(np.array(list(found)), np.array(list(found.values())))

    def score(words):
        grams, sizes = ppm.grams_of([[w] for w in words])
        return np.add.reduceat(trie.costs(grams), np.cumsum(sizes) - sizes)

    prefix = score([b"ban" + bytes([b]) for b in range(256) if b != 32])
    whole = 10.0 ** score([b"ban"])[0]
    # The next byte's share: words one byte longer, without the cost of their own end.
    ends = score([b"ban" + bytes([b]) + b"q" for b in range(256) if b != 32])
    assert whole > 0 and np.isfinite(prefix).all() and np.isfinite(ends).all()
    assert whole + (10.0**prefix).sum() <= 1
    assert score([b"banana"])[0] > score([b"bqnxzq"])[0]
    every = trie.costs((ppm.grams_of([[b"ban"]])[0][-1] & ~255) | np.arange(256))
    assert (10.0**every).sum() == pytest.approx(1)


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 32)).astype(np.float32)
    vectors[50:130] = vectors[50]  # many equal vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [(900, None), (901, [0.0] * 32), (902, [None] * 32), (903, [float("nan")] * 32), (904, [1.0]), (None, [1.0] * 32)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.search(spark, table, F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    exact, hits = vectors.astype(float), 0
    for query in range(0, 400, 20):
        scores = exact @ exact[query]
        scores[query] = -9
        best = np.lexsort((np.arange(400), -scores.round(12)))[:20]
        assert sorted(found[query]) == list(range(1, 21))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in found[query].values())
        hits += len({i for i, _ in found[query].values()} & set(best.tolist()))
        if query in (60, 80, 100, 120):
            assert [found[query][k][0] for k in range(1, 21)] == best.tolist()
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 400
    few = nearest.search(spark, table.where("vec_id < 5"), F.col("vec_id") == 0, 20).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]
    assert nearest.search(spark, table.limit(0), F.lit(True), 20).count() == 0


def test_equal_scores_go_to_smaller_ids(spark):
    """One-hot vectors: all others are equally far, so the smallest ids found must win."""
    vectors = np.eye(30)
    order = np.array([(7 * i) % 30 for i in range(30)])
    rows, places, scores = nearest.best_pairs(vectors[:2], vectors, order, 6)
    assert rows.tolist() == [0] * 6 + [1] * 6 and scores.tolist() == [1.0, 0, 0, 0, 0, 0] * 2
    assert order[places].tolist() == [0, 1, 2, 3, 4, 5, 7, 0, 1, 2, 3, 4]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = [r["vec_id"] for r in nearest.search(spark, table, F.col("vec_id") == 0, 25).orderBy("rank").collect()]
    assert found == sorted(found) and len(found) == 25


def test_archives_keep_one_copy(spark, tmp_path):
    pages = [(3, "http://a", "<p>é\r\n\r\nWARC/1.1 inside"), (1, None, "<p>é\r\n\r\nWARC/1.1 inside"), (2, "b\nc", None), (5, "x", ""), (8, "y", "z" * 100_000), (9, "y", "once")]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string"), str(tmp_path / "w"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for page, (size, digest, kind, origin) in plain.archives([(i, h) for i, _, h in pages]).items():
        row = rows[f"<urn:capture:{page}>"]
        assert (row["payload_bytes"], row["digest"], row["record_type"]) == (size, f"sha1:{digest}", kind)
        assert row["refers_to"] == (None if origin is None else f"<urn:capture:{origin}>")
    assert bytes(rows["<urn:capture:1>"]["payload"]).decode() == pages[0][2] and len(rows) == len(pages)


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    pages = [(1, "a", "first"), (2, "b", "first"), (2, "c", "second"), (2, "c", "second"), (None, "d", "first")]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string"), str(tmp_path / "w"))
    rows = sorted((r["url"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"]).decode()) for r in warc.read_archives(spark, str(tmp_path / "w")).collect())
    assert rows == [("a", "response", None, "first"), ("b", "revisit", "<urn:capture:1>", None), *[("c", "response", None, "second")] * 2, ("d", "response", None, "first")]


def test_archives_are_split_by_size(spark, tmp_path):
    """Random letters, which hardly compress, in files of about 50 KB; and an empty table."""
    draw = np.random.default_rng(3)
    pages = spark.createDataFrame([(i, "u", draw.integers(97, 123, 9000, dtype=np.uint8).tobytes().decode()) for i in range(90)], "id long, url string, payload string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"), file_bytes=50_000)
    sizes = [f.stat().st_size for f in (tmp_path / "w").rglob("part-*")]
    assert len(sizes) >= 9 and max(sizes) < 60_000
    assert {r["record_id"] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()} == {f"<urn:capture:{i}>" for i in range(90)}
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_reader_salvages_damaged_archives():
    """The archive is made up and damaged on purpose."""
    record = lambda n: f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{n}>\r\nContent-Length: 5\r\n\r\nabcd{n}\r\n\r\n".encode()
    plainly = [record(n) for n in range(5)]
    packed = [gzip.compress(p) for p in plainly]
    cut, wrong = packed[1][:-9], plainly[3].replace(b"Length: 5", b"Length: 7")
    data = packed[0] + cut + packed[2] + wrong + plainly[4] + b"rest"
    found = list(warc.salvage(data))
    assert [x.block for x in found if isinstance(x, warc.Record)] == [b"abcd0", b"abcd2", b"abcd4"]
    a = len(packed[0])
    b = a + len(cut) + len(packed[2])
    assert [(x.start, x.end) for x in found if isinstance(x, warc.Gap)] == [(a, a + len(cut)), (b, b + len(wrong)), (len(data) - 4, len(data))]
    assert list(warc.salvage(b"")) == []
    together = gzip.compress(b"".join(record(n) * 9 for n in range(5)))
    kept = list(warc.salvage(together[:-12]))
    assert sum(isinstance(x, warc.Record) for x in kept) > 20 and isinstance(kept[-1], warc.Gap)


def test_reader_goes_on_inside_a_member():
    """The archive is made up, with one wrong length on purpose."""
    record = lambda n: f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nabcd{n}\r\n\r\n".encode()
    plainly = [record(n) for n in range(6)]
    for broken in (2, 5):
        own = [p.replace(b"Length: 5", b"Length: 7") if n == broken else p for n, p in enumerate(plainly)]
        data = gzip.compress(b"".join(own))
        found = list(warc.salvage(data + gzip.compress(record(6))))
        assert [x.block for x in found if isinstance(x, warc.Record)] == [b"abcd%d" % n for n in range(7) if n != broken]
        gap = found[broken]
        assert (gap.start, gap.end) == (0, len(data)) and f"bytes {len(record(0)) * broken} to {len(record(0)) * (broken + 1)}" in gap.reason


def test_damage_costs_one_written_record(spark, tmp_path):
    """Archives of invented pages, one of 17 MB; one byte is damaged on purpose."""
    pages = [(i, "http://a", f"page {i} " * 50) for i in range(40)] + [(40, "http://b", "long" * 4_300_000)]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), str(tmp_path / "w"))
    lost = 0
    for file in (tmp_path / "w").rglob("part-*"):
        data = bytearray(file.read_bytes())
        gzip.decompress(data)
        whole = list(warc.salvage(bytes(data)))
        assert all(isinstance(x, warc.Record) for x in whole)
        data[whole[len(whole) // 2].start + 40] ^= 255
        lost += len(whole) - sum(isinstance(x, warc.Record) for x in warc.salvage(bytes(data)))
        assert len({x.start for x in whole}) == len(whole)
    assert lost == len(list((tmp_path / "w").rglob("part-*")))


def test_packing_places_every_piece_once(spark, docs, texts, empty):
    definition = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, definition, 2, 64)
    held, own = {}, {}
    for r in packing.pack(spark, pieces, 64).collect():
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        own.setdefault(r["doc_id"], []).append(r)
    for places in held.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    plainly = plain.token_ids(texts, Tokenizer.from_str(definition), 2)
    for doc, rows in own.items():
        rows.sort(key=lambda r: r["piece"])
        assert [r["start"] for r in rows] == [0, *np.cumsum([r["length"] for r in rows])[:-1]] and all(r["length"] == 64 for r in rows[1:])
        assert zlib.crc32(b"".join(bytes(r["ids"]) for r in rows)) == plainly[doc][2]
    assert packing.pack(spark, packing.cut_documents(empty, definition, 2, 64), 64).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_is_close_to_the_bound(seed):
    draw = random.Random(seed)
    sizes = Counter(draw.choice([draw.randint(1, 100), draw.randint(30, 60), 100]) for _ in range(400))
    patterns = packing.dominating_sets(left := sizes.copy(), 100)
    patterns += packing.best_fit(left, 100)
    assert all(sum(held) <= 100 for held, _ in patterns)
    placed = Counter()
    for held, number in patterns:
        for size in held:
            placed[size] += number
    assert placed == +sizes
    assert sum(n for _, n in patterns) <= 1.05 * -(-sum(s * n for s, n in sizes.items()) // 100) + 1


def test_languages_of_spans(spark, empty):
    """Invented sentences: two languages with own endings, and one in another script."""
    draw = random.Random(2)
    endings = {"aa": ["ost", "ick", "umb"], "bb": ["eia", "ilo", "ua"], "cc": ["ово", "ить", "ый"]}
    roots = {"aa": "bdfgkst", "bb": "lmnrvz", "cc": "бвгдж"}
    text = lambda lang, n: " ".join(draw.choice(roots[lang]) + draw.choice(endings[lang]) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i in range(60) for lang in endings]
    model = language.train(spark.createDataFrame([*rows, (1, None, "aa"), (2, "x", None)], "doc_id long, text string, lang string"))
    mixed = f"{text('aa', 30)} {text('bb', 30)}"
    asked = [(1, text("aa", 20)), (2, text("bb", 20)), (3, text("cc", 20)), (4, mixed), (5, None), (6, "12 … !"), (7, "")]
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3, 5, 6, 7)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert [s["lang"] for s in found[4]["spans"]] == ["aa", "bb"] and found[4]["score"] == 0.5
    assert mixed[found[4]["spans"][1]["first"] :].split() == mixed.split()[30:]
    assert language.identify(empty, model).count() == 0
    assert language.train(empty.withColumn("lang", F.lit("aa"))).languages == []


def test_copies_count_once_in_language_samples(spark):
    rows = [(text, "aa") for text in ("ost ick", "umb ost", "ick umb") for _ in range(3000)] + [("eia ilo", "bb")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    few, once = language.train(docs, 3), language.train(docs.distinct(), 3)
    assert few.languages == ["aa", "bb"] and (few.scores == once.scores).all() and few.allowed.any(axis=0).all()


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 … !", None), (4, "ещё", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 4}
    labelled = docs.withColumn("lang", F.lit("aa"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, labelled, "").collect()} == {1, 4}


def test_viterbi_matches_every_path():
    draw = np.random.default_rng(4)
    counts = np.array([5, 0, 6, 1, 4])
    scores = draw.normal(0, 6, (counts.sum(), 3))
    labels = language.viterbi(scores, counts, 5.0)
    value = lambda s, path: s[np.arange(len(path)), path].sum() - 5.0 * (np.diff(path) != 0).sum()
    for start, n in zip(np.cumsum(counts) - counts, counts, strict=True):
        own = scores[start : start + n]
        best = max((value(own, np.array(np.unravel_index(i, (3,) * n))) for i in range(3**n)), default=0.0) if n else 0.0
        assert value(own, labels[start : start + n]) == pytest.approx(best)
