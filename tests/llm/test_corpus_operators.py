"""Corpus operators against brute force and round trips, over small texts made up for these tests.

The tables hold null ids and texts, empty and long texts, repeated rows, ties,
and extra columns whose names are those that the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashlens.llm import (
    decontaminate,
    exact_dedup,
    line_dedup,
    mixing,
    near_join,
    quality,
    sharding,
    span_dedup,
    toxicity,
    warc,
)
from crashlens.llm.bytehash import Words, text_buffer

SCHEMA = "doc_id long, text string, source string, hash long, signature string, component long, shard int, size long"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgéß") for _ in range(RNG.randint(2, 7))) for _ in range(300)]


def _prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words))


def _texts() -> list[tuple[int | None, str | None]]:
    base = [_prose(60) for _ in range(12)]
    texts = [*base, base[0], base[0], base[1].upper(), None, "", "  \n ", "one two", "one two", _prose(9000)]
    for text in base[:6]:  # near copies: one word changed, and passages inside other texts
        words = text.split()
        texts.append(" ".join([*words[:30], "changed", *words[31:]]))
        texts.append(_prose(20) + "\n" + text[40:200] + "\n" + _prose(20))
    texts += ["A common line of text\n" + _prose(10) + "\n a COMMON line of text " for _ in range(4)]
    rows = list(enumerate(texts))
    RNG.shuffle(rows)
    return [*rows, (None, base[2])]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, None if i is None else f"s{i % 5}", 1, "x", 2, 3, 4) for i, t in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(i):
    return -1 if i is None else i


def test_words_of_a_batch_do_not_cross_texts():
    words = Words(*text_buffer(pa.array(["ab cd", None, "", "ef", " gh\n"])))
    assert words.count.tolist() == [2, 0, 0, 1, 1]
    h = words.hashes()
    assert len(set(h.tolist())) == 4 and h[0] == Words(*text_buffer(pa.array(["x AB"]))).hashes()[1]


def test_fingerprints_combine_from_chunks():
    data = np.frombuffer(random.Random(1).randbytes(200_000), np.uint8)
    base, cut = exact_dedup.BASES[0], 50_000
    ends = np.array([cut, 2 * cut])
    left, right = exact_dedup.chunk_fingerprints(data[: 2 * cut], ends - cut, ends, base)
    plain = sum((int(b) + 1) * pow(base, i, exact_dedup.PRIME) for i, b in enumerate(data[: 2 * cut])) % exact_dedup.PRIME
    assert exact_dedup.combine(int(left), int(right), cut, base) == plain


def test_equal_texts(docs, rows, empty):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(same, key=_key), len(same), i == max(same, key=_key), hashlib.sha256(text.encode()).hexdigest())
        for text, same in groups.items()
        for i in same
    }
    assert {tuple(r) for r in exact_dedup.find_equal_texts(docs).collect()} == expected
    assert exact_dedup.find_equal_texts(empty).count() == 0


def test_equal_texts_of_repeated_and_missing_ids(spark):
    rows = [(5, "A"), (5, "B"), (7, "A"), (None, "A"), (None, "C"), (None, "C"), (8, "D"), (8, "D"), (9, None), (2, "")]
    found = exact_dedup.find_equal_texts(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(5, 7, 3, False), (7, 7, 3, True), (None, 7, 3, False), (5, 5, 1, True), (None, None, 2, False), (None, None, 2, True)]
        + [(8, 8, 2, False), (8, 8, 2, True), (9, 9, 2, True), (2, 9, 2, False)],
        key=repr,
    )


def test_texts_with_one_fingerprint_but_different_bytes_stay_apart(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BASES", ())  # every fingerprint is 0, so only lengths tell texts apart
    got = exact_dedup.find_equal_texts(docs).groupBy("text_sha256").agg(F.count_distinct("keep_id").alias("n"), F.max("group_size").alias("g"), F.count("*").alias("c"))
    assert all(r.n <= 1 and r.g == r.c for r in got.collect())


def test_repeated_lines(docs, rows, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    first, holders = {}, {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(_key(i))
    first = {k: min(v) for k, v in holders.items() if len(k) >= 10 and len(v) >= 2}
    expected = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if first.get(key(x), _key(i)) == _key(i)]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [2_000, 4_000_000])
def test_repeated_spans(docs, rows, empty, monkeypatch, block_bytes):
    monkeypatch.setattr(span_dedup, "BLOCK_BYTES", block_bytes)
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda r: _key(r[0])):
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    got = span_dedup.remove_repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected
    assert span_dedup.remove_repeated_spans(empty).count() == 0


def test_only_strings_that_can_share_a_passage_are_merged(monkeypatch):
    """A stock phrase in every text, among letters made up for this test; only two texts share a whole passage."""
    letters, phrase = random.Random(5), "the quick brown fox jump"
    texts = ["".join(letters.choices("abcdefgh", k=60)) + phrase + "".join(letters.choices("abcdefgh", k=60)) for _ in range(200)]
    texts[7] = texts[7][:60] + texts[3][60:]
    merged, merge = [], span_dedup.first_holders

    def first_holders(data, lengths, docs):
        merged.extend(docs.tolist())
        return merge(data, lengths, docs)

    monkeypatch.setattr(span_dedup, "first_holders", first_holders)
    table = pa.table({"block": pa.array([0] * 200, pa.int32()), "doc_id": range(200), "text": texts})
    strings = span_dedup._send_strings(1)(table, span_dedup._shared_anchors(span_dedup._post_anchors(1)(table)))
    left = span_dedup._remove(True)(table, span_dedup._find_holders(strings))
    assert left["n_removed"].to_pylist() == [84 if i == 7 else 0 for i in range(200)]
    assert merged and set(merged) <= {3, 7}


def test_merged_shards_are_in_suffix_order():
    strings = [bytes(random.Random(i).choices(b"ab", k=80)) for i in range(6)]
    shards = []
    for pair in (strings[:2], strings[2:5], strings[5:]):
        data = np.frombuffer(b"".join(s + b"\xff" for s in pair), np.uint8)
        shards.append(span_dedup.Shard(data, np.cumsum([0] + [len(s) + 1 for s in pair[:-1]])))
    suffix, differs = span_dedup.merge_shards(shards)
    whole = b"".join(s + b"\xff" for s in strings)
    found = [whole[p : p + 50] for p in suffix]
    inside = [(f, d) for f, d in zip(found, differs) if b"\xff" not in f]
    assert [f for f, _ in inside] == sorted(f for f, _ in inside)
    assert sum(d for _, d in inside) == len({f for f, _ in inside})


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, rows, empty):
    sets = {_key(i): _shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, s in sets.items():
            for b, t in sets.items():
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    component[a] = component[b] = min(component[a], component[b])
    got = {_key(r.doc_id): (r.n_shingles, _key(r.component_id)) for r in near_join.join_near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_join.join_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("words", [1, near_join.FILTER_WORDS])
def test_filter_before_the_shuffle_keeps_every_candidate(spark, monkeypatch, words):
    monkeypatch.setattr(near_join, "FILTER_WORDS", words)
    rows = spark.range(-3000, 3000).withColumnRenamed("id", "doc_id").withColumn("text", F.lit("kept as it is"))
    wanted = rows.where("doc_id % 7 = 0").select("doc_id")
    likely = near_join._likely(rows, wanted)
    assert likely.columns == ["doc_id", "text"]
    assert likely.join(wanted, "doc_id").count() == wanted.count()
    assert likely.count() <= rows.count()
    assert near_join._likely(rows, wanted.limit(0)).count() == 0


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(0)

    def common(members):
        return (members % np.uint64(5)).astype(np.uint8)

    for size in (20, 129, 400, 3000):
        for _ in range(20):
            members = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            other = np.sort(np.append(members[size // 10 :], rng.integers(0, 1 << 63, size // 10, dtype=np.uint64)))
            tops = near_join.size_bands(10_000, 0.8)
            assert np.intersect1d(*(near_join.signatures(x, common(x), tops, 0.8) for x in (members, other))).size
            assert (near_join.unpack(near_join.pack(members)) == members & np.uint64((1 << 40) - 1)).all()


def test_a_common_passage_brings_no_small_sets_together(spark):
    passage = _prose(40)
    texts = [f"{_prose(25)} {passage} {_prose(25)}" for _ in range(60)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    table = near_join.how_common(rows, 0.8)
    members, first = near_join.shingle_sets(pa.array(texts))
    common = table[near_join._places(members)]
    assert (common > 0).sum() >= 36 * len(texts)

    def shared(common):
        signed = [near_join.signatures(members[a:b], common[a:b], [128], 0.8) for a, b in zip(first[:-1], first[1:])]
        return len(np.concatenate(signed)) - len(np.unique(np.concatenate(signed)))

    assert 10 * shared(common) < shared(np.zeros_like(common))


def test_benchmark_leaks(spark, docs, empty):
    items = spark.createDataFrame(
        [(1, "Today Anna walks 3 miles to the shop and then Anna walks 4 miles home."), (2, None), (3, "5 6 7")], "item_id long, text string"
    )
    texts = [
        (1, "First. Today Anna walks 3 miles to the shop and then Anna walks 4 miles home. End."),
        (2, "Today Ben walks 7 km to the shop and then Ben walks 9 km home"),
        (3, "Today Ben walks 7 km to the shop and then Carl walks 9 km home"),
        (4, "Today Anna stays at home"),
        (None, "Today Anna walks 3 miles to the shop and then Anna walks 4 miles home."),
        (5, None),
    ]
    leaked = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaked.collect()} == {(1, 1, False), (2, 1, True), (None, 1, False)}
    left = decontaminate.without_leaks(spark.createDataFrame(texts, "doc_id long, text string"), leaked)
    assert {r.doc_id for r in left.collect()} == {3, 4, 5}
    assert decontaminate.find_leaks(empty, items).count() == decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_items_full_of_numbers_are_found(spark):
    # Questions and documents are made up for the test.
    numbers = "The numbers {} are given, what is the mean?"
    listed = numbers.format("3 5 7 9 11 13 15 17 19 21")
    items = [(1, listed), (2, "Compute 12 + 45"), (3, "Add 1.5 2.5 3.5 4.5 5.5 6.5 now"), (4, "5 6 7 8 9 10")]
    texts = [
        (1, f"Some words first. {listed} And some after."),
        (2, "Compute 12 + 45"),
        (3, "So it goes. Add 1.5 2.5 3.5 4.5 5.5 6.5 now"),
        (4, "They count 5 6 7 8 9 10 and stop"),
        (5, "A test: " + numbers.format("4 6 8 10 12 14 16 18 20 22")),
        (6, "Then add 21.25 22.25 23.25 24.25 25.25 26.25 now"),
        (7, "Compute 13 + 46"),
        (8, "They count 15 16 17 18 19 20 and stop"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(1, 1, False), (2, 2, False), (3, 3, False), (4, 4, False), (5, 1, True), (6, 3, True)}
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks} == expected
    assert all(r.coverage == 1 for r in leaks)


def test_short_benchmark_items_are_found_inside_longer_texts(spark):
    # Questions and documents are made up for the test.
    items = [(1, "What is 37 + 89?"), (2, "Compute 12 + 45"), (3, "Why?"), (4, "")]
    texts = [
        (1, "Here is a longer text. What is 37 + 89? It goes on, and again: What is 37 + 89?"),
        (2, "The pupils all know what is 5 + 6 by now"),
        (3, "In class they Compute 12 + 45 by hand"),
        (4, "In class they compute 12 + 46 by hand"),
        (5, "What is 37"),
        (6, "why"),
        (7, "Nobody in the whole town could say why"),
        (8, "They never said what is wrong with 37 or 89"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {(1, 1, False), (2, 1, True), (3, 2, False), (6, 3, False), (7, 3, False)}
    assert {(r.doc_id, r.item_id, r.reworded) for r in leaks} == expected
    assert all(r.coverage == 1 for r in leaks)


def test_clean_documents_stay_whatever_their_ids(spark):
    # Ids are missing or repeated on purpose; the leaked question is made up for the test.
    a, b, c, d, e = (_prose(60) for _ in range(5))
    item = "Today Anna walks 3 miles to the shop and then Anna walks 4 miles home."
    near = a.replace(" ", "  ") + " more"
    texts = [(None, a), (None, b), (None, near), (7, c), (7, d), (8, d), (3, e), (2, e), (2, e), (None, None), (None, ""), (9, " ")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, source string")
    kept = near_join.keep_one_of_each(docs)
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for _, t in left if t in (a, near)]) == 1
    rest = [(None, b), (7, c), (7, d), (2, e), (None, None), (None, ""), (9, " ")]
    assert sorted((x for x in left if x[1] not in (a, near)), key=repr) == sorted(rest, key=repr)

    texts = [(None, item), (None, a), (None, None), (5, item), (5, b), (6, c)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    left = {(r.doc_id, r.text) for r in decontaminate.without_leaks(docs, leaks).collect()}
    assert left == {(None, a), (None, None), (5, b), (6, c)}


def test_quality_scores_tell_shouting_and_stutter_from_prose(spark, empty):
    good = [(i, _prose(50)) for i in range(80)]
    bad = [(100 + i, _prose(50).upper() if i % 2 else " ".join(w for x in _prose(12).split() for w in [x] * 4)) for i in range(80)]
    docs = spark.createDataFrame([*good, *bad, (500, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in [*good[:60], *bad[:60]]] + [(500, None)], "doc_id long, label int")
    model = quality.train(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert min(scores[i] for i, _ in good[60:]) > max(scores[i] for i, _ in bad[60:])
    assert 0 <= scores[500] <= 1 and scores[None] == scores[500] and len(scores) == 162
    assert quality.score(empty, quality.train(empty, labels)).count() == 0


def test_toxicity_ignores_mentions_of_groups(spark, empty):
    # In the labelled texts, made up for the test, insults often stand beside one group's name.
    texts = [(i, _prose(20) + (" you idiot muslim " if i % 2 else " my women friends ") + _prose(20)) for i in range(120)]
    new = [(200, _prose(40) + " muslim"), (201, _prose(40) + " idiot"), (202, None)]
    docs = spark.createDataFrame([*texts, *new], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, label int")

    def scored(fairness):
        return {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels, fairness=fairness)).collect()}

    plain, fair = scored(0.0), scored(5.0)
    assert fair[201] > fair[200]
    assert abs(fair[200] - fair[202]) < abs(plain[200] - plain[202])
    assert toxicity.score(empty, toxicity.train(empty, labels)).count() == 0


def test_archives_read_back(spark, tmp_path):
    body = "<p>" + "é" * 100 + "</p>"
    pages = [(3, "http://a/\r\nX: 1", body), (1, None, body), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", body), (6, "u", _prose(400_000))]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    index = warc.write_archives(table, folder).cache()
    got = {r.page_id: r for r in warc.read_archives(spark, index).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisits = 1 if page_id == 3 else None
        assert (row.record_type, row.refers_to) == ("revisit" if revisits else "response", revisits)
        assert revisits or bytes(row.payload) == data
    for path in {r.bundle for r in index.collect()}:
        with open(path.removeprefix("file:"), "rb") as file:
            frames = warc.read_seek_table(file.read())
        assert {r.frame_bytes for r in index.where(F.col("bundle") == path).collect()} == {size for size, _ in frames}
    assert warc.write_archives(table.limit(0), folder).count() == 0


def test_shards(docs, rows, empty):
    tree = sharding.even_tree(5, racks_per_region=1, shards_per_rack=2)
    got = sharding.shard_documents(docs, tree, sharding.with_new_region(tree, 5)).collect()
    assert len(got) == len(rows) and {r.shard for r in got} <= set(range(5))
    for shard in range(5):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    assert sharding.shard_documents(empty, tree).count() == 0


def test_weights_confine_movement(spark):
    ids = spark.range(4000)
    old = [[[(0, 1.0), (1, 1.0)]], [[(2, 1.0), (3, 1.0)]]]
    new = [[[(0, 1.0), (1, 1.0)]], [[(2, 1.0), (3, 3.0)]]]
    moves = ids.select(sharding.place(F.col("id"), old).alias("a"), sharding.place(F.col("id"), new).alias("b")).groupBy("a", "b").count()
    counts = {(r.a, r.b): r["count"] for r in moves.collect()}
    assert not [m for m in counts if m[0] != m[1] and m[1] in (0, 1)]
    assert abs(sum(n for (_, b), n in counts.items() if b == 3) / 4000 - 0.5) < 0.05


def test_source_mix(spark, docs, rows, empty):
    mixed = mixing.mix_sources(docs)
    got = mixed.select("doc.*", *[F.col(c).alias(f"mix_{c}") for c in ("size", "source_size", "target", "copies")]).collect()
    assert len(got) == len(rows)
    total = sum(r.mix_size for r in got)
    assert abs(sum({r.source: r.mix_target for r in got}.values()) - total) < 1e-6 * total
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        taken = sum(r.mix_size * r.mix_copies for r in own)
        assert own[0].mix_source_size == sum(r.mix_size for r in own)
        assert own[0].mix_target <= 3 * own[0].mix_source_size + 1e-6 and max(r.mix_copies for r in own) <= 3
        assert abs(taken - own[0].mix_target) <= max(r.mix_size for r in own)
    assert mixing.take_copies(mixed).columns == docs.columns
    assert mixing.take_copies(mixed).count() == sum(r.mix_copies for r in got)
    assert mixing.mix_sources(empty).count() == 0


def test_source_mix_equals_a_plain_solution_of_the_same_problem(spark):
    """Targets by repeated sharing and rates by bisection, in plain Python."""
    plan = {"a": [5] * 40 + [300, 2000], "b": [1, 2, 3] * 5, "c": [50] * 30 + [7] * 9, None: [400] * 3 + [1] * 10, "": [0, 0], "d": [9] * 20}
    rows = [(i, " ".join(["w"] * size) or None, source) for i, (source, size) in enumerate((s, n) for s, sizes in plan.items() for n in sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = sorted((s for s in plan if s is not None)) + [None]
    weight = {source: 1 + i % 3 for i, source in enumerate(order)}
    own = {source: sum(sizes) for source, sizes in plan.items()}
    target, total = {}, sum(own.values())
    while True:
        left = [s for s in order if s not in target]
        share = (total - sum(target.values())) / (sum(weight[s] for s in left) or 1)
        above = [s for s in left if share * weight[s] > 3 * own[s]]
        if not above:
            target |= {s: share * weight[s] for s in left}
            break
        target |= {s: 3.0 * own[s] for s in above}

    def rate(size, multiplier):
        return 3 / (1 + 2 * math.exp(min(700.0, -multiplier * size))) if size else 0.0

    got = mixing.mix_sources(docs).select("doc.source", "size", "target", "rate", "copies").collect()
    for source, sizes in plan.items():
        low, high = -50.0, 50.0
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(n * rate(n, middle) for n in sizes) < target[source] else (low, middle)
        mine = [r for r in got if r.source == source]
        assert sorted(r.size for r in mine) == sorted(sizes)
        assert all(r.target == pytest.approx(target[source]) for r in mine)
        assert all(r.rate == pytest.approx(rate(r.size, low), abs=1e-4) for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target[source]) <= max(sizes) / 2
    assert len({round(r.rate, 6) for r in got if r.source == "a"}) == 3


def test_swapped_versions_differ_as_the_rewritten_texts_do():
    kinds = [("women", "men"), ("black", "white", "asian")]
    text = "Women and men, WHITE women; whiteboard menu é black."

    def counted(words):
        found, counts = np.unique(toxicity.features(pa.array([words]))[0], return_counts=True)
        return dict(zip(found.tolist(), counts.tolist(), strict=True))

    want = []
    for kind in kinds:
        for put in (*kind, ""):
            new = counted(re.sub(rf"(?i)\b({'|'.join(kind)})\b", put, text))
            change = {f: new.get(f, 0) - counted(text).get(f, 0) for f in new | counted(text)}
            want.append({f: n for f, n in change.items() if n})
    got = [dict(zip(ids.tolist(), n.tolist(), strict=True)) for ids, n in toxicity.Swaps(kinds).versions(pa.array([text]))]
    assert got == want
    assert not list(toxicity.Swaps(kinds).versions(pa.array(["", "no group"]).slice(1)))
    assert not list(toxicity.Swaps([]).versions(pa.array([text])))
