"""Periodic runs, packing and collocations against brute force, over texts made up for these tests.

The tables hold null ids, texts and languages, empty and long texts, repeated
rows, ties, and extra columns whose names are those that the operators use.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import collocations, packing, periodic_runs

SCHEMA = "doc_id long, text string, lang string, runs int, phrase string, length int, ids int, sequence_id int"
SEEDED = random.Random(11)


def _words(n: int, kinds: int) -> list[str]:
    return [SEEDED.choice("abcdefgéß")[0] * SEEDED.randint(1, 2) + str(SEEDED.randint(0, kinds)) for _ in range(n)]


def _texts() -> list[str | None]:
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x a b a b a b a b\na b c"]
    texts += [" ".join(_words(SEEDED.randint(1, 90), 3)[:1] * SEEDED.randint(1, 9) + _words(30, 1)) for _ in range(20)]
    texts += [" ".join(SEEDED.choices("ab", (6, 1), k=60)) for _ in range(40)]
    texts += ["a a a a a a b a b a b a b a a b a a b a a b a a b b b b b b b"]
    turn = _words(7, 50)
    texts += ["start " + " ".join(turn * 5 + turn[:3]) + "  end", " ".join(turn * 3), " ".join(["again"] * 5000)]
    texts += ["New York, New York! is. big\tcity; new york is a BIG city" for _ in range(12)]
    texts += [" ".join(_words(9000, 200))]
    return texts


@pytest.fixture(scope="module")
def rows():
    found = [(i, text, ["en", None, "fr", "und"][i % 4]) for i, text in enumerate(_texts())]
    return [*found, found[-3], (None, found[5][1], "en"), (None, found[-5][1], "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, 3, 4) for row in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_every_period(docs, rows):
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 6000:
            continue
        runs = _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [
        (r.doc_id, r.n_words, tuple(tuple(run) for run in r.runs), r.text)
        for r in periodic_runs.collapse_runs(docs).collect()
        if r.n_words <= 6000
    ]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(len(runs) > 1 for _, _, runs, _ in expected)


def test_longest_run_is_the_first_of_equal_ones(spark):
    rows = [(1, "b b b b b b c a a a a a a"), (2, "no run here"), (3, None)]
    found = periodic_runs.summarise_runs(periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert sorted(tuple(r)[:6] for r in found.collect()) == [(1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None), (3, 0, None, None, None, None)]


def test_runs_of_no_documents(empty):
    assert periodic_runs.collapse_runs(empty).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


@pytest.mark.parametrize("words_apart", [True, False])
def test_pieces_are_the_tokenizers_ids(docs, rows, tokenizer_file, words_apart):
    tokenizer, expected = Tokenizer.from_file(tokenizer_file), []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)]
    pieces = packing.tokenise(docs, tokenizer_file, capacity=64, words_apart=words_apart).collect()
    found = [(p.doc_id, p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all(p.length == len(p.ids) // 4 for p in pieces)


@pytest.mark.parametrize("group_rows", [50, 10_000])
def test_packing_fills_sequences_without_gaps(spark, group_rows):
    lengths = [SEEDED.choice([SEEDED.randint(1, 40), SEEDED.randint(30, 70), 100]) for _ in range(600)] + [51] * 9
    pieces = spark.createDataFrame([(i % 500, n, 7) for i, n in enumerate(lengths)], "doc_id long, length long, offset int")
    packed = packing.pack(pieces, capacity=100, group_rows=group_rows).collect()
    assert Counter((p.doc_id, p.length) for p in packed) == Counter((i % 500, n) for i, n in enumerate(lengths))
    sequences = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 100
    assert len(sequences) <= 1.02 * packing.fewest_sequences(np.array(lengths), 100)


def test_no_packing_needs_fewer_sequences_than_the_bound():
    for lengths, least in [([51] * 9, 9), ([34] * 7, 4), ([100, 1], 2), ([50, 50, 50], 2), ([1], 1)]:
        assert packing.fewest_sequences(np.array(lengths), 100) == least
    for _ in range(200):
        lengths = np.array([SEEDED.randint(1, 100) for _ in range(SEEDED.randint(1, 40))])
        assert packing.fewest_sequences(lengths, 100) <= len(packing.best_fit(lengths, 100)[2])


def test_packing_nothing(empty):
    assert packing.pack(empty.select("doc_id", "length")).columns == ["doc_id", "length", "sequence_id", "offset"]
    assert packing.pack(empty.select("doc_id", "length")).count() == 0


def _collocations(rows, most_words: int, least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        several = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in several.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], a)
        scored = []
        for p, a in several.items():
            if p not in longer or 100 * longer[p] < 50 * a:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("most_words", "least", "top"), [(3, 10, 2000), (2, 3, 5), (5, 2, 2000)])
def test_collocations_equal_a_full_count(docs, rows, most_words, least, top):
    found = collocations.find_collocations(docs, most_words=most_words, least=least, top=top)
    expected = _collocations(rows, most_words, least, top)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) >= 5


def test_a_full_filter_changes_nothing(docs, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    found = collocations.find_collocations(docs, least=3)
    assert sorted(map(tuple, found.collect())) == _collocations(rows, 3, 3, 2000)


def test_collocations_of_no_documents(empty):
    assert collocations.find_collocations(empty).count() == 0


def test_phrases_travel_as_numbers_whatever_their_spelling(spark):
    # Long words made up for this test.
    text = " ".join(letter * 300 for letter in "abc")
    docs = spark.createDataFrame([(text, "en")] * 3, "text string, lang string")
    _, phrases, width = collocations.count_phrases(docs, most_words=3, least=2)
    assert width == 1
    assert sorted((len(row.phrase), row.n) for row in phrases.collect()) == [(2, 3), (2, 3), (3, 3)]


def test_texts_of_one_word_have_no_collocations(spark):
    docs = spark.createDataFrame([("word", "en")] * 12, "text string, lang string")
    assert collocations.find_collocations(docs).count() == 0
