"""Finding stretches of text that repeat themselves back to back, and keeping one turn of each.

A run is a stretch of words with a period: every word equals the one a period
further on. Its first word and the word one period later start suffixes with a
long common prefix, and no word between them starts one as long. So every run
shows as two neighbours in a class of suffixes:

* The suffixes of a document are sorted by doubling prefixes, which also gives the
  longest common prefix (LCP) of neighbours.
* As in Kruskal's algorithm, neighbours are united by decreasing LCP. A
  union-find tree tells each class, and each class keeps its places in order.
* Places that become neighbours in such an order, no further apart than their
  LCP allows, are the start of a run or lie within one that ends at the same word.

A document without a recurring sequence of words never gets past the first step.
Documents are handled apart from each other, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import BASE, Words, mix, slices, text_buffer
from crashlens.llm.common import documents_of

#: A run has at least so many words, and its period fits in at least so many times.
LEAST_WORDS = 6
LEAST_TURNS = 4


def shortest_prefix(words: int, turns: int) -> int:
    """The smallest LCP that can belong to a run: its length less one period."""
    return min(max(words - period, (turns - 1) * period) for period in range(1, words + 1))


def recurring_texts(word: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """Whether each word is in a text where some sequence of ``least`` words recurs."""
    size = max(0, len(word) - least + 1)
    window = np.zeros(size, np.uint64)
    for i in range(least):
        window = window * np.uint64(BASE) + word[i : i + size]
    inside = text[:size] == text[least - 1 :]
    window, owner = (mix(window) ^ mix(text[:size].astype(np.uint64) + np.uint64(1)))[inside], text[:size][inside]
    order = np.argsort(window)
    again = np.zeros(int(text[-1]) + 1 if len(text) else 0, bool)
    again[owner[order[1:]][window[order[1:]] == window[order[:-1]]]] = True
    return again[text]


def sorted_suffixes(word: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places by suffix within their text, and the LCP of each with the next.

    ``word`` holds the hash of each word and ``text`` the number of its text. An
    LCP under ``least`` counts as 0, and places that have no other are left out.
    """
    within = np.flatnonzero(recurring_texts(word, text, least))
    if not len(within):
        return within, within
    n, text = len(within), text[within]
    # A class of places is named by the number of places sorted before it, so that its parts stay within its range.
    kind = np.unique(mix(word[within]) ^ mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True)[1]
    before = np.cumsum(np.bincount(kind)) - np.bincount(kind)
    rank = np.append(before[kind], n)  # the end of all texts is a place of its own
    levels, width, unsorted = [rank], 1, np.flatnonzero(np.bincount(kind)[kind] > 1)
    while len(unsorted):
        own, ahead = rank[unsorted], rank[unsorted + width]
        order = np.lexsort((ahead, own))
        unsorted, own, ahead = unsorted[order], own[order], ahead[order]
        outer = np.append(True, own[1:] != own[:-1])
        inner = outer | np.append(True, ahead[1:] != ahead[:-1])
        at = np.arange(len(own))
        rank = rank.copy()
        rank[unsorted] = own + np.maximum.accumulate(inner * at) - np.maximum.accumulate(outer * at)
        unsorted, width = unsorted[~(inner & np.append(inner[1:], True))], 2 * width
        levels.append(rank)
    place = np.argsort(rank[:n])
    lcp = np.zeros(n, np.int64)
    for power in range(len(levels) - 1, -1, -1):
        a, b = place[:-1] + lcp[:-1], place[1:] + lcp[:-1]
        lcp[:-1] += (levels[power][a] == levels[power][b]) << power
    lcp[lcp < least] = 0
    used = (lcp > 0) | (np.append(0, lcp[:-1]) > 0)
    return within[place[used]], lcp[used]


def runs_of(place: np.ndarray, lcp: np.ndarray, words: int, turns: int) -> np.ndarray:
    """The runs among sorted suffixes, as rows of start, length and period, by start and period."""
    parent = list(range(len(place)))
    members = [[p] for p in place.tolist()]
    starts: dict[tuple[int, int], int] = {}

    def class_of(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    joins = np.flatnonzero(lcp)
    joins = joins[np.argsort(-lcp[joins], kind="stable")]
    for i, common in zip(joins.tolist(), lcp[joins].tolist(), strict=True):
        large, small = class_of(i), class_of(i + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        places, added, members[small] = members[large], members[small], None
        furthest = common // (turns - 1)
        for k, p in enumerate(added):
            at = bisect(places, p)
            near = []  # neighbours from the other class only
            if at and p - places[at - 1] <= furthest and not (k and places[at - 1] == added[k - 1]):
                near.append((places[at - 1], p))
            if at < len(places) and places[at] - p <= furthest and (k + 1 == len(added) or places[at] < added[k + 1]):
                near.append((p, places[at]))
            places.insert(at, p)
            for start, other in near:
                if other - start + common >= words:
                    run = (other + common, other - start)
                    starts[run] = min(start, starts.get(run, start))
    found = sorted((start, end - start, period) for (end, period), start in starts.items())
    return np.array(found, np.int64).reshape(-1, 3)


def _collapse(words: int, turns: int):
    """Runs and collapsed text of each document in a batch."""
    least = shortest_prefix(words, turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part.column("text"))
                found = Words(data, offsets)
                text = np.repeat(np.arange(len(part)), found.count)
                runs = runs_of(*sorted_suffixes(found.hashes(lower=False), text, least), words, turns)
                start, length, period = runs.T
                # Words after the first turn of any run go; a space follows each word kept but a text's last.
                cover = np.zeros(len(text) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                last = np.append(text[kept][1:] != text[kept][:-1], True)[: len(kept)]
                spaced = data.copy()
                spaced[found.end[kept][~last]] = 32
                edges = np.zeros(len(data) + 2, np.int64)
                edges[found.start[kept]] += 1
                np.add.at(edges, found.end[kept] + ~last, -1)
                stays = np.cumsum(edges[: len(data)]) > 0
                ends = np.append(0, np.cumsum(stays))[offsets].astype(np.int32)
                texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(spaced[stays].tobytes()))
                owner = text[start]
                rows = pa.StructArray.from_arrays([start - found.first[owner], length, period], ["start", "length", "period"])
                bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(bounds), rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.count), runs, texts], ["doc_id", "n_words", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, *, least_words: int = LEAST_WORDS, least_turns: int = LEAST_TURNS) -> DataFrame:
    """Find every run of each document and keep only its first turn.

    A run is a longest possible stretch of at least ``least_words`` words that
    repeats its smallest period ``least_turns`` times or more (two at least).
    Words are compared as they stand; a 64-bit hash speaks for each.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``runs``
    (structs of ``start``, counted in words from 0, ``length`` and ``period``, by
    start and period) and ``text``: the words left, joined by single spaces.
    Null and empty texts have no words, no runs and an empty text. Null and
    repeated ids are returned as they are, and other columns are left behind.
    """
    if least_turns < 2 or least_words < 2:
        raise ValueError("a run has at least two words and two turns")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return documents_of(docs).mapInArrow(_collapse(least_words, least_turns), schema)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Per document, its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Takes what :func:`collapse_runs` returns. ``start``, ``length``, ``period`` and
    ``exponent_milli`` (turns in thousandths) describe the longest run, of equal
    ones the first; without a run they are null. ``runs_sha256`` covers a line
    ``start,length,period`` for each run.
    """
    ranked = F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"], run.alias("run")))
    longest = F.array_max(ranked)["run"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
