"""Finding benchmark questions in documents, also when their parameters were changed.

Numbers, names and units in a text are replaced with typed placeholders, so
"Anna walks 3 miles" and "Ben walks 7 km" share one template. Windows of
template words are hashed and joined with those of the benchmark. A match only
counts if its slots are consistent: every value of the question must stand for
one and the same value in the document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import Words, mix, slices, span_hashes, text_buffer
from crashlens.llm.common import documents_of, stored

#: Template words of a window.
WINDOW = 5

#: Benchmark windows sent to the executors at once; a larger benchmark takes more passes.
BLOCK_WINDOWS = 2_000_000

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms ounce ounces pound pounds "
    "ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees mph kmh"
).split()

_NUMBER, _NAME, _UNIT = 1, 2, 3
_NO_ID = -(2**63)

#: Words are runs of ASCII letters and digits and of bytes beyond ASCII.
_SEPARATES = np.ones(256, bool)
_SEPARATES[128:] = False
_SEPARATES[48:58] = _SEPARATES[65:91] = _SEPARATES[97:123] = False

#: Marks after which a capital letter starts a sentence, not a name.
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[10, 33, 46, 58, 63]] = True  # line feed ! . : ?


def _unit_hashes() -> np.ndarray:
    words = Words(*text_buffer(pa.array([" ".join(UNITS)])))
    return np.sort(words.hashes())


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, each with its hash, its slot type (0: literal) and the hash of its template word."""
    words = Words(data, offsets, _SEPARATES)
    values = words.hashes()
    slot = np.zeros(len(values), np.int8)
    if len(values):
        head = data[words.start]
        second = data[np.minimum(words.start + 1, len(data) - 1)]
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
        slot[digits[words.end] - digits[words.start] == words.end - words.start] = _NUMBER
        ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
        begins = np.ones(len(values), bool)
        begins[1:] = ends[words.start[1:]] > ends[words.end[:-1]]
        begins[words.first[:-1][words.count > 0]] = True
        # A capital and then small letters, inside a sentence.
        slot[(head >= 65) & (head < 91) & (second >= 97) & (words.end - words.start > 1) & ~begins] = _NAME
        after_number = np.zeros(len(values), bool)
        after_number[1:] = slot[:-1] == _NUMBER
        slot[after_number & np.isin(values, _unit_hashes())] = _UNIT
    return words, values, slot, np.where(slot > 0, mix(slot.astype(np.uint64)), values)


def windows(column: pa.Array, shorter: Sequence[int] | None = None) -> dict[str, np.ndarray]:
    """Every window of ``WINDOW`` words, once for each hash that can find it.

    Gives the text it is in, its place there, its number of words (``width``),
    the hash, and the hashes of its ``values`` (its words) and ``slots`` (its
    words that are not literal, else 0). A shorter text is one window. With
    ``shorter``, windows of those widths are taken at every place instead, so
    that such a text is found inside others.

    Each window has the hash of its words as they are, and if it has slots,
    also that of its template. A template with fewer than two literal words
    would match nearly any list of numbers or names. It is therefore hashed
    together with the words up to the nearest literal ones before it, after it
    or on both sides, as far as two are in reach within the text.
    """
    words, values, slot, template = templates(*text_buffer(column))
    text = np.repeat(np.arange(len(column)), words.count)
    place = np.arange(len(values)) - words.first[text]
    room = words.count[text] - place
    if shorter is None:
        start = np.flatnonzero((room >= WINDOW) | (place == 0))
        end = start + np.minimum(room[start], WINDOW)
    else:
        starts = [np.flatnonzero(room >= width) for width in (WINDOW, *shorter)]
        start = np.concatenate(starts)
        end = start + np.repeat([WINDOW, *shorter], [len(s) for s in starts])
    first, last = words.first[text[start]], words.first[text[start] + 1]
    literals = np.flatnonzero(slot == 0)
    before = np.concatenate([[0], np.cumsum(slot == 0)])  # literal words before each word
    inside = before[end] - before[start]
    plain = np.flatnonzero((inside >= 2) & (inside < end - start))
    which = [np.arange(len(start)), plain]
    hashes = [span_hashes(values, start, end), span_hashes(template, start[plain], end[plain])]
    for left, right in ((1, 0), (0, 1), (2, 0), (1, 1), (0, 2)):
        few = np.flatnonzero(
            (end - start == WINDOW)
            & (inside == 2 - left - right)
            & (before[start] - left >= before[first])
            & (before[end] + right <= before[last])
        )
        begin = literals[before[start[few]] - left] if left else start[few]
        stop = literals[before[end[few]] + right - 1] + 1 if right else end[few]
        which.append(few)
        hashes.append(mix(span_hashes(template, begin, stop) + (start[few] - begin + 1).astype(np.uint64)))
    which = np.concatenate(which)
    start, end = start[which], end[which]
    at = start[:, None] + np.arange(WINDOW)
    within = at < end[:, None]
    at = np.where(within, at, 0)
    found = np.where(within, values[at], np.uint64(0)) if len(values) else np.zeros((0, WINDOW), np.uint64)
    slots = np.where(slot[at] > 0, found, np.uint64(0)) if len(values) else found
    return {
        "text": text[start],
        "place": place[start],
        "width": end - start,
        "hash": np.concatenate(hashes),
        "values": found,
        "slots": slots,
    }


def _window_rows(found: dict[str, np.ndarray], texts: pa.RecordBatch, keep: np.ndarray, slots: str) -> pa.RecordBatch:
    slots = found[slots][keep].view(np.int64)
    text = pa.array(found["text"][keep])
    return pa.RecordBatch.from_arrays(
        [
            texts.column("doc_id").take(text),
            texts.column("text_hash").take(text),
            pa.array(found["place"][keep].astype(np.int32)),
            pa.array(found["width"][keep].astype(np.int32)),
            pa.array(found["hash"][keep].view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(slots) + 1) * WINDOW, pa.int32()), pa.array(slots.reshape(-1))),
        ],
        ["doc_id", "text_hash", "place", "width", "hash", "slots"],
    )


_ROW = "doc_id long, text_hash long, place int, width int, hash long, slots array<long>"


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = windows(part.column("text"))
            yield _window_rows(found, part, np.ones(len(found["hash"]), bool), "slots")


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least the share ``coverage`` of a benchmark item's template words.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``text_hash`` (to tell texts with one doc_id apart), ``item_id``, ``coverage`` and ``reworded`` (whether any slot value differs from the
    item's), one row for each document and item found in it.

    Null and empty texts hold nothing. Items without two literal words are found
    only with their own values, not reworded, and items of fewer than ``WINDOW``
    words only as a whole. Rows are one document if both doc_id and text are the
    same. Repeated item_ids with one text are one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    items = stored(items.distinct().withColumn("text_hash", _text_hash(F.col("text"))).mapInArrow(_all_windows, _ROW), "benchmark-windows")
    hashes = items.select("hash").distinct()
    shorter = [row["width"] for row in items.where(F.col("width") < WINDOW).select("width").distinct().collect()]
    blocks = max(1, -(-hashes.count() // BLOCK_WINDOWS))
    rows = documents_of(docs).withColumns({"doc_id": F.coalesce("doc_id", F.lit(_NO_ID)), "text_hash": _text_hash(F.col("text"))})
    found = None
    for block in range(blocks):
        wanted = hashes.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block).toPandas()["hash"].to_numpy()
        part = rows.mapInArrow(_matching(spark.sparkContext.broadcast(np.sort(wanted)), shorter), _ROW)
        found = part if found is None else found.unionByName(part)
    found = stored(found, "matching-windows")

    items = items.select(F.col("doc_id").alias("item_id"), F.col("place").alias("item_place"), "hash", F.col("slots").alias("item_slots"))
    pairs = F.filter(
        F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")), lambda x: x["item"] != 0
    )
    # Windows at one distance from the item's belong to one copy of it, with slots of its own.
    copies = (
        found.join(items, "hash")
        .groupBy("doc_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(
            F.collect_set("item_place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
        )
        .where(F.size("pairs") == F.size(F.array_distinct("pairs.item")))
    )
    lengths = items.groupBy("item_id").agg((F.max("item_place") + WINDOW).alias("words"))
    covered = F.array_distinct(
        F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda p: F.sequence(p, p + WINDOW - 1)))
    )
    return (
        copies.groupBy("doc_id", "text_hash", "item_id")
        .agg(F.size(covered).alias("covered"), F.max(F.exists("pairs", lambda x: x["item"] != x["doc"])).alias("reworded"))
        .join(lengths, "item_id")
        .withColumn("coverage", F.col("covered") / F.col("words"))
        .where(F.col("coverage") >= coverage)
        .select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "text_hash", "item_id", "coverage", "reworded")
    )


def _matching(wanted, shorter: Sequence[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        # A small table of bits rules out most windows before the search.
        bits = np.zeros(1 << 22, bool)
        bits[known.view(np.uint64) >> np.uint64(42)] = True
        for batch in batches:
            for part in slices(batch):
                found = windows(part.column("text"), shorter)
                may = np.flatnonzero(bits[found["hash"] >> np.uint64(42)])
                keep = may[np.isin(found["hash"][may].view(np.int64), known)]
                # A short item is one window, so a text that repeats it need not tell so each time.
                short = found["width"][keep] < WINDOW
                which = keep[short]
                same = np.column_stack([found["text"][which].astype(np.uint64), found["hash"][which], found["values"][which]])
                keep = np.concatenate([keep[~short], which[np.unique(same, axis=0, return_index=True)[1]]])
                yield _window_rows(found, part, keep, "values")

    return run


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are not among ``leaks``, with all their columns."""
    leaked = leaks.select(F.col("doc_id").alias("_leaked"), F.col("text_hash").alias("_leaked_text")).distinct()
    same = docs["doc_id"].eqNullSafe(leaked["_leaked"]) & (_text_hash(docs["text"]) == leaked["_leaked_text"])
    return docs.join(leaked, same, "left_anti")
