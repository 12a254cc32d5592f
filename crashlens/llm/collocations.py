"""Finding words that keep company: phrases far more frequent than their parts would suggest.

Documents are counted in shards of a few megabytes, each with an FM-index over
word ids, read in both directions. An interval of the index stands for all
occurrences of a phrase, and the words in front of them (their Burrows-Wheeler
transform) tell all phrases that are one word longer, with their counts.
Extending to the left and to the right in turn lists every phrase up to the
longest length wanted. Shards add up their counts.

A phrase is never more frequent than the words and shorter phrases within it. So
words are counted first. Those that are frequent get numbers, and the others end
a phrase like a mark does. Then phrases of two words are counted, and one more
word in each pass after it, if the two phrases one word shorter that make it up
may be frequent. A filter of fixed size knows those. It never holds back a
frequent phrase. When it fills up, more rows travel and the result is the same.

Between tasks a phrase is the numbers of its words, a few bytes each, from which
its parts can be cut. Only the phrases that are returned are spelled out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.bytehash import BASE, LOWER, Words, mix, slices, span_hashes, text_buffer
from crashlens.llm.common import stored

#: Words are separated by spaces and tabs, and no phrase crosses one of the other marks.
MARKS = ".,;:!?\n\x0b\x0c\r"

#: Text in a shard.
SHARD_BYTES = 3_000_000

#: Bits of the filter; eight megabytes are sent to every executor.
FILTER_BITS = 1 << 26

_IS_MARK = np.zeros(256, bool)
_IS_MARK[list(MARKS.encode())] = True
_SEPARATES = _IS_MARK.copy()
_SEPARATES[[9, 32]] = True


class WordIndex:
    """An FM-index over word ids: places sorted by their next ``depth`` words, and the word before each.

    Id 0 is a break; the sequence starts with one and is read as a circle.
    """

    def __init__(self, word: np.ndarray, depth: int):
        kinds = int(word.max()) + 1
        key, top = word.astype(np.int64), kinds
        for ahead in range(1, depth):
            if top * kinds >= 2**62:
                key, top = np.unique(key, return_inverse=True)[1], len(key)
            key, top = key * kinds + np.roll(word, -ahead), top * kinds
        order = np.argsort(key)
        self.before = word[order - 1]
        # Where each place's suffix moves when the word before it is put in front.
        self.step = np.empty(len(word), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(word))


def extend(index: WordIndex, at: np.ndarray, other: np.ndarray, count: np.ndarray):
    """All phrases one word longer, from the intervals that start at ``at`` and hold ``count`` places.

    ``other`` has the starts of the same phrases' intervals in the index of the
    other direction. Returns the phrase that each new one extends, the word
    added, and the new ``at``, ``other`` and ``count``.
    """
    begins = np.cumsum(count) - count
    owner = np.repeat(np.arange(len(at)), count)
    row = np.arange(len(owner)) + np.repeat(at - begins, count)
    word = index.before[row].astype(np.int64)
    order = np.argsort(owner * (int(index.before.max()) + 1) + word, kind="stable")
    owner, word, row = owner[order], word[order], row[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])))
    size = np.diff(np.append(first, len(owner)))
    new = word[first] > 0
    first, size = first[new], size[new]
    phrase = owner[first]
    return phrase, word[first], index.step[row[first]], other[phrase] + first - begins[phrase], size


def phrases(word: np.ndarray, depth: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The word ids and counts of all phrases of one word, then of two, up to ``depth`` or until there are none."""
    forward, backward = WordIndex(word, depth), WordIndex(word[::-1], depth)
    total = np.bincount(word)
    ids = np.flatnonzero(total[1:]) + 1
    starts = (np.cumsum(total) - total)[ids]
    ahead, behind, count, words = starts, starts, total[ids], [ids]
    yield words, count
    for length in range(2, depth + 1):
        if not len(count):
            return
        if length % 2 == 0:
            phrase, added, ahead, behind, count = extend(forward, ahead, behind, count)
            words = [added, *(w[phrase] for w in words)]
        else:
            phrase, added, behind, ahead, count = extend(backward, behind, ahead, count)
            words = [*(w[phrase] for w in words), added]
        yield words, count


def _word_hashes(words: np.ndarray, langs: pa.Array, text: np.ndarray | slice) -> np.ndarray:
    """Hashes of words that differ by language; ``text`` has the row in ``langs`` of each."""
    names, cuts = text_buffer(langs)
    return mix(words + mix(span_hashes(names, cuts[:-1], cuts[1:]))[text])


class _Shard:
    """The words of some documents as ids, apart for each language and with breaks between pieces of text."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_buffer(batch.column("text"))
        self.data = LOWER[data]
        self.words = Words(self.data, offsets, _SEPARATES)
        text = np.repeat(np.arange(len(batch)), self.words.count)
        hashes = _word_hashes(self.words.hashes(lower=False), batch.column("lang"), text)
        self.hashes, self.place, kind, self.count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        self.row = text[self.place]
        marks = np.append(0, np.cumsum(_IS_MARK[self.data]))[self.words.start]
        breaks = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (marks[1:] != marks[:-1]))[: len(kind)])
        self.ids = np.insert(kind.astype(np.int32) + 1, breaks, 0)

    def texts(self) -> pa.Array:
        """Each different word."""
        raw = self.data.tobytes()
        spans = zip(self.words.start[self.place].tolist(), self.words.end[self.place].tolist(), strict=True)
        return pa.array([raw[a:b] for a, b in spans], pa.binary()).cast(pa.string())

    def known(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids with breaks for words that ``vocabulary`` lacks, and the number in it of each word that is left."""
        number = np.searchsorted(vocabulary, self.hashes)
        has = number < len(vocabulary)
        has[has] = vocabulary[number[has]] == self.hashes[has]
        return np.append(0, np.where(has, np.cumsum(has), 0)).astype(np.int32)[self.ids], number[has]


def _pack(numbers: list[np.ndarray], width: int) -> pa.Array:
    """Phrases as the numbers of their words, ``width`` bytes each."""
    raw = np.stack(numbers, axis=1).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - width :]
    ends = np.arange(len(numbers[0]) + 1, dtype=np.int32) * np.int32(width * len(numbers))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw.tobytes())])


def _unpack(phrases: pa.Array, width: int) -> list[np.ndarray]:
    """The numbers that :func:`_pack` took, of phrases that all have as many words."""
    raw = text_buffer(phrases)[0].reshape(len(phrases), -1, width)
    wide = np.zeros((*raw.shape[:2], 4), np.uint8)
    wide[:, :, 4 - width :] = raw
    return list(wide.view(">u4")[:, :, 0].T)


def _keys(numbers: list[np.ndarray]) -> np.ndarray:
    """A hash for each phrase, from the numbers of its words."""
    total = np.zeros(len(numbers[0]), np.uint64)
    for number in numbers:
        total = total * np.uint64(BASE) + number.astype(np.uint64)
    return mix(total)


def _may_be_frequent(numbers: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Whether the filter has each phrase."""
    key = _keys(numbers) & np.uint64(64 * len(bits) - 1)
    return (bits[(key >> np.uint64(6)).astype(np.int64)] >> (key & np.uint64(63))) & np.uint64(1) > 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, word and count in each shard, and each document's number of words with an empty word."""
    for batch in batches:
        for part in slices(batch, most=SHARD_BYTES):
            shard, lang = _Shard(part), part.column("lang")
            totals = (lang, pa.array([""] * len(part), pa.string()), shard.words.count)
            for langs, words, count in (totals, (lang.take(pa.array(shard.row)), shard.texts(), shard.count)):
                yield pa.RecordBatch.from_arrays([langs, words, pa.array(count)], ["lang", "word", "n"])


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each word, as a shard has it, next to the word's row."""
    for batch in batches:
        data, cuts = text_buffer(batch.column("word"))
        hashes = _word_hashes(span_hashes(data, cuts[:-1], cuts[1:]), batch.column("lang"), slice(None))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], [*batch.schema.names, "hash"])


def _number_words(vocabulary, width: int):
    """Each frequent word as a phrase of one word; the empty word is the empty phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.searchsorted(vocabulary.value, batch.column("hash").to_numpy().view(np.uint64))
            phrase = pc.if_else(pc.equal(batch.column("word"), ""), pa.scalar(b"", pa.binary()), _pack([number], width))
            columns = [batch.column("lang"), batch.column("word"), phrase, batch.column("n")]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "phrase", "n"])

    return run


def _count_phrases(length: int, vocabulary, width: int, shorter):
    """The phrases of ``length`` frequent words in a shard and their counts, if what they consist of may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SHARD_BYTES):
                ids, number = _Shard(part).known(vocabulary.value)
                for words, count in phrases(ids, length) if len(number) else ():
                    if len(words) < length or not len(count):
                        continue
                    numbers = [number[w - 1] for w in words]
                    if length > 2:
                        may = _may_be_frequent(numbers[1:], shorter.value) & _may_be_frequent(numbers[:-1], shorter.value)
                        numbers, count = [n[may] for n in numbers], count[may]
                    yield pa.RecordBatch.from_arrays([_pack(numbers, width), pa.array(count)], ["phrase", "n"])

    return run


def _hash_phrases(width: int):
    """The filter's key of each phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                key = _keys(_unpack(batch.column("phrase"), width))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64))], ["key"])

    return run


def _filter_of(keys: DataFrame) -> np.ndarray:
    """The bits that ``keys`` set in a filter of ``FILTER_BITS``, as 64-bit words. Its size does not depend on the keys."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    rows = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def count_phrases(docs: DataFrame, *, most_words: int, least: int) -> tuple[DataFrame, DataFrame, int]:
    """Words and phrases of up to ``most_words`` words that are found ``least`` times.

    Returns the words (``lang``, ``word``, ``phrase``, ``n``), the phrases of two
    words and more (``phrase``, ``n``), and how many bytes of ``phrase`` stand for
    a word. The same word has another number in each language. Each language also
    has an empty word, whose ``n`` counts all its words.

    The numbers come from a sorted list with eight bytes for each frequent word,
    which every executor gets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = counted.where((F.col("n") >= least) | (F.col("word") == ""))
    counted = stored(counted.mapInArrow(_hash_words, "lang string, word string, n long, hash long"), "word-counts")
    hashes = counted.where("word != ''").select("hash").toArrow()["hash"].to_numpy()
    vocabulary = spark.sparkContext.broadcast(np.unique(hashes.view(np.uint64)))
    width = max(1, (len(hashes).bit_length() + 7) // 8)
    words = stored(counted.mapInArrow(_number_words(vocabulary, width), "lang string, word string, phrase binary, n long"), "words")
    found, shorter = [], None
    for length in range(2, most_words + 1):
        rows = texts.mapInArrow(_count_phrases(length, vocabulary, width, shorter), "phrase binary, n long")
        rows = rows.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found.append(stored(rows, "phrase-counts"))
        if shorter:
            shorter.unpersist()
        if length < most_words:
            shorter = spark.sparkContext.broadcast(_filter_of(found[-1].mapInArrow(_hash_phrases(width), "key long")))
    vocabulary.unpersist()
    return words, reduce(DataFrame.unionAll, found), width


def find_collocations(
    docs: DataFrame, *, most_words: int = 3, least: int = 10, top: int = 2000, absorbed_percent: int = 50
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Phrases have 2 to ``most_words`` words, A to Z in lower case, cross none of
    ``MARKS`` and occur at least ``least`` times. For a phrase found ``a`` times,
    each cut into a first part found ``l`` times and a rest found ``r`` times gives
    ``floor(1000000 * a * a / (l * r))``; the lowest is its ``score``, of equal
    ones that with the shortest first part. A phrase is left out if a longer one
    of the same kind holds it and is found ``absorbed_percent`` per cent as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. Ties go to the more frequent phrase,
    then to the first in byte order. A null ``lang`` counts as ``und`` and a null
    text as empty. Repeated rows count each time, whatever their ids.
    """
    if most_words < 2:
        raise ValueError("a collocation has at least two words")
    words, several, width = count_phrases(docs, most_words=most_words, least=least)

    def part(start, size):
        """``size`` words of a phrase, after its first ``start`` ones."""
        return F.substring("phrase", start * width + 1, size * width)

    length = (F.length("phrase") / width).cast("int")
    several = several.select("phrase", length.alias("words"), F.col("n").alias("a"))
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", part(F.lit(0), F.col("k"))).withColumn("rest", part(F.col("k"), F.col("words") - F.col("k")))
    parts = words.where("word != ''").select("phrase", "n").unionAll(several.select("phrase", "a"))
    cuts = cuts.join(parts.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(parts.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
    # Decimals of 38 digits hold the products; two counts of up to 10**15 are safe.
    exact = F.expr("(cast(a AS decimal(16,0)) * cast(a AS decimal(16,0)) * 1000000) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    lowest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("phrase", "a").agg(lowest).select("phrase", "a", "cut.l", "cut.r", "cut.score")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(0), F.col("words") - size), lambda start: part(start, size)),
        )
    )
    longer = several.where("words > 2").select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    kept = scored.join(longer, "phrase", "left").where(alone).withColumn("initial", part(F.lit(0), F.lit(1)))
    kept = kept.join(words.select("lang", F.col("phrase").alias("initial")), "initial").drop("initial", "longer")
    # Phrases that tie for the last rank stay until their words are spelled out.
    order = [F.desc("score"), F.desc("a")]
    best = kept.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    places = F.transform(F.sequence(F.lit(0), length - 1), lambda start: part(start, F.lit(1)))
    spelled = best.select("phrase", F.posexplode(places).alias("place", "one")).join(words.select(F.col("phrase").alias("one"), "word"), "one")
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
    spelled = spelled.groupBy("phrase").agg(F.array_join(in_order["word"], " ").alias("text"))
    best = best.join(spelled, "phrase").drop("phrase").withColumnRenamed("text", "phrase")
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    totals = words.where("word = ''").select("lang", "n")
    return best.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
