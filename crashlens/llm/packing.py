"""Packing tokenised documents into training sequences of one length, with proof of how few can do.

Documents become token ids, and only those longer than a sequence are cut. The
pieces are then packed in groups:

* Each group is packed by best-fit decreasing: the longest piece first, always
  into the sequence where it leaves the least room.
* Dual-feasible functions give a number of sequences that the group cannot do
  without. They round lengths in ways that no packing can beat, for example by
  counting a piece of more than half a sequence as a whole one.
* A group that needs just that number is certified, and only its emptiest
  sequence is opened again. A group with a gap opens all that are not full.
* Pieces from opened sequences are dealt to fewer groups and packed again, until
  one group is left or another round saves nothing.

Only lengths and ids travel, not the tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.bytehash import Words, slices, span_hashes, text_buffer
from crashlens.llm.common import Scratch, documents_of, stored

#: Tokens in a sequence.
CAPACITY = 4096

#: Pieces packed together in one task, on average.
GROUP_ROWS = 200_000

#: Rounds of exchange at most; sequences open after the last one stay as they are.
ROUNDS = 8

#: Text that is tokenised at once.
SLICE_BYTES = 4_000_000

#: Words whose ids a task remembers.
KNOWN_WORDS = 1_000_000

_IS_MARK, _IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_IS_MARK[list(b".,;:!?")] = True
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
# In UTF-8, 0xC3 leads the accented letters of western languages; only two of its followers are no letters.
_IS_LETTER[0xC3] = _IS_LETTER[0x80:0xC0] = True
_IS_LETTER[[0x97, 0xB7]] = False


class WordIds:
    """Token ids of texts, encoding each distinct word once.

    Only for tokenizers that mark the ends of words, drop white space, and treat
    letters in a row and the marks after them apart, so that a text's ids are those
    of its words and marks. A 64-bit hash speaks for each.
    """

    def __init__(self, tokenizer):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            raise ValueError("the tokenizer does not mark the ends of words")
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = 1
        self.forget()

    def forget(self) -> None:
        self.known, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def _without_marks(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words start and end, with a mark after a letter as a word of its own, and each text's first one."""
        marked = _IS_MARK[data[words.end - 1]] & _IS_LETTER[data[np.maximum(words.end - 2, words.start)]]
        word = np.repeat(np.arange(len(marked)), 1 + marked)
        is_mark = np.append(False, word[1:] == word[:-1])[: len(word)]
        start = np.where(is_mark, words.end[word] - 1, words.start[word])
        return start, words.end[word] - (marked[word] & ~is_mark), np.append(0, np.cumsum(1 + marked))[words.first]

    def _encode_new(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words from each ``start`` to each ``end`` of ``data``, and how many each word has.

        Words of letters only are encoded as one text, where the tokens that end words tell them apart.
        """
        others = np.append(0, np.cumsum(~_IS_LETTER[data]))
        plain = np.flatnonzero(others[start] == others[end])
        size = end[plain] - start[plain] + 1
        first = np.cumsum(size) - size
        text = data[np.minimum(np.arange(size.sum()) + np.repeat(start[plain] - first, size), len(data) - 1)]
        text[first + size - 1] = 32
        rest = np.flatnonzero(others[start] != others[end])
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8") for a, b in zip(start[rest].tolist(), end[rest].tolist(), strict=True)]
        joined, *single = self.tokenizer.encode_batch_fast([text.tobytes().decode("utf-8"), *texts], add_special_tokens=False)
        count = np.zeros(len(start), np.int64)
        last = self.ends_word[joined.ids]
        count[plain] = np.bincount(np.cumsum(last) - last, minlength=len(plain))
        count[rest] = [len(found) for found in single]
        ids = [joined.ids, *(found.ids for found in single)]
        ids = np.fromiter(chain.from_iterable(ids), np.uint32, count.sum())
        # From plain words first to the order given.
        given = np.argsort(np.concatenate([plain, rest]))
        size = count[np.concatenate([plain, rest])]
        begins = (np.cumsum(size) - size)[given]
        return ids[np.repeat(begins - (np.cumsum(count) - count), count) + np.arange(count.sum())], count

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's begin, plus the total."""
        data, offsets = text_buffer(column)
        words = Words(data, offsets)
        start, end, first = self._without_marks(data, words)
        kinds, place, kind = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, kinds), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != kinds) if len(self.known) else np.arange(len(kinds))
        ids, size = self._encode_new(data, start[place[new]], end[place[new]])
        begins = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        known = np.concatenate([self.known, kinds[new]])
        order = np.argsort(known)
        self.known, self.first = known[order], np.concatenate([self.first, begins])[order]
        self.size = np.concatenate([self.size, size])[order]
        at = np.searchsorted(self.known, kinds)[kind]
        size = self.size[at]
        ends = np.append(0, np.cumsum(size))
        return self.ids[np.repeat(self.first[at] - ends[:-1], size) + np.arange(ends[-1])], ends[first]


_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _cut(tokenizer_file: str, capacity: int, end_id: int, words_apart: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        by_word = WordIds(tokenizer) if words_apart else None
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                if by_word:
                    ids, first = by_word.encode(part.column("text"))
                else:
                    found = [e.ids for e in tokenizer.encode_batch_fast(part.column("text").to_pylist(), add_special_tokens=False)]
                    first = np.append(0, np.cumsum([len(x) for x in found]))
                    ids = np.concatenate([np.array(x, np.uint32) for x in found])
                ids = np.insert(ids, first[1:], np.uint32(end_id))
                first = first + np.arange(len(first))
                total = np.diff(first)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(part)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(total[doc] - start, capacity)
                # Pieces lie end to end, as the documents do.
                bounds = np.append(0, np.cumsum(4 * length)).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), binary],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return run


def tokenise(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = CAPACITY, end_id: int = 1, words_apart: bool = False
) -> DataFrame:
    """Token ids of every document, in pieces of at most ``capacity``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library that every
    executor can open. ``end_id`` follows each document's own ids. With
    ``words_apart`` every distinct word is encoded once, which is faster and right
    only for the tokenizers that :class:`WordIds` describes.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (unsigned 32-bit, little-endian). Null and
    empty texts give one piece with nothing but ``end_id``. Null and repeated ids
    are returned as they are, one set of pieces a row.
    """
    return documents_of(docs).mapInArrow(_cut(tokenizer_file, capacity, end_id, words_apart), _PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack by best-fit decreasing: each piece's sequence and offset there, and each sequence's free room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []  # bit r of rooms: some sequence has room r
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fits = rooms >> length
        if fits:
            room = (fits & -fits).bit_length() - 1 + length
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        left = free[chosen] = room - length
        by_room[left].append(chosen)
        rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can stay below, from dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = np.append(0, np.cumsum(count * size))
    many = np.append(0, np.cumsum(count))
    # Leave out pieces shorter than t, and count those longer than capacity - t as whole sequences.
    t = np.arange(capacity // 2 + 1)
    whole = many[-1] - many[capacity - t + 1]
    bounds = [int((whole * capacity + total[capacity - t + 1] - total[t]).max())]
    # Round each length down to parts of a sequence, k + 1 of which would overfill k.
    for k in range(1, 21):
        parts = (k + 1) * size
        value = np.where(parts % capacity == 0, k * size, parts // capacity * capacity)
        bounds.append(-(-int((count * value).sum()) // k))
    return -(-max(bounds) // capacity)


def _pack_group(capacity: int, round_number: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        certified = len(free) == fewest_sequences(lengths, capacity)
        opened = np.zeros(len(free), bool)
        if certified:
            opened[np.argmax(free)] = free.max() > 0
        else:
            opened = free > 0
        first = (round_number << 58) + (table["_group"][0].as_py() << 26)
        table = table.set_column(table.schema.get_field_index("sequence_id"), "sequence_id", pa.array(first + sequence))
        table = table.set_column(table.schema.get_field_index("offset"), "offset", pa.array(offset))
        return table.append_column("_open", pa.array(opened[sequence]))

    return run


def pack(pieces: DataFrame, *, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` tokens as best-fit decreasing finds.

    ``pieces`` needs a ``length`` from 1 to ``capacity``. Its other columns are
    returned as they are and should be narrow, since they travel along. Adds
    ``sequence_id`` and ``offset`` (tokens before the piece in its sequence);
    columns with these names are replaced. Repeated rows are packed one by one,
    and no pieces give no sequences.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    given = pieces.drop("sequence_id", "offset", "_deal", "_group", "_open")
    # Numbered once and stored, so that a task run again deals its rows to the same groups.
    rest = scratch.stored(given.withColumn("_deal", F.monotonically_increasing_id()), "pieces")
    total, placed = rest.count(), []
    groups = -(-total // group_rows)
    for number in range(ROUNDS):
        if not total:
            break
        dealt = rest.select(
            *given.columns,
            "_deal",
            F.lit(0).cast("long").alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            F.pmod(F.xxhash64("_deal", F.lit(number)), F.lit(groups)).alias("_group"),
        )
        schema = T.StructType([*dealt.schema.fields, T.StructField("_open", T.BooleanType())])
        packed = stored(dealt.groupBy("_group").applyInArrow(_pack_group(capacity, number), schema), "packed-pieces")
        last = groups == 1 or number == ROUNDS - 1
        placed.append(packed if last else packed.where("NOT _open"))
        if last:
            break
        rest = packed.where("_open")
        total = rest.count()
        groups = min(groups - 1, -(-total // group_rows))
    if not placed:
        return given.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    scratch.delete("pieces")
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    return out.select(*given.columns, "sequence_id", "offset")
