"""Vectorised hashing of whole Arrow batches of text.

Texts of a batch lie end to end in one byte buffer, so NumPy can split all of
them into words and hash every word, or every run of bytes, without a Python
loop over rows. Hashes are 64-bit and depend only on the bytes hashed, so the
same words hash alike in every document, batch and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words: space and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A to Z to a to z and leaves other bytes, also those of UTF-8 sequences, alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: An odd base, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes hashed at once; bounds the working memory of a task.
SLICE_BYTES = 1_000_000

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; kept between batches."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(1 << max(10, (n - 1).bit_length()), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's first byte plus a last end. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes; a longer text stands alone."""
    _, offsets = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


class Words:
    """The words of several texts: where each starts and ends, its hash, and the text it is in.

    A word is a longest run of bytes that ``separators`` does not mark; no word
    spans two texts. ``first`` has the number of each text's first word, plus the total.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE):
        inside = ~separators[data]
        starts, ends = inside.copy(), inside.copy()
        if len(data):
            starts[1:] &= ~inside[:-1]
            ends[:-1] &= ~inside[1:]
            full = offsets[:-1][offsets[:-1] < offsets[1:]]
            starts[full] = inside[full]
            last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
            ends[last] = inside[last]
        self.data = data
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """One 64-bit hash a word, of its bytes with A to Z lowered unless ``lower`` is false."""
        return span_hashes(LOWER[self.data] if lower else self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to each ``end``, from one running sum over all bytes."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=running[1:])
    shifted = (running[end] - running[start]) * powers(INVERSE, len(data) + 1)[start]
    return mix(shifted ^ ((end - start).astype(np.uint64) << np.uint64(40)))


def shingle_hashes(words: Words, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of each one's text.

    A text with fewer words, but at least one, gives one hash of them all.
    """
    h = words.hashes(lower)
    text = np.repeat(np.arange(len(words.count)), words.count)
    total = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + h[i : i + len(total)]
    whole = text[: len(total)] == text[size - 1 :][: len(total)]
    out, owner = mix(total[whole]), text[: len(total)][whole]
    short = np.flatnonzero((words.count > 0) & (words.count < size))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = words.count[short] > i
            total[has] = total[has] * np.uint64(BASE) + h[words.first[short[has]] + i]
        out = np.concatenate([out, mix(total ^ words.count[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        out, owner = out[order], owner[order]
    return out, owner
