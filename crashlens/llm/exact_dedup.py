"""Finding documents with equal texts through composable polynomial fingerprints.

A text is cut into chunks. Each chunk's bytes are the coefficients of a
polynomial, evaluated at two bases modulo the prime 2**31 - 1. Two neighbouring
pieces combine by shifting the second by the length of the first
(:func:`combine`), so chunks of a huge document can be hashed in any order or
in parallel. Documents whose fingerprint and length agree are then compared
chunk by chunk, so a collision never merges different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import slices, text_buffer
from crashlens.llm.common import documents_of, stored

PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)

#: Bytes of a chunk, both when hashing and when comparing.
CHUNK_BYTES = 1 << 16

_NO_ID = -(2**63)


def _powers_mod(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo PRIME, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out[:n]


def chunk_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial value of each span of at most CHUNK_BYTES bytes; spans are adjacent and not empty."""
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _powers_mod(base, CHUNK_BYTES)[place]
    return np.add.reduceat(terms, starts) % np.uint64(PRIME)


def combine(left: int, right: int, left_bytes: int, base: int) -> int:
    """The fingerprint of two joined pieces, from those of the pieces and the length of the first."""
    return (left + right * pow(base, left_bytes, PRIME)) % PRIME


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 62-bit fingerprint for each text in the buffer."""
    length = np.diff(offsets)
    chunks = -(-length // CHUNK_BYTES)
    ordinal = np.arange(chunks.sum()) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts = np.repeat(offsets[:-1], chunks) + ordinal * CHUNK_BYTES
    ends = np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], chunks))
    text = np.repeat(np.arange(len(length)), chunks)
    out = np.zeros(len(length), np.uint64)
    for base in BASES:
        whole = np.zeros(len(length), np.uint64)
        if len(starts):
            values = chunk_fingerprints(data, starts, ends, base)
            whole[chunks > 0] = values[ordinal == 0]
            for i in np.flatnonzero(ordinal > 0):
                left_bytes = int(ordinal[i]) * CHUNK_BYTES
                whole[text[i]] = combine(int(whole[text[i]]), int(values[i]), left_bytes, base)
        out = (out << np.uint64(31)) | whole
    return out.astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, offsets = text_buffer(part.column("text"))
            raw = memoryview(np.ascontiguousarray(data))
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(fingerprints(data, offsets)), pa.array(np.diff(offsets)), pa.array(digests)],
                ["doc_id", "text_key", "fingerprint", "n_bytes", "text_sha256"],
            )


def find_equal_texts(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of a group stays.

    Returns one row for each row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text is an empty one, and all empty texts are equal. A null doc_id
    counts as the smallest. Rows may repeat a doc_id, with the same text or
    another: each is a document of its own, and one row of every group is kept.
    """
    rows = documents_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID))).withColumn("text_key", F.xxhash64("text"))
    described = rows.mapInArrow(_describe, "doc_id long, text_key long, fingerprint long, n_bytes long, text_sha256 string")
    marks = stored(described.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    row = F.struct("doc_id", "text_key", "row")
    alike = ["fingerprint", "n_bytes"]
    groups = stored(marks.groupBy(*alike).agg(F.max(row).alias("keep"), F.count("*").alias("n")).where("n > 1"), "fingerprint-groups")
    pairs = marks.join(groups, alike).select("doc_id", "text_key", F.struct("keep.doc_id", "keep.text_key").alias("keep"))
    different = _texts_that_differ(rows, pairs.distinct())
    # Documents that share a fingerprint by accident are grouped by their digest instead.
    parts = marks.join(different, ["doc_id", "text_key"], "left").withColumn("apart", F.when(F.col("differs"), F.col("text_sha256")))
    parts = parts.withColumn("apart", F.coalesce("apart", F.lit(""))).drop("differs")
    alike = [*alike, "apart"]
    final = stored(parts.groupBy(*alike).agg(F.max(row).alias("keep"), F.count("*").alias("n")).where("n > 1"), "equal-texts")
    joined = parts.join(final, alike, "left").withColumn("keep", F.coalesce("keep", row))
    return joined.select(
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        F.when(F.col("keep.doc_id") != _NO_ID, F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def _texts_that_differ(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare each text with the one that would stay for it, one chunk at a time.

    Chunks are rows of their own, so neither a huge text nor a huge group has
    to fit in one task. ``pairs`` and the result name a text by its ``doc_id`` and
    ``text_key``, since rows may share an id.
    """
    chunk = F.substring(F.col("text").cast("binary"), F.col("chunk_no") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    last = F.floor(F.octet_length("text") / CHUNK_BYTES).cast("int")
    chunks = stored(
        rows.join(pairs, ["doc_id", "text_key"])
        .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), last)))
        .select("doc_id", "text_key", "keep", "chunk_no", chunk.alias("chunk")),
        "texts-to-compare",
    )
    is_kept = (F.col("doc_id") == F.col("keep.doc_id")) & (F.col("text_key") == F.col("keep.text_key"))
    kept = chunks.where(is_kept).dropDuplicates(["keep", "chunk_no"]).select("keep", "chunk_no", F.col("chunk").alias("kept_chunk"))
    return (
        chunks.where(~is_kept)
        .join(kept, ["keep", "chunk_no"])
        .where("chunk != kept_chunk")
        .select("doc_id", "text_key", F.lit(True).alias("differs"))
        .distinct()
    )
