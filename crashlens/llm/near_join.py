"""Joining near-duplicate documents through PartEnum signatures.

A document is the set of its distinct runs of five words. Two documents link
when their sets' Jaccard similarity reaches a threshold. Linked sets are close
in size and differ in few members, which signatures exploit:

* Sets are put in bands by size, and each band fixes how many members two
  linked sets may differ in.
* The domain of members is hashed into groups, about half as many as there may
  be differences, so that some group holds at most one. Each group is cut in
  three parts. One difference leaves two parts alike, so of the three ways to
  take two parts, one gives both sets the same signature.
* Small sets use their first members as signatures instead, one for each difference
  allowed plus one. Any order that all sets follow will do. Ours puts members that
  many documents share last, so a passage found everywhere brings no sets together
  that have enough members of their own.

Large sets would need very many groups; ``GROUPS`` of them are enough to leave
a linked pair without a common signature once in millions.

Every candidate is checked on the sets themselves. To keep a large group of
copies from being compared pair by pair, equal sets are joined first, then each
set is checked against the one it shares most signatures with. Only sets that
are still apart but share a signature are compared with each other, after a
bound from small sketches has ruled out most of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import Words, mix, shingle_hashes, slices, text_buffer
from crashlens.llm.common import Scratch, documents_of, stored
from crashlens.operators.components import connected_components

#: Words of a shingle.
SHINGLE_WORDS = 5

#: Sets up to this size may link only through their smallest members.
SMALL = 128

#: First-level groups of the domain that give signatures.
GROUPS = 20

#: Places in the table of how common members are; a few megabytes are sent to every executor.
COMMON_PLACES = 1 << 22

#: Documents of one task that a member must be in to enter that table.
COMMON_LEAST = 3

#: Bytes of a sketch: one checksum for each part of the domain.
SKETCH_BYTES = 256

#: Sets that are compared with each other at once.
TILE = 1000

#: Words of 64 bits in the filter that spares texts a shuffle; at most this many rows are broadcast.
FILTER_WORDS = 1 << 18

_NO_ID = -(2**63)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, ordered by text and hash, and each text's first one plus the total."""
    shingles, owner = shingle_hashes(Words(*text_buffer(column)), SHINGLE_WORDS)
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order], kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def size_bands(largest: int, similarity: float) -> list[int]:
    """The largest size in each band; a linked pair lies in one band or in two that touch."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, math.floor((tops[-1] + 1) / similarity)))
    return tops


def _places(members: np.ndarray) -> np.ndarray:
    return (members & np.uint64(COMMON_PLACES - 1)).astype(np.int64)


def how_common(rows: DataFrame, similarity: float) -> np.ndarray:
    """How common the members of small sets are, by place in a table of fixed size: 0 for rare ones, else in powers of 2.

    Only members that are in ``COMMON_LEAST`` documents of a task count, which
    keeps what tasks send small. The table decides about an order, never about a
    link, so neither this nor members that share a place can change a result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COMMON_PLACES, np.int32)
        for batch in batches:
            for part in slices(batch):
                members, first = shingle_sets(part.column("text"))
                size = np.diff(first)
                small = np.repeat(size <= SMALL / similarity, size)
                counts += np.bincount(_places(members[small]), minlength=COMMON_PLACES).astype(np.int32)
        place = np.flatnonzero(counts >= COMMON_LEAST)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place].astype(np.int64))], ["place", "n"])

    found = rows.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COMMON_PLACES, np.uint8)
    table[found["place"].to_numpy()] = np.log2(found["n"].to_numpy()).astype(np.uint8)
    return table


def signatures(members: np.ndarray, common: np.ndarray, tops: list[int], similarity: float) -> np.ndarray:
    """The signatures of one set, whose members come in ascending order; ``common`` tells how common each is."""
    size, out = len(members), []
    if size <= SMALL / similarity:
        ordered = members[np.argsort(common, kind="stable")] if common.any() else members
        out.append(mix(ordered[: size - math.ceil(similarity * size - 1e-9) + 1] ^ np.uint64(1)))
    if size > SMALL:
        band = int(np.searchsorted(tops, size))
        for instance in (band, band + 1):  # pairs within a band, and pairs with the band above
            differences = math.floor(2 * tops[instance] * (1 - similarity) / (1 + similarity) + 1e-9)
            groups = differences // 2 + 1
            spread = mix(members + np.uint64(instance))
            part = ((spread >> np.uint64(32)) * np.uint64(3 * groups)) >> np.uint64(32)
            used = part < 3 * GROUPS
            part, spread = part[used].astype(np.int64), mix(spread[used])
            parts = min(groups, GROUPS) * 3
            total, full = np.zeros(parts, np.uint64), np.bincount(part, minlength=parts)
            np.add.at(total, part, spread)
            total, full = total.reshape(-1, 3), full.reshape(-1, 3)
            for left, right in ((0, 1), (0, 2), (1, 2)):
                pair = mix(total[:, left] * np.uint64(3) + mix(total[:, right]) + np.uint64(left + 4 * right))
                pair = mix(pair + np.arange(len(pair), dtype=np.uint64) * np.uint64(1009) + np.uint64(instance))
                out.append(pair[full[:, left] + full[:, right] > 0])
    return np.unique(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def _sketches(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of checksums a set; sets that differ in n members differ in at most n checksums."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    spread = mix(members ^ np.uint64(77))
    place = owner * SKETCH_BYTES + (spread % np.uint64(SKETCH_BYTES)).astype(np.int64)
    sums = np.bincount(place, (spread >> np.uint64(56)).astype(float), (len(first) - 1) * SKETCH_BYTES)
    return sums.astype(np.int64).astype(np.uint8).reshape(-1, SKETCH_BYTES)


def _describe(similarity: float, table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                members, first = shingle_sets(part.column("text"))
                sizes = np.diff(first)
                tops = size_bands(int(sizes.max(initial=1)) * 2, similarity)
                running = np.zeros((2, len(members) + 1), np.uint64)
                np.cumsum(members, out=running[0, 1:])
                np.cumsum(mix(members), out=running[1, 1:])
                keys = running[:, first[1:]] - running[:, first[:-1]]
                common = table.value[_places(members)]
                signed = [signatures(members[a:b], common[a:b], tops, similarity) for a, b in zip(first[:-1], first[1:], strict=True)]
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in signed])])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys[0].astype(np.int64)),
                        pa.array(keys[1].astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(signed).view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "key1", "key2", "signatures"],
                )

    return run


_DESCRIBED = "doc_id long, n_shingles long, key1 long, key2 long, signatures array<long>"


def pack(members: np.ndarray) -> bytes:
    """Five bytes a member: ample to tell those of two sets apart, and cheaper to move than eight."""
    return members.astype(np.uint32).tobytes() + (members >> np.uint64(32)).astype(np.uint8).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    size = len(packed) // 5
    high = np.frombuffer(packed, np.uint8, offset=4 * size).astype(np.uint64)
    return (high << np.uint64(32)) | np.frombuffer(packed, np.uint32, size)


_SETS = "doc_id long, centre long, leads boolean, n_shingles long, sketch binary, members binary"


def _members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            members, first = shingle_sets(part.column("text"))
            sets = [pack(members[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            sketches = [row.tobytes() for row in _sketches(members, first)]
            sizes = pa.array(np.diff(first).astype(np.int64))
            given = [part.column(name) for name in ("doc_id", "centre", "leads")]
            yield pa.RecordBatch.from_arrays(
                [*given, sizes, pa.array(sketches, pa.binary()), pa.array(sets, pa.binary())],
                ["doc_id", "centre", "leads", "n_shingles", "sketch", "members"],
            )


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose doc_id is not in ``ids``; none that is in ``ids`` is left out.

    A Bloom filter of fixed size with one hash. It spares texts the shuffle of
    the join that follows. With far more ids than its 16 million bits it lets
    every row through, and that join alone decides.
    """
    word = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS)).alias("word")
    bit = F.pmod(F.hash("doc_id"), F.lit(64))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = ids.select(word, mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits"))
    marked = rows.select("*", word).join(F.broadcast(words), "word")
    return marked.where(F.col("bits").bitwiseAND(mask) != 0).select(rows.columns)


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``src``, ``dst``) whose sets (``a``, ``b``) really are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b"), strict=True):
                both = np.sort(np.concatenate([unpack(a.as_py()), unpack(b.as_py())]))
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.select("src", "dst", "a", "b").mapInArrow(check, "src long, dst long"), "links")


def _close_pairs(similarity: float):
    """Compare sketches within one signature's tile; keep pairs of different components that may be linked."""

    def run(table: pa.Table) -> pa.Table:
        ids, component = table["doc_id"].to_numpy(), table["component"].to_numpy()
        size, side = table["n_shingles"].to_numpy(), table["side"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BYTES)
        # Side 0 meets side 1, and rows of side 2 are on both.
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        src, dst = [], []
        for i in left:
            may = right[(component[right] != component[i]) & ((side[right] == 1) | (ids[right] > ids[i]))]
            apart = np.count_nonzero(sketch[may] != sketch[i], axis=1)
            found = ids[may[apart <= (size[may] + size[i]) * (1 - similarity) / (1 + similarity) + 1e-9]]
            src.append(np.minimum(found, ids[i]))
            dst.append(np.maximum(found, ids[i]))
        empty = [np.zeros(0, np.int64)]
        return pa.table({"src": np.concatenate(src or empty), "dst": np.concatenate(dst or empty)})

    return run


def join_near_duplicates(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Label documents linked by sets at least ``percent`` per cent similar.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set) and
    ``component_id`` (smallest doc_id reachable through links, itself included),
    one row for each doc_id.

    Words are runs of characters other than white space, with A to Z in lower
    case. A text of fewer than five words is one shingle of all of them. Null
    and empty texts have no shingle and link to nothing. A null doc_id counts
    as the smallest. Rows that repeat a doc_id are one document if their texts
    are alike; if not, the one with more shingles speaks for it.
    """
    similarity = percent / 100
    rows = documents_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    table = docs.sparkSession.sparkContext.broadcast(how_common(rows, similarity))
    described = scratch.stored(rows.mapInArrow(_describe(similarity, table), _DESCRIBED), "described")
    table.unpersist()
    ids = described.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "key1", "key2")).alias("s")).select("doc_id", "s.*")
    ids = scratch.stored(ids, "ids")
    alike = ["n_shingles", "key1", "key2"]
    first = ids.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"))
    first = scratch.stored(first, "distinct-sets")
    firsts = stored(ids.join(first, alike, "left").select("doc_id", "n_shingles", "first"), "first-of-each-set")
    # Equal sets have equal keys, so 31 bits of a key tell whether a signature has more than one set.
    # Only signatures that do are looked up again with their documents.
    tag = F.col("key1").bitwiseAND(0x7FFFFFFF).cast("int").alias("tag")
    shared = scratch.stored(
        described.select(tag, F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("tag").alias("low"), F.max("tag").alias("high"))
        .where("low < high")
        .select("signature"),
        "shared-signatures",
    )
    found = described.select("doc_id", F.explode("signatures").alias("signature")).join(shared, "signature")
    sharing = found.join(firsts.where("first IS NOT NULL"), "doc_id").select("signature", F.col("first").alias("doc_id"))
    sharing = scratch.stored(sharing.distinct(), "sharing-sets")
    centres = sharing.groupBy("signature").agg(F.min("doc_id").alias("centre"))
    members = stored(sharing.join(centres, "signature"), "signature-members")
    scratch.delete("described", "ids", "distinct-sets", "shared-signatures", "sharing-sets")
    # First, each set against the one that it shares most signatures with. Every set carries the id of that
    # centre, and whether it is one itself, so that only centres are moved to meet the others.
    shares = F.struct("n", F.bitwise_not("centre").alias("smallest"), "centre")
    nearest = stored(
        members.groupBy("doc_id", "centre")
        .agg(F.count("*").alias("n"))
        .groupBy("doc_id")
        .agg(F.max(F.when(F.col("doc_id") != F.col("centre"), shares))["centre"].alias("centre")),
        "candidates",
    )
    nodes = nearest.select(F.col("doc_id").alias("node"))
    centres = nearest.where("centre IS NOT NULL").select(F.col("centre").alias("doc_id")).distinct()
    candidates = nearest.join(centres.withColumn("leads", F.lit(True)), "doc_id", "left")
    sets = scratch.stored(_likely(rows, nearest).join(candidates, "doc_id").mapInArrow(_members_of, _SETS), "sets")
    one = sets.where("centre IS NOT NULL").select(F.col("centre").alias("src"), F.col("doc_id").alias("dst"), F.col("members").alias("b"))
    links = _linked(one.join(sets.where("leads").select(F.col("doc_id").alias("src"), F.col("members").alias("a")), "src"), percent)
    labels = connected_components(nodes, links)
    # Then, those that a signature brings together but no link has yet.
    placed = members.select("signature", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id")
    # All but the largest component are in every tile; sets of that one are in a single tile, since no two of them need to meet.
    parts = placed.groupBy("signature", "component").agg(F.count("*").alias("n"))
    mixed = stored(
        parts.groupBy("signature")
        .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"), F.sum("n").alias("n"))
        .where("parts > 1")
        .select("signature", "largest", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")),
        "open-signatures",
    )
    own = F.pmod(F.xxhash64("doc_id", "signature"), F.col("tiles")).cast("int")
    in_largest = F.col("component") == F.col("largest")
    tiled = (
        placed.join(mixed, "signature")
        .withColumn("own", own)
        .withColumn("tile", F.explode(F.when(in_largest, F.array("own")).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))))
        .withColumn("side", F.when(in_largest, 1).when(F.col("tile") == F.col("own"), 2).otherwise(0))
        .join(sets.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .select("signature", "tile", "side", "doc_id", "component", "n_shingles", "sketch")
    )
    close = tiled.groupBy("signature", "tile").applyInArrow(_close_pairs(similarity), "src long, dst long").distinct()
    close = stored(close, "close-pairs")
    # Few sets are in such pairs, so they are picked out before they are moved to meet each other.
    ends = close.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    open_sets = scratch.stored(sets.select("doc_id", "members").join(ends, "doc_id", "left_semi"), "open-sets")
    one = open_sets.select(F.col("doc_id").alias("dst"), F.col("members").alias("b"))
    other = open_sets.select(F.col("doc_id").alias("src"), F.col("members").alias("a"))
    links = links.unionByName(_linked(close.join(one, "dst").join(other, "src"), percent))
    scratch.delete("sets", "open-sets")
    labels = connected_components(nodes, links)
    out = firsts.join(labels.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return out.select(
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        "n_shingles",
        F.when(component != _NO_ID, component).alias("component_id"),
    )


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` for each document: its doc_id, if that stands for one text only.

    Otherwise it is a negative hash of doc_id and text, so that different texts
    without an id, or with the same one, stay apart.
    """
    own = F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))
    texts = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_several")).agg(F.min(own).alias("low"), F.max(own).alias("high"))
    several = stored(texts.where("low < high").select("_several"), "ids-of-several-texts")
    marked = docs.join(several, docs["doc_id"] == several["_several"], "left")
    unclear = F.col("doc_id").isNull() | F.col("_several").isNotNull()
    return marked.withColumn("_key", F.when(unclear, own.bitwiseOR(F.lit(_NO_ID))).otherwise(F.col("doc_id").cast("long"))).drop("_several")


def keep_one_of_each(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of documents that :func:`join_near_duplicates` links: the smallest doc_id's.

    Rows are one document only if both doc_id and text are the same. A doc_id
    that is null or stands for several texts counts as smaller than others.
    Documents without words link to nothing, and all their rows stay.
    """
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = _keyed(docs.where(has_words))
    joined = join_near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), percent=percent)
    stays = joined.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    kept = keyed.join(stays, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(docs.columns).unionByName(docs.where(~has_words))
