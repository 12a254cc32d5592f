"""Removing long passages that an earlier document already has, by merging Burrows-Wheeler transforms.

Two occurrences of a passage of ``SPAN`` bytes can be anywhere, so the corpus is
first cut so that both end up in one collection. Every window of ``SPAN`` bytes
has an anchor: the run of ``ANCHOR`` bytes in it with the smallest hash. Windows
next to each other mostly share an anchor and form one short string. Equal
windows have equal anchors, so strings are collected by anchor, and only those
whose anchor occurs in several documents at all. Short anchors meet by chance in
a large corpus. A shared passage also has half of its other bytes on one side of
the anchor, so a string is merged only if another one has the same bytes there.

Each collection is split into shards. A shard's suffixes are sorted on their
own and give its transform. The shards' transforms are then merged: starting
from one shard after the other, each round reads the transforms in the present
order and deals the suffixes out by the characters read, which sorts the merged
suffixes by ever longer prefixes without comparing any. Where two neighbours
part ways tells their common prefix, and after ``SPAN`` characters the intervals
left whole are the repeated passages.

Documents travel in blocks of a few megabytes. A block sends each anchor and
each string once, however often it holds them, so a passage found in a third of
all documents weighs no more than one entry a block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.bytehash import BASE, INVERSE, SLICE_BYTES, mix, powers, slices, span_hashes, text_buffer
from crashlens.llm.common import documents_of

#: Bytes of a passage, and of the anchor within it.
SPAN = 50
ANCHOR = 16

#: Text in a block of documents, on average.
BLOCK_BYTES = 4_000_000

#: Transforms merged at once, at most; shards are no smaller than SHARD_BYTES.
SHARDS = 16
SHARD_BYTES = 50_000

#: Ends a string within a collection. No UTF-8 text has this byte.
END = 255

_NO_ID = -(2**63)
_KEYS = "block int, part int, keys array<int>"


def anchored_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text number, first window, last window, and the anchor's hash and place.

    The choice of an anchor depends on nothing but the window's bytes.
    """
    empty = np.zeros(0, np.int64)
    n = len(data) - ANCHOR + 1
    if len(data) < SPAN:
        return empty, empty, empty, empty.view(np.uint64), empty
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=running[1:])
    hashes = mix((running[ANCHOR:] - running[:-ANCHOR]) * powers(INVERSE, n))
    # The place fills the low bits: of equal hashes the first wins, and the winner tells where it is.
    bits = np.uint64(max(1, int(n).bit_length()))
    least = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64)
    width, window = 1, SPAN - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(offsets, np.arange(len(anchor)), side="right") - 1
    inside = np.arange(len(anchor)) + SPAN <= offsets[text + 1]
    place = np.flatnonzero(inside)
    if not len(place):
        return empty, empty, empty, empty.view(np.uint64), empty
    anchor, text = anchor[place], text[place]
    new = np.ones(len(place), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    return text[first], place[first], place[last], hashes[anchor[first]], anchor[first]


def _strings_of(table: pa.Table):
    """The anchored strings of a block, slice by slice: ids, buffer, offsets and :func:`anchored_strings`."""
    for batch in table.combine_chunks().to_batches():
        for part in slices(batch, most=SLICE_BYTES // 2):
            data, offsets = text_buffer(part.column("text"))
            yield part.column("doc_id").to_numpy(), data, offsets, anchored_strings(data, offsets)


def _lists(block, part, *columns: tuple[np.ndarray, np.ndarray]) -> list[pa.Array]:
    return [pa.array(block, pa.int32()), pa.array(part, pa.int32())] + [
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)) for values, bounds in columns
    ]


def _part_and_key(anchor: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that an anchor's hash falls in, and 31 more bits of it with the lowest bit free.

    Parts grow in number with the corpus, so few anchors of a part share a key,
    and those that do only bring more strings together than needed.
    """
    return ((anchor >> np.uint64(33)) % np.uint64(parts)).astype(np.int64), anchor.astype(np.uint32) & ~np.uint32(1)


def _post_anchors(parts: int):
    """Each anchor of a block once, in its part; the key's lowest bit tells of several documents."""

    def run(table: pa.Table) -> pa.Table:
        anchors, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for ids, _, _, (text, _, _, anchor, _) in _strings_of(table):
            anchors.append(anchor)
            docs.append(ids[text])
        part, keys = _part_and_key(np.concatenate(anchors), parts)
        joint = (part << 32) | keys
        order = np.argsort(joint, kind="stable")
        joint, docs = joint[order], np.concatenate(docs)[order]
        first = np.flatnonzero(np.append(True, joint[1:] != joint[:-1])) if len(joint) else np.zeros(0, np.int64)
        several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first) if len(first) else np.zeros(0, bool)
        keys = joint[first].astype(np.uint32) | several.astype(np.uint32)
        used, begins = np.unique(joint[first] >> 32, return_index=True)
        block = table["block"][0].as_py()
        arrays = _lists([block] * len(used), used, (keys.view(np.int32), np.append(begins, len(keys))))
        return pa.Table.from_arrays(arrays, ["block", "part", "keys"])

    return run


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column end to end, and the row of each."""
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0)
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block, its anchors that occur in more than one document anywhere."""
    keys, row = _flat(table["keys"])
    keys = keys.view(np.uint32)
    bare = keys & ~np.uint32(1)
    order = np.argsort(bare, kind="stable")
    first = np.flatnonzero(np.append(True, bare[order][1:] != bare[order][:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    flagged = np.bitwise_or.reduceat(keys[order], first) & np.uint32(1) if len(first) else np.zeros(0, np.uint32)
    shared = np.zeros(len(keys), bool)
    shared[order] = np.repeat((counts > 1) | (flagged > 0), counts)
    bounds = np.append(0, np.cumsum(np.bincount(row[shared], minlength=len(table))))
    arrays = _lists(table["block"].to_numpy(), table["part"].to_numpy(), (bare[shared].view(np.int32), bounds))
    return pa.Table.from_arrays(arrays, ["block", "part", "keys"])


_STRINGS = "block int, part int, anchors array<int>, hashes array<long>, low array<long>, high array<long>, lengths array<int>, places array<byte>, text binary"


def _send_strings(parts: int):
    """The distinct strings of a block at shared anchors, with the smallest and largest doc_id that has each."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        empty = pa.Table.from_arrays([pa.array([], f.type) for f in _strings_type()], names=[f.name for f in _strings_type()])
        if not len(table) or not len(answers):
            return empty
        keys, row = _flat(answers["keys"])
        shared = np.sort((answers["part"].to_numpy().astype(np.int64)[row] << 32) | keys.view(np.uint32))
        if not len(shared):
            return empty
        found = []
        for ids, data, _, (text, first, last, anchor, at) in _strings_of(table):
            part, key = _part_and_key(anchor, parts)
            joint = (part << 32) | key
            nearest = np.minimum(np.searchsorted(shared, joint), len(shared) - 1)
            keep = np.flatnonzero(shared[nearest] == joint)
            text, first, end, joint, at = text[keep], first[keep], last[keep] + SPAN, joint[keep], at[keep]
            hashes = span_hashes(data, first, end)
            docs = ids[text]
            order = np.lexsort((docs, hashes))
            new = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(keep) else np.zeros(0, np.int64)
            high = docs[order][np.append(new[1:], len(keep)) - 1] if len(keep) else docs
            pick = order[new]
            lengths = (end - first)[pick]
            place = np.repeat(first[pick] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            found.append((joint[pick], hashes[pick], docs[pick], high, lengths, (at - first)[pick].astype(np.int8), data[place]))
        joint, hashes, low, high, lengths, at, data = (np.concatenate(x) for x in zip(*found, strict=True))
        # Strings of several slices meet again here.
        starts = np.cumsum(lengths) - lengths
        part = joint >> 32
        order = np.lexsort((hashes, part))
        new = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
        low, high, pick = np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new), order[new]
        used, begins = np.unique(part[pick], return_index=True)
        bounds = np.append(begins, len(pick))
        sizes = lengths[pick]
        place = np.repeat(starts[pick] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        raw, cuts = data[place].tobytes(), np.append(0, np.cumsum(sizes))[bounds]
        arrays = _lists(
            [table["block"][0].as_py()] * len(used),
            used,
            (joint[pick].astype(np.uint32).view(np.int32), bounds),
            (hashes[pick].view(np.int64), bounds),
            (low, bounds),
            (high, bounds),
            (sizes.astype(np.int32), bounds),
            (at[pick], bounds),
        )
        arrays.append(pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()))
        return pa.Table.from_arrays(arrays, names=[f.name for f in _strings_type()])

    return run


def _strings_type() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema(
        [("block", pa.int32()), ("part", pa.int32()), ("anchors", pa.list_(pa.int32())), ("hashes", longs), ("low", longs), ("high", longs)]
        + [("lengths", pa.list_(pa.int32())), ("places", pa.list_(pa.int8())), ("text", pa.binary())]
    )


class Shard:
    """Strings, each ended by END, with their suffixes in order of ``SPAN`` bytes.

    ``before`` is the transform: the two bytes in front of each suffix, in that
    order. Reading two at once halves the rounds of a merge.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        sizes = np.diff(np.append(starts, len(data)))
        padded = np.concatenate([data, np.full(SPAN + 8, END, np.uint8)])
        rank = np.zeros(len(data) + SPAN, np.uint64)
        for i in range(8):
            rank = (rank << np.uint64(8)) | padded[i : i + len(rank)]
        for shift in (8, 16, 18):  # prefixes of 8, 16 and 32 bytes give those of 16, 32 and 50
            dense = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
            rank = (dense << np.uint64(32)) | np.append(dense[shift:], np.zeros(shift, np.uint64))
        self.order = np.argsort(rank[: len(data)], kind="stable")
        own = np.repeat(starts, sizes)
        place, size = np.arange(len(data)) - own, np.repeat(sizes, sizes)
        pair = data[own + (place - 2) % size].astype(np.uint16) << np.uint16(8) | data[own + (place - 1) % size]
        self.before = pair[self.order]


def merge_shards(shards: list[Shard]) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' suffixes in order of their first ``SPAN`` bytes.

    Returns each merged place's suffix, numbered through all shards, and whether
    its prefix differs from that of the place before it.
    """
    starts = np.cumsum([0] + [len(s.order) for s in shards[:-1]])
    before = np.concatenate([s.before for s in shards])
    # Suffixes of one shard keep their order, so within it a deal is always the same step.
    step = np.empty(len(before), np.int32)
    for shard, start in zip(shards, starts, strict=True):
        step[start + np.argsort(shard.before, kind="stable")] = np.arange(start, start + len(shard.before))
    differs = np.zeros(len(before), bool)
    differs[:1] = True
    rank = np.arange(len(before), dtype=np.int32)
    for _ in range(SPAN // 2):
        read = before[rank]
        dealt = np.argsort(read, kind="stable")
        interval = np.cumsum(differs, dtype=np.int32)[dealt]
        read = read[dealt]
        differs[1:] = (read[1:] != read[:-1]) | (interval[1:] != interval[:-1])
        rank = step[rank[dealt]]
    suffix = np.concatenate([s.order + start for s, start in zip(shards, starts, strict=True)])
    return suffix[rank], differs


def first_holders(data: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every string, the smallest of ``docs`` among all strings that hold it.

    ``data`` has the strings end to end. Returns one value a window, and where
    each string's windows start, plus the total.
    """
    windows = lengths - SPAN + 1
    bounds = np.append(0, np.cumsum(windows))
    ended = np.full(len(data) + len(lengths), END, np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    string = np.repeat(np.arange(len(lengths)), lengths + 1)
    place = np.arange(len(ended)) - starts[string]
    ended[place < lengths[string]] = data
    shards, at = [], 0
    most = max(SHARD_BYTES, -(-len(ended) // SHARDS) + int(lengths.max()) + 1)
    while at < len(lengths):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + most, side="right")) - 1)
        to = len(lengths) if starts[-1] + lengths[-1] + 1 - starts[at] <= most else to
        end = starts[to] if to < len(lengths) else len(ended)
        shards.append(Shard(ended[starts[at] : end], starts[at:to] - starts[at]))
        at = to
    suffix, differs = merge_shards(shards)
    interval = np.flatnonzero(differs)
    least = np.minimum.reduceat(docs[string[suffix]], interval)
    holder = np.empty(len(ended), np.int64)
    holder[suffix] = np.repeat(least, np.diff(np.append(interval, len(suffix))))
    return holder[place + SPAN <= lengths[string]], bounds


def may_share_windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each of several distinct strings can have a window in common with another.

    ``anchor`` is the place of each string's anchor within it. Equal windows have
    it at the same place, and at least half of their other bytes on one side.
    """
    side, shared = (SPAN - ANCHOR) // 2, np.zeros(len(starts), bool)
    at = starts + anchor
    for before, after in ((side, ANCHOR), (0, ANCHOR + side)):
        has = np.flatnonzero((anchor >= before) & (anchor + after <= lengths))
        _, group, count = np.unique(span_hashes(data, at[has] - before, at[has] + after), return_inverse=True, return_counts=True)
        shared[has] |= count[group] > 1
    return shared


_RUNS = "block int, part int, hashes array<long>, starts array<long>, ends array<long>, holders array<long>"


def _find_holders(table: pa.Table) -> pa.Table:
    """Merge one collection's strings and tell each block who held the windows of its strings first."""
    (anchor, row), (hashes, _), (low, _), (high, _), (lengths, _), (places, _) = (
        _flat(table[c]) for c in ("anchors", "hashes", "low", "high", "lengths", "places")
    )
    data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    lengths, starts = lengths.astype(np.int64), np.cumsum(lengths, dtype=np.int64) - lengths
    # Blocks may send the same string: it is merged once, for the smallest doc_id of all.
    order = np.lexsort((hashes, anchor))
    new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (anchor[order][1:] != anchor[order][:-1]))
    at = np.flatnonzero(new)
    distinct, least = order[at], np.minimum.reduceat(low[order], at)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    # A string that shares no window is its own transform, with no other to merge.
    several = np.flatnonzero(may_share_windows(data, starts[distinct], lengths[distinct], places[distinct]))
    windows = lengths[distinct] - SPAN + 1
    bounds = np.append(0, np.cumsum(windows))
    holder = np.repeat(least, windows)
    if len(several):
        pick = distinct[several]
        sizes = lengths[pick]
        place = np.repeat(starts[pick] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        merged, _ = first_holders(data[place], sizes, least[several])
        many = windows[several]
        holder[np.repeat(bounds[several] - (np.cumsum(many) - many), many) + np.arange(many.sum())] = merged
    # Runs of windows with one holder, for each string that was sent.
    change = np.append(True, holder[1:] != holder[:-1])
    change[bounds[:-1]] = True
    run = np.flatnonzero(change)
    owner = np.searchsorted(bounds, run, side="right") - 1
    run_end = np.append(run[1:], len(holder))
    first_run = np.searchsorted(owner, np.arange(len(distinct) + 1))
    per = np.diff(first_run)[which]
    sent = np.repeat(np.arange(len(which)), per)
    runs = np.repeat(first_run[which] - (np.cumsum(per) - per), per) + np.arange(per.sum())
    useful = holder[run[runs]] < high[sent]
    sent, runs = sent[useful], runs[useful]
    cuts = np.append(0, np.cumsum(np.bincount(row[sent], minlength=len(table))))
    offset = bounds[owner[runs]]
    arrays = _lists(
        table["block"].to_numpy(),
        table["part"].to_numpy(),
        (hashes[sent], cuts),
        (run[runs] - offset, cuts),
        (run_end[runs] - offset, cuts),
        (holder[run[runs]], cuts),
    )
    return pa.Table.from_arrays(arrays, ["block", "part", "hashes", "starts", "ends", "holders"])


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"


def _remove(keep_text: bool):
    """Cut the passages whose first holder is an earlier document out of a block's texts."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        hashes, starts, ends, holders = (
            (_flat(answers[c])[0] if len(answers) else np.zeros(0, np.int64)) for c in ("hashes", "starts", "ends", "holders")
        )
        order = np.argsort(hashes.view(np.uint64), kind="stable")
        known, starts, ends, holders = hashes[order].view(np.uint64), starts[order], ends[order], holders[order]
        for ids, data, offsets, (text, first, last, _, _) in _strings_of(table) if len(table) else ():
            cover = np.zeros(len(data) + 1, np.int64)
            if len(known) and len(text):
                own = span_hashes(data, first, last + SPAN)
                lo, hi = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
                string = np.repeat(np.arange(len(own)), hi - lo)
                answer = np.repeat(lo - (np.cumsum(hi - lo) - (hi - lo)), hi - lo) + np.arange((hi - lo).sum())
                earlier = holders[answer] < ids[text[string]]
                string, answer = string[earlier], answer[earlier]
                np.add.at(cover, first[string] + starts[answer], 1)
                np.add.at(cover, first[string] + ends[answer] - 1 + SPAN, -1)
            gone = np.cumsum(cover[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            whole = offsets[:-1][offsets[:-1] < offsets[1:]]
            begins[whole] = gone[whole]
            removed, spans = (np.append(0, np.cumsum(x)) for x in (gone, begins))
            kept, left = data[~gone].tobytes(), offsets - removed[offsets]
            texts = [kept[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(ids),
                        "n_bytes": np.diff(offsets),
                        "n_removed": np.diff(removed[offsets]),
                        "n_spans": np.diff(spans[offsets]),
                        "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                        "text": pa.array([t.decode("utf-8", "replace") if keep_text else None for t in texts], pa.string()),
                    }
                )
            )
        return pa.concat_tables(out) if out else pa.table({f.split()[0]: pa.array([], t) for f, t in zip(_RESULT.split(", "), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)})

    return run


def remove_repeated_spans(docs: DataFrame, *, keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a ``SPAN``-byte string that also starts in a document with a smaller doc_id.

    Strings are judged on the texts as given, and matches may overlap. Returns
    ``doc_id``, ``n_bytes`` (of the whole text), ``n_removed``, ``n_spans``
    (unbroken stretches removed), ``kept_sha256`` (of the remaining bytes) and
    ``text`` (what remains, or null without ``keep_text``; a character cut in
    half becomes a replacement mark).

    Null and empty texts, and those shorter than ``SPAN`` bytes, lose nothing. A
    null doc_id counts as the smallest. Rows that repeat a doc_id are one
    document: they lose nothing to each other and give one row each.
    """
    rows = documents_of(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    blocked = rows.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")
    texts = blocked.groupBy("block")
    anchors = texts.applyInArrow(_post_anchors(blocks), _KEYS)
    shared = anchors.groupBy("part").applyInArrow(_shared_anchors, _KEYS)
    strings = texts.cogroup(shared.groupBy("block")).applyInArrow(_send_strings(blocks), _STRINGS)
    holders = strings.groupBy("part").applyInArrow(_find_holders, _RUNS)
    left = texts.cogroup(holders.groupBy("block")).applyInArrow(_remove(keep_text), _RESULT)
    return left.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
