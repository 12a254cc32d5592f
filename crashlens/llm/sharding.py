"""Placing documents in shards by a hierarchical weighted hash tree.

Shards sit in racks, and racks in regions. A document descends from the top:
at each level every child draws a number from a hash of the document and the
child, scaled by the weight below that child, and the best draw wins. A child
is chosen in proportion to its weight, and when a weight changes, documents
move only into a subtree that grew or out of one that shrank. A shard added as
a region of its own therefore takes documents only into itself.

A placement needs nothing but the document's id and the tree. No table is
looked up and no row waits for another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.llm.common import documents_of

#: Regions, each a list of racks, each a list of (shard, weight).
Tree = Sequence[Sequence[Sequence[tuple[int, float]]]]

#: Rows that share one numbering task, on average.
ROWS_PER_BLOCK = 50_000


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> Tree:
    """Shards 0 .. ``shards - 1`` of weight 1, filled into racks and regions in order."""
    racks = [
        [(s, 1.0) for s in range(first, min(first + shards_per_rack, shards))]
        for first in range(0, shards, shards_per_rack)
    ]
    return [racks[first : first + racks_per_region] for first in range(0, len(racks), racks_per_region)]


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own."""
    return [*tree, [[(shard, weight)]]]


def _weight(node) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(_weight, node))


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with the given rate; the smallest of several wins in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def place(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that ``key`` descends to in ``tree``. Subtrees without weight take nothing."""
    children = [(f"{path}/{i}", node) for i, node in enumerate(tree) if _weight(node) > 0]
    if not children:
        raise ValueError("a tree needs a shard with a positive weight")
    below = [F.lit(node[0]) if isinstance(node, tuple) else place(key, node, name) for name, node in children]
    if len(children) == 1:
        return below[0]
    draws = [F.struct(_draw(key, name, _weight(node)).alias("d"), F.lit(i).alias("i")) for i, (name, node) in enumerate(children)]
    chosen = F.array_min(F.array(*draws))["i"]
    out = F.when(chosen == 0, below[0])
    for i in range(1, len(below)):
        out = out.when(chosen == i, below[i])
    return out


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Give every document a shard and a place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and
    ``grown_shard`` (the shard under the tree ``grown``; null without one).

    A null text is an empty one. A null doc_id is placed like any other value.
    Repeated rows share a shard and get slots of their own.
    """
    raw = F.col("text").cast("binary")
    id_or_none = F.coalesce("doc_id", F.lit(-(2**63)))
    rows = documents_of(docs).select(
        "doc_id",
        (F.octet_length("text") + F.lit(1)).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        place(id_or_none, tree).cast("int").alias("shard"),
        (place(id_or_none, grown) if grown is not None else F.lit(None)).cast("int").alias("grown_shard"),
    )
    # A shard may hold billions of rows, so it is numbered in blocks: each block
    # numbers its own rows and starts after the rows of the blocks before it.
    shards = sum(len(rack) for region in tree for rack in region)
    blocks = docs.count() // (shards * ROWS_PER_BLOCK) + 1
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    block = F.pmod(F.xxhash64(F.lit(blocks), id_or_none), F.lit(blocks)).cast("int")
    counts = ids.groupBy(place(id_or_none, tree).cast("int").alias("shard"), block.alias("block")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("block", block)
        .withColumn("row", F.row_number().over(numbered))
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row") - 1).cast("long").alias("slot"), "grown_shard")
    )


def with_shard(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` with one more column, ``shard``; it replaces a column of that name."""
    return docs.withColumn("shard", place(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), tree).cast("int"))
