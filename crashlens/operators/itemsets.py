"""Frequent sets of items that occur together in many baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.sinks import stored


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """Every set of items that at least ``least`` baskets hold, with its exact number of baskets.

    ``baskets`` has ``items``, an array of distinct strings, and ``n``, how many
    baskets have exactly these. Returns ``items`` (in code-point order) and ``n``.

    Sets grow by one item at a time. Each basket keeps, for every frequent set in
    it, the items that come after that set, and only those extend it. A set that is
    too rare is dropped before it grows, so no basket lists all of its subsets.
    Baskets that have the same items left are counted as one.
    """
    single = baskets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    single = stored(single, "frequent-items")
    held = baskets.select(F.monotonically_increasing_id().alias("basket"), "items", "n")
    held = stored(held, "baskets").select("basket", "n", F.explode("items").alias("item"))
    held = held.join(single.select("item"), "item", "left_semi").groupBy("basket", "n").agg(F.sort_array(F.collect_list("item")).alias("rest"))
    still = held.groupBy("rest").agg(F.sum("n").alias("n")).select(F.array().cast("array<string>").alias("items"), "rest", "n")
    found = []
    while True:
        still = stored(still, "open-baskets")
        longer = still.select("items", "rest", "n", F.posexplode("rest").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n"
        )
        frequent = stored(longer.groupBy("items").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "frequent-sets")
        if frequent.isEmpty():
            break
        found.append(frequent)
        still = longer.where(F.size("rest") > 0).join(frequent.select("items"), "items", "left_semi")
        still = still.groupBy("items", "rest").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, found) if found else baskets.select("items", "n").limit(0)
