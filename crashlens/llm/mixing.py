"""Mixing sources to target token shares by entropy balancing.

Among all document rates that give every source its target number of tokens,
entropy balancing takes those closest to 1 in relative entropy. Here a rate is
also bounded by ``most`` copies, which turns the entropy into that of a
bounded choice. The convex dual has one multiplier for each source, and the
rates are exponential tilts by document size::

    rate(size) = most / (1 + (most - 1) * exp(-multiplier * size))        (1 at 0, below most)

Meeting a target this way changes the fewest documents: a source that must
shrink gives up long texts first, and one that must grow repeats them. Newton's
method finds the multipliers. Each step is one aggregate over the counts of
documents by source and size, which are far fewer than the documents. Rates then
become whole copies, with the rounding error carried from each document to the
next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import stored
from crashlens.operators.ranking import rank_rows

#: Newton's method ends once every source is this close to its target, relative to the target.
CLOSE = 1e-7

#: More steps than the bracket around a multiplier ever needs; some five are usual.
NEWTON_STEPS = 100

#: Columns that identify a source; a null one has an empty name and the flag.
SOURCE = ["name", "nameless"]

#: Rows that are rounded together, on average.
ROWS_PER_BLOCK = 2_000


def token_count(text: Column) -> Column:
    """Number of words: runs of characters other than white space."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.octet_length(F.translate(words, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Target tokens of each source.

    ``sizes`` has ``source``, ``tokens`` and ``weight``. All tokens together are
    shared by weight. A target stops at ``most`` times its source's tokens, and
    what it leaves is shared again among the others, until none is above.
    Each pass is one aggregate over the table of sources.
    """
    cap = F.col("tokens") * F.lit(most)
    total = float(sizes.agg(F.sum("tokens")).first()[0] or 0)
    rate = 0.0  # tokens per unit of weight; it only ever rises, so a capped source stays capped
    while True:
        capped = cap <= F.col("weight") * F.lit(rate)
        row = sizes.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)).alias("full"),
            F.sum(F.when(~capped, F.col("weight")).otherwise(0.0)).alias("weight"),
        ).first()
        if not row["weight"]:
            break
        higher = (total - row["full"]) / row["weight"]
        if higher <= rate * (1 + 1e-15):
            break
        rate = higher
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(rate)))


def tilted_rate(size: Column, multiplier: Column, most: float) -> Column:
    """The rate of a document of ``size`` words; 0 without words."""
    return F.when(size > 0, F.lit(most) / (1 + F.lit(most - 1) * F.exp(-multiplier * size))).otherwise(0.0)


def solve_dual(counts: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """The multiplier of each source at which its documents' tilted sizes add up to its target.

    ``counts`` has the source's columns, ``size`` and ``rows``; ``sources`` has
    ``tokens`` and ``target``, and comes back with ``multiplier``. The tokens
    taken rise with the multiplier from 0 to ``most`` times the source's own, so
    the steps compare log-odds within that range, where the curve is nearly
    straight. A step that leaves the bracket known so far is halved or doubled
    instead. A target at either end has an infinite multiplier.
    """
    top = F.col("tokens") * F.lit(most)
    infinite = F.lit(float("inf"))
    edge = F.when(F.col("target") >= top * (1 - 1e-9), infinite).when(F.col("target") <= 0, -infinite)
    sources = sources.withColumns(
        {"multiplier": F.coalesce(edge, F.lit(0.0)), "low": -infinite, "high": infinite, "open": edge.isNull()}
    )
    settled, moving = sources.where("NOT open"), sources.where("open")
    rate = tilted_rate(F.col("size"), F.col("multiplier"), most)
    words = F.col("size") * F.col("rows")
    m, low, high = F.col("multiplier"), F.col("low"), F.col("high")
    for _ in range(NEWTON_STEPS):
        sums = (
            counts.join(moving.select(*SOURCE, "multiplier"), SOURCE)
            .groupBy(*SOURCE)
            .agg(F.sum(words * rate).alias("taken"), F.sum(words * F.col("size") * rate * (1 - rate / F.lit(most))).alias("slope"))
        )
        # Where the curve has gone flat a division has no result, and the bracket decides.
        log_odds = F.log(F.col("target") / (top - F.col("target"))) - F.log(F.try_divide("taken", top - F.col("taken")))
        newton = m + F.try_divide(log_odds * F.col("taken") * (1 - F.col("taken") / top), F.col("slope"))
        inside = (newton > low) & (newton < high)
        beyond = F.when(low == -infinite, high * 2 - 1 / F.col("tokens")).when(high == infinite, low * 2 + 1 / F.col("tokens"))
        close = F.abs(F.col("taken") - F.col("target")) <= F.col("target") * F.lit(CLOSE)
        moving = stored(
            moving.join(sums, SOURCE)
            .withColumns(
                {
                    "open": ~close,
                    "low": F.when(F.col("taken") < F.col("target"), m).otherwise(low),
                    "high": F.when(F.col("taken") >= F.col("target"), m).otherwise(high),
                }
            )
            .withColumn("multiplier", F.when(close, m).when(inside, newton).otherwise(F.coalesce(beyond, (low + high) / 2)))
            .select(sources.columns),
            "source-multipliers",
        )
        if moving.where("open").isEmpty():
            break
    return settled.unionByName(moving).drop("low", "high", "open")


def _round_block(most: float) -> Callable[[pa.Table], pa.Table]:
    """Turn the rates of some documents into whole copies, ``most`` at the most.

    Longest first, each document takes the whole copies next below or above its
    rate, whichever brings the words taken so far closer to the words due. A
    second pass, longest first again, gives or takes one copy of every document
    that is no longer than what is still missing or too much.
    """

    def run(table: pa.Table) -> pa.Table:
        size, rate = table["size"].to_numpy().astype(float), table["rate"].to_numpy()
        order = np.lexsort((table["spread"].to_numpy(), -size))
        order = order[size[order] > 0]
        copies, owed = np.zeros(len(size), np.int32), 0.0
        for i in order:
            owed += size[i] * rate[i]
            whole = math.floor(rate[i])
            more = owed - whole * size[i] >= size[i] / 2 and rate[i] > whole and whole + 1 <= most
            copies[i] = whole + more
            owed -= size[i] * copies[i]
        for i in order:
            change = 1 if owed > 0 else -1
            if size[i] <= abs(owed) and 0 <= copies[i] + change <= most:
                copies[i] += change
                owed -= size[i] * change
        return table.select(["doc", "size", "tokens", "target", "rate"]).append_column("copies", pa.array(copies))

    return run


def mix_sources(
    docs: DataFrame, *, keep: Sequence[str] | None = None, weights: Sequence[float] = (1.0, 2.0, 3.0), most: float = 3.0
) -> DataFrame:
    """Give every document a number of copies so that sources meet their target shares.

    Sources in code-point order, null last, take ``weights`` in turn. Returns
    ``doc`` (a struct of the columns ``keep``, or of all, so that no names
    clash), ``size`` (words), ``source_size``, ``target``, ``rate`` and ``copies``.

    A null text has size 0, a null source is a source of its own, and texts
    without words get 0 copies. The result depends only on the rows: reruns
    agree. Repeated rows are documents of their own.
    """
    if most <= 1:
        raise ValueError("most must be above 1")
    # Null sources join like others through a flag and an empty name.
    named = docs.select(
        F.struct(*(keep or docs.columns)).alias("doc"),
        token_count(F.col("text")).alias("size"),
        F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("nameless"),
        F.xxhash64("doc_id", "text").alias("spread"),
    )
    counts = stored(named.groupBy(*SOURCE, "size").agg(F.count("*").alias("rows")), "source-sizes")
    tokens = counts.groupBy(*SOURCE).agg(F.sum(F.col("size") * F.col("rows")).alias("tokens"), F.sum("rows").alias("rows"))
    in_order = tokens.withColumns({"order": F.when(~F.col("nameless"), F.col("name")), "same": F.lit(0)})
    ranked = rank_rows(in_order, "same", "order")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")
    sources = stored(ranked.select(*SOURCE, "tokens", "rows", F.element_at(cycle, turn).alias("weight")), "source-weights")
    solved = solve_dual(counts, stored(source_targets(sources, most), "source-targets"), most)
    blocks = F.ceil(F.col("rows") / ROWS_PER_BLOCK).cast("long").alias("blocks")
    rated = (
        named.join(solved.select(*SOURCE, "tokens", "target", "multiplier", blocks), SOURCE)
        .withColumn("block", F.pmod("spread", "blocks"))
        .withColumn("rate", tilted_rate(F.col("size"), F.col("multiplier"), most))
        .select(*SOURCE, "block", "doc", "size", "spread", "tokens", "target", "rate")
    )
    # A source of any size is rounded in blocks, so no task gathers a whole one.
    schema = f"doc {rated.schema['doc'].dataType.simpleString()}, size long, tokens long, target double, rate double, copies int"
    return rated.groupBy(*SOURCE, "block").applyInArrow(_round_block(most), schema).withColumnRenamed("tokens", "source_size")


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every document of :func:`mix_sources`, repeated by its copies."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
