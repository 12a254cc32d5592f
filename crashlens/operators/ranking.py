"""Deterministic rankings: measure descending, then key ascending, NULL last.

Ties never share a rank, so every ranking is repeatable. Rankings that keep
only the first few rows use Spark's take-ordered plan, where every task keeps
its own top rows and only those reach the final merge. Rankings that keep
every row are numbered in a distributed way: the rows are range-partitioned
and sorted, and each partition adds the row count of the partitions before
it, so no single task ever sorts the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.sources.sinks import shared_dir

# Largest cut-off served by the take-ordered plan; beyond it a ranking is
# numbered in a distributed way and then filtered.
TAKE_ORDERED_MAX_ROWS = 10_000

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def ranking_order(measure: str, keys: str | Sequence[str]) -> list[Column]:
    """Sort order of a ranking: measure descending, then keys ascending, NULL last."""
    key_list = [keys] if isinstance(keys, str) else list(keys)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in key_list]


def rank_rows(
    df: DataFrame,
    measure: str,
    keys: str | Sequence[str],
    *,
    first: int = 1,
    last: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... by ``measure`` descending then ``keys`` ascending.

    NULL sorts last in both. ``keys`` must identify a row, so the order is
    total and the numbering repeatable. Keeps ranks ``first`` to ``last``
    inclusive (every rank from ``first`` when ``last`` is None). The rank
    column is a ``long``.
    """
    order = ranking_order(measure, keys)
    if last is not None and last <= TAKE_ORDERED_MAX_ROWS:
        if last < first:
            return df.limit(0).withColumn(rank_col, F.lit(None).cast("long"))
        top = df.orderBy(*order).limit(last)
        # At most `last` rows remain, already in one partition.
        ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        ranked = _rank_all(df, order, rank_col)
        if last is not None:
            ranked = ranked.where(F.col(rank_col) <= last)
    if first > 1:
        ranked = ranked.where(F.col(rank_col) >= first)
    return ranked


def _rank_all(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Number every row by ``order`` without moving all rows into one task.

    The range-partitioned, sorted rows are checkpointed to the shared folder so
    that the per-partition counts and the numbered rows come from the very same
    partitions, even when tasks are retried on other executors.
    """
    spark = df.sparkSession
    shared_dir(spark)
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    positioned = ordered.withColumn("_rank_pos", F.monotonically_increasing_id()).withColumn(
        "_rank_part", F.shiftright(F.col("_rank_pos"), _POSITION_BITS)
    )
    counts = positioned.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    # One row per partition, so the prefix sum runs over a bounded table.
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_rank_part").withColumn(
        rank_col,
        (F.col("_rank_offset") + F.col("_rank_pos").bitwiseAND(F.lit(_POSITION_MASK)) + F.lit(1)).cast("long"),
    )
    return numbered.drop("_rank_pos", "_rank_part", "_rank_offset")


def top_per_group(
    df: DataFrame,
    by: str | Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``.

    Spark applies the per-group limit before and after the shuffle, so each
    group's rows are cut down map-side.
    """
    by_list = [by] if isinstance(by, str) else list(by)
    window = Window.partitionBy(*by_list).orderBy(*order)
    name = rank_col or "_group_rank"
    ranked = df.withColumn(name, F.row_number().over(window).cast("long")).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)
