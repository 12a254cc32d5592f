"""Counting and summing operators shared by the analyses.

Each is one grouped aggregate with a map-side partial aggregate, so a value
or key holding a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def distinct_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row per distinct key; a NULL key is a value of its own."""
    key_list = [keys] if isinstance(keys, str) else list(keys)
    return df.select(*key_list).distinct()


def value_counts(
    df: DataFrame, column: str, by: str | Sequence[str] = (), measure_col: str = "measure"
) -> DataFrame:
    """Rows per value of ``column`` (within each ``by`` group); the NULL group counts 0.

    The count is of non-NULL values, so a NULL group appears with 0 and can
    never outrank a real value.
    """
    by_list = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by_list, column).agg(F.count(column).cast("long").alias(measure_col))


def sum_by(df: DataFrame, keys: str | Sequence[str], expr: Column, measure_col: str = "measure") -> DataFrame:
    """``expr`` summed per key, truncated toward zero to a long; NULL rows add nothing.

    A key with no non-NULL value gets NULL.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*key_list).agg(F.sum(expr).cast("long").alias(measure_col))


# Largest list, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def keep_top_values(df: DataFrame, column: str, ranked: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` value is among the rows of ``ranked``; NULL never matches.

    ``max_rows`` is a proven bound on the rows of ``ranked``, such as the
    cut-off of a top-10 ranking. The list is broadcast only when the bound is
    known and at most ``BROADCAST_MAX_ROWS``; otherwise the semi-join is left
    to Spark, which shuffles both sides.
    """
    values = ranked.select(column)
    if max_rows is not None and max_rows <= BROADCAST_MAX_ROWS:
        values = F.broadcast(values)
    return df.join(values, column, "left_semi")
