"""Counting join products without building them.

Several analyses count every pair (or triple) of rows that share a crash id.
One crash may hold a large share of all units, so materialising the pairs
would put a quadratic number of rows into one task. Instead each side is
first counted per (crash id, attribute values) -- a partial aggregate that
collapses the hot crash map-side -- and the per-crash counts are multiplied.
The join then sees at most one row per crash and attribute combination.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_counts(
    sides: Sequence[tuple[DataFrame, Sequence[str]] | tuple[DataFrame, Sequence[str], str]],
    on: str | Sequence[str] = "CRASH_ID",
    *,
    counted_when: Column | None = None,
    measure_col: str = "measure",
) -> DataFrame:
    """Number of row combinations per attribute group across joined sides.

    ``sides`` lists ``(frame, attribute columns)`` or ``(frame, attribute
    columns, weight column)``; rows of the sides combine when their ``on``
    columns are equal and not NULL. A weighted side stands for ``weight``
    rows each, as when it already holds counts. The result has one row
    per attribute combination present among the combinations, with
    ``measure`` the number of combinations; when ``counted_when`` is given,
    only combinations satisfying it (an expression over attribute columns)
    count, and other groups stay with measure 0.
    """
    keys = [on] if isinstance(on, str) else list(on)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counted = []
    attributes: list[str] = []
    for i, side in enumerate(sides):
        df, by = side[0], list(side[1])
        weight = side[2] if len(side) > 2 else None
        attributes.extend(by)
        rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
        counted.append(df.where(not_null).groupBy(*keys, *by).agg(rows.alias(f"_n{i}")))
    joined = reduce(lambda left, right: left.join(right, keys), counted)
    product = reduce(lambda a, b: a * b, [F.col(f"_n{i}") for i in range(len(sides))])
    if counted_when is not None:
        product = F.when(counted_when, product).otherwise(F.lit(0))
    return joined.groupBy(*attributes).agg(F.sum(product).cast("long").alias(measure_col))
