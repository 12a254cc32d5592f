"""Reusable DataFrame operators: rankings, join-product counts, latest versions, components."""

from crashlens.operators.aggregates import count_rows, distinct_keys, keep_top_values, sum_by, value_counts
from crashlens.operators.components import connected_components
from crashlens.operators.pairs import product_counts
from crashlens.operators.ranking import rank_rows, ranking_order, top_per_group
from crashlens.operators.versions import latest_versions

__all__ = [
    "connected_components",
    "count_rows",
    "distinct_keys",
    "keep_top_values",
    "latest_versions",
    "product_counts",
    "rank_rows",
    "ranking_order",
    "sum_by",
    "top_per_group",
    "value_counts",
]
