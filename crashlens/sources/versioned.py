"""A stored table that answers with the latest version of each key.

A merge reduces its new rows to the latest version of each key and appends
them as one more part, so its cost follows the new rows and not the table.
Reading resolves versions across parts. Every ``compact_every`` parts a merge
also writes all resolved rows as a full part, and reads start from the last
full one.

Parts are never changed. A part counts only once Spark has marked it complete,
so a merge that stops midway leaves the table as it was and can be repeated.
Merging the same rows again changes nothing, and an older version that arrives
later never replaces a newer one. One merge runs at a time. Parts before the
last full one are no longer read and may be deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.operators.versions import latest_versions
from crashlens.sources.sinks import list_folder, path_exists

COMPACT_EVERY = 16

_FULL = "-full"


def _parts(spark: SparkSession, path: str) -> list[str]:
    """Names of all parts in order, complete or not."""
    return sorted(name for name in list_folder(spark, path) if name.startswith("part-"))


def _current(spark: SparkSession, path: str) -> list[str]:
    """The complete parts that make up the table: the last full one and all after it."""
    complete = [name for name in _parts(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
    full = [i for i, name in enumerate(complete) if name.endswith(_FULL)]
    return complete[full[-1] :] if full else complete


def merge_latest_versions(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    version_col: str = "REPORTED_AT",
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Merge ``updates`` into the latest-version table at ``path``."""

    def next_part(suffix: str = "") -> str:
        last = _parts(spark, path)[-1:] or ["part-0000000000"]
        return f"{path}/part-{int(last[0].split('-')[1]) + 1:010d}{suffix}"

    latest_versions(updates, keys, version_col).write.parquet(next_part())
    if len(_current(spark, path)) > compact_every:
        whole = read_latest_versions(spark, path, keys, updates.schema, version_col)
        whole.write.parquet(next_part(_FULL))


def read_latest_versions(
    spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, version_col: str = "REPORTED_AT"
) -> DataFrame:
    """The latest version of each key; no rows when nothing has been merged yet."""
    parts = [f"{path}/{name}" for name in _current(spark, path)]
    if not parts:
        return spark.createDataFrame([], schema)
    return latest_versions(spark.read.schema(schema).parquet(*parts), keys, version_col)
