"""Latest versions of amended records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str = "REPORTED_AT") -> DataFrame:
    """One whole row per key: a row with the greatest ``version_col``.

    Exact repeats collapse. Among different rows tied on the greatest value
    one is kept unaltered. Spark limits each key to one row on both sides of
    the shuffle, so a key with many versions is cut down map-side.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(version_col).desc_nulls_last())
    return df.withColumn("_version_rank", F.row_number().over(window)).where("_version_rank = 1").drop("_version_rank")
