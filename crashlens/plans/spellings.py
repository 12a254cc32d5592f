"""Settling on one spelling for labels that differ only in case or outer spaces."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.sinks import stored
from crashlens.sources.tables import distinct_rows, table_path


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema.fields if isinstance(field.dataType, T.StringType)]


def odd_spellings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that is not the standard spelling of its label, in all text columns of all tables.

    Two values of a column spell the same label if they are equal without outer
    spaces and in upper case. The standard is the one that most distinct rows of
    the table hold, in a tie the first in code-point order. Returns ``table_name``,
    ``column_name``, ``value``, ``standard_value`` and ``n_rows`` (distinct rows with
    ``value``). NULL is no spelling.
    """
    counts = []
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in _text_columns(df)])
        found = distinct_rows(df).select(F.explode(cells).alias("cell")).select("cell.*").where("value IS NOT NULL")
        counted = found.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
        counts.append(counted.select(F.lit(name).alias("table_name"), "*"))
    label = [F.col("table_name"), F.col("column_name"), F.upper(F.trim("value")).alias("label")]
    counted = stored(reduce(DataFrame.unionByName, counts).select(*label, "value", "n_rows"), "spellings")
    keys = ["table_name", "column_name", "label"]
    best = F.min(F.struct(-F.col("n_rows"), F.col("value")))["value"].alias("standard_value")
    standards = counted.groupBy(*keys).agg(best, F.count("*").alias("spellings")).where("spellings > 1").drop("spellings")
    odd = counted.join(standards, keys).where("value != standard_value")
    return odd.select("table_name", "column_name", "value", "standard_value", "n_rows")


def with_standard_spellings(df: DataFrame, odd: DataFrame) -> DataFrame:
    """Every row of ``df``, with each value that ``odd`` lists for its column replaced by the standard one.

    ``odd`` has ``column_name``, ``value`` and ``standard_value``. Spark broadcasts
    each column's list while it is small, so that all columns change in one pass.
    """
    fixed = df
    for row in odd.select("column_name").distinct().collect():  # at most one row a column
        column = row["column_name"]
        changes = odd.where(F.col("column_name") == column).select(F.col("value").alias("_odd"), F.col("standard_value").alias("_standard"))
        fixed = fixed.join(changes, F.col(column) == F.col("_odd"), "left")
        fixed = fixed.withColumn(column, F.coalesce("_standard", column)).drop("_odd", "_standard")
    return fixed.select(*df.columns)


def repair_spellings(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Store all ``tables`` in ``folder`` with standard spellings, and return :func:`odd_spellings`.

    The folder has the layout that the tables are read from. It must be a new
    place: nothing is replaced, and the source tables stay as they are.
    """
    odd = stored(odd_spellings(tables), "odd-spellings")

    def repair(name: str) -> None:
        with_standard_spellings(tables[name], odd.where(F.col("table_name") == name)).write.parquet(table_path(folder, name))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(repair, tables))
    return odd


_TEXT_COLUMNS = {
    "units": "UNIT_DESC_ID VEH_LIC_STATE_ID VIN VEH_MOD_YEAR VEH_COLOR_ID VEH_MAKE_ID VEH_MOD_ID VEH_BODY_STYL_ID FIN_RESP_TYPE_ID "
    "VEH_DMAG_SCL_1_ID VEH_DMAG_SCL_2_ID CONTRIB_FACTR_1_ID CONTRIB_FACTR_2_ID CONTRIB_FACTR_P1_ID TOT_INJRY_CNT DEATH_CNT",
    "persons": "PRSN_TYPE_ID PRSN_INJRY_SEV_ID PRSN_AGE PRSN_ETHNICITY_ID PRSN_GNDR_ID PRSN_ALC_RSLT_ID DRVR_LIC_TYPE_ID "
    "DRVR_LIC_STATE_ID DRVR_LIC_CLS_ID DRVR_ZIP TOT_INJRY_CNT DEATH_CNT",
    "charges": "CHARGE CITATION_NBR",
    "damages": "DAMAGED_PROPERTY",
    "endorsements": "DRVR_LIC_ENDORS_ID",
    "restrictions": "DRVR_LIC_RESTRIC_ID",
}

# Reference SQL for :func:`odd_spellings` (DuckDB, raw tables as views).
ODD_SPELLINGS_SQL = (
    "WITH counted AS ("
    + " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, count(*) AS n_rows "
        f"FROM (SELECT DISTINCT * FROM {table}) WHERE {column} IS NOT NULL GROUP BY {column}"
        for table, columns in _TEXT_COLUMNS.items()
        for column in columns.split()
    )
    + """), ranked AS (
    SELECT *, first_value(value) OVER (
        PARTITION BY table_name, column_name, upper(trim(value, ' ')) ORDER BY n_rows DESC, value
    ) AS standard_value FROM counted
)
SELECT table_name, column_name, value, standard_value, n_rows FROM ranked WHERE value <> standard_value"""
)
