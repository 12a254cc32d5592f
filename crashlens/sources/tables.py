"""Reading, validating and de-duplicating the raw crash tables.

Tables are read by column name, never by position, with every column they
carry. De-duplication compares every column (NULL equal to NULL), so rows
that differ only in a column no analysis reads still count separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.sinks import CSV_DIALECT

CRASH_TABLES = ("units", "persons", "charges", "damages", "endorsements", "restrictions")

# Columns the analyses read, per table; a load fails before any analysis
# when one of them is absent.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "units": (
        "CRASH_ID",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "VEH_COLOR_ID",
        "VEH_LIC_STATE_ID",
        "TOT_INJRY_CNT",
        "DEATH_CNT",
        "CONTRIB_FACTR_1_ID",
        "CONTRIB_FACTR_2_ID",
        "CONTRIB_FACTR_P1_ID",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
        "FIN_RESP_TYPE_ID",
    ),
    "persons": (
        "CRASH_ID",
        "PRSN_INJRY_SEV_ID",
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "DRVR_LIC_STATE_ID",
        "DRVR_LIC_TYPE_ID",
        "DRVR_ZIP",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID",),
    "restrictions": ("CRASH_ID",),
}


class MissingColumnsError(ValueError):
    """Raised when a raw table lacks a column the analyses read."""


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder holding one file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with all its columns.

    CSV files are read with their header, every column as a nullable string. An
    empty field becomes NULL, while ``""`` is empty text and ``NA`` stays text.
    Quoted values may hold commas, doubled quotes and line breaks, so one task
    reads a whole file; a large extract should come as a folder of files. Parquet
    and ORC keep the stored types. A declared ``schema`` is applied by column name.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # With the default mark for NULL, which is empty text, Spark would read "" as NULL too.
        df = reader.options(**CSV_DIALECT, nullValue="\0").load(path)
        if schema is not None:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return df
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV file (or folder) with every column as a nullable string."""
    return read_table(spark, path, "csv")


def read_tables_at(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read each named table from its own path, such as ``{"units": "Data/Units_use.csv"}``."""
    return {name: read_table(spark, path, fmt) for name, path in paths.items()}


def read_tables(
    spark: SparkSession,
    tables_dir: str,
    names: Iterable[str] = CRASH_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named raw tables from a folder holding ``<name>.<fmt>`` each."""
    return {name: read_table(spark, table_path(tables_dir, name, fmt), fmt) for name in names}


def missing_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """``(table_name, column_name)`` for every required column a table lacks.

    Only schemas are inspected; no data is read. Column names match exactly.
    """
    missing = []
    for name in CRASH_TABLES:
        if name not in tables:
            continue
        present = set(tables[name].columns)
        missing.extend((name, column) for column in REQUIRED_COLUMNS[name] if column not in present)
    return missing


def check_required_columns(tables: Mapping[str, DataFrame]) -> None:
    """Fail, naming the table and column, when a required column is absent."""
    missing = missing_columns(tables)
    if missing:
        listed = ", ".join(f"{table}.{column}" for table, column in missing)
        raise MissingColumnsError(f"required columns missing: {listed}")


def missing_columns_frame(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The missing required columns as a DataFrame; empty when the load may proceed."""
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField("column_name", T.StringType(), False)]
    )
    return spark.createDataFrame(missing_columns(tables), schema)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; NULL equals NULL.

    Spark plans this as a hash aggregate over all columns with a map-side
    partial aggregate, so repeats are dropped before the shuffle and the
    shuffle key is the whole row, which spreads a hot crash id evenly.
    """
    return df.distinct()


@dataclass(frozen=True)
class CrashTables:
    """The de-duplicated crash tables; missing tables are ``None``."""

    units: DataFrame | None = None
    persons: DataFrame | None = None
    charges: DataFrame | None = None
    damages: DataFrame | None = None
    endorsements: DataFrame | None = None
    restrictions: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CRASH_TABLES if getattr(self, name) is not None}


def deduplicate_tables(raw: Mapping[str, DataFrame]) -> CrashTables:
    """Check required columns, then reduce every table to its distinct rows."""
    check_required_columns(raw)
    return CrashTables(**{name: distinct_rows(df) for name, df in raw.items() if name in CRASH_TABLES})


def load_crash_tables(
    spark: SparkSession,
    tables_dir: str,
    names: Iterable[str] = CRASH_TABLES,
    fmt: str = "parquet",
) -> CrashTables:
    """Read the named tables, check their required columns and de-duplicate them."""
    return deduplicate_tables(read_tables(spark, tables_dir, names, fmt))


def load_tables(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> CrashTables:
    """Read each named table from its own path, check required columns and de-duplicate."""
    return deduplicate_tables(read_tables_at(spark, paths, fmt))


def load_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows_read`` and ``rows_kept``.

    Each table is aggregated once by its whole row: the number of groups is
    the distinct row count and the sum of group sizes the rows read.
    """
    check_required_columns(raw)
    parts = []
    for name in CRASH_TABLES:
        if name not in raw:
            continue
        df = raw[name]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_read"),
                F.count(F.lit(1)).cast("long").alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL for :func:`load_report` (DuckDB, raw tables as views).
LOAD_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {name}) AS rows_read, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {name})) AS rows_kept"
    for name in CRASH_TABLES
)
