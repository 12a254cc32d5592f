"""Data-quality checks: required columns, malformed counts, broken references, placeholders.

Inputs are the de-duplicated tables unless a docstring says otherwise.
Referential checks are anti-joins on the full record key (crash, unit and
person number), which spreads a crash with very many units over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import has_outer_space, is_unknown_marker, non_numeric
from crashlens.sources.tables import CRASH_TABLES, missing_columns_frame


def validate_required_columns(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every required column a raw table lacks; empty when the load may proceed.

    Reads schemas only. :func:`crashlens.sources.check_required_columns` raises
    on the same condition, which stops a run before any analysis.
    """
    return missing_columns_frame(spark, raw)


def malformed_casualty_counts(units: DataFrame) -> DataFrame:
    """Unit rows whose injury or death count is missing or not a number.

    ``problem`` names the bad column, or ``both``. Padded digits and decimals
    such as ``' 1'``, ``'0 '`` and ``'1.0'`` are numbers.
    """
    bad_injuries = non_numeric("TOT_INJRY_CNT")
    bad_deaths = non_numeric("DEATH_CNT")
    problem = (
        F.when(bad_injuries & bad_deaths, F.lit("both"))
        .when(bad_injuries, F.lit("TOT_INJRY_CNT"))
        .when(bad_deaths, F.lit("DEATH_CNT"))
    )
    return units.where(bad_injuries | bad_deaths).select(
        "CRASH_ID", "UNIT_NBR", "REPORTED_AT", "TOT_INJRY_CNT", "DEATH_CNT", problem.alias("problem")
    )


def persons_without_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows with no crash id, or with no unit row of the same crash and unit number."""
    unit_key = ["CRASH_ID", "UNIT_NBR"]
    columns = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "REPORTED_AT"]
    no_crash = persons.where(F.col("CRASH_ID").isNull()).select(*columns, F.lit("no crash id").alias("problem"))
    known_units = units.select(*unit_key).distinct()
    no_unit = (
        persons.where(F.col("CRASH_ID").isNotNull())
        .join(known_units, unit_key, "left_anti")
        .select(*columns, F.lit("no unit").alias("problem"))
    )
    return no_crash.unionByName(no_unit)


def charges_without_persons(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Charge rows with no person row of the same crash, unit and person number."""
    person_key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]
    known_persons = persons.where(F.col("CRASH_ID").isNotNull()).select(*person_key).distinct()
    return charges.join(known_persons, person_key, "left_anti").select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "REPORTED_AT"
    )


def _counter(test) -> F.Column:
    return F.count(F.when(test, F.lit(1))).cast("long")


def placeholder_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per string column of every table: NULLs, ``NA``, unknown markers and padded values.

    Each table is scanned once: all counters of all its string columns are
    one aggregate, whose single row is then unpivoted into one row per column.
    """
    profile_type = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("n_null", T.LongType()),
            T.StructField("n_na", T.LongType()),
            T.StructField("n_unknown", T.LongType()),
            T.StructField("n_padded", T.LongType()),
        ]
    )
    parts = []
    for name in CRASH_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue

        aggregates = [F.count(F.lit(1)).cast("long").alias("n_rows")]
        for i, c in enumerate(strings):
            value = F.col(c)
            aggregates.extend(
                [
                    _counter(value.isNull()).alias(f"_null_{i}"),
                    _counter(value == "NA").alias(f"_na_{i}"),
                    _counter(is_unknown_marker(value)).alias(f"_unknown_{i}"),
                    _counter(has_outer_space(value)).alias(f"_padded_{i}"),
                ]
            )
        row = df.agg(*aggregates)
        columns = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_null_{i}").alias("n_null"),
                    F.col(f"_na_{i}").alias("n_na"),
                    F.col(f"_unknown_{i}").alias("n_unknown"),
                    F.col(f"_padded_{i}").alias("n_padded"),
                ).cast(profile_type)
                for i, c in enumerate(strings)
            ]
        )
        parts.append(
            row.select(F.lit(name).alias("table_name"), "n_rows", F.explode(columns).alias("p")).select(
                "table_name",
                "p.column_name",
                "n_rows",
                "p.n_null",
                "p.n_na",
                "p.n_unknown",
                "p.n_padded",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views under their names)
# --------------------------------------------------------------------------

_NUMBER_PATTERN_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

MALFORMED_CASUALTY_COUNTS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, REPORTED_AT, TOT_INJRY_CNT, DEATH_CNT,
       CASE WHEN bad_i AND bad_d THEN 'both' WHEN bad_i THEN 'TOT_INJRY_CNT' ELSE 'DEATH_CNT' END AS problem
FROM (SELECT *, coalesce(NOT regexp_full_match(trim(TOT_INJRY_CNT), {_NUMBER_PATTERN_SQL}), true) AS bad_i,
                coalesce(NOT regexp_full_match(trim(DEATH_CNT), {_NUMBER_PATTERN_SQL}), true) AS bad_d
      FROM (SELECT DISTINCT * FROM units))
WHERE bad_i OR bad_d
"""

PERSONS_WITHOUT_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, REPORTED_AT,
       CASE WHEN CRASH_ID IS NULL THEN 'no crash id' ELSE 'no unit' END AS problem
FROM (SELECT DISTINCT * FROM persons) p
WHERE CRASH_ID IS NULL
   OR NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""

CHARGES_WITHOUT_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, REPORTED_AT
FROM (SELECT DISTINCT * FROM charges) c
WHERE NOT EXISTS (SELECT 1 FROM persons p
                  WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR)
"""

# The required columns as (table, column) rows, checked against the catalog.
VALIDATE_REQUIRED_COLUMNS_SQL = """
SELECT r.table_name, r.column_name
FROM (VALUES
  ('units', 'CRASH_ID'), ('units', 'VEH_BODY_STYL_ID'), ('units', 'VEH_MAKE_ID'), ('units', 'VEH_COLOR_ID'),
  ('units', 'VEH_LIC_STATE_ID'), ('units', 'TOT_INJRY_CNT'), ('units', 'DEATH_CNT'),
  ('units', 'CONTRIB_FACTR_1_ID'), ('units', 'CONTRIB_FACTR_2_ID'), ('units', 'CONTRIB_FACTR_P1_ID'),
  ('units', 'VEH_DMAG_SCL_1_ID'), ('units', 'VEH_DMAG_SCL_2_ID'), ('units', 'FIN_RESP_TYPE_ID'),
  ('persons', 'CRASH_ID'), ('persons', 'PRSN_INJRY_SEV_ID'), ('persons', 'PRSN_GNDR_ID'),
  ('persons', 'PRSN_ETHNICITY_ID'), ('persons', 'DRVR_LIC_STATE_ID'), ('persons', 'DRVR_LIC_TYPE_ID'),
  ('persons', 'DRVR_ZIP'), ('charges', 'CRASH_ID'), ('charges', 'CHARGE'), ('damages', 'CRASH_ID'),
  ('damages', 'DAMAGED_PROPERTY'), ('endorsements', 'CRASH_ID'), ('restrictions', 'CRASH_ID')
) AS r(table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = r.table_name AND c.column_name = r.column_name)
"""
