"""When crashes happen and how late their records arrive.

Each crash's time is the earliest ``CRASH_TIME`` among its unit rows. Counts
are built per crash first (one row per crash on every side of a join), so a
crash with very many rows is collapsed by partial aggregates before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import utc_day
from crashlens.plans.approx import QUANTILE_ACCURACY
from crashlens.sources.sinks import stored

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
LATE_AFTER_HOURS = 720


def crash_times(units: DataFrame) -> DataFrame:
    """One row per crash: ``CRASH_ID`` and its earliest ``crash_time``."""
    return (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID")
        .agg(F.min("CRASH_TIME").alias("crash_time"))
    )


def utc_hour(c: str) -> F.Column:
    """Hour of day (0 to 23) of a timestamp in UTC."""
    return F.floor(F.pmod(F.unix_seconds(F.col(c)), F.lit(_SECONDS_PER_DAY)) / F.lit(_SECONDS_PER_HOUR)).cast("int")


def iso_weekday(c: str) -> F.Column:
    """ISO weekday (1 Monday to 7 Sunday) of a timestamp in UTC."""
    return (F.pmod(F.dayofweek(utc_day(c)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def crash_time_of_day_profile(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes, units and killed persons per UTC weekday and hour of crash time.

    Units are distinct (crash, unit number) pairs and killed persons distinct
    (crash, unit, person number) keys with a row recorded exactly ``KILLED``,
    so repeated and amended rows never add. Works on raw or de-duplicated
    tables.
    """
    per_crash = (
        units.where(F.col("CRASH_ID").isNotNull())
        .groupBy("CRASH_ID", "UNIT_NBR")
        .agg(F.min("CRASH_TIME").alias("t"))
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("units"), F.min("t").alias("crash_time"))
    )
    killed = (
        persons.where((F.col("PRSN_INJRY_SEV_ID") == "KILLED") & F.col("CRASH_ID").isNotNull())
        .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
        .distinct()
        .groupBy("CRASH_ID")
        .agg(F.count(F.lit(1)).alias("killed"))
    )
    crashes = per_crash.join(killed, "CRASH_ID", "left")
    return crashes.groupBy(
        iso_weekday("crash_time").alias("weekday"), utc_hour("crash_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_crashes"),
        F.sum("units").cast("long").alias("n_units"),
        F.coalesce(F.sum("killed"), F.lit(0)).cast("long").alias("n_killed"),
    )


def report_delay_profile(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """How late rows are filed after their crash, per table.

    For the distinct rows of units, persons and charges whose crash has a unit
    row: ``n_rows``, ``n_late`` (filed more than 720 hours after the crash),
    and the approximate median and 95th percentile of the delay in hours. The
    crash times are one row per crash, so each join meets at most one row per
    row of the table.
    """
    # Stored, so that the joins shuffle both of their sides and can split a crash with very many rows.
    times = stored(crash_times(units), "crash-times")
    parts = []
    for name, table in (("units", units), ("persons", persons), ("charges", charges)):
        delays = table.select("CRASH_ID", "REPORTED_AT").join(times, "CRASH_ID").select(
            ((F.unix_micros(F.col("REPORTED_AT")) - F.unix_micros(F.col("crash_time"))) / F.lit(3_600_000_000.0)).alias(
                "delay_hours"
            )
        )
        parts.append(
            delays.agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.count(F.when(F.col("delay_hours") > LATE_AFTER_HOURS, F.lit(1))).cast("long").alias("n_late"),
                F.percentile_approx("delay_hours", [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_late",
                F.col("q")[0].alias("median_delay_hours"),
                F.col("q")[1].alias("p95_delay_hours"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Reference SQL (DuckDB, raw tables registered as views under their names).
CRASH_TIME_OF_DAY_PROFILE_SQL = """
WITH per_crash AS (
  SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS units, min(CRASH_TIME) AS crash_time
  FROM units WHERE CRASH_ID IS NOT NULL GROUP BY CRASH_ID),
killed AS (
  SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS killed
  FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL GROUP BY CRASH_ID)
SELECT CAST(isodow(crash_time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(crash_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_crashes, CAST(sum(units) AS BIGINT) AS n_units,
       CAST(coalesce(sum(killed), 0) AS BIGINT) AS n_killed
FROM per_crash LEFT JOIN killed USING (CRASH_ID)
GROUP BY 1, 2
"""
