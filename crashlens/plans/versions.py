"""Amended records: latest versions, and what amendments changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import casualties, utc_month
from crashlens.operators.versions import latest_versions
from crashlens.plans.profiles import CASUALTIES_SQL

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


def latest_unit_versions(units: DataFrame) -> DataFrame:
    """The most recently reported row of each (crash, unit); raw or de-duplicated units."""
    return latest_versions(units, UNIT_KEY).select(*units.columns)


def latest_person_versions(persons: DataFrame) -> DataFrame:
    """The most recently reported row of each (crash, unit, person); NULL crash ids left out."""
    return latest_versions(persons.where(F.col("CRASH_ID").isNotNull()), PERSON_KEY).select(*persons.columns)


def amended_unit_changes(units: DataFrame) -> DataFrame:
    """Units with several distinct versions: how many, and which columns differ.

    ``changed_columns`` lists, sorted, the columns other than the key and
    ``REPORTED_AT`` holding more than one value (NULL being a value) across
    the versions. Pass de-duplicated units. Only keys with two or more
    versions, found first by a cheap count, are compared column by column.
    """
    key = list(UNIT_KEY)
    amended_keys = units.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    versions = units.join(amended_keys.select(*key), key, "left_semi")
    compared = sorted(c for c in units.columns if c not in (*key, "REPORTED_AT"))
    aggregates = [F.count(F.lit(1)).cast("long").alias("n_versions")]
    for i, c in enumerate(compared):
        aggregates.extend(
            [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_set{i}")]
        )
    per_key = versions.groupBy(*key).agg(*aggregates)
    names = []
    for i, c in enumerate(compared):
        # Two non-NULL values differ, or NULL sits beside a value.
        differs = (F.col(f"_lo{i}") != F.col(f"_hi{i}")) | (
            (F.col(f"_set{i}") > 0) & (F.col(f"_set{i}") < F.col("n_versions"))
        )
        names.append(F.when(differs, F.lit(c)))
    changed = F.filter(F.array(*names), lambda x: x.isNotNull())
    return per_key.select(*key, "n_versions", changed.alias("changed_columns"))


def _month_number(day: Column | str) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return (F.year(day) * 12 + F.month(day)).cast("int")


def casualty_reporting_triangle(units: DataFrame) -> DataFrame:
    """What was known of each crash month's casualties at the end of every later month.

    One row per ``crash_month`` (UTC, its first day) and ``age_months``, from 0
    up to the month of the latest report: ``n_units`` and ``casualties`` of the
    unit versions in force at the end of that month. The version in force is
    the latest reported by then; ties go to the later crash time, then to more
    casualties. It counts in the month of its own crash time, so an amended
    date moves the unit. A missing count adds nothing. Works on raw or
    de-duplicated units.

    Each version adds its unit when it comes into force and takes it away when
    the next one does, so the table is a running sum over small monthly totals.
    """
    version = F.struct(
        "REPORTED_AT", "CRASH_TIME", casualties().alias("casualties"), utc_month("CRASH_TIME").alias("crash_month")
    )
    per_month = units.groupBy(*UNIT_KEY, _month_number(utc_month("REPORTED_AT")).alias("since")).agg(F.max(version).alias("v"))
    # At most one row per unit and month of report meets here.
    until = F.lead("since").over(Window.partitionBy(*UNIT_KEY).orderBy("since"))
    in_force = per_month.select("since", until.alias("until"), "v.crash_month", F.coalesce("v.casualties", F.lit(0)).alias("c"))
    enters = F.struct(F.col("since").alias("at"), F.lit(1).alias("units"), F.col("c").alias("casualties"))
    leaves = F.struct(F.col("until").alias("at"), F.lit(-1).alias("units"), F.negative("c").alias("casualties"))
    changes = (
        in_force.select("crash_month", F.explode(F.array(enters, leaves)).alias("x"))
        .where("x.at IS NOT NULL AND crash_month IS NOT NULL")
        # Reports from before the crash month are known from its first month on.
        .groupBy("crash_month", F.greatest(F.col("x.at") - _month_number("crash_month"), F.lit(0)).alias("age_months"))
        .agg(F.sum("x.units").alias("units"), F.sum("x.casualties").alias("casualties"))
    )
    latest = units.agg(F.max(_month_number(utc_month("REPORTED_AT")))).first()[0]
    oldest = F.lit(latest).cast("int") - _month_number("crash_month")
    cells = (
        units.select(utc_month("CRASH_TIME").alias("crash_month"))
        .distinct()
        .where(oldest >= 0)
        .select("crash_month", F.explode(F.sequence(F.lit(0), oldest)).alias("age_months"))
    )
    so_far = Window.partitionBy("crash_month").orderBy("age_months")
    return cells.join(changes, ["crash_month", "age_months"], "left").select(
        "crash_month",
        "age_months",
        F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast("long").alias("n_units"),
        F.coalesce(F.sum("casualties").over(so_far), F.lit(0)).cast("long").alias("casualties"),
    )


# Reference SQL (DuckDB, raw units as a view): looks up every unit's version afresh for each month.
CASUALTY_REPORTING_TRIANGLE_SQL = f"""
WITH versions AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR, REPORTED_AT, CRASH_TIME, {CASUALTIES_SQL} AS c,
         CAST(date_trunc('month', CRASH_TIME AT TIME ZONE 'UTC') AS DATE) AS crash_month,
         CAST(date_trunc('month', REPORTED_AT AT TIME ZONE 'UTC') AS DATE) AS report_month
  FROM units),
months AS (
  SELECT CAST(unnest(generate_series(least(min(crash_month), min(report_month)), max(report_month), INTERVAL 1 MONTH))
              AS DATE) AS as_of
  FROM versions),
known AS (
  SELECT as_of, crash_month, c FROM months JOIN versions ON report_month <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, CRASH_ID, UNIT_NBR
                             ORDER BY REPORTED_AT DESC, CRASH_TIME DESC, c DESC NULLS LAST) = 1),
totals AS (SELECT as_of, crash_month, count(*) AS n, sum(c) AS c FROM known GROUP BY ALL)
SELECT m.crash_month, CAST(date_diff('month', m.crash_month, as_of) AS INTEGER) AS age_months,
       CAST(coalesce(n, 0) AS BIGINT) AS n_units, CAST(trunc(coalesce(c, 0)) AS BIGINT) AS casualties
FROM (SELECT DISTINCT crash_month FROM versions) m JOIN months ON as_of >= m.crash_month
LEFT JOIN totals USING (as_of, crash_month)
"""


def casualty_nowcast(triangle: DataFrame) -> DataFrame:
    """The final casualties of each crash month, estimated at the end of the latest crash month.

    ``triangle`` is the result of :func:`casualty_reporting_triangle`; pass it
    stored, as it is read several times. ``reported`` is what was known at that
    time, ``expected`` the estimate, and ``known_later`` the last known total.

    This is the chain-ladder estimate: totals of one age grow to the next age as
    they did over all months in which both were known by then. Without such a
    month, or if those totals are 0, they stay as they are.
    """
    age = F.max(_month_number("crash_month")).over(Window.partitionBy()) - _month_number("crash_month")
    known = triangle.withColumn("age_now", age).where("age_months <= age_now")
    following = F.lead("casualties").over(Window.partitionBy("crash_month").orderBy("age_months"))
    steps = known.withColumn("following", following).groupBy("age_months").agg(
        F.coalesce(F.try_divide(F.sum("following"), F.sum(F.when(F.col("following").isNotNull(), F.col("casualties")))), F.lit(1.0)).alias("growth")
    )
    # One row for each month of age, so one task can multiply them.
    rest = Window.orderBy(F.desc("age_months")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = steps.select(F.col("age_months").alias("age_now"), F.product("growth").over(rest).alias("growth"))
    reported = known.where("age_months = age_now").join(growth, "age_now")
    later = triangle.groupBy("crash_month").agg(F.max_by("casualties", "age_months").alias("known_later"))
    return reported.join(later, "crash_month").select(
        "crash_month", F.col("casualties").alias("reported"), (F.col("casualties") * F.col("growth")).alias("expected"), "known_later"
    )


# Reference SQL (DuckDB, raw units as a view). The compared columns of units.
_COMPARED_UNIT_COLUMNS = (
    "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "CRASH_TIME", "DEATH_CNT",
    "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT", "UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID",
    "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "VEH_LIC_STATE_ID", "VEH_MAKE_ID", "VEH_MOD_ID",
    "VEH_MOD_YEAR", "VIN",
)

AMENDED_UNIT_CHANGES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT) AS n_versions,
       list_filter([{", ".join(
           f"CASE WHEN count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) > 1 THEN '{c}' END"
           for c in _COMPARED_UNIT_COLUMNS)}], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT * FROM units)
GROUP BY CRASH_ID, UNIT_NBR
HAVING count(*) >= 2
"""
