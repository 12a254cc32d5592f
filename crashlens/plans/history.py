"""Records beside their time: charges with the unit as it then stood, and bursts of crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import casualties, non_numeric
from crashlens.plans.versions import UNIT_KEY
from crashlens.sources.tables import distinct_rows

#: What of a unit's record is shown beside a charge; of versions reported together the greatest counts.
RECORD_COLUMNS = ("FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "TOT_INJRY_CNT")


def charges_with_unit_record(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Each distinct charge with its unit's version in force when the charge was filed.

    That is the version reported last, at the latest together with the charge.
    Adds its time as ``unit_reported_at`` and its ``RECORD_COLUMNS``; all are NULL
    if the unit had not been reported by then.

    Charges and versions are put in one order for each unit, and each charge takes
    the last version before it. No charge is paired with a version that it does
    not take, and a crash with very many units is spread over tasks by unit.
    """
    record = F.struct(F.col("REPORTED_AT").alias("unit_reported_at"), *RECORD_COLUMNS)
    versions = units.select(*UNIT_KEY, "REPORTED_AT", record.alias("record")).distinct()
    filed = distinct_rows(charges)
    filed = filed.select(*UNIT_KEY, "REPORTED_AT", F.struct(*filed.columns).alias("charge"))
    events = versions.unionByName(filed, allowMissingColumns=True)
    # Versions come before charges of the same time. Structs compare field by field, with NULL lowest.
    order = Window.partitionBy(*UNIT_KEY).orderBy("REPORTED_AT", F.col("charge").isNotNull(), "record")
    in_force = F.last("record", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return events.withColumn("in_force", in_force).where("charge IS NOT NULL").select("charge.*", "in_force.*")


# Reference SQL for :func:`charges_with_unit_record` (DuckDB, raw tables as views).
CHARGES_WITH_UNIT_RECORD_SQL = """
SELECT c.*, u.* FROM (SELECT DISTINCT * FROM charges) c LEFT JOIN LATERAL (
    SELECT REPORTED_AT AS unit_reported_at, FIN_RESP_TYPE_ID, VEH_DMAG_SCL_1_ID, TOT_INJRY_CNT FROM units
    WHERE units.CRASH_ID = c.CRASH_ID AND units.UNIT_NBR = c.UNIT_NBR AND units.REPORTED_AT <= c.REPORTED_AT
    ORDER BY REPORTED_AT DESC, FIN_RESP_TYPE_ID DESC NULLS LAST, VEH_DMAG_SCL_1_ID DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST
    LIMIT 1
) u ON TRUE
"""


def casualty_subtotals(units: DataFrame) -> DataFrame:
    """Units and casualties by make, body style and plate state, with every subtotal and the overall total.

    ``units`` holds distinct rows. ``by_make``, ``by_body_style`` and
    ``by_plate_state`` tell whether a row stands for one value of that column or for
    all, so that a real NULL and a subtotal differ. ``casualties`` is NULL where no
    unit has both counts. Units are counted by all three columns first, so the
    eight ways to group them expand these counts and not the table.
    """
    flags = {"by_make": "VEH_MAKE_ID", "by_body_style": "VEH_BODY_STYL_ID", "by_plate_state": "VEH_LIC_STATE_ID"}
    counts = units.groupBy(*flags.values()).agg(F.count("*").alias("n"), F.sum(casualties()).alias("sum"))
    total = F.sum("sum").cast("long").alias("casualties")
    given = [(F.grouping(column) == 0).alias(flag) for flag, column in flags.items()]
    return counts.cube(*flags.values()).agg(*given, F.sum("n").alias("n_units"), total).select(*flags, *flags.values(), "n_units", "casualties")


_COUNT = r"CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim({0}, ' ') AS DECIMAL(28,10)) END"

# Reference SQL for :func:`casualty_subtotals` (DuckDB, raw tables as views).
CASUALTY_SUBTOTALS_SQL = f"""
SELECT grouping(VEH_MAKE_ID) = 0 AS by_make, grouping(VEH_BODY_STYL_ID) = 0 AS by_body_style, grouping(VEH_LIC_STATE_ID) = 0 AS by_plate_state,
    VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_LIC_STATE_ID, count(*) AS n_units,
    CAST(trunc(sum({_COUNT.format("TOT_INJRY_CNT")} + {_COUNT.format("DEATH_CNT")})) AS BIGINT) AS casualties
FROM (SELECT DISTINCT * FROM units) GROUP BY CUBE (VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_LIC_STATE_ID)
"""


def _joined(runs: DataFrame, within: list[str], minutes: int) -> DataFrame:
    """Join runs (``first``, ``last``, ``n``) that follow each other within ``minutes``."""
    order = Window.partitionBy(*within).orderBy("first")
    near = F.col("first") <= F.lag("last").over(order) + F.make_dt_interval(mins=F.lit(minutes))
    numbered = runs.withColumn("begins", F.when(near, 0).otherwise(1)).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy(*within, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def crash_bursts_by_plate_state(units: DataFrame, minutes: int = 60) -> DataFrame:
    """Bursts in which vehicles from one plate state crash again within ``minutes`` each time.

    A crash happens at its earliest time and counts for every plate state in it,
    but for NULL and numbers. Returns ``VEH_LIC_STATE_ID``, ``burst_start``,
    ``burst_end`` and ``n_crashes`` for every longest run of two crashes or more.

    Crashes are joined into runs within each day first. What is left of a day are
    runs over ``minutes`` apart, few however many crashes there are, and joining
    those across midnight takes one task a state.
    """
    state = F.when(non_numeric("VEH_LIC_STATE_ID"), F.col("VEH_LIC_STATE_ID"))
    crashes = units.groupBy("CRASH_ID").agg(F.min("CRASH_TIME").alias("first"), F.collect_set(state).alias("states"))
    moments = crashes.select(F.explode("states").alias("VEH_LIC_STATE_ID"), "first").groupBy("VEH_LIC_STATE_ID", "first").agg(F.count("*").alias("n"))
    moments = moments.withColumn("last", F.col("first")).withColumn("day", F.to_date("first"))
    bursts = _joined(_joined(moments, ["VEH_LIC_STATE_ID", "day"], minutes), ["VEH_LIC_STATE_ID"], minutes)
    return bursts.where("n > 1").select(
        "VEH_LIC_STATE_ID", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), F.col("n").alias("n_crashes")
    )


# Reference SQL for :func:`crash_bursts_by_plate_state` (DuckDB, raw tables as views).
CRASH_BURSTS_BY_PLATE_STATE_SQL = r"""
WITH crashes AS (SELECT CRASH_ID, min(CRASH_TIME) AS t FROM units GROUP BY CRASH_ID),
states AS (
    SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID FROM units WHERE VEH_LIC_STATE_ID IS NOT NULL
    AND NOT regexp_full_match(trim(VEH_LIC_STATE_ID, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
marked AS (
    SELECT VEH_LIC_STATE_ID, t, t - lag(t) OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY t, CRASH_ID) <= INTERVAL 60 MINUTE AS near, CRASH_ID
    FROM states JOIN crashes USING (CRASH_ID)
),
numbered AS (
    SELECT *, sum(CASE WHEN near THEN 0 ELSE 1 END) OVER (PARTITION BY VEH_LIC_STATE_ID ORDER BY t, CRASH_ID) AS run FROM marked
)
SELECT VEH_LIC_STATE_ID, min(t) AS burst_start, max(t) AS burst_end, count(*) AS n_crashes
FROM numbered GROUP BY VEH_LIC_STATE_ID, run HAVING count(*) > 1
"""
