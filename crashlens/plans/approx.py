"""Approximate answers with stated error bounds, from mergeable sketches.

Each estimate is computed by a Spark aggregate whose partial states merge
across tasks (HyperLogLog for distinct counts, a quantile summary for
medians), so the work is distributed and the state per group is bounded.
Monthly sketches of vehicles are also stored, and answer later questions alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions import utc_month

# Relative standard deviation of the distinct-count sketch. At 2% a 10%
# relative error lies five standard deviations out.
DISTINCT_RSD = 0.02

# Rank accuracy of the quantile summary: the answer's rank lies within
# n / QUANTILE_ACCURACY of the requested rank.
QUANTILE_ACCURACY = 10_000

# Size of a stored sketch: 2 to this power registers of half a byte each, so 8 KB. The relative
# standard error is about 0.8%, so a 5% error lies six standard deviations out.
STORED_SKETCH_BITS = 14

# Share above which a make is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.02


def approx_distinct_crashes_by_plate_state(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes per plate-state value, NULL state included."""
    return units.groupBy("VEH_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", DISTINCT_RSD).cast("double").alias("est_crashes")
    )


def approx_top_makes(units: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Makes holding at least ``min_share`` of the unit rows with a make set.

    Counts per make are exact partial aggregates (one small row per make per
    task), and the total comes from the same counts as a scalar subquery, so
    the shares are exact, well inside the allowed estimate error.
    Pass de-duplicated units.
    """
    kept = units.where(F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA"))
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("VEH_MAKE_ID", (F.col("n") / total).cast("double").alias("share"))
    return shares.where(F.col("share") >= min_share)


def approx_median_age_by_severity(persons: DataFrame) -> DataFrame:
    """Per injury severity: persons with a whole-number age and their approximate median age.

    Pass de-duplicated persons; ``NA`` and NULL ages are skipped.
    """
    age = F.trim(F.col("PRSN_AGE"))
    kept = persons.where(age.rlike(r"^[+-]?[0-9]+$")).withColumn("_age", age.cast("long"))
    return kept.groupBy("PRSN_INJRY_SEV_ID").agg(
        F.count(F.lit(1)).cast("long").alias("n_persons"),
        F.percentile_approx("_age", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_age"),
    )


def add_month_summaries(units: DataFrame, table: str) -> None:
    """Add the vehicles of ``units`` to the monthly summaries stored at ``table``.

    A summary is a sketch of the VINs in units that crashed in one UTC month. Only
    new records need to be given; each call appends one row a month. Vehicles in a
    record or a whole delivery that is added again are not counted again.
    """
    months = units.where("CRASH_TIME IS NOT NULL").groupBy(utc_month("CRASH_TIME").alias("month"))
    months.agg(F.hll_sketch_agg("VIN", STORED_SKETCH_BITS).alias("vehicles")).write.mode("append").parquet(table)


def distinct_vehicles_by_month_range(spark: SparkSession, table: str) -> DataFrame:
    """Estimated different vehicles in every range of months, from the summaries stored at ``table``.

    One row for each ``first_month`` and ``last_month`` that have a summary. The
    ranges that begin with one month are answered in order: each adds one more
    month's sketch to those before it. The work depends on the number of months
    alone.
    """
    stored = spark.read.schema("month date, vehicles binary").parquet(table)
    months = stored.groupBy("month").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    # A row a month, so one task can put them in order.
    begun = F.collect_list("month").over(Window.orderBy("month"))
    ranges = months.withColumn("begun", begun).select(F.explode("begun").alias("first_month"), F.col("month").alias("last_month"), "vehicles")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(so_far)).cast("double")
    return ranges.select("first_month", "last_month", estimate.alias("est_vehicles"))
