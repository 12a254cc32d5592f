"""Vehicles across crashes: chains linked by a shared VIN, and the time from a first crash to a second."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.plans.timing import crash_times
from crashlens.sources.sinks import stored

_MICROS_PER_DAY = 86_400_000_000


def vehicle_crash_chains(units: DataFrame) -> DataFrame:
    """Group crashes into chains linked, directly or transitively, by a shared VIN.

    One row per distinct crash id of units: ``chain_id`` is the smallest crash
    id of its chain and ``chain_size`` the number of crashes in it. Crashes
    sharing a VIN are linked through that VIN's smallest crash id, one edge
    per (VIN, crash) pair, so a VIN seen in many crashes adds a star of edges
    rather than every pair. Works on raw or de-duplicated units.
    """
    crashes = units.select(F.col("CRASH_ID").alias("node")).distinct()
    sightings = units.where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
    hubs = sightings.groupBy("VIN").agg(F.min("CRASH_ID").alias("hub"))
    edges = (
        sightings.join(hubs, "VIN")
        .where(F.col("CRASH_ID") != F.col("hub"))
        .select(F.col("CRASH_ID").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )
    labels = connected_components(crashes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("chain_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("chain_id"), "chain_size"
    )


def vehicle_recrash_survival(units: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of vehicles still free of a second crash, by days since the first.

    A vehicle is a VIN. It is followed from its first crash to its second or,
    without one, to the latest crash time in the table. One row per ``day``
    (whole 24-hour periods) on which some vehicle crashed again: ``n_at_risk``
    vehicles followed for at least that long, ``n_again`` that crashed again
    after exactly that long, and the estimate ``crash_free``. Works on raw or
    de-duplicated units; without units there are no rows.
    """
    # Stored, so that the join shuffles both of its sides and can split a crash with very many vehicles.
    times = stored(crash_times(units).select("CRASH_ID", F.unix_micros("crash_time").alias("t")), "crash-times")
    latest = units.agg(F.max(F.unix_micros("CRASH_TIME"))).first()[0]
    sightings = units.where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct().join(times, "CRASH_ID")
    # Spark keeps two rows per VIN on both sides of the shuffle, so a VIN seen in very many crashes stays small.
    order = Window.partitionBy("VIN").orderBy("t", "CRASH_ID")
    first_two = sightings.withColumn("nth", F.row_number().over(order)).where("nth <= 2")
    followed = first_two.groupBy("VIN").agg(
        F.min("t").alias("start"), F.max(F.when(F.col("nth") == 2, F.col("t"))).alias("again")
    )
    end = F.coalesce("again", F.lit(latest).cast("long"))
    span = end - F.col("start")
    per_day = (
        followed.withColumn("day", ((span - span % _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.count("again").alias("n_again"))
    )
    # One row per calendar day of the table's span from here on, so one task can hold them.
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.col("day").desc())))
    free = F.product(1 - F.col("n_again") / F.col("n_at_risk")).over(Window.orderBy("day"))
    return at_risk.withColumn("crash_free", free).where("n_again > 0").select("day", "n_at_risk", "n_again", "crash_free")


# Reference SQL (DuckDB, raw units as a view).
VEHICLE_RECRASH_SURVIVAL_SQL = """
WITH times AS (SELECT CRASH_ID, min(CRASH_TIME) AS t FROM units GROUP BY CRASH_ID),
seen AS (
  SELECT VIN, t, row_number() OVER w AS nth, lead(t) OVER w AS again
  FROM (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL) JOIN times USING (CRASH_ID)
  WINDOW w AS (PARTITION BY VIN ORDER BY t, CRASH_ID)),
followed AS (
  SELECT (epoch_us(coalesce(again, (SELECT max(CRASH_TIME) FROM units))) - epoch_us(t)) // 86400000000 AS day,
         again IS NOT NULL AS crashed
  FROM seen WHERE nth = 1),
days AS (SELECT DISTINCT day FROM followed WHERE crashed),
risk AS (
  SELECT day, (SELECT count(*) FROM followed f WHERE f.day >= days.day) AS n_at_risk,
         (SELECT count(*) FROM followed f WHERE f.day = days.day AND crashed) AS n_again
  FROM days)
SELECT CAST(day AS INTEGER) AS day, CAST(n_at_risk AS BIGINT) AS n_at_risk, CAST(n_again AS BIGINT) AS n_again,
       product(1 - n_again / n_at_risk) OVER (ORDER BY day) AS crash_free
FROM risk
"""
