"""Alerts on fatal crashes that have no charge on file in time.

A streaming aggregation holds four times for every crash: the first death and
the first charge, and the last report in each of the two tables. Each
micro-batch hands on the crashes that changed, and these are compared with the
open cases: the fatal crashes without a charge in time. Alerts are a log of
events, raised or withdrawn, so readers can follow it while the stream runs.

No watermark drops late rows. Whether a case is due is decided by the last report
seen in both tables, not by the clock.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.sources.sinks import delete_path, path_exists
from crashlens.streaming.queries import AVAILABLE_NOW, use_rocksdb_state

#: Hours after the first report of a death within which a charge must be filed.
HOURS_TO_CHARGE = 720

_CASES = "CRASH_ID bigint, killed_reported_at timestamp, due_at timestamp, alerted boolean"
_PROGRESS = "persons_until timestamp, charges_until timestamp"
_EVENTS = "CRASH_ID bigint, killed_reported_at timestamp, due_at timestamp, raised boolean, batch bigint"


def _due(reported: Column, hours: int) -> Column:
    """``hours`` of elapsed time later, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(reported) + F.lit(hours * 3_600_000_000))


def _decide(spark: SparkSession, batch: DataFrame, batch_id: int, store_dir: str, hours: int) -> None:
    """Write the events, open cases and progress of one micro-batch.

    It reads only what the batch before it wrote, and replaces what an earlier
    attempt at this batch left, so running it again changes nothing.
    """

    def earlier(part: str, schema: str) -> DataFrame:
        path = f"{store_dir}/{part}/{batch_id - 1}"
        return spark.read.schema(schema).parquet(path) if batch_id else spark.createDataFrame([], schema)

    seen = batch.select("persons_until", "charges_until").unionByName(earlier("progress", _PROGRESS))
    progress = seen.agg(F.max("persons_until").alias("persons_until"), F.max("charges_until").alias("charges_until"))
    progress.write.mode("overwrite").parquet(f"{store_dir}/progress/{batch_id}")
    persons_until, charges_until = spark.read.schema(_PROGRESS).parquet(f"{store_dir}/progress/{batch_id}").first()

    fatal = batch.where("CRASH_ID IS NOT NULL AND killed_reported_at IS NOT NULL").select(
        "CRASH_ID", "killed_reported_at", _due(F.col("killed_reported_at"), hours).alias("due_at"), "first_charge_at"
    )
    uncharged = F.coalesce(F.col("first_charge_at") > F.col("due_at"), F.lit(True))
    before = earlier("cases", _CASES)
    cases = fatal.where(uncharged).drop("first_charge_at").unionByName(
        before.drop("alerted").join(fatal.select("CRASH_ID"), "CRASH_ID", "left_anti")
    )
    reached = (F.col("due_at") < F.lit(persons_until)) & (F.col("due_at") < F.lit(charges_until))
    path = f"{store_dir}/cases/{batch_id}"
    cases.withColumn("alerted", F.coalesce(reached, F.lit(False))).write.mode("overwrite").parquet(path)

    now = spark.read.schema(_CASES).parquet(path).where("alerted").drop("alerted")
    alerted = before.where("alerted").drop("alerted")
    # An alert whose due time changed is raised again with the new one.
    raised = now.exceptAll(alerted).withColumn("raised", F.lit(True))
    withdrawn = alerted.join(now, "CRASH_ID", "left_anti").withColumn("raised", F.lit(False))
    raised.unionByName(withdrawn).write.mode("overwrite").parquet(f"{store_dir}/events/batch={batch_id}")


def start_uncharged_fatal_crashes(
    persons: DataFrame,
    charges: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    hours: int = HOURS_TO_CHARGE,
) -> StreamingQuery:
    """Raise an alert for each fatal crash without a charge ``hours`` after its death was first reported.

    An alert is raised once both tables hold a row reported after the due time.
    A charge filed in time that arrives later withdraws it, and an earlier report
    of the death moves the due time. Every charge of the crash counts, whatever
    its text. Rows may arrive in any order and more than once.

    The open cases are rewritten by each batch. They are the fatal crashes
    without a charge in time, a small part of all crashes.
    """
    use_rocksdb_state(persons.sparkSession)
    spark = persons.sparkSession
    none = F.lit(None).cast("timestamp")
    killed_at = F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", F.col("REPORTED_AT"))
    arrivals = persons.select(
        "CRASH_ID", killed_at.alias("killed_at"), F.col("REPORTED_AT").alias("person_at"), none.alias("charge_at")
    ).unionByName(
        charges.select("CRASH_ID", none.alias("killed_at"), none.alias("person_at"), F.col("REPORTED_AT").alias("charge_at"))
    )
    by_crash = arrivals.groupBy("CRASH_ID").agg(
        F.min("killed_at").alias("killed_reported_at"),
        F.min("charge_at").alias("first_charge_at"),
        F.max("person_at").alias("persons_until"),
        F.max("charge_at").alias("charges_until"),
    )
    written = set()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Several writes read this batch; persisting it updates the state once.
        batch.persist()
        try:
            _decide(spark, batch, batch_id, store_dir, hours)
        finally:
            batch.unpersist()
        written.add(batch_id)
        # A batch that is run again needs only the one before it.
        if batch_id - 2 in written:
            delete_path(spark, f"{store_dir}/cases/{batch_id - 2}")
            delete_path(spark, f"{store_dir}/progress/{batch_id - 2}")

    writer = by_crash.writeStream.outputMode("update").foreachBatch(process)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_uncharged_fatal_crashes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The alerts that stand: for each crash the last event, if it raised one."""
    if not path_exists(spark, f"{store_dir}/events"):
        return spark.createDataFrame([], _EVENTS).drop("raised", "batch")
    events = spark.read.schema(_EVENTS).parquet(f"{store_dir}/events")
    last = events.groupBy("CRASH_ID").agg(F.max_by(F.struct("killed_reported_at", "due_at", "raised"), "batch").alias("last"))
    return last.where("last.raised").select("CRASH_ID", "last.killed_reported_at", "last.due_at")


# Reference SQL for the alerts once every row has arrived (DuckDB, raw tables as views).
STREAM_UNCHARGED_FATAL_CRASHES_SQL = """
WITH deaths AS (
    SELECT CRASH_ID, min(REPORTED_AT) AS killed_reported_at, min(REPORTED_AT) + INTERVAL 720 HOUR AS due_at
    FROM persons WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND CRASH_ID IS NOT NULL GROUP BY CRASH_ID
)
SELECT * FROM deaths
WHERE due_at < (SELECT max(REPORTED_AT) FROM persons) AND due_at < (SELECT max(REPORTED_AT) FROM charges)
    AND NOT EXISTS (SELECT 1 FROM charges WHERE charges.CRASH_ID = deaths.CRASH_ID AND charges.REPORTED_AT <= due_at)
"""
