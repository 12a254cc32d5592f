"""Structured Streaming jobs over arriving crash records.

Each ``start_*`` function takes streaming DataFrames, a result location and a
checkpoint location, and starts a query. Restarting with the same checkpoint
resumes after the last committed micro-batch: file sinks are exactly-once
through their metadata log, and ``foreachBatch`` sinks are written so that
re-running a batch replaces its own output instead of adding to it.

Exact repeats may arrive arbitrarily far apart, so de-duplication keeps
every distinct row in the state store; state lives in RocksDB so it can
exceed executor memory. Late rows are never dropped: no watermark discards
state, because the answers are defined over every row that ever arrives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import casualties, non_numeric, utc_day
from crashlens.operators.ranking import rank_rows
from crashlens.plans.analyses import killed_male_persons
from crashlens.plans.versions import UNIT_KEY
from crashlens.sources.sinks import path_exists
from crashlens.sources.versioned import merge_latest_versions

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Run every file that is present, then stop; pass another trigger to keep running.
AVAILABLE_NOW = {"availableNow": True}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir``, read with a declared schema.

    ``file_glob`` keeps only matching file names, for a folder that also holds
    other tables. Files are taken oldest first.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def _start(
    writer,
    checkpoint_dir: str,
    trigger: Mapping[str,
    object] | None,
    path: str | None = None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


# --------------------------------------------------------------------------
# De-duplicated ingest and the latest-version table
# --------------------------------------------------------------------------


def start_units_ingest(
    units: DataFrame, table_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append each distinct unit row, once, to the Parquet table at ``table_dir``."""
    use_rocksdb_state(units.sparkSession)
    distinct = units.dropDuplicates()
    return _start(distinct.writeStream.format("parquet").outputMode("append"), checkpoint_dir, trigger, table_dir)


def start_latest_unit_versions(
    units: DataFrame, table_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the latest-version table of units at ``table_dir``.

    The merge keeps the greatest ``REPORTED_AT`` per unit, so an older version
    arriving later never wins, and re-running a batch changes nothing.
    """
    spark = units.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_versions(spark, batch, table_dir, UNIT_KEY)

    return _start(units.writeStream.foreachBatch(merge), checkpoint_dir, trigger)


# --------------------------------------------------------------------------
# Emit-once and running counts
# --------------------------------------------------------------------------


def start_male_fatality_crashes(
    persons: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Append each crash id once, as soon as a killed male person row for it arrives.

    The state keeps one entry per emitted id; a NULL id is emitted once too.
    """
    use_rocksdb_state(persons.sparkSession)
    ids = killed_male_persons(persons).select("CRASH_ID").dropDuplicates(["CRASH_ID"])
    return _start(ids.writeStream.format("parquet").outputMode("append"), checkpoint_dir, trigger, out_dir)


def _overwrite_each_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return write


def start_two_wheeler_count(
    units: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep ``n_units``, the distinct unit rows with a MOTORCYCLE body style, in ``out_dir``."""
    use_rocksdb_state(units.sparkSession)
    counted = (
        units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
        .dropDuplicates()
        .groupBy()
        .agg(F.count(F.lit(1)).cast("long").alias("n_units"))
    )
    writer = counted.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out_dir))
    return _start(writer, checkpoint_dir, trigger)


def start_daily_casualties(
    units: DataFrame, out_dir: str, checkpoint_dir: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep per UTC crash day the distinct unit rows and their summed casualties in ``out_dir``.

    Late rows update their day. The table has one row per day, a number
    bounded by the span of crash times, so each batch rewrites it whole.
    """
    use_rocksdb_state(units.sparkSession)
    daily = (
        units.dropDuplicates()
        .groupBy(utc_day("CRASH_TIME").alias("crash_day"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_units"), F.sum(casualties()).alias("casualties"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("crash_day", "n_units", F.col("casualties").cast("long").alias("casualties")).write.mode(
            "overwrite"
        ).parquet(out_dir)

    return _start(daily.writeStream.outputMode("complete").foreachBatch(write), checkpoint_dir, trigger)


# --------------------------------------------------------------------------
# A join of two streams whose sides arrive far apart
# --------------------------------------------------------------------------


# Every this many micro-batches, the per-crash counts are compacted into one snapshot.
COMPACT_EVERY = 16


def start_offence_state_counts(
    units: DataFrame,
    charges: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: Mapping[str, object] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep offence unit-charge pair counts per plate state as both tables arrive.

    Each side is de-duplicated in the state store, then reduced to counts per
    crash (and plate state for units); pairs are never built. A micro-batch
    adds ``new units x all charges so far + earlier units x new charges`` per
    crash, so a crash's two sides may arrive months apart. Every batch writes
    its per-crash counts and its per-state additions into partitions named by
    its batch id and reads only earlier batches, so re-running a batch
    replaces its own partitions and never counts twice. Every
    ``compact_every`` batches the per-crash counts so far are also written as
    one snapshot, so a batch reads one snapshot and at most
    ``compact_every - 1`` later partitions, however long the stream has run.
    """
    use_rocksdb_state(units.sparkSession)
    spark = units.sparkSession
    unit_side = (
        units.where(non_numeric("VEH_LIC_STATE_ID") & F.col("CRASH_ID").isNotNull())
        .dropDuplicates()
        .select("CRASH_ID", "VEH_LIC_STATE_ID", F.lit("unit").alias("side"))
    )
    charge_side = (
        charges.where(F.col("CHARGE").contains("OFFENSE") & F.col("CRASH_ID").isNotNull())
        .dropDuplicates()
        .select("CRASH_ID", F.lit(None).cast("string").alias("VEH_LIC_STATE_ID"), F.lit("charge").alias("side"))
    )
    arrivals = unit_side.unionByName(charge_side)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Several writes read this batch; persisting it runs the de-duplication state update once.
        batch.persist()
        try:
            _add_offence_batch(spark, batch, batch_id, store_dir, compact_every)
        finally:
            batch.unpersist()

    return _start(arrivals.writeStream.foreachBatch(process), checkpoint_dir, trigger)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


# Stored layouts of the per-crash counts and the per-state additions; declared so that a
# batch that wrote no rows still reads back as an empty table.
_UNIT_COUNTS = "CRASH_ID bigint, VEH_LIC_STATE_ID string, n bigint, batch bigint"
_CHARGE_COUNTS = "CRASH_ID bigint, n bigint, batch bigint"
_ADDED = "VEH_LIC_STATE_ID string, pairs bigint, batch bigint"


def _summed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _earlier_counts(
    spark: SparkSession, side_dir: str, batch_id: int, keys: list[str], compact_every: int
) -> DataFrame | None:
    """Counts of all batches before ``batch_id``: the latest snapshot and the batches after it."""
    schema = _UNIT_COUNTS if "VEH_LIC_STATE_ID" in keys else _CHARGE_COUNTS
    snapshot_batch = ((batch_id - 1) // compact_every) * compact_every if batch_id > 0 else -1
    parts = []
    after = -1
    if snapshot_batch >= 0 and path_exists(spark, f"{side_dir}/snapshots/batch={snapshot_batch}"):
        snapshot = spark.read.schema(schema).parquet(f"{side_dir}/snapshots").where(F.col("batch") == snapshot_batch)
        parts.append(snapshot.select(*keys, "n"))
        after = snapshot_batch
    if path_exists(spark, f"{side_dir}/batches"):
        batches = spark.read.schema(schema).parquet(f"{side_dir}/batches")
        parts.append(batches.where((F.col("batch") > after) & (F.col("batch") < batch_id)).select(*keys, "n"))
    if not parts:
        return None
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return _summed(union, keys)


def _store_side(
    spark: SparkSession,
    new: DataFrame,
    earlier: DataFrame | None,
    side_dir: str,
    batch_id: int,
    keys: list[str],
    compact_every: int,
) -> None:
    _write_batch_partition(new, f"{side_dir}/batches", batch_id)
    if batch_id % compact_every == 0:
        so_far = new if earlier is None else _summed(new.unionByName(earlier), keys)
        _write_batch_partition(so_far, f"{side_dir}/snapshots", batch_id)


def _add_offence_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store_dir: str,
    compact_every: int,
) -> None:
    unit_keys, charge_keys = ["CRASH_ID", "VEH_LIC_STATE_ID"], ["CRASH_ID"]
    new_units = batch.where(F.col("side") == "unit").groupBy(*unit_keys).agg(F.count(F.lit(1)).alias("n"))
    new_charges = batch.where(F.col("side") == "charge").groupBy(*charge_keys).agg(F.count(F.lit(1)).alias("n"))
    units_dir, charges_dir = f"{store_dir}/units", f"{store_dir}/charges"
    old_units = _earlier_counts(spark, units_dir, batch_id, unit_keys, compact_every)
    old_charges = _earlier_counts(spark, charges_dir, batch_id, charge_keys, compact_every)
    all_charges = new_charges if old_charges is None else _summed(new_charges.unionByName(old_charges), charge_keys)
    added = new_units.withColumnRenamed("n", "u").join(all_charges.withColumnRenamed("n", "c"), "CRASH_ID").select(
        "VEH_LIC_STATE_ID", (F.col("u") * F.col("c")).alias("pairs")
    )
    if old_units is not None:
        added = added.unionByName(
            old_units.withColumnRenamed("n", "u")
            .join(new_charges.withColumnRenamed("n", "c"), "CRASH_ID")
            .select("VEH_LIC_STATE_ID", (F.col("u") * F.col("c")).alias("pairs"))
        )
    per_state = added.groupBy("VEH_LIC_STATE_ID").agg(F.sum("pairs").cast("long").alias("pairs"))
    _write_batch_partition(per_state, f"{store_dir}/added", batch_id)
    _store_side(spark, new_units, old_units, units_dir, batch_id, unit_keys, compact_every)
    _store_side(spark, new_charges, old_charges, charges_dir, batch_id, charge_keys, compact_every)


def read_offence_state_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ranked offence counts per plate state accumulated in ``store_dir``.

    Same columns and order as the batch ranking: measure counts pairs with a
    non-NULL state, so the NULL state has 0 but still takes a rank.
    """
    if not path_exists(spark, f"{store_dir}/added"):
        return spark.createDataFrame([], "VEH_LIC_STATE_ID string, measure bigint, rank bigint")
    added = spark.read.schema(_ADDED).parquet(f"{store_dir}/added")
    totals = added.groupBy("VEH_LIC_STATE_ID").agg(
        F.sum(F.when(F.col("VEH_LIC_STATE_ID").isNotNull(), F.col("pairs")).otherwise(F.lit(0)))
        .cast("long")
        .alias("measure")
    )
    return rank_rows(totals, "measure", "VEH_LIC_STATE_ID")


# Reference SQL for the final state of each stream (DuckDB, raw tables as views).
STREAM_UNITS_INGEST_SQL = "SELECT DISTINCT * FROM units"

STREAM_DAILY_CASUALTIES_SQL = """
SELECT CAST(CRASH_TIME AT TIME ZONE 'UTC' AS DATE) AS crash_day, CAST(count(*) AS BIGINT) AS n_units,
       CAST(trunc(sum(CASE WHEN regexp_full_match(trim(TOT_INJRY_CNT), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                            AND regexp_full_match(trim(DEATH_CNT), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                           THEN CAST(trim(TOT_INJRY_CNT) AS DOUBLE) + CAST(trim(DEATH_CNT) AS DOUBLE) END)) AS BIGINT)
         AS casualties
FROM (SELECT DISTINCT * FROM units)
GROUP BY 1
"""
