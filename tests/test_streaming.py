"""Streaming jobs: several micro-batches, a restart, late repeats and late older versions.

The arriving files are cut from the odd tables. The last file also carries
rows made up for the test: exact repeats of early rows, and an older version
of an early unit that arrives after the newer one.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from conftest import normalise
from crashlens import jobs, streaming
from crashlens.plans import analyses as A
from crashlens.sources.schemas import CHARGES_SCHEMA, PERSONS_SCHEMA, UNITS_SCHEMA
from crashlens.sources.versioned import read_latest_versions


def _chunks(df: pd.DataFrame, parts: int) -> list[pd.DataFrame]:
    size = -(-len(df) // parts)
    return [df.iloc[i : i + size] for i in range(0, len(df), size)]


@pytest.fixture(scope="module")
def arrivals(odd_dir, tmp_path_factory):
    """Arrival files per table (three per table) and the union as batch tables."""
    root = tmp_path_factory.mktemp("arrivals")
    units = pd.read_parquet(f"{odd_dir}/units.parquet", dtype_backend="pyarrow")
    first, second, third = _chunks(units, 3)
    older = first.iloc[[0]].copy()
    older["REPORTED_AT"] = older["REPORTED_AT"] - dt.timedelta(days=1)
    older["FIN_RESP_TYPE_ID"] = "MADE UP OLDER VERSION"
    third = pd.concat([third, first.iloc[:25], older])
    files = {"units": [first, second, third]}
    files["persons"] = _chunks(pd.read_parquet(f"{odd_dir}/persons.parquet", dtype_backend="pyarrow"), 3)
    charges = pd.read_parquet(f"{odd_dir}/charges.parquet", dtype_backend="pyarrow")
    # Charges arrive in reverse, so many crashes see their charges before their units.
    files["charges"] = _chunks(charges.iloc[::-1], 3)
    batch_dir = root / "batch"
    batch_dir.mkdir()
    for name, parts in files.items():
        folder = root / name
        folder.mkdir()
        pd.concat(parts).to_parquet(batch_dir / f"{name}.parquet", index=False)
        for i, part in enumerate(parts):
            part.to_parquet(root / f"{name}-part{i}.parquet", index=False)
    return root


def _deliver(arrivals, name: str, part: int) -> None:
    source = arrivals / f"{name}-part{part}.parquet"
    (arrivals / name / f"part{part}.parquet").write_bytes(source.read_bytes())


def _stream(spark, arrivals, name, schema):
    folder = str(arrivals / name)
    return streaming.read_table_stream(spark, folder, schema, file_glob="*.parquet", max_files_per_trigger=1)


def _run_in_two_goes(spark, arrivals, start, names, folder):
    """Deliver two files per table, run, stop; deliver the last, restart from the checkpoint."""
    for part in (0, 1):
        for name in names:
            _deliver(arrivals, name, part)
    start(folder).awaitTermination()
    for name in names:
        _deliver(arrivals, name, 2)
    query = start(folder)
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def fresh(arrivals, tmp_path):
    """Empty source folders and a fresh run folder for each test."""
    for name in ("units", "persons", "charges"):
        for old in (arrivals / name).glob("*.parquet"):
            old.unlink()
    return str(tmp_path)


def test_units_ingest(spark, arrivals, fresh):
    def start(folder):
        units = _stream(spark, arrivals, "units", UNITS_SCHEMA)
        return streaming.start_units_ingest(units, f"{folder}/t", f"{folder}/c")

    _run_in_two_goes(spark, arrivals, start, ["units"], fresh)
    got = normalise(spark.read.parquet(f"{fresh}/t").collect())
    expected = normalise(jobs.distinct_unit_rows(spark, str(arrivals / "batch")).collect())
    assert got == expected


def test_latest_unit_versions(spark, arrivals, fresh):
    def start(folder):
        return streaming.start_latest_unit_versions(
            _stream(spark, arrivals, "units", UNITS_SCHEMA), f"{folder}/t", f"{folder}/c"
        )

    _run_in_two_goes(spark, arrivals, start, ["units"], fresh)
    got = read_latest_versions(spark, f"{fresh}/t", ["CRASH_ID", "UNIT_NBR"], UNITS_SCHEMA)
    assert got.where("FIN_RESP_TYPE_ID = 'MADE UP OLDER VERSION'").count() == 0
    key_times = lambda df: normalise(df.select("CRASH_ID", "UNIT_NBR", "REPORTED_AT").collect())
    assert key_times(got) == key_times(jobs.latest_unit_versions(spark, str(arrivals / "batch")))


def test_male_fatality_crashes_emitted_once(spark, arrivals, fresh):
    def start(folder):
        return streaming.start_male_fatality_crashes(
            _stream(spark, arrivals, "persons", PERSONS_SCHEMA), f"{folder}/t", f"{folder}/c"
        )

    _run_in_two_goes(spark, arrivals, start, ["persons"], fresh)
    emitted = [r.CRASH_ID for r in spark.read.parquet(f"{fresh}/t").collect()]
    assert len(emitted) == len(set(emitted))
    expected = A.male_fatality_crashes(spark.read.parquet(str(arrivals / "batch" / "persons.parquet")))
    assert sorted(emitted, key=repr) == sorted((r.CRASH_ID for r in expected.collect()), key=repr)


def test_two_wheeler_count(spark, arrivals, fresh):
    def start(folder):
        units = _stream(spark, arrivals, "units", UNITS_SCHEMA)
        return streaming.start_two_wheeler_count(units, f"{folder}/t", f"{folder}/c")

    _run_in_two_goes(spark, arrivals, start, ["units"], fresh)
    got = spark.read.parquet(f"{fresh}/t").collect()
    expected = jobs.two_wheeler_unit_count(spark, str(arrivals / "batch")).collect()
    assert [r.n_units for r in got] == [r.n_units for r in expected]


def test_daily_casualties(spark, arrivals, fresh):
    def start(folder):
        units = _stream(spark, arrivals, "units", UNITS_SCHEMA)
        return streaming.start_daily_casualties(units, f"{folder}/t", f"{folder}/c")

    _run_in_two_goes(spark, arrivals, start, ["units"], fresh)
    got = normalise(spark.read.parquet(f"{fresh}/t").collect())
    batch_units = jobs.distinct_unit_rows(spark, str(arrivals / "batch")).toPandas()
    assert sum(r[1] for r in got) == len(batch_units)
    by_day = batch_units.groupby(batch_units["CRASH_TIME"].dt.date).size()
    assert {r[0]: r[1] for r in got} == by_day.to_dict()


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_offence_state_counts(spark, arrivals, fresh, compact_every):
    def start(folder):
        return streaming.start_offence_state_counts(
            _stream(spark, arrivals, "units", UNITS_SCHEMA),
            _stream(spark, arrivals, "charges", CHARGES_SCHEMA),
            f"{folder}/store",
            f"{folder}/c",
            compact_every=compact_every,
        )

    _run_in_two_goes(spark, arrivals, start, ["units", "charges"], fresh)
    got = normalise(streaming.read_offence_state_counts(spark, f"{fresh}/store").collect())
    expected = normalise(jobs.offence_counts_by_plate_state(spark, str(arrivals / "batch")).collect())
    assert got == expected


@pytest.fixture(scope="module")
def empty_tables(odd_dir, tmp_path_factory):
    """Tables with their columns and types but no rows."""
    folder = tmp_path_factory.mktemp("empty_tables")
    for name in ("units", "persons", "charges"):
        pd.read_parquet(f"{odd_dir}/{name}.parquet", dtype_backend="pyarrow").iloc[0:0].to_parquet(
            folder / f"{name}.parquet", index=False
        )
    return str(folder)


def test_streams_over_empty_tables(spark, empty_tables, tmp_path):
    counted = jobs.stream_two_wheeler_count(spark, empty_tables, str(tmp_path / "a")).collect()
    assert [r.n_units for r in counted] == [0]
    assert jobs.stream_male_fatality_crashes(spark, empty_tables, str(tmp_path / "b")).count() == 0
    assert jobs.stream_offence_state_counts(spark, empty_tables, str(tmp_path / "c")).count() == 0


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.stream_units_ingest, jobs.distinct_unit_rows),
        (jobs.stream_latest_unit_versions, jobs.latest_unit_versions),
        (jobs.stream_male_fatality_crashes, jobs.male_fatality_crashes),
        (jobs.stream_two_wheeler_count, jobs.two_wheeler_unit_count),
        (jobs.stream_daily_casualties, None),
        (jobs.stream_offence_state_counts, jobs.offence_counts_by_plate_state),
    ],
)
def test_registered_streams_read_tables_stored_as_folders(spark, odd_dir, tmp_path, stream, batch):
    for name in ("units", "persons", "charges"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    got = stream(spark, str(tmp_path))
    expected = batch(spark, odd_dir) if batch else stream(spark, odd_dir)
    if stream is jobs.stream_latest_unit_versions:  # versions filed at the same time may tie
        got, expected = (df.select("CRASH_ID", "UNIT_NBR", "REPORTED_AT") for df in (got, expected))
    rows = normalise(got.collect())
    assert rows and rows == normalise(expected.collect())


def test_stream_over_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_units_ingest(spark, str(tmp_path))
