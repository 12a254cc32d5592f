"""Reading tables by column name, required columns, sinks and the latest-version store."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.sources import (
    MissingColumnsError,
    load_crash_tables,
    load_tables,
    read_csv,
    read_result,
    read_table,
    write_result,
)
from crashlens.sources.tables import missing_columns, read_tables
from crashlens.sources.versioned import merge_latest_versions, read_latest_versions
from hand_tables import TABLES


def _write_tables(folder, overrides=None):
    for name, text in {**TABLES, **(overrides or {})}.items():
        (folder / f"{name}.csv").write_text(text)


def test_columns_are_read_by_name_in_any_order(spark, tmp_path):
    # The same rows with columns reordered and an extra column.
    reordered = "ROW_TAG,EXTRA,DAMAGED_PROPERTY,CRASH_ID\na,x,NONE,1\nb,y,FENCE,1\na,z,NONE1,2\n"
    _write_tables(tmp_path, {"damages": reordered})
    tables = load_crash_tables(spark, str(tmp_path), fmt="csv")
    assert "EXTRA" in tables.damages.columns
    assert sorted((r.CRASH_ID, r.DAMAGED_PROPERTY) for r in tables.damages.collect()) == [
        ("1", "FENCE"),
        ("1", "NONE"),
        ("2", "NONE1"),
    ]


def test_quoted_commas_leading_zeros_and_placeholders_survive(spark, tmp_path):
    _write_tables(tmp_path)
    tables = load_crash_tables(spark, str(tmp_path), fmt="csv")
    styles = {r.VEH_BODY_STYL_ID for r in tables.units.collect()}
    assert "CAR, 4-DOOR" in styles and "NA" in styles and None in styles
    zips = {r.DRVR_ZIP for r in tables.persons.collect()}
    assert "07001" in zips and None in zips


def test_missing_required_column_fails_naming_it(spark, tmp_path):
    _write_tables(tmp_path, {"charges": "CRASH_ID,ROW_TAG,CHARGE_TEXT\n1,a,SPEEDING\n"})
    raw = read_tables(spark, str(tmp_path), fmt="csv")
    assert missing_columns(raw) == [("charges", "CHARGE")]
    with pytest.raises(MissingColumnsError, match="charges.CHARGE"):
        load_crash_tables(spark, str(tmp_path), fmt="csv")


def test_declared_schema_applies_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_text("B,A\n2,x\n")
    df = read_table(spark, str(tmp_path / "t.csv"), "csv", schema=spark.createDataFrame([], "A string, B long").schema)
    assert df.collect()[0].asDict() == {"A": "x", "B": 2}


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_sink_round_trip_and_overwrite(spark, tmp_path, fmt):
    df = spark.createDataFrame([("07001", 2), ("75002", 1)], "DRVR_ZIP string, measure long")
    path = str(tmp_path / "out")
    write_result(df, path, fmt)
    with pytest.raises(Exception):
        write_result(df, path, fmt)
    write_result(df, path, fmt, mode="overwrite")
    back = sorted((r.DRVR_ZIP, int(r.measure)) for r in read_result(spark, path, fmt).collect())
    assert back == [("07001", 2), ("75002", 1)]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, v string, t string").select(
        "CRASH_ID", "UNIT_NBR", "v", F.to_timestamp("t").alias("REPORTED_AT")
    )


def test_latest_version_store_updates_in_place(spark, tmp_path):
    path = str(tmp_path / "latest")
    keys = ("CRASH_ID", "UNIT_NBR")
    merge_latest_versions(
        spark,
        _versions(spark, [(1, 1, "a", "2020-01-01"), (1, 2, "b", "2020-01-01"), (2, 1, "c", "2020-02-01")]),
        path,
        keys,
    )
    # A newer version, an older one arriving late, a new key and a repeat.
    merge_latest_versions(
        spark,
        _versions(
            spark,
            [
                (1, 1, "a2", "2020-05-01"),
                (2, 1, "c-old", "2019-01-01"),
                (3, 1, "d", "2020-01-01"),
                (1, 2, "b", "2020-01-01"),
            ],
        ),
        path,
        keys,
    )
    schema = _versions(spark, [(1, 1, "a", "2020-01-01")]).schema
    got = sorted((r.CRASH_ID, r.UNIT_NBR, r.v) for r in read_latest_versions(spark, path, keys, schema).collect())
    assert got == [(1, 1, "a2"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")]
    # Re-applying the same rows changes nothing.
    merge_latest_versions(spark, _versions(spark, [(1, 1, "a2", "2020-05-01")]), path, keys)
    assert read_latest_versions(spark, path, keys, schema).count() == 4


def test_latest_version_store_survives_a_stopped_merge_and_compaction(spark, tmp_path):
    path, keys = str(tmp_path / "latest"), ("CRASH_ID", "UNIT_NBR")
    schema = _versions(spark, [(1, 1, "a", "2020-01-01")]).schema

    def rows():
        return sorted((r.CRASH_ID, r.v) for r in read_latest_versions(spark, path, keys, schema).collect())

    assert rows() == []
    merge_latest_versions(spark, spark.createDataFrame([], schema), path, keys)
    assert rows() == []
    merge_latest_versions(spark, _versions(spark, [(1, 1, "a", "2020-01-01"), (2, 1, "b", "2020-01-01")]), path, keys)
    # A merge that stopped before Spark marked its part complete.
    merge_latest_versions(spark, _versions(spark, [(1, 1, "half", "2021-01-01")]), path, keys)
    last = sorted(p.name for p in (tmp_path / "latest").iterdir())[-1]
    (tmp_path / "latest" / last / "_SUCCESS").unlink()
    assert rows() == [(1, "a"), (2, "b")]
    # The repeated batch, then enough others for a full part.
    for day in range(1, 6):
        merge_latest_versions(spark, _versions(spark, [(1, 1, f"v{day}", f"2021-01-0{day}")]), path, keys, compact_every=3)
    assert rows() == [(1, "v5"), (2, "b")]
    assert any(p.name.endswith("-full") for p in (tmp_path / "latest").iterdir())


def test_load_tables_reads_one_path_per_table(spark, tmp_path):
    paths = {}
    for name, file_name in (("units", "Units_use.csv"), ("endorsements", "Endorse_use.csv")):
        (tmp_path / file_name).write_text(TABLES[name])
        paths[name] = str(tmp_path / file_name)
    tables = load_tables(spark, paths, fmt="csv")
    assert tables.units.count() == 10
    assert tables.endorsements.count() == 1
    assert tables.persons is None
    assert read_csv(spark, paths["units"]).count() == 11
