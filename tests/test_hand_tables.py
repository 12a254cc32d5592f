"""The eight analyses over a hand-made CSV extract with hand-worked answers."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.plans.pipeline import ANALYSES, run_crash_analyses
from crashlens.sources import MissingColumnsError, load_crash_tables, load_report, read_result, read_tables
from hand_tables import EXPECTED, TABLES


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand_csv")
    for name, text in TABLES.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, csv_dir):
    return load_crash_tables(spark, csv_dir, fmt="csv")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_male_fatality_crashes(tables):
    assert sorted(rows(A.male_fatality_crashes(tables.persons)), key=repr) == sorted(
        EXPECTED["male_fatality_crashes"], key=repr
    )
    assert rows(A.male_fatality_crash_count(tables.persons)) == [(2,)]


def test_two_wheeler_units(tables):
    assert rows(A.two_wheeler_units(tables.units)) == EXPECTED["two_wheeler_units"]
    assert rows(A.two_wheeler_unit_count(tables.units)) == [(2,)]


def test_top_state_for_female_involvement(tables):
    assert rows(A.top_state_for_female_involvement(tables.persons)) == EXPECTED["top_state_for_female_involvement"]


def test_makes_by_casualty_rank(tables):
    assert rows(A.makes_by_casualty_rank(tables.units)) == EXPECTED["makes_by_casualty_rank"]


def test_top_ethnicity_by_body_style(tables):
    got = rows(A.top_ethnicity_by_body_style(tables.units, tables.persons))
    assert sorted(got, key=repr) == sorted(EXPECTED["top_ethnicity_by_body_style"], key=repr)


def test_top_alcohol_zip_codes(tables):
    got = rows(A.top_alcohol_zip_codes(tables.units, tables.persons).orderBy("rank"))
    assert got == EXPECTED["top_alcohol_zip_codes"]


def test_severe_insured_no_property_damage(tables):
    assert rows(A.severe_insured_no_property_damage(tables.units, tables.damages)) == EXPECTED[
        "severe_insured_no_property_damage"
    ]
    assert rows(A.severe_insured_no_property_damage_count(tables.units, tables.damages)) == [(1,)]


def test_top_offence_states(tables):
    got = rows(A.top_offence_states(tables.units, tables.charges).orderBy("rank"))
    assert got == EXPECTED["top_offence_states"]


def test_top_vehicle_colours(tables):
    got = rows(A.top_vehicle_colours(tables.units).orderBy("rank"))
    assert got == EXPECTED["top_vehicle_colours"]


def test_top_speeding_makes(tables):
    got = rows(A.top_speeding_makes(tables.units, tables.charges, tables.persons).orderBy("rank"))
    assert got == EXPECTED["top_speeding_makes"]


def test_full_rankings_agree_with_cut_offs(tables):
    full = rows(A.colour_counts(tables.units).orderBy("rank"))
    assert full[:10] == rows(A.top_vehicle_colours(tables.units).orderBy("rank"))
    makes = rows(A.casualties_by_make(tables.units).orderBy("rank"))
    assert [r for r in makes if 5 <= r[2] <= 15] == EXPECTED["makes_by_casualty_rank"]


def test_load_report_counts_repeats(spark, csv_dir):
    rows = load_report(read_tables(spark, csv_dir, fmt="csv")).collect()
    report = {r.table_name: (r.rows_read, r.rows_kept) for r in rows}
    assert report["units"] == (11, 10)
    assert report["persons"] == (9, 9)
    assert report["endorsements"] == (2, 1)


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_pipeline_stores_every_analysis(spark, csv_dir, tmp_path, fmt):
    raw = read_tables(spark, csv_dir, ["units", "persons", "charges", "damages"], fmt="csv")
    outputs = {a.label: str(tmp_path / a.label) for a in ANALYSES}
    report = {r.analysis: r.rows_written for r in run_crash_analyses(spark, raw, outputs, fmt).collect()}
    expected_counts = {
        "A1": 2, "A2": 2, "A3": 1, "A4": 3, "A5": 5, "A6": 4, "A7": 1, "A8": 2,
    }
    assert report == expected_counts
    # A rerun replaces the stored rows instead of adding to them.
    run_crash_analyses(spark, raw, outputs, fmt).collect()
    for label, count in expected_counts.items():
        assert read_result(spark, outputs[label], fmt).count() == count
    stored_zips = sorted(r.DRVR_ZIP or "" for r in read_result(spark, outputs["A6"], fmt).collect())
    assert stored_zips == ["", "07001", "75002", "75003"]


def test_pipeline_stops_before_any_analysis_when_a_column_is_missing(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name, text in TABLES.items():
        if name == "persons":
            text = text.replace("DRVR_ZIP", "DRIVER_ZIP", 1)
        (tables / f"{name}.csv").write_text(text)
    raw = read_tables(spark, str(tables), ["units", "persons", "charges", "damages"], fmt="csv")
    outputs = {a.label: str(tmp_path / "out" / a.label) for a in ANALYSES}
    with pytest.raises(MissingColumnsError, match="persons.DRVR_ZIP"):
        run_crash_analyses(spark, raw, outputs)
    assert not (tmp_path / "out").exists()


def test_jobs_run_on_tables_loaded_from_csv(spark, csv_dir, tmp_path):
    report = jobs.load_crash_tables(spark, csv_dir, output=str(tmp_path), fmt="csv").collect()
    assert [tuple(r) for r in report] == [tuple(r) for r in load_report(read_tables(spark, csv_dir, fmt="csv")).collect()]
    written = jobs.run_crash_analyses(spark, str(tmp_path), output_dir=str(tmp_path / "results")).collect()
    assert [r.analysis for r in written] == [f"A{i}" for i in range(1, 9)]
    assert spark.read.parquet(str(tmp_path / "results" / "A1")).count() == written[0].rows_written
