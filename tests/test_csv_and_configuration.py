"""The CSV dialect and a run whose paths all come from one configuration file. All values are made up."""

from __future__ import annotations

import json

import pytest

from crashlens.__main__ import main
from crashlens.plans import pipeline
from crashlens.sources import MissingColumnsError, read_csv, read_result, write_result
from hand_tables import EXPECTED, TABLES

VALUES = [
    None, "", "NA", " padded ", "07001", "a,b", 'say "hi" now', '"quoted"', "two\nlines", "two\r\nlines", "back\\slash", "\\", "é", "#x",
]


def test_raw_csv_keeps_every_value(spark, tmp_path):
    text = 'B,A\n1,\n2,""\n3,"say ""hi"" now"\n4,"two\nlines, ""one"" row"\n5, padded \n6,NA\n7,back\\slash\n'
    (tmp_path / "t.csv").write_text(text)
    rows = {r.B: r.A for r in read_csv(spark, str(tmp_path / "t.csv")).collect()}
    expected = [None, "", 'say "hi" now', 'two\nlines, "one" row', " padded ", "NA", "back\\slash"]
    assert rows == {str(i): value for i, value in enumerate(expected, 1)}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_results_read_back_as_stored(spark, tmp_path, fmt):
    one = spark.createDataFrame([(v,) for v in VALUES], "a string")
    write_result(one, str(tmp_path / "one"), fmt)
    assert sorted((r.a for r in read_result(spark, str(tmp_path / "one"), fmt).collect()), key=repr) == sorted(VALUES, key=repr)
    two = spark.createDataFrame([(v, w) for v in VALUES for w in VALUES[:3]], "a string, b string")
    write_result(two, str(tmp_path / "two"), fmt)
    assert sorted(map(tuple, read_result(spark, str(tmp_path / "two"), fmt).collect()), key=repr) == sorted(map(tuple, two.collect()), key=repr)


def _configure(folder, output_format="parquet", tables=None, leave_out=()):
    """Files and folders under names of their own, none of them beside another."""
    inputs, outputs = {}, {}
    for name, table in pipeline.INPUT_NAMES.items():
        place = folder / f"in-{name}"
        place.mkdir()
        (place / "extract.csv").write_text({**TABLES, **(tables or {})}[table])
        inputs[name] = str(place / "extract.csv")
    for number in range(1, 9):
        outputs[f"output_path_{number}"] = str(folder / f"answers-{number}" / "stored")
    for name in leave_out:
        inputs.pop(name, None)
        outputs.pop(name, None)
    settings = {"Input_File_Paths": inputs, "Output_File_Paths": outputs, "Output_File_Format": output_format}
    (folder / "run.json").write_text(json.dumps(settings, indent=4))
    return str(folder / "run.json")


@pytest.mark.parametrize("output_format", ["parquet", "csv", "json"])
def test_configured_run_stores_each_answer_at_its_own_path(spark, tmp_path, output_format):
    configuration = pipeline.read_configuration(spark, _configure(tmp_path, output_format))
    written = {r.analysis: r.rows_written for r in pipeline.run_configured_analyses(spark, configuration).collect()}
    answers = pipeline.read_answers(spark, configuration).collect()
    for analysis in pipeline.ANALYSES:
        stored = [(r.value, r.ethnicity) for r in answers if r.analysis == analysis.label]
        wide = analysis.label == "A5"
        expected = [(row[0], row[1] if wide else None) for row in EXPECTED[analysis.name]]
        assert sorted(stored, key=repr) == sorted(expected, key=repr)
        assert written[analysis.label] == len(expected)
    assert (tmp_path / "answers-3" / "stored").is_dir()


def test_configuration_without_a_path_is_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="Input_File_Paths for Restrict"):
        pipeline.read_configuration(spark, _configure(tmp_path, leave_out=["Restrict"]))


@pytest.mark.parametrize("table", ["charges", "restrictions"])
def test_missing_column_stops_the_run_before_any_analysis(spark, tmp_path, table):
    configuration = pipeline.read_configuration(spark, _configure(tmp_path, tables={table: "OTHER,ROW_TAG\n1,a\n"}))
    with pytest.raises(MissingColumnsError, match=f"{table}.CRASH_ID"):
        pipeline.run_configured_analyses(spark, configuration)
    assert not list(tmp_path.glob("answers-*"))


def test_command_line_takes_a_configuration(spark, tmp_path, capsys):
    main(["--config", _configure(tmp_path)])
    assert f"A8: 2 rows stored at {tmp_path}/answers-8/stored" in capsys.readouterr().out
