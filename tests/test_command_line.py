"""The command-line entry stores all eight analyses."""

from __future__ import annotations

from crashlens.__main__ import main
from crashlens.sources import read_result
from hand_tables import TABLES


def test_main_stores_each_analysis(spark, tmp_path, capsys):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name, text in TABLES.items():
        (tables / f"{name}.csv").write_text(text)
    out = tmp_path / "results"
    main(["--tables", str(tables), "--input-format", "csv", "--output", str(out), "--format", "json"])
    printed = capsys.readouterr().out
    assert "A8: 2 rows stored" in printed
    assert sorted(r.VEH_MAKE_ID for r in read_result(spark, str(out / "A8"), "json").collect()) == ["M1", "M3"]


def test_main_takes_one_path_per_table(spark, tmp_path, capsys):
    # Files named as in a raw extract, each given by its own path.
    names = {
        "units": "Units_use.csv",
        "persons": "Primary_Person_use.csv",
        "charges": "Charges_use.csv",
        "damages": "Damages_use.csv",
    }
    args = []
    for name, file_name in names.items():
        (tmp_path / file_name).write_text(TABLES[name])
        args += ["--path", f"{name}={tmp_path / file_name}"]
    out = tmp_path / "results"
    main(args + ["--input-format", "csv", "--output", str(out)])
    assert "A1: 2 rows stored" in capsys.readouterr().out
