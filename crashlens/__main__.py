"""Run the eight crash analyses from the command line.

    zip -qr crashlens.zip crashlens
    spark-submit --py-files crashlens.zip crashlens/__main__.py --tables hdfs:///extract --output hdfs:///results
    python -m crashlens --tables ./extract --input-format csv --output ./results --format parquet
    python -m crashlens --config run.json

``--config`` names a JSON file with a path for each of the six CSV tables and
each analysis, and the output format. Otherwise, ``--tables`` is a folder holding one file (or folder) per table named
``units.<format>``, ``persons.<format>``, ``charges.<format>`` and
``damages.<format>``; ``--path NAME=PATH`` points one table elsewhere, for
extracts whose files carry other names. Each analysis is stored under ``--output/A1`` ...
``--output/A8``; the rows stored per analysis are printed at the end.
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.pipeline import (
    ANALYSES,
    ANALYSIS_TABLES,
    read_configuration,
    run_configured_analyses,
    run_crash_analyses,
)
from crashlens.sources.tables import read_tables_at, table_path


def _report(written: DataFrame, outputs: Mapping[str, str]) -> None:
    for row in written.collect():
        print(f"{row.analysis}: {row.rows_written} rows stored at {outputs[row.analysis]}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="crashlens", description="Run the eight crash analyses and store each answer."
    )
    parser.add_argument("--config", help="JSON file with every input path, every output path and the output format")
    parser.add_argument("--tables", help="folder holding units, persons, charges and damages")
    parser.add_argument(
        "--path",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="where one table is, e.g. units=Data/Units_use.csv; overrides --tables for that table",
    )
    parser.add_argument("--input-format", default="parquet", help="format of the table files (parquet, csv, orc, ...)")
    parser.add_argument("--output", help="folder under which A1 ... A8 are stored")
    parser.add_argument("--format", default="parquet", help="output format (parquet by default)")
    args = parser.parse_args(argv)

    if args.config:
        if args.tables or args.path or args.output:
            parser.error("--config names all paths itself")
        spark = SparkSession.builder.appName("crashlens").getOrCreate()
        configuration = read_configuration(spark, args.config)
        _report(run_configured_analyses(spark, configuration), configuration.outputs)
        return
    if not args.output:
        parser.error("no folder for the results; give --output or --config")
    paths = dict(item.split("=", 1) for item in args.path)
    if args.tables:
        for name in ANALYSIS_TABLES:
            paths.setdefault(name, table_path(args.tables, name, args.input_format))
    missing = [name for name in ANALYSIS_TABLES if name not in paths]
    if missing:
        parser.error(f"no path for {', '.join(missing)}; give --tables or --path NAME=PATH")

    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    raw = read_tables_at(spark, {name: paths[name] for name in ANALYSIS_TABLES}, args.input_format)
    outputs = {a.label: f"{args.output.rstrip('/')}/{a.label}" for a in ANALYSES}
    _report(run_crash_analyses(spark, raw, outputs, args.format), outputs)


if __name__ == "__main__":
    main()
