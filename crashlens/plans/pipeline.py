"""Run the eight crash analyses over one load of the tables and store each answer."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.plans import analyses as A
from crashlens.sources.sinks import delete_path, read_result, run_dir, write_result
from crashlens.sources.tables import (
    REQUIRED_COLUMNS,
    CrashTables,
    check_required_columns,
    distinct_rows,
    read_tables_at,
)

# The tables the eight analyses read.
ANALYSIS_TABLES = ("units", "persons", "charges", "damages")


@dataclass(frozen=True)
class Analysis:
    label: str
    name: str
    compute: Callable[[CrashTables], DataFrame]


ANALYSES = (
    Analysis("A1", "male_fatality_crashes", lambda t: A.male_fatality_crashes(t.persons)),
    Analysis("A2", "two_wheeler_units", lambda t: A.two_wheeler_units(t.units)),
    Analysis("A3", "top_state_for_female_involvement", lambda t: A.top_state_for_female_involvement(t.persons)),
    Analysis("A4", "makes_by_casualty_rank", lambda t: A.makes_by_casualty_rank(t.units)),
    Analysis("A5", "top_ethnicity_by_body_style", lambda t: A.top_ethnicity_by_body_style(t.units, t.persons)),
    Analysis("A6", "top_alcohol_zip_codes", lambda t: A.top_alcohol_zip_codes(t.units, t.persons)),
    Analysis(
        "A7", "severe_insured_no_property_damage", lambda t: A.severe_insured_no_property_damage(t.units, t.damages)
    ),
    Analysis("A8", "top_speeding_makes", lambda t: A.top_speeding_makes(t.units, t.charges, t.persons)),
)


def prepare_tables(raw: Mapping[str, DataFrame], folder: str) -> CrashTables:
    """De-duplicate each table once, keep the columns the analyses read, and store it in ``folder``.

    Rows are compared on every column before the projection, so rows that
    differ only in unread columns still count separately. All eight analyses
    reuse one de-duplication, each reads only its own columns, and the stored
    tables survive the loss of executors. The tables are prepared concurrently.
    """
    check_required_columns(raw)
    spark = next(iter(raw.values())).sparkSession
    names = [name for name in ANALYSIS_TABLES if name in raw]

    def prepare(name: str) -> DataFrame:
        prepared = distinct_rows(raw[name]).select(*REQUIRED_COLUMNS[name])
        prepared.write.parquet(f"{folder}/{name}")
        return spark.read.schema(prepared.schema).parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        prepared = dict(zip(names, pool.map(prepare, names)))
    return CrashTables(**prepared)


def run_crash_analyses(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    outputs: Mapping[str, str],
    fmt: str = "parquet",
) -> DataFrame:
    """Compute A1 to A8, store each in its own folder, and report the rows stored.

    ``outputs`` maps each analysis label (``A1`` to ``A8``) to its folder.
    The eight writes are independent Spark jobs submitted together, so the
    cluster runs them side by side. Every write replaces its folder, so a
    rerun after a stop stores the same rows without duplicates. Returns one
    row per analysis with ``analysis`` and ``rows_written``, counted by an
    observation on the write itself; the rows of A1 and A2 are the headline
    counts of those analyses.
    """
    missing = [a.label for a in ANALYSES if a.label not in outputs]
    if missing:
        raise ValueError(f"no output folder for {', '.join(missing)}")
    folder = run_dir(spark, "prepared-tables")
    tables = prepare_tables(raw, folder)

    def store(analysis: Analysis) -> tuple[str, int]:
        observed = Observation(analysis.name)
        result = analysis.compute(tables).observe(observed, F.count(F.lit(1)).alias("rows"))
        write_result(result, outputs[analysis.label], fmt, mode="overwrite")
        return analysis.label, int(observed.get["rows"])

    with ThreadPoolExecutor(max_workers=len(ANALYSES)) as pool:
        written = list(pool.map(store, ANALYSES))
    delete_path(spark, folder)
    schema = T.StructType(
        [T.StructField("analysis", T.StringType(), False), T.StructField("rows_written", T.LongType(), False)]
    )
    return spark.createDataFrame(written, schema)


@dataclass(frozen=True)
class RunConfiguration:
    """Where a run finds its six tables and stores its eight answers, and in which format."""

    inputs: Mapping[str, str]
    outputs: Mapping[str, str]
    output_format: str = "parquet"


# The names that a configuration file has for the tables and for each analysis's folder.
INPUT_NAMES = {
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorsements",
    "Primary_Person": "persons",
    "Units": "units",
    "Restrict": "restrictions",
}
OUTPUT_NAMES = {f"output_path_{a.label[1:]}": a.label for a in ANALYSES}


def read_configuration(spark: SparkSession, path: str) -> RunConfiguration:
    """Read a JSON file with ``Input_File_Paths``, ``Output_File_Paths`` and ``Output_File_Format``.

    Spark reads it, so it may lie in any store that the tables can lie in. Fails,
    naming them, when paths are missing. The format is Parquet if none is given.
    """
    settings = json.loads(spark.read.text(path, wholetext=True).first()[0])

    def paths(section: str, names: Mapping[str, str]) -> dict[str, str]:
        given = settings.get(section) or {}
        missing = [name for name in names if not given.get(name)]
        if missing:
            raise ValueError(f"no path in {section} for {', '.join(missing)}")
        return {ours: given[name] for name, ours in names.items()}

    return RunConfiguration(
        paths("Input_File_Paths", INPUT_NAMES),
        paths("Output_File_Paths", OUTPUT_NAMES),
        settings.get("Output_File_Format") or "parquet",
    )


def run_configured_analyses(spark: SparkSession, configuration: RunConfiguration, input_format: str = "csv") -> DataFrame:
    """Run all eight analyses from the configured files; returns what :func:`run_crash_analyses` returns.

    A missing file or required column, also in the two tables that no analysis
    reads, stops the run before any analysis.
    """
    raw = read_tables_at(spark, configuration.inputs, input_format)
    check_required_columns(raw)
    return run_crash_analyses(spark, raw, configuration.outputs, configuration.output_format)


def read_answers(spark: SparkSession, configuration: RunConfiguration) -> DataFrame:
    """Every stored row of the eight analyses: ``analysis``, ``value`` and, for A5, ``ethnicity``.

    ``value`` is the row's crash id, state, make, body style or ZIP as text.
    """
    columns = {
        "A1": "CRASH_ID",
        "A2": "CRASH_ID",
        "A3": "DRVR_LIC_STATE_ID",
        "A4": "VEH_MAKE_ID",
        "A5": "VEH_BODY_STYL_ID",
        "A6": "DRVR_ZIP",
        "A7": "CRASH_ID",
        "A8": "VEH_MAKE_ID",
    }
    answers = []
    for label, column in columns.items():
        stored = read_result(spark, configuration.outputs[label], configuration.output_format)
        if column not in stored.columns:  # JSON leaves a column out when all its values are NULL
            stored = stored.withColumn(column, F.lit(None))
        ethnicity = F.col("PRSN_ETHNICITY_ID") if "PRSN_ETHNICITY_ID" in stored.columns else F.lit(None)
        value = F.col(column).cast("string").alias("value")
        answers.append(stored.select(F.lit(label).alias("analysis"), value, ethnicity.cast("string").alias("ethnicity")))
    return reduce(DataFrame.unionByName, answers)


# Reference SQL for the rows each analysis stores (DuckDB, raw tables as views).
RUN_CRASH_ANALYSES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS analysis, CAST(count(*) AS BIGINT) AS rows_written FROM ({sql})"
    for label, sql in (
        ("A1", A.MALE_FATALITY_CRASHES_SQL),
        ("A2", A.TWO_WHEELER_UNITS_SQL),
        ("A3", A.TOP_STATE_FOR_FEMALE_INVOLVEMENT_SQL),
        ("A4", A.MAKES_BY_CASUALTY_RANK_SQL),
        ("A5", A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
        ("A6", A.TOP_ALCOHOL_ZIP_CODES_SQL),
        ("A7", A.SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL),
        ("A8", A.TOP_SPEEDING_MAKES_SQL),
    )
)

# Reference SQL for :func:`read_answers` (DuckDB, raw tables as views).
STORED_ANSWERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS analysis, CAST({value} AS VARCHAR) AS value, {ethnicity} AS ethnicity FROM ({sql})"
    for label, value, ethnicity, sql in (
        ("A1", "CRASH_ID", "NULL", A.MALE_FATALITY_CRASHES_SQL),
        ("A2", "CRASH_ID", "NULL", A.TWO_WHEELER_UNITS_SQL),
        ("A3", "DRVR_LIC_STATE_ID", "NULL", A.TOP_STATE_FOR_FEMALE_INVOLVEMENT_SQL),
        ("A4", "VEH_MAKE_ID", "NULL", A.MAKES_BY_CASUALTY_RANK_SQL),
        ("A5", "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
        ("A6", "DRVR_ZIP", "NULL", A.TOP_ALCOHOL_ZIP_CODES_SQL),
        ("A7", "CRASH_ID", "NULL", A.SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL),
        ("A8", "VEH_MAKE_ID", "NULL", A.TOP_SPEEDING_MAKES_SQL),
    )
)
