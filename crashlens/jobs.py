"""One entry point per job: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding one Parquet file (or folder) per crash
table, named ``units.parquet``, ``persons.parquet`` and so on. Each job reads
only the tables it needs, whole, and returns a lazy DataFrame with the
columns its docstring names. Jobs whose answer is a set of crash ids skip
the full-row de-duplication, which cannot change a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens import streaming
from crashlens.plans import approx, causes, history, profiles, quality, release, spellings, timing, vehicles, versions
from crashlens.plans.pipeline import ANALYSES, ANALYSIS_TABLES
from crashlens.plans.pipeline import run_crash_analyses as _run_crash_analyses
from crashlens.sources.schemas import SCHEMAS
from crashlens.sources.sinks import is_folder, path_exists, read_result, run_dir, stored, write_result
from crashlens.sources.tables import CRASH_TABLES, check_required_columns, distinct_rows, read_tables
from crashlens.sources.versioned import merge_latest_versions, read_latest_versions


def _raw(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    raw = read_tables(spark, tables_dir, names)
    check_required_columns(raw)
    return raw


def _distinct(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    raw = _raw(spark, tables_dir, *names)
    return [distinct_rows(raw[name]) for name in names]


def _stored(spark: SparkSession, df: DataFrame, output: str | None, fmt: str) -> DataFrame:
    if output is None:
        return df
    write_result(df, output, fmt, mode="overwrite")
    return read_result(spark, output, fmt)


# --------------------------------------------------------------------------
# Loading and validation
# --------------------------------------------------------------------------


def load_crash_tables(
    spark: SparkSession, tables_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Rows read and rows kept after removing exact repeats, per crash table.

    The de-duplicated tables are stored as ``<table>.parquet`` in the folder
    ``output``, by default a fresh one in the shared folder. Every other job
    takes that folder as its ``tables_dir``. ``fmt`` is the format of the input.
    """
    raw = read_tables(spark, tables_dir, CRASH_TABLES, fmt)
    check_required_columns(raw)
    output = output or run_dir(spark, "crash-tables")
    counts = []
    for name, table in raw.items():
        write_result(distinct_rows(table), f"{output}/{name}.parquet", mode="overwrite")
        counts.append((name, table.count(), read_result(spark, f"{output}/{name}.parquet").count()))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_kept long")


def validate_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns missing from the raw tables; empty when the load may proceed."""
    return quality.validate_required_columns(spark, read_tables(spark, tables_dir, CRASH_TABLES))


def distinct_unit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units table with exact repeated rows removed."""
    (units,) = _distinct(spark, tables_dir, "units")
    return units


def distinct_crash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crash id that has a unit, once."""
    return profiles.distinct_crash_ids(_raw(spark, tables_dir, "units")["units"])


# --------------------------------------------------------------------------
# The eight analyses and their parts
# --------------------------------------------------------------------------


def run_crash_analyses(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run A1 to A8 once over the loaded tables, store each, report rows stored.

    Results go to ``output_dir/A1`` ... ``output_dir/A8``; without an
    ``output_dir`` a fresh folder under the shared checkpoint folder is used.
    """
    root = (output_dir or run_dir(spark, "crash_analyses")).rstrip("/")
    outputs = {a.label: f"{root}/{a.label}" for a in ANALYSES}
    return _run_crash_analyses(spark, _raw(spark, tables_dir, *ANALYSIS_TABLES), outputs, fmt)


def male_fatality_crashes(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 1: distinct crashes with at least one person killed and male."""
    return _stored(spark, A.male_fatality_crashes(_raw(spark, tables_dir, "persons")["persons"]), output, fmt)


def male_fatality_crash_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline number of analysis 1."""
    return A.male_fatality_crash_count(_raw(spark, tables_dir, "persons")["persons"])


def two_wheeler_units(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 2: the crash id of every distinct unit row with a MOTORCYCLE body style."""
    (units,) = _distinct(spark, tables_dir, "units")
    return _stored(spark, A.two_wheeler_units(units), output, fmt)


def two_wheeler_unit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline number of analysis 2."""
    (units,) = _distinct(spark, tables_dir, "units")
    return A.two_wheeler_unit_count(units)


def top_state_for_female_involvement(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 3: the licence state with the most female persons."""
    (persons,) = _distinct(spark, tables_dir, "persons")
    return _stored(spark, A.top_state_for_female_involvement(persons), output, fmt)


def female_persons_by_licence_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind analysis 3."""
    (persons,) = _distinct(spark, tables_dir, "persons")
    return A.female_persons_by_licence_state(persons)


def makes_by_casualty_rank(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 4: makes ranked 5th to 15th by injuries plus deaths."""
    (units,) = _distinct(spark, tables_dir, "units")
    return _stored(spark, A.makes_by_casualty_rank(units), output, fmt)


def casualties_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind analysis 4."""
    (units,) = _distinct(spark, tables_dir, "units")
    return A.casualties_by_make(units)


def top_ethnicity_by_body_style(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 5: the most frequent ethnicity per body style over crash-sharing pairs."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return _stored(spark, A.top_ethnicity_by_body_style(units, persons), output, fmt)


def ethnicity_counts_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full table behind analysis 5."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return A.ethnicity_counts_by_body_style(units, persons)


def top_alcohol_zip_codes(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 6: five driver ZIPs with the most pairs in alcohol-factor crashes."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return _stored(spark, A.top_alcohol_zip_codes(units, persons), output, fmt)


def alcohol_zip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind analysis 6."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return A.alcohol_zip_counts(units, persons)


def severe_insured_no_property_damage(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 7: crashes with no property damage and a severe insured unit."""
    raw = _raw(spark, tables_dir, "units", "damages")
    return _stored(spark, A.severe_insured_no_property_damage(raw["units"], raw["damages"]), output, fmt)


def severe_insured_no_property_damage_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number analysis 7 asks for."""
    raw = _raw(spark, tables_dir, "units", "damages")
    return A.severe_insured_no_property_damage_count(raw["units"], raw["damages"])


def top_offence_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 plate states with the most OFFENSE unit-charge pairs; an input to analysis 8."""
    units, charges = _distinct(spark, tables_dir, "units", "charges")
    return A.top_offence_states(units, charges)


def offence_counts_by_plate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind analysis 8's state list."""
    units, charges = _distinct(spark, tables_dir, "units", "charges")
    return A.offence_counts_by_plate_state(units, charges)


def top_vehicle_colours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent vehicle colours; an input to analysis 8."""
    (units,) = _distinct(spark, tables_dir, "units")
    return A.top_vehicle_colours(units)


def colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind the top-ten colour list."""
    (units,) = _distinct(spark, tables_dir, "units")
    return A.colour_counts(units)


def top_speeding_makes(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Analysis 8: five makes with the most qualifying speeding triples."""
    units, charges, persons = _distinct(spark, tables_dir, "units", "charges", "persons")
    return _stored(spark, A.top_speeding_makes(units, charges, persons), output, fmt)


def speeding_counts_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking behind analysis 8."""
    units, charges, persons = _distinct(spark, tables_dir, "units", "charges", "persons")
    return A.speeding_counts_by_make(units, charges, persons)


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def body_style_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unit rows per body style, ranked."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.body_style_counts(units)


def alcohol_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unit rows where a contributing factor mentions ALCOHOL."""
    (units,) = _distinct(spark, tables_dir, "units")
    return A.alcohol_units(units).select(
        "CRASH_ID", "UNIT_NBR", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID", "REPORTED_AT"
    )


def non_numeric_plate_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate-state value, flagged as numeric code or not, with its unit rows."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.non_numeric_plate_states(units)


def unit_casualty_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct unit row, injuries plus deaths, NULL when a count is missing."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.unit_casualty_totals(units)


def crash_fanout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crash: distinct rows per table and the all-pairs join sizes."""
    units, persons, charges = _distinct(spark, tables_dir, "units", "persons", "charges")
    return profiles.crash_fanout_counts(units, persons, charges)


def motorcycle_crash_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes with a MOTORCYCLE unit."""
    return profiles.motorcycle_crash_count(_raw(spark, tables_dir, "units")["units"])


def insured_share_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body style: unit rows, insured rows and the insured share."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.insured_share_by_body_style(units)


def monthly_crash_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of crash time: crashes, units and late-reported units."""
    return profiles.monthly_crash_counts(_raw(spark, tables_dir, "units")["units"])


def units_per_crash_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many crashes have each number of units."""
    return profiles.units_per_crash_distribution(_raw(spark, tables_dir, "units")["units"])


def repeat_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs seen in more than one crash."""
    return profiles.repeat_vehicles(_raw(spark, tables_dir, "units")["units"])


def vehicle_recrash_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of vehicles still free of a second crash, by days since their first."""
    return vehicles.vehicle_recrash_survival(_raw(spark, tables_dir, "units")["units"])


def casualty_reporting_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crash month's casualties as known at the end of every later month."""
    return versions.casualty_reporting_triangle(_raw(spark, tables_dir, "units")["units"])


def casualty_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crash month's casualties as reported, as expected in the end, and as known later."""
    return versions.casualty_nowcast(stored(casualty_reporting_triangle(spark, tables_dir), "reporting-triangle"))


def frequent_cause_charge_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributing factors and charges that often come together on a unit."""
    raw = _raw(spark, tables_dir, "units", "charges")
    return causes.frequent_cause_charge_sets(raw["units"], raw["charges"])


def fatality_risk_model(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every person's risk of being killed, from a model that is stored at ``model`` for scoring others."""
    raw = _raw(spark, tables_dir, "units", "persons")
    cases = stored(causes.risk_cases(raw["units"], raw["persons"]), "risk-cases")
    model = model or run_dir(spark, "risk-model")
    write_result(causes.fit_risk_model(cases), model, mode="overwrite")
    return causes.score_risk(cases, read_result(spark, model)).select(*versions.PERSON_KEY, "killed", "risk")


def public_person_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person records in which at least ten persons share any home area, age, sex and ethnicity shown."""
    raw = _raw(spark, tables_dir, "units", "persons")
    return release.public_person_release(raw["units"], raw["persons"])


def repair_code_spellings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Values that are not their label's standard spelling; all six tables are stored without them in ``output``."""
    tables = read_tables(spark, tables_dir)
    return spellings.repair_spellings(tables, output or run_dir(spark, "repaired-tables"))


def charges_with_unit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charge beside its unit's record as it stood when the charge was filed."""
    raw = _raw(spark, tables_dir, "charges", "units")
    return history.charges_with_unit_record(raw["charges"], raw["units"])


def casualty_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties by make, body style and plate state, with every subtotal."""
    (units,) = _distinct(spark, tables_dir, "units")
    return history.casualty_subtotals(units)


def crash_bursts_by_plate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of crashes of one plate state's vehicles, at most an hour from one to the next."""
    return history.crash_bursts_by_plate_state(_raw(spark, tables_dir, "units")["units"])


def repeat_vehicle_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For VINs seen in several crashes: crashes, killed persons and the vehicle's casualties."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return profiles.repeat_vehicle_severity(units, persons)


def casualties_by_body_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed injuries plus deaths per body style, ranked."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.casualties_by_body_style(units)


def casualties_by_plate_state_and_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plate state, the three makes with the most injuries plus deaths."""
    (units,) = _distinct(spark, tables_dir, "units")
    return profiles.casualties_by_plate_state_and_make(units)


def person_severity_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person rows per gender and injury severity."""
    (persons,) = _distinct(spark, tables_dir, "persons")
    return profiles.person_severity_by_gender(persons)


def charge_text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charge text with its charge rows and crashes."""
    (charges,) = _distinct(spark, tables_dir, "charges")
    return profiles.charge_text_counts(charges)


def crash_severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per crash: units, persons, killed, charges, crash time."""
    raw = _raw(spark, tables_dir, "units", "persons", "charges")
    return profiles.crash_severity_summary(raw["units"], raw["persons"], distinct_rows(raw["charges"]))


def fatal_crash_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributing factors ranked by distinct fatal crashes."""
    raw = _raw(spark, tables_dir, "units", "persons")
    return profiles.fatal_crash_factors(raw["units"], raw["persons"])


def crashes_with_only_male_fatalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes whose killed persons are all male."""
    return profiles.crashes_with_only_male_fatalities(_raw(spark, tables_dir, "persons")["persons"])


def top_state_by_female_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence states ranked by distinct crashes with a female person."""
    return profiles.top_state_by_female_crashes(_raw(spark, tables_dir, "persons")["persons"])


def body_style_ethnicity_by_own_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent ethnicity per body style, each person paired with their own unit."""
    units, persons = _distinct(spark, tables_dir, "units", "persons")
    return profiles.body_style_ethnicity_by_own_unit(units, persons)


def alcohol_zip_codes_by_own_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five driver ZIPs by distinct crashes where the driver's own unit lists ALCOHOL."""
    raw = _raw(spark, tables_dir, "units", "persons")
    return profiles.alcohol_zip_codes_by_own_unit(raw["units"], raw["persons"])


def speeding_makes_by_own_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five makes by units whose own licensed driver had a SPEED charge."""
    units, persons, charges = _distinct(spark, tables_dir, "units", "persons", "charges")
    return profiles.speeding_makes_by_own_driver(units, persons, charges)


def alcohol_result_by_unit_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons per alcohol test result, split by their own unit's alcohol factor."""
    raw = _raw(spark, tables_dir, "persons", "units")
    return profiles.alcohol_result_by_unit_factor(raw["persons"], raw["units"])


def charges_by_licence_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence type, distinct charged persons and distinct charges."""
    charges, persons = _distinct(spark, tables_dir, "charges", "persons")
    return profiles.charges_by_licence_type(charges, persons)


def driver_licence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, the sorted distinct endorsements and restrictions of its driver."""
    raw = _raw(spark, tables_dir, "endorsements", "restrictions")
    return profiles.driver_licence_profile(raw["endorsements"], raw["restrictions"])


# --------------------------------------------------------------------------
# Quality checks
# --------------------------------------------------------------------------


def malformed_casualty_counts(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Quarantine: distinct unit rows with a missing or non-numeric count.

    The rows are stored in the folder ``output``, by default a fresh one in the
    shared folder; the source table is never changed.
    """
    (units,) = _distinct(spark, tables_dir, "units")
    return _stored(spark, quality.malformed_casualty_counts(units), output or run_dir(spark, "malformed-counts"), fmt)


def persons_without_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct person rows with no crash id or no matching unit."""
    persons, units = _distinct(spark, tables_dir, "persons", "units")
    return quality.persons_without_units(persons, units)


def charges_without_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct charge rows with no matching person."""
    charges, persons = _distinct(spark, tables_dir, "charges", "persons")
    return quality.charges_without_persons(charges, persons)


def placeholder_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per string column: NULLs, NA placeholders, unknown markers and padded values."""
    tables = _distinct(spark, tables_dir, *CRASH_TABLES)
    return quality.placeholder_value_profile(dict(zip(CRASH_TABLES, tables)))


# --------------------------------------------------------------------------
# Versions and vehicles
# --------------------------------------------------------------------------


def latest_unit_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The latest reported version of each unit.

    The versions are merged into the keyed table stored at ``table``, by
    default a fresh one in the shared folder, and that table is returned.
    """
    units = _raw(spark, tables_dir, "units")["units"]
    table = table or run_dir(spark, "latest-units")
    merge_latest_versions(spark, units, table, versions.UNIT_KEY)
    return read_latest_versions(spark, table, versions.UNIT_KEY, units.schema)


def latest_person_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The latest reported version of each person, merged into ``table`` as for units."""
    persons = _raw(spark, tables_dir, "persons")["persons"]
    table = table or run_dir(spark, "latest-persons")
    merge_latest_versions(spark, persons.where(F.col("CRASH_ID").isNotNull()), table, versions.PERSON_KEY)
    return read_latest_versions(spark, table, versions.PERSON_KEY, persons.schema)


def amended_unit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units with several versions: how many and which columns differ."""
    (units,) = _distinct(spark, tables_dir, "units")
    return versions.amended_unit_changes(units)


def vehicle_crash_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes grouped into chains linked by shared VINs."""
    return vehicles.vehicle_crash_chains(_raw(spark, tables_dir, "units")["units"])


# --------------------------------------------------------------------------
# Crash timing
# --------------------------------------------------------------------------


def crash_time_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes, units and killed persons per UTC weekday and hour of crash time."""
    raw = _raw(spark, tables_dir, "units", "persons")
    return timing.crash_time_of_day_profile(raw["units"], raw["persons"])


def report_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, how many distinct rows were filed late and the delay quantiles in hours."""
    units, persons, charges = _distinct(spark, tables_dir, "units", "persons", "charges")
    return timing.report_delay_profile(units, persons, charges)


# --------------------------------------------------------------------------
# Approximate answers
# --------------------------------------------------------------------------


def approx_distinct_crashes_by_plate_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct crashes per plate state."""
    return approx.approx_distinct_crashes_by_plate_state(_raw(spark, tables_dir, "units")["units"])


def approx_top_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes holding at least 2% of distinct unit rows, with their shares."""
    (units,) = _distinct(spark, tables_dir, "units")
    return approx.approx_top_makes(units)


def approx_median_age_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median age per injury severity."""
    (persons,) = _distinct(spark, tables_dir, "persons")
    return approx.approx_median_age_by_severity(persons)


def distinct_vehicles_by_month_range(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Estimated different vehicles in every range of months.

    The units' months are added to the summaries stored at ``table``, by default
    a fresh table in the shared folder, and every range is answered from those.
    """
    table = table or run_dir(spark, "monthly-vehicles")
    approx.add_month_summaries(_raw(spark, tables_dir, "units")["units"], table)
    return approx.distinct_vehicles_by_month_range(spark, table)


# --------------------------------------------------------------------------
# Streaming jobs, run over the files present until they are used up
# --------------------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, name: str):
    """The table as a stream: of its part files if it is a folder, or of the one file that it is."""
    path = f"{tables_dir}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    if is_folder(spark, path):
        return streaming.read_table_stream(spark, path, SCHEMAS[name])
    return streaming.read_table_stream(spark, tables_dir, SCHEMAS[name], file_glob=f"{name}.parquet")


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _stored_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored result, or no rows when no micro-batch has run yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def stream_units_ingest(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Ingest arriving unit rows into a de-duplicated table; returns the stored table.

    ``run_folder`` holds the table and the checkpoint, so a rerun with the same
    folder resumes where the last one stopped.
    """
    root = run_folder or run_dir(spark, "stream_units_ingest")
    _finish(streaming.start_units_ingest(_stream(spark, tables_dir, "units"), f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(SCHEMAS["units"]).parquet(f"{root}/table")


def stream_latest_unit_versions(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Upsert arriving unit rows into the latest-version table; returns the stored table."""
    root = run_folder or run_dir(spark, "stream_latest_unit_versions")
    _finish(
        streaming.start_latest_unit_versions(_stream(spark, tables_dir, "units"), f"{root}/table", f"{root}/checkpoint")
    )
    return read_latest_versions(spark, f"{root}/table", versions.UNIT_KEY, SCHEMAS["units"])


def stream_male_fatality_crashes(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Emit each killed-male crash id once as person rows arrive; returns the emitted ids."""
    root = run_folder or run_dir(spark, "stream_male_fatality_crashes")
    _finish(
        streaming.start_male_fatality_crashes(
            _stream(spark, tables_dir, "persons"), f"{root}/ids", f"{root}/checkpoint"
        )
    )
    return _stored_or_empty(spark, f"{root}/ids", "CRASH_ID bigint")


def stream_two_wheeler_count(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Running count of distinct MOTORCYCLE unit rows; returns its latest value."""
    root = run_folder or run_dir(spark, "stream_two_wheeler_count")
    units = _stream(spark, tables_dir, "units")
    _finish(streaming.start_two_wheeler_count(units, f"{root}/count", f"{root}/checkpoint"))
    stored = _stored_or_empty(spark, f"{root}/count", "n_units bigint")
    return stored.agg(F.coalesce(F.max("n_units"), F.lit(0)).cast("long").alias("n_units"))


def stream_daily_casualties(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Per UTC crash day, distinct unit rows and casualties as rows arrive; returns the stored table."""
    root = run_folder or run_dir(spark, "stream_daily_casualties")
    units = _stream(spark, tables_dir, "units")
    _finish(streaming.start_daily_casualties(units, f"{root}/daily", f"{root}/checkpoint"))
    return _stored_or_empty(spark, f"{root}/daily", "crash_day date, n_units bigint, casualties bigint")


def stream_offence_state_counts(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Offence pair counts per plate state from units and charges arriving as two streams."""
    root = run_folder or run_dir(spark, "stream_offence_state_counts")
    query = streaming.start_offence_state_counts(
        _stream(spark, tables_dir, "units"),
        _stream(spark, tables_dir, "charges"),
        f"{root}/store",
        f"{root}/checkpoint",
    )
    _finish(query)
    return streaming.read_offence_state_counts(spark, f"{root}/store")


def stream_uncharged_fatal_crashes(spark: SparkSession, tables_dir: str, run_folder: str | None = None) -> DataFrame:
    """Alerts on fatal crashes without a charge 30 days after the death was reported; returns those that stand."""
    root = run_folder or run_dir(spark, "stream_uncharged_fatal_crashes")
    persons, charges = _stream(spark, tables_dir, "persons"), _stream(spark, tables_dir, "charges")
    _finish(streaming.start_uncharged_fatal_crashes(persons, charges, f"{root}/alerts", f"{root}/checkpoint"))
    return streaming.read_uncharged_fatal_crashes(spark, f"{root}/alerts")
