"""Each job against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from conftest import duckdb_over, normalise
from crashlens import jobs
from crashlens.plans import analyses, history, pipeline, profiles, quality, spellings, timing, versions
from crashlens.sources import tables

# Job and the reference SQL stating what it returns.
CHECKED = {
    "load_crash_tables": (jobs.load_crash_tables, tables.LOAD_CRASH_TABLES_SQL),
    "validate_required_columns": (jobs.validate_required_columns, quality.VALIDATE_REQUIRED_COLUMNS_SQL),
    "distinct_unit_rows": (jobs.distinct_unit_rows, profiles.DISTINCT_UNIT_ROWS_SQL),
    "distinct_crash_ids": (jobs.distinct_crash_ids, profiles.DISTINCT_CRASH_IDS_SQL),
    "run_crash_analyses": (jobs.run_crash_analyses, pipeline.RUN_CRASH_ANALYSES_SQL),
    "male_fatality_crashes": (jobs.male_fatality_crashes, analyses.MALE_FATALITY_CRASHES_SQL),
    "male_fatality_crash_count": (jobs.male_fatality_crash_count, analyses.MALE_FATALITY_CRASH_COUNT_SQL),
    "two_wheeler_units": (jobs.two_wheeler_units, analyses.TWO_WHEELER_UNITS_SQL),
    "two_wheeler_unit_count": (jobs.two_wheeler_unit_count, analyses.TWO_WHEELER_UNIT_COUNT_SQL),
    "top_state_for_female_involvement": (
        jobs.top_state_for_female_involvement,
        analyses.TOP_STATE_FOR_FEMALE_INVOLVEMENT_SQL,
    ),
    "female_persons_by_licence_state": (
        jobs.female_persons_by_licence_state,
        analyses.FEMALE_PERSONS_BY_LICENCE_STATE_SQL,
    ),
    "makes_by_casualty_rank": (jobs.makes_by_casualty_rank, analyses.MAKES_BY_CASUALTY_RANK_SQL),
    "casualties_by_make": (jobs.casualties_by_make, analyses.CASUALTIES_BY_MAKE_SQL),
    "top_ethnicity_by_body_style": (jobs.top_ethnicity_by_body_style, analyses.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "ethnicity_counts_by_body_style": (
        jobs.ethnicity_counts_by_body_style,
        analyses.ETHNICITY_COUNTS_BY_BODY_STYLE_SQL,
    ),
    "top_alcohol_zip_codes": (jobs.top_alcohol_zip_codes, analyses.TOP_ALCOHOL_ZIP_CODES_SQL),
    "alcohol_zip_counts": (jobs.alcohol_zip_counts, analyses.ALCOHOL_ZIP_COUNTS_SQL),
    "severe_insured_no_property_damage": (
        jobs.severe_insured_no_property_damage,
        analyses.SEVERE_INSURED_NO_PROPERTY_DAMAGE_SQL,
    ),
    "severe_insured_no_property_damage_count": (
        jobs.severe_insured_no_property_damage_count,
        analyses.SEVERE_INSURED_NO_PROPERTY_DAMAGE_COUNT_SQL,
    ),
    "top_offence_states": (jobs.top_offence_states, analyses.TOP_OFFENCE_STATES_SQL),
    "offence_counts_by_plate_state": (jobs.offence_counts_by_plate_state, analyses.OFFENCE_COUNTS_BY_PLATE_STATE_SQL),
    "top_vehicle_colours": (jobs.top_vehicle_colours, analyses.TOP_VEHICLE_COLOURS_SQL),
    "colour_counts": (jobs.colour_counts, analyses.COLOUR_COUNTS_SQL),
    "top_speeding_makes": (jobs.top_speeding_makes, analyses.TOP_SPEEDING_MAKES_SQL),
    "speeding_counts_by_make": (jobs.speeding_counts_by_make, analyses.SPEEDING_COUNTS_BY_MAKE_SQL),
    "alcohol_units": (jobs.alcohol_units, analyses.ALCOHOL_UNITS_SQL),
    "body_style_counts": (jobs.body_style_counts, profiles.BODY_STYLE_COUNTS_SQL),
    "non_numeric_plate_states": (jobs.non_numeric_plate_states, profiles.NON_NUMERIC_PLATE_STATES_SQL),
    "unit_casualty_totals": (jobs.unit_casualty_totals, profiles.UNIT_CASUALTY_TOTALS_SQL),
    "crash_fanout_counts": (jobs.crash_fanout_counts, profiles.CRASH_FANOUT_COUNTS_SQL),
    "motorcycle_crash_count": (jobs.motorcycle_crash_count, profiles.MOTORCYCLE_CRASH_COUNT_SQL),
    "insured_share_by_body_style": (jobs.insured_share_by_body_style, profiles.INSURED_SHARE_BY_BODY_STYLE_SQL),
    "monthly_crash_counts": (jobs.monthly_crash_counts, profiles.MONTHLY_CRASH_COUNTS_SQL),
    "units_per_crash_distribution": (jobs.units_per_crash_distribution, profiles.UNITS_PER_CRASH_DISTRIBUTION_SQL),
    "repeat_vehicles": (jobs.repeat_vehicles, profiles.REPEAT_VEHICLES_SQL),
    "casualties_by_body_style": (jobs.casualties_by_body_style, profiles.CASUALTIES_BY_BODY_STYLE_SQL),
    "casualties_by_plate_state_and_make": (
        jobs.casualties_by_plate_state_and_make,
        profiles.CASUALTIES_BY_PLATE_STATE_AND_MAKE_SQL,
    ),
    "person_severity_by_gender": (jobs.person_severity_by_gender, profiles.PERSON_SEVERITY_BY_GENDER_SQL),
    "charge_text_counts": (jobs.charge_text_counts, profiles.CHARGE_TEXT_COUNTS_SQL),
    "crash_severity_summary": (jobs.crash_severity_summary, profiles.CRASH_SEVERITY_SUMMARY_SQL),
    "fatal_crash_factors": (jobs.fatal_crash_factors, profiles.FATAL_CRASH_FACTORS_SQL),
    "crashes_with_only_male_fatalities": (
        jobs.crashes_with_only_male_fatalities,
        profiles.CRASHES_WITH_ONLY_MALE_FATALITIES_SQL,
    ),
    "top_state_by_female_crashes": (jobs.top_state_by_female_crashes, profiles.TOP_STATE_BY_FEMALE_CRASHES_SQL),
    "body_style_ethnicity_by_own_unit": (
        jobs.body_style_ethnicity_by_own_unit,
        profiles.BODY_STYLE_ETHNICITY_BY_OWN_UNIT_SQL,
    ),
    "alcohol_zip_codes_by_own_unit": (jobs.alcohol_zip_codes_by_own_unit, profiles.ALCOHOL_ZIP_CODES_BY_OWN_UNIT_SQL),
    "speeding_makes_by_own_driver": (jobs.speeding_makes_by_own_driver, profiles.SPEEDING_MAKES_BY_OWN_DRIVER_SQL),
    "alcohol_result_by_unit_factor": (jobs.alcohol_result_by_unit_factor, profiles.ALCOHOL_RESULT_BY_UNIT_FACTOR_SQL),
    "charges_by_licence_type": (jobs.charges_by_licence_type, profiles.CHARGES_BY_LICENCE_TYPE_SQL),
    "driver_licence_profile": (jobs.driver_licence_profile, profiles.DRIVER_LICENCE_PROFILE_SQL),
    "malformed_casualty_counts": (jobs.malformed_casualty_counts, quality.MALFORMED_CASUALTY_COUNTS_SQL),
    "persons_without_units": (jobs.persons_without_units, quality.PERSONS_WITHOUT_UNITS_SQL),
    "charges_without_persons": (jobs.charges_without_persons, quality.CHARGES_WITHOUT_PERSONS_SQL),
    "amended_unit_changes": (jobs.amended_unit_changes, versions.AMENDED_UNIT_CHANGES_SQL),
    "casualty_reporting_triangle": (jobs.casualty_reporting_triangle, versions.CASUALTY_REPORTING_TRIANGLE_SQL),
    "crash_time_of_day_profile": (jobs.crash_time_of_day_profile, timing.CRASH_TIME_OF_DAY_PROFILE_SQL),
    "repeat_vehicle_severity": (jobs.repeat_vehicle_severity, profiles.REPEAT_VEHICLE_SEVERITY_SQL),
    "repair_code_spellings": (jobs.repair_code_spellings, spellings.ODD_SPELLINGS_SQL),
    "charges_with_unit_record": (jobs.charges_with_unit_record, history.CHARGES_WITH_UNIT_RECORD_SQL),
    "casualty_subtotals": (jobs.casualty_subtotals, history.CASUALTY_SUBTOTALS_SQL),
    "crash_bursts_by_plate_state": (jobs.crash_bursts_by_plate_state, history.CRASH_BURSTS_BY_PLATE_STATE_SQL),
}

CORE = [
    "male_fatality_crashes",
    "two_wheeler_units",
    "top_state_for_female_involvement",
    "makes_by_casualty_rank",
    "top_ethnicity_by_body_style",
    "top_alcohol_zip_codes",
    "severe_insured_no_property_damage",
    "top_offence_states",
    "top_vehicle_colours",
    "top_speeding_makes",
]


def check(spark, tables_dir, name):
    job, sql = CHECKED[name]
    got = normalise(job(spark, tables_dir).collect())
    expected = normalise(duckdb_over(tables_dir).execute(sql).fetchall())
    assert got == expected, name


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    check(spark, odd_dir, name)


@pytest.mark.parametrize("name", CORE)
def test_analysis_matches_sql_at_sf001(spark, sf001, name):
    check(spark, sf001, name)
