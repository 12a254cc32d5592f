"""Plan shape: built-in expressions only, no all-pairs products, filters at the scan."""

from __future__ import annotations

import pytest

from crashlens import jobs
from crashlens.plans import analyses as A
from crashlens.sources import load_crash_tables

BATCH_JOBS = [
    "male_fatality_crashes",
    "two_wheeler_units",
    "top_state_for_female_involvement",
    "makes_by_casualty_rank",
    "top_ethnicity_by_body_style",
    "ethnicity_counts_by_body_style",
    "top_alcohol_zip_codes",
    "alcohol_zip_counts",
    "severe_insured_no_property_damage",
    "top_offence_states",
    "top_vehicle_colours",
    "top_speeding_makes",
    "speeding_counts_by_make",
    "crash_fanout_counts",
    "crash_severity_summary",
    "fatal_crash_factors",
    "body_style_ethnicity_by_own_unit",
    "speeding_makes_by_own_driver",
    "charges_by_licence_type",
    "driver_licence_profile",
    "persons_without_units",
    "charges_without_persons",
    "amended_unit_changes",
    "monthly_crash_counts",
    "placeholder_value_profile",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_pair_products_or_python(spark, odd_dir, name):
    plan = _plan(getattr(jobs, name)(spark, odd_dir))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def _children(node) -> list:
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def test_pair_counts_join_aggregated_sides_only(spark, odd_dir):
    """Every join input in the unit-person pair count is an aggregate, never raw rows."""
    plan = jobs.ethnicity_counts_by_body_style(spark, odd_dir)._jdf.queryExecution().optimizedPlan()
    joins = [node for node in _walk(plan) if node.nodeName() == "Join"]
    assert joins
    for join in joins:
        for side in _children(join):
            while side.nodeName() in ("Project", "Filter"):
                side = _children(side)[0]
            assert side.nodeName() == "Aggregate", side.nodeName()


def test_filters_reach_the_parquet_scan(spark, odd_dir):
    plan = _plan(jobs.male_fatality_crashes(spark, odd_dir))
    pushed = "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID), IsNotNull(PRSN_GNDR_ID), EqualTo(PRSN_INJRY_SEV_ID,KILLED)"
    assert pushed in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,PRSN_INJRY_SEV_ID:string,PRSN_GNDR_ID:string>" in plan


def test_top_k_rankings_use_take_ordered(spark, odd_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.top_alcohol_zip_codes(spark, odd_dir))


def test_building_a_top_k_analysis_runs_no_job(spark, odd_dir):
    # Reading Parquet footers to learn the schema is a job of its own, so read first.
    tables = load_crash_tables(spark, odd_dir, ["units", "persons"])
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    A.top_ethnicity_by_body_style(tables.units, tables.persons)
    A.top_alcohol_zip_codes(tables.units, tables.persons)
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_per_group_limits_apply_before_the_shuffle(spark, odd_dir):
    """A key with very many versions is cut to one row per task before it is shuffled."""
    plan = _plan(jobs.latest_unit_versions(spark, odd_dir))
    assert plan.count("WindowGroupLimit") == 2
