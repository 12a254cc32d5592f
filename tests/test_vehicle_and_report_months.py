"""Second crashes of a vehicle, and casualties by month of report, on hand-worked rows."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from conftest import duckdb_over
from crashlens import jobs
from crashlens.plans import vehicles, versions


def at(month, day, hour=0):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def test_recrash_survival_by_hand(spark):
    rows = [
        (1, "A", at(1, 1)), (2, "A", at(1, 3, 23)), (3, "A", at(1, 9)),  # again after 2 whole days; the third is ignored
        (1, "B", at(1, 1)), (1, "B", at(1, 1)),  # never again: followed for 10 days
        (4, "C", at(1, 10)),  # never again: followed for 1 day, so no longer at risk on day 2
        (5, "D", at(1, 2)), (6, "D", at(1, 2)),  # two crashes at one time
        (7, None, at(1, 11)),
    ]
    units = spark.createDataFrame(rows, "CRASH_ID long, VIN string, CRASH_TIME timestamp")
    got = [tuple(r) for r in vehicles.vehicle_recrash_survival(units).orderBy("day").collect()]
    assert got == [(0, 4, 1, 0.75), (2, 2, 1, 0.375)]
    assert vehicles.vehicle_recrash_survival(units.limit(0)).count() == 0


def test_recrash_survival_matches_sql(spark, odd_dir):
    got = sorted(tuple(r) for r in jobs.vehicle_recrash_survival(spark, odd_dir).collect())
    expected = sorted(duckdb_over(odd_dir).execute(vehicles.VEHICLE_RECRASH_SURVIVAL_SQL).fetchall())
    assert len(got) == len(expected) > 0
    for mine, theirs in zip(got, expected, strict=True):
        assert mine == pytest.approx(theirs)


def test_reporting_triangle_by_hand(spark):
    rows = [
        (1, 1, at(1, 5), at(1, 6), "1", "0"),
        (1, 1, at(1, 5), at(1, 6), "1", "0"),
        (1, 1, at(1, 5), at(3, 1), "2", "1"),  # corrected in March
        (2, 1, at(1, 9), at(2, 1), "4", "0"),  # reported in February, then moved to February's crashes in March
        (2, 1, at(2, 9), at(3, 2), "4", "0"),
        (3, 1, at(2, 1), at(2, 2), "NA", "0"),
    ]
    columns = "CRASH_ID long, UNIT_NBR int, CRASH_TIME timestamp, REPORTED_AT timestamp, TOT_INJRY_CNT string, DEATH_CNT string"
    units = spark.createDataFrame(rows, columns)
    got = sorted(tuple(r) for r in versions.casualty_reporting_triangle(units).collect())
    january, february = date(2024, 1, 1), date(2024, 2, 1)
    assert got == [
        (january, 0, 1, 1), (january, 1, 2, 5), (january, 2, 1, 3),
        (february, 0, 1, 0), (february, 1, 2, 4),
    ]
    assert versions.casualty_reporting_triangle(units.limit(0)).count() == 0
