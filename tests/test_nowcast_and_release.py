"""The casualty estimate and the published person records against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime

import pytest

from crashlens.plans import release, versions

SEEDED = random.Random(23)


def test_nowcast_equals_a_plain_chain_ladder(spark):
    months = [date(2020, m, 1) for m in range(1, 7)]
    # The reports go on for two months after the last crash month. No casualties are known at first in the fifth.
    cells = {(i, a): 0 if i == 4 else 10 + 3 * a + SEEDED.randint(-4, 9) for i in range(6) for a in range(8 - i)}
    triangle = spark.createDataFrame([(months[i], a, c) for (i, a), c in cells.items()], "crash_month date, age_months int, casualties long")
    got = {r.crash_month: r for r in versions.casualty_nowcast(triangle).collect()}
    assert len(got) == 6
    for i, month in enumerate(months):
        expected = float(cells[i, 5 - i])
        for a in range(5 - i, 5):
            both = [j for j in range(6) if j + a + 1 <= 5]
            expected *= sum(cells[j, a + 1] for j in both) / sum(cells[j, a] for j in both)
        assert (got[month].reported, got[month].known_later) == (cells[i, 5 - i], cells[i, 7 - i])
        assert got[month].expected == pytest.approx(expected)
    assert got[months[0]].expected == got[months[0]].reported
    assert versions.casualty_nowcast(triangle.limit(0)).count() == 0


def test_released_persons_never_stand_out(spark):
    zips = ["75001", " 75001-1234 ", "75002", "7500", "90210", "00000", None, "ABCDE"]
    people = []
    for i in range(600):
        age = SEEDED.choice(["31", "38 ", "45", "NA", None])
        people.append((i, 1, 1, SEEDED.choice(zips), age, SEEDED.choice(["MALE", "FEMALE"]), SEEDED.choice(["WHITE"] * 9 + [None]), "KILLED"))
    people += [(1000, 1, 1, "75001", "31", "MALE", "RARE", "KILLED"), (2000, 1, 1, "75001", "31", "MALE", "WHITE", "NO UNIT")]
    columns = "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, DRVR_ZIP string, PRSN_AGE string, PRSN_GNDR_ID string, PRSN_ETHNICITY_ID string, PRSN_INJRY_SEV_ID string"
    rows = [(*p, datetime(2020, 1, 2)) for p in people] + [(*people[0][:7], "OLD", datetime(2020, 1, 1)), (*people[1], datetime(2020, 1, 2))]
    persons = spark.createDataFrame(rows, f"{columns}, REPORTED_AT timestamp")
    units = spark.createDataFrame([(p[0], 1) for p in people[:-1]] * 2, "CRASH_ID long, UNIT_NBR int")

    def described(person, level):
        area = (person[3] or "").strip()[:5]
        area = area if len(area) == 5 and area.isdigit() else "*"
        age = (person[4] or "").strip()
        age = f"{int(age) // 10 * 10}-{int(age) // 10 * 10 + 9}" if age.isdigit() else "*"
        return ({1: area, 2: area[:3]}.get(level, "*"), "*" if level == 4 else age, person[5], person[6])

    expected, left = Counter(), people[:-1]
    for level in (1, 2, 3, 4):
        alike = Counter(described(p, level) for p in left)
        expected.update((*described(p, level), p[7]) for p in left if alike[described(p, level)] >= 10)
        left = [p for p in left if alike[described(p, level)] < 10]
    got = Counter(tuple(r) for r in release.public_person_release(units, persons).collect())
    assert got == expected and left
    assert {len(area) for area, *_ in got} == {1, 3, 5}
