"""Item sets, fatality risk, spellings, records in force, subtotals and bursts, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import chain, combinations

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.itemsets import frequent_sets
from crashlens.plans import causes, history, spellings

SEEDED = random.Random(3)


def _subsets(items):
    return chain.from_iterable(combinations(sorted(items), size) for size in range(1, len(items) + 1))


@pytest.mark.parametrize("least", [1, 4, 1000])
def test_frequent_sets_equal_a_full_enumeration(spark, least):
    baskets = Counter(frozenset(SEEDED.sample("abcdefg", SEEDED.randint(0, 5))) for _ in range(60))
    expected = Counter()
    for basket, n in baskets.items():
        expected.update({items: n for items in _subsets(basket)})
    rows = spark.createDataFrame([(sorted(b), n) for b, n in baskets.items()], "items array<string>, n long")
    found = {tuple(r["items"]): r.n for r in frequent_sets(rows, least).collect()}
    assert found == {items: n for items, n in expected.items() if n >= least}


def test_cause_and_charge_sets_count_units(spark):
    schema = "CRASH_ID long, UNIT_NBR int, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string"
    units = [(1, 1, "SPEED", "NA", None), (1, 1, "SPEED", "NA", None), (1, 1, "WET", "SPEED", "NA"), (1, 2, "SPEED", "SPEED", "NA")]
    units += [(2, 1, "na", "NA", "NA"), (2, 2, "NA", None, "NA")]
    charges = [(1, 1, "DWI"), (1, 1, "DWI"), (1, 1, None), (1, 2, "NO CHARGES"), (2, 1, "DWI"), (3, 1, "DWI")]
    found = causes.frequent_cause_charge_sets(
        spark.createDataFrame(units, schema), spark.createDataFrame(charges, "CRASH_ID long, UNIT_NBR int, CHARGE string")
    )
    assert sorted((r.factors, r.charges, r.n_units, r.confidence, r.lift) for r in found.collect()) == [
        (["SPEED"], ["DWI"], 1, 0.5, 1.0),
        (["SPEED"], ["NO CHARGES"], 1, 0.5, 2.0),
        (["SPEED", "WET"], ["DWI"], 1, 1.0, 2.0),
        (["WET"], ["DWI"], 1, 1.0, 2.0),
        (["na"], ["DWI"], 1, 1.0, 2.0),
    ]


def test_cause_and_charge_sets_equal_a_full_enumeration_on_the_tables(spark, odd_dir):
    units, charges = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("units", "charges"))
    items, filed = defaultdict(set), defaultdict(set)
    for r in units.select("CRASH_ID", "UNIT_NBR", *causes.FACTORS).collect():
        items[r[0], r[1]] |= {("a", x) for x in r[2:] if x not in (None, "NA")}
    for r in charges.select("CRASH_ID", "UNIT_NBR", "CHARGE").where("CHARGE IS NOT NULL").collect():
        filed[r[0], r[1]].add(("b", r[2]))
    expected = Counter()
    for unit, factors in items.items():
        expected.update(_subsets(factors | filed[unit]))
    both = {s: n for s, n in expected.items() if 1000 * n >= len(items) and {kind for kind, _ in s} == {"a", "b"}}
    found = causes.frequent_cause_charge_sets(units, charges).collect()
    assert {(*(("a", x) for x in r.factors), *(("b", x) for x in r.charges)): r.n_units for r in found} == both
    for r in found:
        with_factors, with_charges = expected[tuple(("a", x) for x in r.factors)], expected[tuple(("b", x) for x in r.charges)]
        assert r.confidence == pytest.approx(r.n_units / with_factors)
        assert r.lift == pytest.approx(r.n_units / with_factors / (with_charges / len(items)))


def test_age_bands(spark):
    ages = {"0": "0-9", " 9 ": "0-9", "10": "10-19", "007": "0-9", "104": "100-109", "NA": "*", "1.0": "*", "-5": "*", "": "*", None: "*", "9" * 50: "*"}
    rows = spark.createDataFrame([(a,) for a in ages], "age string").select("age", causes.age_band(F.col("age")).alias("band"))
    assert {r.age: r.band for r in rows.collect()} == ages


def test_risks_add_up_to_the_killed_of_every_value(spark, odd_dir):
    units, persons = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("units", "persons"))
    cases = causes.risk_cases(units, persons).cache()
    model = causes.fit_risk_model(cases)
    scored = causes.score_risk(cases, model).cache()
    assert scored.count() == cases.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count() > 1000
    for attribute in causes.RISK_ATTRIBUTES:
        for r in scored.groupBy(attribute).agg(F.sum("risk").alias("risk"), F.sum(F.col("killed").cast("int")).alias("killed")).collect():
            assert abs(r.risk - r.killed) <= max(1, 0.01 * r.killed)
    alike = scored.groupBy(*causes.RISK_ATTRIBUTES).agg((F.max("risk") - F.min("risk")).alias("d")).agg(F.max("d")).first()[0]
    assert alike == 0


def test_stored_model_scores_new_persons(spark, odd_dir, tmp_path):
    jobs.fatality_risk_model(spark, odd_dir, model=str(tmp_path / "model")).count()
    new = spark.createDataFrame([("DRIVER", "MALE", "20-29", "NEW STYLE"), (None, None, "*", None)], ", ".join(f"{a} string" for a in causes.RISK_ATTRIBUTES))
    risks = [r.risk for r in causes.score_risk(new, spark.read.parquet(str(tmp_path / "model"))).collect()]
    assert len(risks) == 2 and all(0 < risk < 1 for risk in risks)


def test_fitting_no_cases_or_only_survivors(spark):
    schema = "killed boolean, " + ", ".join(f"{a} string" for a in causes.RISK_ATTRIBUTES)
    assert causes.fit_risk_model(spark.createDataFrame([], schema)).count() == 1
    alive = spark.createDataFrame([(False, "a", None, "*", "b")] * 50, schema)
    assert causes.score_risk(alive, causes.fit_risk_model(alive)).agg(F.sum("risk")).first()[0] < 1


def test_standard_spelling_is_the_most_frequent_then_the_first(spark):
    rows = [(1, "Red"), (2, "RED"), (3, "RED"), (3, "RED"), (4, " red"), (5, "blue"), (6, "BLUE"), (7, None), (8, "Straße"), (9, "STRASSE"), (10, "café"), (11, "cafe")]
    found = spellings.odd_spellings({"units": spark.createDataFrame(rows, "id int, colour string")}).collect()
    assert sorted(map(tuple, found)) == [
        ("units", "colour", " red", "RED", 1),
        ("units", "colour", "Red", "RED", 1),
        ("units", "colour", "Straße", "STRASSE", 1),
        ("units", "colour", "blue", "BLUE", 1),
    ]


def test_repaired_tables_need_no_repair(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "repaired")
    odd = jobs.repair_code_spellings(spark, odd_dir, output=folder)
    assert odd.count() > 0
    for name in ("units", "persons", "charges", "damages", "endorsements", "restrictions"):
        before, after = (spark.read.parquet(f"{root}/{name}.parquet") for root in (odd_dir, folder))
        assert after.schema == before.schema and after.count() == before.count()
        same = [c for c, kind in before.dtypes if kind != "string"]
        assert after.select(same).exceptAll(before.select(same)).count() == 0
    assert jobs.repair_code_spellings(spark, folder).count() == 0


def _at(hours: float) -> datetime:
    return datetime(2020, 1, 1) + timedelta(hours=hours)


def test_charge_takes_the_version_reported_last_before_it(spark):
    units = [(1, 1, _at(5), "A", None, "1"), (1, 1, _at(8), None, "X", "1"), (1, 1, _at(8), "B", None, "0"), (1, 1, _at(8), "B", None, "0")]
    units += [(1, 2, _at(1), "OTHER", None, None), (1, 1, _at(11), "LATE", None, None)]
    charges = [(1, 1, 1, "before", None, _at(4)), (1, 1, 1, "between", "7", _at(6)), (1, 1, 1, "tied", None, _at(8)), (1, 1, 1, "tied", None, _at(8))]
    charges += [(1, 1, 2, "after", None, _at(10)), (2, 1, 1, "no unit", None, _at(10))]
    found = history.charges_with_unit_record(
        spark.createDataFrame(charges, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string, REPORTED_AT timestamp"),
        spark.createDataFrame(units, "CRASH_ID long, UNIT_NBR int, REPORTED_AT timestamp, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, TOT_INJRY_CNT string"),
    )
    assert {r.CHARGE: tuple(r)[6:] for r in found.collect()} == {
        "before": (None,) * 4,
        "between": (_at(5), "A", None, "1"),
        "tied": (_at(8), "B", None, "0"),
        "after": (_at(8), "B", None, "0"),
        "no unit": (None,) * 4,
    }
    assert found.count() == 5


def test_subtotals_tell_a_missing_value_from_all_values(spark):
    rows = [("M", None, "TX", "1", "2"), ("M", "CAR", "TX", "NA", "1"), (None, None, "TX", " 1", "0.0")]
    units = spark.createDataFrame(rows, "VEH_MAKE_ID string, VEH_BODY_STYL_ID string, VEH_LIC_STATE_ID string, TOT_INJRY_CNT string, DEATH_CNT string")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in history.casualty_subtotals(units).collect()}
    assert found[False, False, False, None, None, None] == (3, 4)
    assert found[True, False, False, None, None, None] == (1, 1)
    assert found[False, True, False, None, None, None] == (2, 4)
    assert found[True, True, True, "M", "CAR", "TX"] == (1, None)
    assert len(found) == 3 + (3 + 2 + 2) + (2 + 2 + 1) + 1  # by three columns, two, one and none


def test_bursts_join_crashes_up_to_an_hour_apart(spark):
    times = {1: _at(22.5), 2: _at(23.5), 3: _at(24.5), 4: _at(24.5), 5: _at(25.5) + timedelta(microseconds=1), 6: _at(40)}
    rows = [(crash, time, "TX") for crash, time in times.items()] + [(1, _at(30), "TX"), (1, _at(22.5), "98"), (2, _at(23.5), None), (6, _at(40), "ok")]
    rows += [(7, _at(40.5), "ok"), (7, _at(40.5), "ok")]
    found = history.crash_bursts_by_plate_state(spark.createDataFrame(rows, "CRASH_ID long, CRASH_TIME timestamp, VEH_LIC_STATE_ID string"))
    assert sorted(map(tuple, found.collect())) == [("TX", _at(22.5), _at(24.5), 4), ("ok", _at(40), _at(40.5), 2)]
