"""Ids one character apart, vehicles by range of months, and alerts that are raised and withdrawn, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyarrow import parquet

from crashlens import streaming
from crashlens.operators.misreadings import one_character_apart
from crashlens.plans import approx

SEEDED = random.Random(11)
START = datetime(2020, 1, 1)


def test_pairs_one_character_apart_equal_a_comparison_of_all_pairs(spark):
    texts = {"".join(SEEDED.choice("ab8é😀 ") for _ in range(SEEDED.randint(0, 5))) for _ in range(400)}
    texts |= {f"SAMESTART{chr(65 + i)}SAMEEND" for i in range(40)}
    rows = [(t,) for t in [*texts, *list(texts)[:50]]] + [(None,)]
    expected = set()
    for a, b in combinations(sorted(texts), 2):
        places = [i for i, (x, y) in enumerate(zip(a, b, strict=False), 1) if x != y]
        if len(a) == len(b) and len(places) == 1:
            expected.add((a, b, places[0]))
    found = [tuple(r) for r in one_character_apart(spark.createDataFrame(rows, "id string"), "id").collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_ids_are_sent_once_for_several_places(spark):
    """Ids of 17 characters, made up for this test, travel in far fewer than 17 copies each."""
    ids = spark.createDataFrame([("".join(SEEDED.choices("ABCDEFGH0123456789", k=17)),) for _ in range(500)], "id string")
    # Large tables are not broadcast, so neither is this small one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = one_character_apart(ids, "id")
        pairs.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan, sent = [pairs._jdf.queryExecution().executedPlan()], []
    while plan:
        node = plan.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plan.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            plan.append(node.plan())
        else:
            if "Exchange" in name and node.metrics().contains("shuffleRecordsWritten"):
                sent.append(node.metrics().apply("shuffleRecordsWritten").value())
            plan += [node.children().apply(i) for i in range(node.children().size())]
    assert 500 <= sum(sent) <= 500 * 7


def test_vehicles_in_every_range_of_months(spark, tmp_path):
    months = [datetime(2019, 11, 30, 23), datetime(2020, 1, 1), datetime(2020, 2, 29), datetime(2021, 6, 5)]
    rows = [(months[i % 3], f"V{SEEDED.randint(0, 6000)}") for i in range(12_000)]
    rows += [(months[3], None), (months[0], None)]
    table = str(tmp_path / "summaries")
    units = spark.createDataFrame(rows, "CRASH_TIME timestamp, VIN string")
    approx.add_month_summaries(units.where("CRASH_TIME < '2020-02-01'"), table)
    approx.add_month_summaries(units.where("CRASH_TIME >= '2020-02-01'"), table)

    firsts = [m.date().replace(day=1) for m in months]
    for _ in range(2):
        answers = approx.distinct_vehicles_by_month_range(spark, table).collect()
        assert sorted((r.first_month, r.last_month) for r in answers) == [(a, b) for a in firsts for b in firsts if a <= b]
        for first, last, estimate in answers:
            exact = len({vin for time, vin in rows if vin and first <= time.date().replace(day=1) <= last})
            assert estimate == pytest.approx(exact, rel=0.05)
        # Records that are added again count once.
        approx.add_month_summaries(units, table)


def test_alerts_follow_late_rows_and_a_restart(spark, tmp_path):
    def day(n, **more):
        return START + timedelta(days=n, **more)

    persons = [
        [(1, "KILLED", day(0)), (2, "KILLED", day(0)), (3, "KILLED", day(10)), (4, "killed", day(0)), (None, "KILLED", day(0))],
        [(9, None, day(31)), (1, "KILLED", day(5)), (5, "KILLED", day(0)), (5, "KILLED", day(0))],
        [(3, "KILLED", day(2)), (9, None, day(60))],
        [(6, "KILLED", day(30)), (7, "KILLED", day(30, seconds=-1))],
    ]
    charges = [
        [(2, None, day(30)), (3, "DWI", day(35))],
        [(8, "DWI", day(31)), (5, "DWI", day(30, seconds=1))],
        [(1, "NO CHARGES", day(-3)), (8, "DWI", day(31))],
        [(8, "DWI", day(60))],
    ]
    # The third delivery brings a charge for crash 1 that was filed in time, and a death in crash 3 so early that
    # its charge was late. Crash 6 is due exactly at the last report, which is not yet after it.
    expected = [set(), {1, 5}, {3, 5}, {3, 5, 7}]
    for folder in ("persons", "charges"):
        (tmp_path / folder).mkdir()
    schemas = {"persons": "CRASH_ID long, PRSN_INJRY_SEV_ID string, REPORTED_AT timestamp", "charges": "CRASH_ID long, CHARGE string, REPORTED_AT timestamp"}
    store = str(tmp_path / "alerts")
    assert streaming.read_uncharged_fatal_crashes(spark, store).count() == 0
    for number, standing in enumerate(expected):
        streams = []
        for name, parts in (("persons", persons), ("charges", charges)):
            table = spark.createDataFrame(parts[number], schemas[name])
            parquet.write_table(table.toArrow(), tmp_path / name / f"{number}.parquet")
            streams.append(streaming.read_table_stream(spark, str(tmp_path / name), table.schema))
        query = streaming.start_uncharged_fatal_crashes(*streams, store, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
        alerts = {r.CRASH_ID: r for r in streaming.read_uncharged_fatal_crashes(spark, store).collect()}
        assert set(alerts) == standing
    assert alerts[5].due_at == day(30) and alerts[5].killed_reported_at == day(0)
    events = spark.read.parquet(f"{store}/events").where("CRASH_ID = 1").orderBy("batch").collect()
    assert [e.raised for e in events] == [True, False]
