"""Operators against brute-force Python versions over small rows built here."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from crashlens.functions import (
    add_text,
    all_in,
    casualties,
    contains_any,
    equals_all,
    is_number,
    non_numeric,
    present_and_not,
    to_integer,
    to_number,
    utc_day,
    utc_month,
)
from crashlens.operators import (
    connected_components,
    count_rows,
    distinct_keys,
    keep_top_values,
    latest_versions,
    product_counts,
    rank_rows,
    sum_by,
    top_per_group,
    value_counts,
)


def _rank_key(row):
    measure, key = row
    return (measure is None, -(measure or 0), key is None, key or "")


def test_rank_rows_full_ranking_matches_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, 1, 2, 2, 3, 5, 5, 5]), f"k{i:03d}") for i in range(300)]
    rows.append((5, None))
    rows.append((None, None))
    df = spark.createDataFrame(rows, "measure long, key string").repartition(7)
    got = [(r.measure, r.key, r.rank) for r in rank_rows(df, "measure", "key").orderBy("rank").collect()]
    expected = [(m, k, i + 1) for i, (m, k) in enumerate(sorted(rows, key=_rank_key))]
    assert got == expected


def test_rank_rows_cut_offs(spark):
    rows = [(3, "b"), (3, "a"), (1, "c"), (None, "d"), (2, None)]
    df = spark.createDataFrame(rows, "measure long, key string")
    top = [(r.key, r.rank) for r in rank_rows(df, "measure", "key", last=2).orderBy("rank").collect()]
    assert top == [("a", 1), ("b", 2)]
    middle = [(r.key, r.rank) for r in rank_rows(df, "measure", "key", first=3, last=4).orderBy("rank").collect()]
    assert middle == [(None, 3), ("c", 4)]
    assert rank_rows(df, "measure", "key", first=6, last=9).count() == 0
    assert rank_rows(df.limit(0), "measure", "key", last=5).count() == 0


def test_rank_rows_large_cut_off_uses_full_ranking(spark):
    rows = [(i % 17, f"k{i:05d}") for i in range(500)]
    df = spark.createDataFrame(rows, "measure long, key string")
    got = [r.key for r in rank_rows(df, "measure", "key", first=490, last=20_000).orderBy("rank").collect()]
    expected = [k for _, k in sorted(rows, key=_rank_key)][489:]
    assert got == expected


def test_top_per_group_breaks_ties_by_order(spark):
    rows = [("s1", "E2", 2), ("s1", "E1", 2), ("s1", None, 2), ("s2", None, 0), ("s3", "NA", 1), ("s3", "E9", 0)]
    df = spark.createDataFrame(rows, "style string, eth string, measure long")
    order = [F.col("measure").desc(), F.col("eth").asc_nulls_last()]
    got = sorted(tuple(r) for r in top_per_group(df, "style", order).collect())
    assert got == [("s1", "E1", 2), ("s2", None, 0), ("s3", "NA", 1)]


def test_product_counts_equals_materialised_join(spark):
    rng = random.Random(3)
    # One crash holds many rows on the left, as a hot key would.
    left = [(1, rng.choice(["A", "B"])) for _ in range(60)]
    left += [(rng.randint(2, 9), rng.choice(["A", "B", None])) for _ in range(40)]
    left += [(None, "A")]
    right = [(rng.choice([1, 2, 3, 4, None]), rng.choice(["x", "y", None])) for _ in range(50)]
    ldf = spark.createDataFrame(left, "CRASH_ID long, a string")
    rdf = spark.createDataFrame(right, "CRASH_ID long, b string")
    got = {
        (r.a, r.b): r.measure
        for r in product_counts([(ldf, ["a"]), (rdf, ["b"])], counted_when=F.col("b").isNotNull()).collect()
    }
    expected = {}
    for (lc, a), (rc, b) in itertools.product(left, right):
        if lc is not None and lc == rc:
            expected[(a, b)] = expected.get((a, b), 0) + (1 if b is not None else 0)
    assert got == expected


def test_product_counts_of_three_sides(spark):
    units = spark.createDataFrame([(1, "M1"), (1, "M1"), (1, "M2"), (2, "M1")], "CRASH_ID long, make string")
    charges = spark.createDataFrame([(1,), (1,), (2,), (3,)], "CRASH_ID long")
    persons = spark.createDataFrame([(1,), (1,), (1,), (2,)], "CRASH_ID long")
    got = {r.make: r.measure for r in product_counts([(units, ["make"]), (charges, []), (persons, [])]).collect()}
    assert got == {"M1": 2 * 2 * 3 + 1, "M2": 1 * 2 * 3}


def test_latest_versions_keeps_greatest_time(spark):
    rows = [
        (1, 1, "old", "2020-01-01 00:00:00"),
        (1, 1, "new", "2020-03-01 00:00:00"),
        (1, 1, "new", "2020-03-01 00:00:00"),
        (1, 2, "only", "2020-01-05 00:00:00"),
        (2, 1, "late but older", "2019-12-01 00:00:00"),
        (2, 1, "newest", "2021-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, v string, t string").withColumn(
        "REPORTED_AT", F.to_timestamp("t")
    )
    got = sorted((r.CRASH_ID, r.UNIT_NBR, r.v) for r in latest_versions(df, ["CRASH_ID", "UNIT_NBR"]).collect())
    assert got == [(1, 1, "new"), (1, 2, "only"), (2, 1, "newest")]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 120))
    # A long path, a star around one hub, and random extra links.
    edges = [(i, i + 1) for i in range(40, 70)]
    edges += [(5, j) for j in range(80, 100)]
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(15)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(node_df, edge_df).collect()}
    assert got == _union_find(nodes, edges)


def test_number_parsing_and_text_tests(spark):
    rows = [("98",), (" 1",), ("0 ",), ("1.0",), ("NA",), ("",), (None,), ("TX",), ("1d",), ("NaN",), ("-2.5",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r.v: (r.n, r.x) for r in df.select("v", is_number("v").alias("n"), to_number("v").alias("x")).collect()}
    assert got["98"] == (True, 98.0)
    assert got[" 1"] == (True, 1.0)
    assert got["0 "] == (True, 0.0)
    assert got["1.0"] == (True, 1.0)
    assert got["-2.5"] == (True, -2.5)
    for text in ("NA", "", "TX", "1d", "NaN"):
        assert got[text] == (False, None)
    assert got[None] == (None, None)


def test_casualties_and_contains_any(spark):
    rows = [("7", "2", "ALCOHOL", None), (None, "9", None, "HAD ALCOHOL"), ("1.0", "0 ", "alcohol", None)]
    df = spark.createDataFrame(rows, "i string, d string, f1 string, f2 string")
    got = df.select(casualties("i", "d").alias("c"), contains_any(["f1", "f2"], "ALCOHOL").alias("a")).collect()
    assert [(r.c, r.a) for r in got] == [(9.0, True), (None, True), (1.0, None)]


def test_utc_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([("2020-02-29 23:30:00",)], "t string").select(
        F.to_timestamp("t").alias("t")
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = df.collect()[0].t
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        row = spark.createDataFrame([(ts,)], "t timestamp").select(
            utc_day("t").alias("d"), utc_month("t").alias("m")
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (str(row.d), str(row.m)) == ("2020-02-29", "2020-02-01")


def test_value_counts_keep_null_group_at_zero(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y"), (None, "z")], "k string, g string")
    got = sorted(((r.k, r.measure) for r in value_counts(df, "k").collect()), key=repr)
    assert got == [("a", 2), ("b", 1), (None, 0)]
    by_group = sorted(((r.g, r.k, r.measure) for r in value_counts(df, "k", by="g").collect()), key=repr)
    assert ("z", None, 0) in by_group and ("x", "a", 1) in by_group


def test_sum_by_truncates_and_keeps_all_null_groups(spark):
    df = spark.createDataFrame([("m", 1.9), ("m", 2.5), ("n", None), ("p", -1.5)], "k string, v double")
    got = {r.k: r.measure for r in sum_by(df, "k", F.col("v")).collect()}
    assert got == {"m": 4, "n": None, "p": -1}


def test_count_rows_and_distinct_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k long")
    assert count_rows(df.limit(0)).collect()[0].n == 0
    assert sorted((r.k for r in distinct_keys(df, "k").collect()), key=repr) == [1, None]


def test_keep_top_values_never_matches_null(spark):
    df = spark.createDataFrame([("TX", 1), (None, 2), ("OK", 3)], "s string, v long")
    ranked = spark.createDataFrame([("TX",), (None,)], "s string")
    assert [r.v for r in keep_top_values(df, "s", ranked, max_rows=2).collect()] == [1]
    assert [r.v for r in keep_top_values(df, "s", ranked).collect()] == [1]


def test_predicates(spark):
    rows = [
        ("KILLED", "MALE", "DAMAGED 5", "DAMAGED 6"),
        ("KILLED", "MALE ", "DAMAGED 4", "DAMAGED 6"),
        (None, "MALE", None, None),
    ]
    df = spark.createDataFrame(rows, "sev string, g string, d1 string, d2 string")
    got = df.select(
        equals_all({"sev": "KILLED", "g": "MALE"}).alias("e"),
        all_in(["d1", "d2"], ["DAMAGED 5", "DAMAGED 6"]).alias("a"),
        present_and_not("g", "MALE ").alias("p"),
    ).collect()
    assert [(r.e, r.a, r.p) for r in got] == [(True, True, True), (False, False, False), (None, None, True)]
    codes = spark.createDataFrame([("98",), ("TX",), (None,), ("tx",)], "s string")
    assert [r.n for r in codes.select(non_numeric("s").alias("n")).collect()] == [False, True, True, True]


def test_add_text_and_to_integer(spark):
    df = spark.createDataFrame([("7", "2"), (" 1", "NA"), ("1.9", "0 ")], "a string, b string")
    summed = df.select(add_text("a", "b").alias("s"), to_integer(add_text("a", "b")).alias("i"))
    got = [(r.s and str(r.s.normalize()), r.i) for r in summed.collect()]
    assert got == [("9", 9), (None, None), ("1.9", 1)]


@pytest.mark.parametrize("partitions", [1, 4, 10])
def test_casualty_sums_do_not_depend_on_partitions(spark, partitions):
    rows = spark.createDataFrame([("M", "0.1", "0")] * 10, "make string, TOT_INJRY_CNT string, DEATH_CNT string")
    total = rows.repartition(partitions).agg(F.sum(casualties()).cast("long")).first()[0]
    assert total == 1


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(400))
    random.Random(1).shuffle(ids)
    nodes = spark.createDataFrame([(i,) for i in [*ids, 900]], "node long")
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "src long, dst long")
    got = connected_components(nodes, edges)
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(0, 400), (900, 1)}
    # The last round's folder is named for it: rounds grow with the logarithm of the length.
    assert int(got.inputFiles()[0].split("/round-")[1].split("/")[0]) <= 12
