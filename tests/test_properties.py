"""Property tests: pair counts and rankings against brute force on generated rows."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import latest_versions, product_counts, rank_rows

crash_ids = st.one_of(st.none(), st.integers(min_value=1, max_value=4))
labels = st.one_of(st.none(), st.sampled_from(["A", "B", "NA", "a"]))
sides = st.lists(st.tuples(crash_ids, labels), max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=sides, right=sides)
def test_product_counts_match_all_pairs(spark, left, right):
    ldf = spark.createDataFrame(left, "CRASH_ID long, a string")
    rdf = spark.createDataFrame(right, "CRASH_ID long, b string")
    got = {
        (r.a, r.b): r.measure
        for r in product_counts([(ldf, ["a"]), (rdf, ["b"])], counted_when=F.col("b").isNotNull()).collect()
    }
    expected = {}
    for (lc, a), (rc, b) in itertools.product(left, right):
        if lc is not None and lc == rc:
            expected[(a, b)] = expected.get((a, b), 0) + (b is not None)
    assert got == expected


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(min_value=0, max_value=3)), st.text(alphabet="abAB ", max_size=3)),
        max_size=30,
        unique_by=lambda r: r[1],
    ),
    last=st.one_of(st.none(), st.integers(min_value=1, max_value=10)),
)
def test_rank_rows_match_sorting(spark, rows, last):
    df = spark.createDataFrame(rows, "measure long, key string")
    got = [(r.key, r.rank) for r in rank_rows(df, "measure", "key", last=last).orderBy("rank").collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode("utf-8")))
    expected = [(k, i + 1) for i, (_, k) in enumerate(ordered)]
    assert got == (expected if last is None else expected[:last])


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(min_value=1, max_value=3), st.integers(min_value=1, max_value=3), st.integers(0, 5)),
        max_size=30,
    )
)
def test_latest_versions_keep_a_newest_row_per_key(spark, rows):
    schema = "CRASH_ID long, UNIT_NBR int, v string, REPORTED_AT long"
    df = spark.createDataFrame([(c, u, f"v{i}", t) for i, (c, u, t) in enumerate(rows)], schema)
    latest = latest_versions(df, ["CRASH_ID", "UNIT_NBR"]).collect()
    got = {(r.CRASH_ID, r.UNIT_NBR): (r.v, r.REPORTED_AT) for r in latest}
    newest = {}
    for c, u, t in rows:
        newest[(c, u)] = max(newest.get((c, u), t), t)
    assert set(got) == set(newest)
    for key, (version, time) in got.items():
        assert time == newest[key]
        assert (key[0], key[1], time) in {(c, u, t) for i, (c, u, t) in enumerate(rows) if f"v{i}" == version}
