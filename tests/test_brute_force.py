"""Jobs without reference SQL, against brute-force pandas versions over the odd tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from crashlens import jobs

STRING_COLUMNS = {
    "units": None,
    "persons": None,
    "charges": None,
    "damages": None,
    "endorsements": None,
    "restrictions": None,
}


def _pandas(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def _distinct(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates().reset_index(drop=True)


def _canonical(row) -> tuple:
    values = []
    for v in row:
        if v is None or (not isinstance(v, str) and pd.isna(v)):
            values.append(None)
        elif isinstance(v, pd.Timestamp):
            values.append(v.tz_localize("UTC") if v.tzinfo is None else v.tz_convert("UTC"))
        else:
            values.append(v.item() if hasattr(v, "item") else v)
    return tuple(values)


def test_placeholder_value_profile(spark, odd_dir):
    got = {
        (r.table_name, r.column_name): (r.n_rows, r.n_null, r.n_na, r.n_unknown, r.n_padded)
        for r in jobs.placeholder_value_profile(spark, odd_dir).collect()
    }
    expected = {}
    for name in STRING_COLUMNS:
        df = _distinct(_pandas(odd_dir, name))
        for column in df.columns:
            if df[column].dtype != object or column.endswith("_AT"):
                continue
            values = df[column]
            present = values.dropna()
            expected[(name, column)] = (
                len(df),
                int(values.isna().sum()),
                int((present == "NA").sum()),
                int((present.str.strip().str.upper() == "UNKNOWN").sum()),
                int((present.str.startswith(" ") | present.str.endswith(" ")).sum()),
            )
    assert got == expected


def test_vehicle_crash_chains(spark, odd_dir):
    units = _pandas(odd_dir, "units")
    crashes = sorted(units["CRASH_ID"].dropna().unique().tolist())
    parent = {c: c for c in crashes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, ids in units.dropna(subset=["VIN"]).groupby("VIN")["CRASH_ID"]:
        ids = sorted(set(ids))
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in crashes:
        members.setdefault(find(c), []).append(c)
    expected = {c: (min(members[find(c)]), len(members[find(c)])) for c in crashes}
    got = {r.CRASH_ID: (r.chain_id, r.chain_size) for r in jobs.vehicle_crash_chains(spark, odd_dir).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "job, table, keys",
    [
        (jobs.latest_unit_versions, "units", ["CRASH_ID", "UNIT_NBR"]),
        (jobs.latest_person_versions, "persons", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]),
    ],
)
def test_latest_versions(spark, odd_dir, job, table, keys):
    raw = _pandas(odd_dir, table).dropna(subset=["CRASH_ID"])
    newest = raw.groupby(keys)["REPORTED_AT"].max()
    got = job(spark, odd_dir).toPandas()
    assert list(got.columns) == list(raw.columns)
    assert not got.duplicated(subset=keys).any()
    assert len(got) == len(newest)
    got_times = got.set_index(keys)["REPORTED_AT"].sort_index()
    assert (pd.to_datetime(got_times, utc=True).values == pd.to_datetime(newest.sort_index(), utc=True).values).all()
    # Every returned row is an input row, unaltered.
    raw_rows = {_canonical(row) for row in raw.itertuples(index=False)}
    assert all(_canonical(row) in raw_rows for row in got.itertuples(index=False))


@pytest.mark.parametrize("job", [jobs.latest_unit_versions, jobs.latest_person_versions])
def test_latest_versions_rerun_updates_stored_table_in_place(spark, odd_dir, tmp_path, job):
    table = str(tmp_path / "latest")
    first = job(spark, odd_dir, table=table).count()
    again = job(spark, odd_dir, table=table).count()
    assert first == again == job(spark, odd_dir).count()


def test_approx_distinct_crashes_by_plate_state(spark, odd_dir):
    units = _pandas(odd_dir, "units")
    exact = units.groupby("VEH_LIC_STATE_ID", dropna=False)["CRASH_ID"].nunique()
    estimates = jobs.approx_distinct_crashes_by_plate_state(spark, odd_dir).collect()
    got = {r.VEH_LIC_STATE_ID: r.est_crashes for r in estimates}
    assert len(got) == len(exact)
    for state, n in exact.items():
        key = None if (isinstance(state, float) and math.isnan(state)) else state
        assert abs(got[key] - n) <= 0.1 * n


def test_approx_top_makes(spark, odd_dir):
    units = _distinct(_pandas(odd_dir, "units"))
    kept = units[units["VEH_MAKE_ID"].notna() & (units["VEH_MAKE_ID"] != "NA")]
    share = kept["VEH_MAKE_ID"].value_counts() / len(kept)
    got = {r.VEH_MAKE_ID: r.share for r in jobs.approx_top_makes(spark, odd_dir).collect()}
    for make, s in share.items():
        if s >= 0.025:
            assert make in got
        if make in got:
            assert s >= 0.015 and abs(got[make] - s) <= 0.005
    assert set(got) <= set(share.index)


def test_approx_median_age_by_severity(spark, odd_dir):
    persons = _distinct(_pandas(odd_dir, "persons"))
    ages = persons["PRSN_AGE"].str.strip()
    kept = persons[ages.str.fullmatch(r"[+-]?[0-9]+", na=False)]
    kept = kept.assign(age=lambda d: d["PRSN_AGE"].str.strip().astype(int))
    medians = jobs.approx_median_age_by_severity(spark, odd_dir).collect()
    got = {r.PRSN_INJRY_SEV_ID: (r.n_persons, r.median_age) for r in medians}
    groups = kept.groupby("PRSN_INJRY_SEV_ID", dropna=False)["age"]
    assert len(got) == groups.ngroups
    for severity, group in groups:
        key = None if (isinstance(severity, float) and math.isnan(severity)) else severity
        n, median = got[key]
        assert n == len(group)
        ordered = sorted(group)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, a in enumerate(ordered) if a == median]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_report_delay_profile(spark, odd_dir):
    units = _pandas(odd_dir, "units")
    times = units.dropna(subset=["CRASH_ID"]).groupby("CRASH_ID")["CRASH_TIME"].min().rename("crash_time")
    got = {r.table_name: r for r in jobs.report_delay_profile(spark, odd_dir).collect()}
    assert set(got) == {"units", "persons", "charges"}
    for name in got:
        rows = _distinct(_pandas(odd_dir, name)).join(times, on="CRASH_ID", how="inner")
        delays = sorted(((rows["REPORTED_AT"] - rows["crash_time"]).dt.total_seconds() / 3600).tolist())
        n = len(delays)
        row = got[name]
        assert row.n_rows == n
        assert row.n_late == sum(1 for d in delays if d > 720)
        for quantile, value in ((0.5, row.median_delay_hours), (0.95, row.p95_delay_hours)):
            target = math.ceil(quantile * n)
            positions = [i + 1 for i, d in enumerate(delays) if abs(d - value) < 1e-6]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
