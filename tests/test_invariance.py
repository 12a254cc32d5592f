"""Answers do not depend on row order, partitioning, repeated rows or ANSI mode."""

from __future__ import annotations

import pytest

from crashlens.plans.pipeline import ANALYSES
from crashlens.sources import CrashTables, deduplicate_tables, read_tables
from hand_tables import TABLES


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("invariance_csv")
    for name, text in TABLES.items():
        (folder / f"{name}.csv").write_text(text)
    return read_tables(spark, str(folder), fmt="csv")


def answers(tables: CrashTables) -> dict[str, list]:
    return {a.label: sorted((tuple(r) for r in a.compute(tables).collect()), key=repr) for a in ANALYSES}


@pytest.fixture(scope="module")
def baseline(raw):
    return answers(deduplicate_tables(raw))


def test_row_order_and_partitioning(raw, baseline):
    shuffled = {name: df.repartition(5).orderBy(df.columns[-1], ascending=False) for name, df in raw.items()}
    assert answers(deduplicate_tables(shuffled)) == baseline


def test_exact_repeats_of_every_row(raw, baseline):
    doubled = {name: df.unionByName(df).unionByName(df) for name, df in raw.items()}
    assert answers(deduplicate_tables(doubled)) == baseline


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_ansi_mode(spark, raw, baseline, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert answers(deduplicate_tables(raw)) == baseline
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("partitions", ["1", "3", "64"])
def test_shuffle_partition_count(spark, raw, baseline, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        assert answers(deduplicate_tables(raw)) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
