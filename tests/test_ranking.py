"""Distributed exact ranking equals SQL row_number and ntile, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopsight.functions.ranking import with_global_position, with_ntile
from tests.plans import plan_text


def _ntile_reference(n: int, k: int) -> list[int]:
    """Bucket of each 1-based position by the SQL definition: larger buckets first."""
    q, m = divmod(n, k)
    out = []
    for b in range(k):
        out += [b + 1] * (q + (1 if b < m else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 17, 99, 100, 257])
@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ntile_matches_definition_and_builtin(spark, n, partitions):
    rng = random.Random(n * 31 + partitions)
    # Heavy ties: values from a handful of levels, ids unique.
    rows = [(i, rng.choice([1, 2, 2, 3, 3, 3, 10])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(partitions)
    got = with_ntile(df, [F.desc("v"), F.asc("id")], 5, "tile")
    builtin = df.withColumn("tile", F.ntile(5).over(Window.orderBy(F.desc("v"), F.asc("id"))))
    assert sorted(got.select("id", "tile").collect()) == sorted(
        builtin.select("id", "tile").collect())
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected = dict(zip([r[0] for r in ordered], _ntile_reference(n, 5)))
    assert {r["id"]: r["tile"] for r in got.collect()} == expected


@pytest.mark.parametrize("partitions", [1, 5])
def test_position_is_a_permutation_in_order(spark, partitions):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(partitions, "v")
    got = with_global_position(df, [F.asc("v"), F.asc("id")], name="pos", total="n").collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 501))
    assert {r["n"] for r in got} == {500}
    by_pos = [r["id"] for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_ranking_plan_has_no_single_partition_window(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    plan = plan_text(with_ntile(df, [F.asc("v"), F.asc("id")], 5, "t"))
    assert "ntile" not in plan.lower()
    # The only single-partition step gathers one count per sort partition, never the rows.
    gathers = [b for b in plan.split("\n\n") if "SinglePartition" in b]
    assert gathers and all("_rank_n" in b and "id#" not in b for b in gathers), gathers
