"""Scalable numbering against a brute-force numbering on the driver."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from agrilake.operators.keys import gapless_ids, positions


def test_gapless_ids_match_sorted_order(spark):
    values = random.Random(1).sample(range(10**6), 5000)
    df = spark.createDataFrame([(v, f"k{v}") for v in values], "v long, name string").repartition(7)
    got = sorted((r.id, r.v) for r in gapless_ids(df, [F.col("v")], "id").collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_gapless_ids_with_null_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "s string")
    got = [tuple(r) for r in gapless_ids(df, [F.col("s").asc_nulls_last()], "id").orderBy("id").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, None)]


def test_positions_within_skewed_groups(spark):
    rng = random.Random(2)
    # One group holds most rows, others are small; values repeat inside groups.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(20)}", rng.randrange(1000) / 7) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, r double").repartition(9)
    got = positions(df, [F.col("r")], name="pos", group_by=["g"]).collect()
    by_group: dict[str, list[tuple[int, float]]] = {}
    for row in got:
        by_group.setdefault(row.g, []).append((row.pos, row.r))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1)), g
        assert [r for _, r in items] == sorted(r for gg, r in rows if gg == g), g
