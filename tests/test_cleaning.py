"""Repair rules, conformance, duplicates and profiles on hand-made rows (odd rows included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrilake.operators import cleaning
from agrilake.schema import CROP_COLUMNS

SCHEMA = ", ".join(
    f"{c} {'string' if c in ('crop', 'season', 'state') else 'bigint' if c == 'crop_year' else 'double'}"
    for c in CROP_COLUMNS
)


def _rows(spark, triples):
    return spark.createDataFrame(
        [("Rice", 2000, "Kharif", "Goa", a, p, 1.0, 1.0, 1.0, y) for a, p, y in triples], SCHEMA
    )


# (area, production, yield) before cleaning, after cleaning.
REPAIR_CASES = [
    ((10.0, 30.0, 2.0), (10.0, 30.0, 2.0)),
    ((10.0, None, 2.0), (10.0, 20.0, 2.0)),
    ((10.0, 25.0, None), (10.0, 25.0, 2.5)),
    ((10.0, None, None), (10.0, None, None)),
    ((None, 30.0, 2.0), (None, 30.0, 2.0)),
    ((0.0, 30.0, None), (None, 30.0, None)),
    ((0.0, 0.0, None), (0.0, 0.0, None)),
    ((0.0, None, 2.0), (0.0, 0.0, 2.0)),
    ((-5.0, 10.0, None), (-5.0, 10.0, None)),
]


def test_repair_rules(spark):
    df = _rows(spark, [c[0] for c in REPAIR_CASES])
    got = [(r.area, r.production, r["yield"]) for r in cleaning.clean_crop_rows(df).collect()]
    assert got == [c[1] for c in REPAIR_CASES]


def test_cleaning_is_idempotent_and_keeps_rows(spark):
    df = _rows(spark, [c[0] for c in REPAIR_CASES] * 2)
    once = cleaning.clean_crop_rows(df)
    twice = cleaning.clean_crop_rows(once)
    assert once.count() == df.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repair_rule_counts(spark):
    df = _rows(spark, [c[0] for c in REPAIR_CASES] + [(10.0, None, 2.0)])
    got = {r.rule: r.rows_changed for r in cleaning.repair_rule_counts(df).collect()}
    assert got == {"impute_production": 3, "impute_yield": 1, "null_suspicious_area": 1}


def test_null_profile_counts_every_column(spark):
    df = cleaning.clean_crop_rows(_rows(spark, [c[0] for c in REPAIR_CASES]))
    got = {r.column_name: r.null_count for r in cleaning.null_profile(df).collect()}
    assert list(got) == CROP_COLUMNS
    assert got["area"] == 2 and got["production"] == 1 and got["yield"] == 4 and got["crop"] == 0


def test_duplicates_and_dedup(spark):
    rows = [("Rice", 2000, "Kharif", "Goa", 1.0, None, None, None, None, None)] * 3 + [
        ("Rice ", 2000, "Kharif", "Goa", 1.0, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert cleaning.dedup_rows(df).count() == 3
    report = {(r.crop, r.copies) for r in cleaning.duplicate_rows(df).collect()}
    assert report == {("Rice", 3), (None, 2)}


@pytest.mark.parametrize("bits", [1, 1 << 26])
def test_dedup_keeps_one_of_each_row(spark, monkeypatch, bits):
    monkeypatch.setattr(cleaning, "REPEAT_BITS", bits)
    values = [0.0, -0.0, float("nan"), float("nan"), None, None, 1.0]
    df = spark.createDataFrame([(i % 50, v) for i in range(100) for v in values], "a long, b double")
    assert sorted(map(str, cleaning.dedup_rows(df).collect())) == sorted(map(str, df.dropDuplicates().collect()))
    assert cleaning.dedup_rows(df).count() == 200


def test_dedup_moves_only_rows_that_repeat(spark):
    df = spark.range(0, 1000, 1, 4).union(spark.range(10))
    found = cleaning.dedup_rows(df).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r["id"] for r in found) == list(range(1000))
    assert all(r["part"] == r["id"] // 250 for r in found if r["id"] >= 10)


def test_label_variants_sum_to_conformed_counts(spark):
    rows = [(c, 2000, s, "Goa", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for c, s in
            [("rice", "Kharif     "), ("Rice", "kharif"), (" RICE", None), ("Rice", "Kharif     ")]]
    df = spark.createDataFrame(rows, SCHEMA)
    variants = cleaning.label_variants(df)
    crop = {r.raw_value: (r.conformed, r.rows) for r in variants.where("column_name = 'crop'").collect()}
    assert crop == {"rice": ("Rice", 1), "Rice": ("Rice", 2), " RICE": ("Rice", 1)}
    seasons = variants.where("column_name = 'season'").agg(F.sum("rows")).first()[0]
    assert seasons == 3


def test_conform_labels_without_lookup_broadcast(spark):
    """Past the lookup bound labels are title-cased row by row: the same labels come out."""
    rows = [(c, 2000, s, "Goa", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for c, s in
            [("rice", "Kharif     "), ("Rice", "kharif"), (" RICE", None), (None, "rabi"), ("\u2003maize\u00a0", "Rabi")]]
    df = spark.createDataFrame(rows, SCHEMA)
    via_lookup = cleaning.conform_labels(df)
    in_place = cleaning.conform_labels(df, max_lookup_rows=0)
    assert sorted(map(str, via_lookup.collect())) == sorted(map(str, in_place.collect()))
