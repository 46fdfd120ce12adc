"""Synthetic crop years and random sales: exact cases with noise off, and laws with noise on."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from agrilake.plans.crop_steps import extend_crop_years, synthetic_vs_base_check


def test_extend_crop_years_laws(spark, odd_dir):
    from agrilake.plans.common import crop_rows

    rows = crop_rows(spark, odd_dir)
    n, base = rows.count(), rows.where(F.col("crop_year") == 2020).count()
    out = extend_crop_years(spark, odd_dir)
    first_rows = sorted(map(tuple, out.collect()), key=repr)
    assert len(first_rows) == n + 5 * base
    # A rerun replaces the published table with the same rows (same seed).
    again = extend_crop_years(spark, odd_dir)
    assert sorted(map(tuple, again.collect()), key=repr) == first_rows
    synthetic = again.where(F.col("crop_year") > 2020)
    for c in ("area", "annual_rainfall", "fertilizer", "pesticide", "yield", "production"):
        assert synthetic.where(F.col(c) < 0).count() == 0


def test_synthetic_deviation_and_identity(spark, odd_dir):
    p = {"area": 0.04, "annual_rainfall": 0.06, "fertilizer": 0.05, "pesticide": 0.05, "yield": 0.05}
    rows = synthetic_vs_base_check(spark, odd_dir).collect()
    assert {r.year for r in rows} == {2021, 2022, 2023, 2024, 2025}
    for r in rows:
        if r.pairs >= 200:
            assert abs(r.rel_dev - p[r.column_name]) <= 0.1 * p[r.column_name], r
    from agrilake.plans.common import crop_rows

    base = crop_rows(spark, odd_dir).where(F.col("crop_year") == 2020)
    both = base.where(F.col("area").isNotNull() & F.col("yield").isNotNull()).count()
    assert all(r.prod_identity_rows == both for r in rows)
