"""Reports whose result SQL cannot state exactly (estimates, outlier flags, column roles),
checked against a brute-force computation over the same published star or prepared rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from agrilake.plans import crop_reports, crop_steps
from agrilake.plans.common import prepared_rows, published_star
from agrilake.functions.text import title_case
from pyspark.sql import functions as F


def _fact_with_crop(spark, table_dir) -> pd.DataFrame:
    star = published_star(spark, table_dir)
    fact = star.fact_production.join(star.dim_crop, "crop_id").select("crop_name", "location_id", "year", "yield")
    return fact.toPandas()


def _int(x):
    return None if pd.isna(x) else int(x)


def test_yield_outliers_match_brute_force(spark, odd_dir):
    rows = _fact_with_crop(spark, odd_dir).dropna(subset=["yield"])
    expected = set()
    for crop, g in rows.groupby("crop_name"):
        m, s = g["yield"].mean(), g["yield"].std(ddof=0)
        if s > 0:
            for r in g.itertuples():
                if abs(r._4 - m) > 3.0 * s:
                    expected.add((crop, _int(r.location_id), _int(r.year), round(r._4, 9)))
    assert expected, "the odd tables hold outliers"
    got = crop_reports.yield_outliers_by_crop(spark, odd_dir).collect()
    assert {(r.crop_name, r.location_id, r.year, round(r["yield"], 9)) for r in got} == expected
    for r in got:
        assert abs(r.z) > 3.0


def test_yield_quantiles_within_rank_error(spark, odd_dir):
    rows = _fact_with_crop(spark, odd_dir).dropna(subset=["yield"])
    got = {r.crop_name: r for r in crop_reports.approx_yield_quantiles_by_crop(spark, odd_dir).collect()}
    assert set(got) == set(rows["crop_name"].unique())
    for crop, g in rows.groupby("crop_name"):
        values = np.sort(g["yield"].to_numpy())
        n = len(values)
        assert got[crop].rows == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[crop][name]
            # The estimate is a value of the group whose rank is within n / accuracy of q * n.
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 1 - n / 10000 <= target <= hi + 1 + n / 10000, (crop, name, v)


def test_panel_key_estimates_near_exact(spark, odd_dir):
    rows = prepared_rows(spark, odd_dir).where(F.col("crop_year").isNotNull())
    exact = {
        r.crop_year: r.n
        for r in rows.withColumn("state", title_case(F.col("state")))
        .groupBy("crop_year")
        .agg(F.count_distinct(F.struct("crop", "season", "state")).alias("n"))
        .collect()
    }
    got = {r.crop_year: r.approx_keys for r in crop_reports.approx_distinct_panel_keys(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert math.isclose(got[year], n, rel_tol=0.05, abs_tol=2), (year, got[year], n)


def test_validate_lists_every_needed_column(spark, odd_dir):
    roles = {r.role: list(r.columns) for r in crop_steps.validate_crop_columns(spark, odd_dir).collect()}
    assert "crop_year" in roles["time"]
    assert "state" in roles["geography"]
    assert "crop" in roles["crop"]
    assert {"area", "production", "yield"} <= set(roles["numeric"])


def test_unbounded_paths_give_the_same_rows(spark, odd_dir):
    """Without a size bound the per-crop statistics, median counts and offsets are joined
    by shuffles instead of broadcasts: the rows must not change."""
    from agrilake.operators import analytics
    from agrilake.operators.star import Star
    from agrilake.plans.common import published_tables, star_folder

    prepared = prepared_rows(spark, odd_dir)
    bounded = analytics.reported_vs_computed_yield(prepared)
    unbounded = analytics.reported_vs_computed_yield(prepared, max_groups=0)
    assert sorted(map(str, bounded.collect())) == sorted(map(str, unbounded.collect()))

    measured = published_star(spark, odd_dir)
    unmeasured = Star.read(spark, published_tables(spark, star_folder(spark, odd_dir)))
    assert measured.crop_groups_bounded() and not unmeasured.crop_groups_bounded()
    a = analytics.yield_outliers_by_crop(measured).collect()
    b = analytics.yield_outliers_by_crop(unmeasured).collect()
    assert a and sorted(map(str, a)) == sorted(map(str, b))
