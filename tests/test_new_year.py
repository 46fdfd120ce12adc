"""A new year's report joins a published star; a model predicts the latest year's yields."""

from __future__ import annotations

from pyspark.sql import functions as F

from agrilake.operators import yield_model
from agrilake.operators.yield_model import score_yield_model
from agrilake.plans import new_year_jobs
from agrilake.plans.common import published_star


def test_appending_again_changes_nothing(spark, small_dir):
    published = published_star(spark, small_dir).fact_production
    first = new_year_jobs.star_append_year(spark, small_dir)
    again = new_year_jobs.star_append_year(spark, small_dir)
    assert first.count() > published.count()
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert published.exceptAll(first).isEmpty()


def test_model_beats_the_crop_mean_where_place_matters(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 2 + 1).alias("crop_id"),
        (F.col("id") % 7).alias("location_id"),
        (2000 + F.col("id") % 5).alias("year"),
        F.exp(F.col("id") % 7 / 2.0).alias("yield"),
        F.when(F.col("id") % 3 > 0, F.lit(10.0)).alias("area"),
        *[F.lit(None).cast("double").alias(c) for c in ("annual_rainfall", "fertilizer_qty", "pesticide_qty")],
    )
    crops = spark.createDataFrame([(1, "Rice", "Rabi"), (2, "Wheat", None), (3, "Maize", None)], "crop_id long, crop_name string, crop_type string")
    scores = score_yield_model(rows, crops).collect()
    assert {(r.crop_name, r.train_rows, r.test_rows) for r in scores} == {("Rice", 1600, 400), ("Wheat", 1600, 400)}
    assert all(r.model_error < 0.2 * r.baseline_error for r in scores)
    assert score_yield_model(rows.where("year = 2000"), crops).isEmpty()
    assert score_yield_model(rows.limit(0), crops).isEmpty()


def test_model_does_not_gather_the_rows_of_a_season(spark, monkeypatch):
    plans, written = [], yield_model.written

    def watched(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df)

    monkeypatch.setattr(yield_model, "written", watched)
    measures = ["area", "annual_rainfall", "fertilizer_qty", "pesticide_qty"]
    rows = spark.range(100).selectExpr("1L AS crop_id", "id % 3 AS location_id", "2000 + id % 2 AS year", "id + 1D AS yield", *[f"1D AS {m}" for m in measures])
    crops = spark.sql("SELECT 1L AS crop_id, 'Rice' AS crop_name, 'Rabi' AS crop_type")
    assert score_yield_model(rows, crops).count() == 1
    # The last table written holds all rows.
    assert "Join" in plans[-1] and "hashpartitioning" not in plans[-1]
