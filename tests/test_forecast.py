"""Trend fits and forecasts: an exact line, a flat x, and the noise laws."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from agrilake.operators import forecast
from agrilake.operators.sales import clean_sales_history
from agrilake.plans.sales_jobs import actual_vs_forecast, extend_sales_forecast, sales_forecast_full_run, sales_trend_fit
from agrilake.sources.tables import read_sales_raw

SALES = "id long, order_date date, product_name string, sales double, quantity long, year long"


def _history(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_exact_line(spark):
    d = datetime.date
    h = _history(spark, [(1, d(2020, 12, 29), "A", 10.0, 1, 2020), (2, d(2020, 12, 30), "A", 12.0, 1, 2020),
                         (3, d(2020, 12, 31), "A", 14.0, 1, 2020), (4, d(2020, 12, 31), "A", None, 1, 2020)])
    fit = forecast.sales_trend_fit(h).first()
    assert abs(fit.slope - 2) < 1e-9 and fit.n_rows == 3 and abs(fit.sales_stddev - 2) < 1e-9
    assert abs(fit.intercept + fit.slope * 737791 - 16) < 1e-6


def test_flat_x(spark):
    d = datetime.date(2020, 5, 5)
    h = _history(spark, [(1, d, "A", 1.0, 1, 2020), (2, d, "A", 2.0, 1, 2020)])
    fit = forecast.sales_trend_fit(h).first()
    assert fit.slope == 0.0 and fit.intercept == 1.5
    per_product = forecast.trend_by_product(h).first()
    assert per_product.slope == 0.0 and per_product.intercept == per_product.mean_sales == 1.5


def test_forecast_noise_laws(spark, odd_dir):
    fit = sales_trend_fit(spark, odd_dir).first()
    out = extend_sales_forecast(spark, odd_dir)
    history_rows = clean_sales_history(read_sales_raw(spark, odd_dir)).count()
    added = actual_vs_forecast(spark, odd_dir).where(F.col("series") == "predicted")
    assert added.count() == 365 and added.select("order_date").distinct().count() == 365
    resid = added.select((F.col("sales") - F.col("trend")).alias("e")).agg(F.avg("e"), F.stddev("e")).first()
    s = fit.sales_stddev
    assert abs(resid[0]) <= 0.025 * s
    assert abs(resid[1] - 0.1 * s) <= 0.15 * 0.1 * s
    assert out.count() == history_rows + 365
    max_history = out.where(F.col("order_date") < F.lit("2021-01-01")).agg(F.max("id")).first()[0]
    new_ids = [r.id for r in out.where(F.col("order_date") >= F.lit("2021-01-01")).orderBy("id").collect()]
    assert new_ids == list(range(max_history + 1, max_history + 366))


def test_backtest_without_test_rows(spark):
    d = datetime.date
    h = _history(spark, [(1, d(2018, 1, 1), "A", 10.0, 1, 2018), (2, d(2019, 1, 1), "A", 20.0, 1, 2019)])
    row = forecast.backtest(h, 2020).first()
    assert row.train_rows == 2 and row.test_rows == 0 and row.mae is None and row.rmse is None


def test_exported_sheet_holds_the_extended_table(spark, odd_dir):
    expected = extend_sales_forecast(spark, odd_dir).select(
        "id", F.date_format("order_date", "MM/dd/yyyy").alias("order_date"),
        F.when(F.col("product_name") != "", F.col("product_name")).alias("product_name"), "sales", "quantity", "year",
    )
    exported = sales_forecast_full_run(spark, odd_dir)
    assert exported.count() == expected.count()
    assert exported.exceptAll(expected).isEmpty()
