"""Linear trends of sales and yields, fitted with Spark's regression aggregates.

A fit is one aggregate (``regr_slope``, ``regr_intercept``, ...) with partial aggregation,
so it runs over any number of rows without collecting them; the rows it scores read its
single result row as a scalar subquery, which Spark runs once and reuses. When every x is equal the slope is 0 and the intercept is
the mean of y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.dates import date_ordinal
from agrilake.functions.draws import normal_draw
from agrilake.functions.numeric import round_half_even
from agrilake.operators.synthesis import DEMO_PRODUCTS, generated_sales_days


def linear_fit_aggs(y: Column, x: Column) -> list[Column]:
    """Aggregates of a least-squares line of y on x with intercept, over non-null pairs."""
    flat = F.coalesce(F.regr_sxx(y, x), F.lit(0.0)) == 0
    return [
        F.when(flat & (F.regr_count(y, x) > 0), F.lit(0.0)).otherwise(F.regr_slope(y, x)).alias("slope"),
        F.when(flat, F.regr_avgy(y, x)).otherwise(F.regr_intercept(y, x)).alias("intercept"),
        F.regr_count(y, x).alias("n_rows"),
    ]


def sales_trend_fit(history: DataFrame) -> DataFrame:
    """One row: slope and intercept of sales on the date ordinal, pairs used, the sample
    standard deviation of sales, and the highest order id of the history (0 if none).
    Fails when no pair remains.

    All of it is one aggregate over the history: the regression and deviation aggregates
    skip rows without sales, the highest id counts every row."""
    fit = history.agg(
        *linear_fit_aggs(F.col("sales"), date_ordinal(F.col("order_date")).cast("double")),
        F.stddev_samp("sales").alias("sales_stddev"),
        F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("max_id"),
    )
    # Every fitted column carries the check, so that it holds whichever of them is read.
    failure = F.raise_error(F.lit("no sales rows to fit a trend on"))
    return fit.withColumns(
        {
            name: F.when(F.col("n_rows") > 0, F.col(name)).otherwise(failure.cast(fit.schema[name].dataType))
            for name in ("slope", "intercept", "n_rows")
        }
    )


def fit_values(fit: DataFrame, *names: str) -> dict[str, Column]:
    """Columns of a one-row result, read as one scalar subquery (run once, then reused)."""
    packed = fit.select(F.struct(*names).alias("fit")).scalar()
    return {name: packed.getField(name) for name in names}


def _trend(fit_slope: Column, fit_intercept: Column, day: Column) -> Column:
    return fit_intercept + fit_slope * date_ordinal(day).cast("double")


def forecast_rows(history: DataFrame, year: int = 2021, seed: int = 11, noise_scale: float = 0.1,
                  products: tuple[str, ...] = DEMO_PRODUCTS) -> DataFrame:
    """One row per day of ``year``: sales = trend + normal noise with deviation
    ``noise_scale * sales_stddev``, rounded half to even to cents (not clamped). Adds the
    noiseless ``trend`` column."""
    fit = fit_values(sales_trend_fit(history), "slope", "intercept", "sales_stddev", "max_id")
    days = generated_sales_days(history, year, seed, products, max_id=fit["max_id"])
    trend = _trend(fit["slope"], fit["intercept"], F.col("order_date"))
    noise = F.lit(noise_scale) * F.coalesce(fit["sales_stddev"], F.lit(0.0)) * normal_draw(
        seed, "sales", date_ordinal(F.col("order_date"))
    )
    return days.withColumns({"trend": trend, "sales": round_half_even(trend + noise, 2)})


def extend_sales_forecast(history: DataFrame, year: int = 2021, seed: int = 11, **kwargs) -> DataFrame:
    """History unchanged plus the forecast days; a history column the new rows lack (an
    extra column of the sheet) is NULL on them."""
    return with_forecast(history, forecast_rows(history, year, seed, **kwargs))


def with_forecast(history: DataFrame, added: DataFrame) -> DataFrame:
    """History and forecast rows in one table with the history's columns."""
    return history.unionByName(added.select(*[c for c in added.columns if c in history.columns]), allowMissingColumns=True)


def actual_vs_forecast(history: DataFrame, year: int = 2021, seed: int = 11, **kwargs) -> DataFrame:
    """Observed points (series 'actual') and forecast points (series 'predicted', with the
    noiseless trend) in one table for plotting."""
    return forecast_points(history, forecast_rows(history, year, seed, **kwargs))


def forecast_points(history: DataFrame, added: DataFrame) -> DataFrame:
    """The points of ``actual_vs_forecast`` for forecast rows already made."""
    actual = history.where(F.col("sales").isNotNull()).select(
        F.lit("actual").alias("series"), "order_date", "sales", F.lit(None).cast("double").alias("trend")
    )
    predicted = added.select(
        F.lit("predicted").alias("series"), "order_date", "sales", "trend"
    )
    return actual.unionByName(predicted)


def trend_by_product(history: DataFrame) -> DataFrame:
    """Per product: rows, slope and intercept of sales on date ordinal, and mean sales."""
    rows = history.where(F.col("sales").isNotNull() & F.col("product_name").isNotNull())
    fits = rows.groupBy("product_name").agg(
        *linear_fit_aggs(F.col("sales"), date_ordinal(F.col("order_date")).cast("double")),
        F.avg("sales").alias("mean_sales"),
    )
    return fits.select("product_name", "n_rows", "slope", "intercept", "mean_sales")


def backtest(history: DataFrame, test_year: int = 2020) -> DataFrame:
    """Fit on rows before ``test_year``, predict the rows of ``test_year`` without noise, and
    report train and test rows, mean absolute error, root mean squared error and bias."""
    rows = history.where(F.col("sales").isNotNull())
    start = F.to_date(F.lit(f"{test_year}-01-01"))
    end = F.to_date(F.lit(f"{test_year + 1}-01-01"))
    train = rows.where(F.col("order_date") < start)
    test = rows.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    fit = fit_values(sales_trend_fit(train), "slope", "intercept", "n_rows")
    err = _trend(fit["slope"], fit["intercept"], F.col("order_date")) - F.col("sales")
    return test.agg(
        fit["n_rows"].alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )
