"""Sales-sheet jobs: audits, cleaning, totals, trend fits and synthetic extensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators import forecast, sales, synthesis
from agrilake.plans.common import job_folder, publish
from agrilake.schema import nan_to_null
from agrilake.sources.csv_io import SHEET_HEADERS, read_sales_sheet, write_sales_sheet
from agrilake.sources.tables import read_sales_raw

# Seeds of the generated 2021 sales; fixed seeds repeat the same rows.
RANDOM_SALES_SEED = 2021
FORECAST_SEED = 2022


def _history(spark: SparkSession, table_dir: str) -> DataFrame:
    return sales.clean_sales_history(read_sales_raw(spark, table_dir))


def order_date_format_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per order-date text format."""
    return sales.date_format_profile(read_sales_raw(spark, table_dir))


def sales_history_integrity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Audit of the sales sheet before appending."""
    return sales.history_integrity(read_sales_raw(spark, table_dir))


def clean_sales_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse dates, drop repeated rows, write the quarantine and the clean history; return the
    clean history."""
    folder = job_folder(spark, "sales_clean", table_dir)
    clean, quarantine = sales.split_sales_history(read_sales_raw(spark, table_dir))
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return publish(clean, f"{folder}/history")


def extend_sales_random(spark: SparkSession, table_dir: str) -> DataFrame:
    """History plus one random row per day of 2021, written and returned."""
    extended = synthesis.extend_sales_random(_history(spark, table_dir), 2021, RANDOM_SALES_SEED)
    return publish(extended, f"{job_folder(spark, 'sales_random', table_dir)}/sales")


def sales_trend_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Slope, intercept, pairs and sample deviation of the sales trend."""
    return forecast.sales_trend_fit(_history(spark, table_dir)).select("slope", "intercept", "n_rows", "sales_stddev")


def extend_sales_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """History plus the 2021 trend forecast with noise, written and returned."""
    extended = forecast.extend_sales_forecast(_history(spark, table_dir), 2021, FORECAST_SEED)
    return publish(extended, f"{job_folder(spark, 'sales_forecast', table_dir)}/sales")


def actual_vs_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Observed and forecast sales points in one table."""
    return forecast.actual_vs_forecast(_history(spark, table_dir), 2021, FORECAST_SEED)


def sales_forecast_full_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clean the sheet, append the 2021 forecast and export it all as headed CSV; return the export.

    The forecast is made once; the extended table, the plotted points and the export share it.
    A rerun replaces all of them with the same rows.
    """
    folder = job_folder(spark, "sales_full_run", table_dir)
    history = clean_sales_history(spark, table_dir)
    added = publish(forecast.forecast_rows(history, 2021, FORECAST_SEED), f"{folder}/forecast")
    publish(forecast.forecast_points(history, added), f"{folder}/points")
    extended = publish(forecast.with_forecast(history, added), f"{folder}/sales")
    sheet = nan_to_null(extended.select(*SHEET_HEADERS)).withColumnsRenamed(SHEET_HEADERS)
    write_sales_sheet(sheet, f"{folder}/export", date_column=SHEET_HEADERS["order_date"])
    return read_sales_sheet(spark, f"{folder}/export")


def sales_trend_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """A linear sales trend per product."""
    return forecast.trend_by_product(_history(spark, table_dir))


def sales_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sales, units and order lines per day."""
    return sales.daily_totals(_history(spark, table_dir))


def sales_monthly_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly sales and units per product with the product's share of the month."""
    return sales.monthly_by_product(_history(spark, table_dir))


def sales_return_rate_by_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Returns (negative sales) per product and month: lines, share and value."""
    return sales.return_rate_by_product(_history(spark, table_dir))


def sales_tail_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five rows with the highest order numbers."""
    return sales.tail_rows(read_sales_raw(spark, table_dir))


def sales_forecast_backtest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Errors of the trend fitted before 2020 when predicting 2020."""
    return forecast.backtest(_history(spark, table_dir), 2020)


# Reference SQL (DuckDB) of the jobs above, over the view retail_orders.

_SPACE = r"[\s\p{Z}\x{85}\x{0B}]"


def _checked_date_sql(text: str, pattern: str, y: int, m: int, d: int, century: int = 0) -> str:
    def part(i: int) -> str:
        return f"CAST(regexp_extract({text}, '{pattern}', {i}) AS INTEGER)"

    return (
        f"CASE WHEN regexp_matches({text}, '{pattern}') THEN "
        f"try_cast(printf('%04d-%02d-%02d', {part(y)} + {century}, {part(m)}, {part(d)}) AS DATE) END"
    )


_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_US_LONG = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_US_SHORT = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"

PARSED_SALES_SQL = f"""texts AS (
  SELECT *, regexp_replace(order_date, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS t FROM retail_orders),
parsed_sales AS (
  SELECT id, order_date, product_name, sales, quantity, year, t,
         {_checked_date_sql('t', _ISO, 1, 2, 3)} AS iso,
         {_checked_date_sql('t', _US_LONG, 3, 1, 2)} AS us_long,
         {_checked_date_sql('t', _US_SHORT, 3, 1, 2, 2000)} AS us_short
  FROM texts),
dated_sales AS (SELECT *, coalesce(iso, us_long, us_short) AS parsed_date FROM parsed_sales)"""

HISTORY_SQL = f"""WITH {PARSED_SALES_SQL},
history AS (
  SELECT DISTINCT id, parsed_date AS order_date, product_name, sales, quantity, year
  FROM dated_sales WHERE parsed_date IS NOT NULL)
"""

ORDER_DATE_FORMAT_PROFILE_SQL = f"""WITH {PARSED_SALES_SQL}
SELECT CASE WHEN order_date IS NULL THEN 'null' WHEN t = '' THEN 'empty' WHEN iso IS NOT NULL THEN 'iso'
            WHEN us_long IS NOT NULL THEN 'us_long' WHEN us_short IS NOT NULL THEN 'us_short'
            ELSE 'invalid' END AS format,
       count(*) AS rows
FROM parsed_sales GROUP BY 1"""

SALES_HISTORY_INTEGRITY_SQL = f"""WITH {PARSED_SALES_SQL}
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT id FROM retail_orders GROUP BY id HAVING count(*) > 1)) AS repeated_ids,
       count(*) FILTER (WHERE parsed_date IS NOT NULL AND year IS NOT NULL AND year <> year(parsed_date))
         AS year_mismatch,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales,
       count(*) FILTER (WHERE sales < 0) AS negative_sales,
       max(id) AS max_id
FROM dated_sales"""

CLEAN_SALES_HISTORY_SQL = HISTORY_SQL + "SELECT * FROM history"

_ORDINAL = "(CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE) + 719163)"

SALES_TREND_FIT_SQL = HISTORY_SQL + f"""
SELECT CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN 0.0 ELSE regr_slope(sales, {_ORDINAL}) END AS slope,
       CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN regr_avgy(sales, {_ORDINAL})
            ELSE regr_intercept(sales, {_ORDINAL}) END AS intercept,
       regr_count(sales, {_ORDINAL}) AS n_rows,
       stddev_samp(sales) AS sales_stddev
FROM history WHERE sales IS NOT NULL"""

SALES_TREND_BY_PRODUCT_SQL = HISTORY_SQL + f"""
SELECT product_name, count(*) AS n_rows,
       CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN 0.0 ELSE regr_slope(sales, {_ORDINAL}) END AS slope,
       CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN avg(sales)
            ELSE regr_intercept(sales, {_ORDINAL}) END AS intercept,
       avg(sales) AS mean_sales
FROM history WHERE sales IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_name"""

SALES_DAILY_TOTALS_SQL = HISTORY_SQL + """
SELECT order_date, count(*) AS order_lines, sum(sales) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM history GROUP BY order_date"""

SALES_MONTHLY_BY_PRODUCT_SQL = HISTORY_SQL + """,
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name, sum(sales) AS total_sales,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, count(*) AS order_lines
  FROM history GROUP BY 1, 2)
SELECT *, total_sales / NULLIF(sum(total_sales) OVER (PARTITION BY month), 0) AS share FROM monthly"""

SALES_RETURN_RATE_BY_PRODUCT_SQL = HISTORY_SQL + """,
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name, count(*) AS order_lines,
         count(*) FILTER (WHERE sales < 0) AS return_lines,
         coalesce(sum(-sales) FILTER (WHERE sales < 0), 0.0) AS returned_value,
         coalesce(sum(sales) FILTER (WHERE sales > 0), 0.0) AS sold_value
  FROM history GROUP BY 1, 2)
SELECT month, product_name, order_lines, return_lines, return_lines / order_lines AS return_share,
       returned_value, sold_value
FROM monthly"""

SALES_TAIL_ROWS_SQL = """SELECT * FROM (SELECT id, order_date, product_name, sales, quantity, year FROM retail_orders
ORDER BY id DESC LIMIT 5) ORDER BY id"""

SALES_FORECAST_BACKTEST_SQL = HISTORY_SQL + f""",
train AS (SELECT * FROM history WHERE sales IS NOT NULL AND order_date < DATE '2020-01-01'),
fit AS (
  SELECT CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN 0.0 ELSE regr_slope(sales, {_ORDINAL}) END AS slope,
         CASE WHEN coalesce(regr_sxx(sales, {_ORDINAL}), 0) = 0 THEN regr_avgy(sales, {_ORDINAL})
              ELSE regr_intercept(sales, {_ORDINAL}) END AS intercept,
         regr_count(sales, {_ORDINAL}) AS train_rows
  FROM train),
test AS (SELECT * FROM history WHERE sales IS NOT NULL AND year(order_date) = 2020)
SELECT fit.train_rows, count(test.id) AS test_rows,
       avg(abs(fit.intercept + fit.slope * {_ORDINAL.replace('order_date', 'test.order_date')} - test.sales)) AS mae,
       sqrt(avg(power(fit.intercept + fit.slope * {_ORDINAL.replace('order_date', 'test.order_date')} - test.sales, 2)))
         AS rmse,
       avg(fit.intercept + fit.slope * {_ORDINAL.replace('order_date', 'test.order_date')} - test.sales) AS bias
FROM fit LEFT JOIN test ON TRUE
GROUP BY fit.train_rows"""
