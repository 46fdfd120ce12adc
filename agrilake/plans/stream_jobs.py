"""Streaming jobs over a table folder: the crop or sales table is read as files landing
there. Each job drains what has landed (``availableNow``) and returns its sink, read back.
Rerunning resumes from the job's own checkpoint, so rows already processed are not
processed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrilake.plans.common import CLEANED_ROWS_SQL, CROP_ROWS_SQL, job_folder, title_case_sql
from agrilake.plans.crop_steps import CLEAN_CROP_DATA_SQL, UNMAPPED_STATES_SQL
from agrilake.plans.sales_jobs import SALES_DAILY_TOTALS_SQL
from agrilake.sources.tables import read_zone_map
from agrilake.streaming import queries
from agrilake.streaming.sources import crop_stream, sales_stream

CROP_FILES = "crop_yield_raw*.parquet"
SALES_FILES = "retail_orders*.parquet"


def stream_clean_crop_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned crop rows appended to a sink table as files land."""
    folder = job_folder(spark, "stream_clean", table_dir)
    q = queries.start_clean_crop_rows(crop_stream(spark, table_dir, CROP_FILES), f"{folder}/rows", f"{folder}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/rows")


def stream_state_year_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Production and area totals per state and crop year, kept up to date as rows land."""
    folder = job_folder(spark, "stream_totals", table_dir)
    stream = crop_stream(spark, table_dir, CROP_FILES)
    queries.start_state_year_totals(stream, f"{folder}/totals", f"{folder}/checkpoint").awaitTermination()
    return queries.read_latest_snapshot(spark, f"{folder}/totals")


def stream_sales_daily_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily sales totals as order lines land; unreadable dates go to a quarantine sink."""
    folder = job_folder(spark, "stream_sales", table_dir)
    quarantine = queries.start_sales_quarantine(
        sales_stream(spark, table_dir, SALES_FILES), f"{folder}/quarantine", f"{folder}/checkpoint_quarantine"
    )
    totals = queries.sales_daily_totals(sales_stream(spark, table_dir, SALES_FILES))
    queries.start_snapshot(totals, f"{folder}/totals", f"{folder}/checkpoint_totals").awaitTermination()
    quarantine.awaitTermination()
    return queries.read_latest_snapshot(spark, f"{folder}/totals")


def stream_unmapped_state_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One alert per newly seen state without a zone, across restarts."""
    folder = job_folder(spark, "stream_alerts", table_dir)
    alerts = queries.unmapped_state_alerts(crop_stream(spark, table_dir, CROP_FILES), read_zone_map(spark, table_dir))
    queries.start_alerts(alerts, f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/alerts")


# Reference SQL (DuckDB): once all files have landed, each stream equals a batch result.

STREAM_CLEAN_CROP_ROWS_SQL = CLEAN_CROP_DATA_SQL

STREAM_STATE_YEAR_TOTALS_SQL = f"""WITH {CROP_ROWS_SQL},
{CLEANED_ROWS_SQL}
SELECT {title_case_sql('state')} AS state, crop_year, count(*) AS rows, sum(production) AS total_production,
       sum(area) AS total_area
FROM cleaned_rows WHERE state IS NOT NULL AND crop_year IS NOT NULL
GROUP BY 1, 2"""

STREAM_SALES_DAILY_TOTALS_SQL = SALES_DAILY_TOTALS_SQL

STREAM_UNMAPPED_STATE_ALERTS_SQL = UNMAPPED_STATES_SQL
