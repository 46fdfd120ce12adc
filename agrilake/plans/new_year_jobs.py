"""Jobs on what comes after the published years: the next year's report, and predicted yields."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators.cleaning import prepared_crop_rows
from agrilake.operators.star import Star
from agrilake.operators.star_append import append_to_star
from agrilake.operators.yield_model import score_yield_model
from agrilake.plans.common import (
    CLEANED_ROWS_SQL,
    CROP_ROWS_SQL,
    PREPARED_ROWS_SQL,
    PUBLISHED,
    STAR_SQL,
    published_star,
    published_tables,
    star_folder,
    title_case_sql,
)
from agrilake.sources.storage import input_fingerprint, mark_done, work_dir
from agrilake.sources.tables import read_crop_report, read_zone_map, table_path


def star_append_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add the report ``crop_yield_new_year`` to the published star and return the whole fact.

    Keys of published states and crops stay; new ones are numbered after them. A report is added
    once: a rerun returns what the first run published, one cut short starts over unseen.
    """
    names = ("crop_yield_raw", "crop_yield_new_year", "zone_map")
    folder = work_dir(spark, "star_append", input_fingerprint(spark, *[table_path(table_dir, n) for n in names]))
    tables = published_tables(spark, folder)
    if not tables:
        published_star(spark, table_dir)
        base = published_tables(spark, star_folder(spark, table_dir))
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        tables = f"{folder}/{version}"
        prepared = prepared_crop_rows(read_crop_report(spark, table_dir))
        append_to_star(Star.read(spark, base), prepared, read_zone_map(spark, table_dir), tables)
        # The star whose fact rows come before these.
        spark.createDataFrame([(base,)], "folder string").coalesce(1).write.parquet(f"{tables}/extends")
        mark_done(spark, folder, f"{PUBLISHED}{version}")
    base = spark.read.parquet(f"{tables}/extends").first()["folder"]
    return spark.read.parquet(f"{base}/fact_production", f"{tables}/fact_production")


def predict_crop_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crop, how well a model fitted on earlier years predicts the latest year's yields,
    beside the crop's mean as baseline."""
    star = published_star(spark, table_dir)
    return score_yield_model(star.fact_production, star.dim_crop)


# Reference SQL (DuckDB). The report goes through the same steps as the raw table, under other names.
_REPORT_SQL = f"{CROP_ROWS_SQL}, {CLEANED_ROWS_SQL}, {PREPARED_ROWS_SQL}".replace("crop_yield_raw", "crop_yield_new_year")
for _name in ("crop_rows", "cleaned_rows", "prepared_rows"):
    _REPORT_SQL = _REPORT_SQL.replace(_name, f"report_{_name}")

STAR_APPEND_YEAR_SQL = STAR_SQL + f""", {_REPORT_SQL},
report AS (SELECT DISTINCT * FROM report_prepared_rows),
new_states AS (
  SELECT DISTINCT {title_case_sql('state')} AS state FROM report WHERE state IS NOT NULL
  EXCEPT SELECT state FROM dim_location),
new_pairs AS (
  SELECT crop, season FROM report WHERE crop IS NOT NULL
  EXCEPT SELECT crop_name, crop_type FROM dim_crop),
locations AS (
  SELECT location_id, state FROM dim_location
  UNION ALL SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location) + row_number() OVER (ORDER BY state), state
  FROM new_states),
crops AS (
  SELECT crop_id, crop_name, crop_type FROM dim_crop
  UNION ALL SELECT (SELECT coalesce(max(crop_id), 0) FROM dim_crop) + row_number() OVER (ORDER BY crop, season NULLS LAST),
                   crop, season
  FROM new_pairs)
SELECT * FROM fact_production
UNION ALL
SELECT l.location_id, c.crop_id, r.crop_year, r.area, r.production, r.fertilizer, r.pesticide, r.annual_rainfall,
       CASE WHEN r.area = 0 THEN NULL ELSE r.production / r.area END
FROM report r
LEFT JOIN locations l ON l.state = {title_case_sql('r.state')}
LEFT JOIN crops c ON c.crop_name = r.crop AND c.crop_type IS NOT DISTINCT FROM r.season"""
