"""Shared plumbing of the jobs: source reads, the prepared crop table, publishing."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators.cleaning import normalized_crop_rows, prepared_crop_rows
from agrilake.operators.star import Star, write_star
from agrilake.sources.storage import input_fingerprint, input_key, list_entries, mark_done, path_exists, work_dir
from agrilake.sources.tables import read_crop_raw, read_zone_map, table_path


def crop_rows(spark: SparkSession, table_dir: str, with_row_key: bool = False) -> DataFrame:
    """crop_yield_raw with normalized headers and NaN as NULL."""
    return normalized_crop_rows(read_crop_raw(spark, table_dir, with_row_key=with_row_key))


def prepared_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """crop_yield_raw repaired and conformed: the input of the star schema."""
    return prepared_crop_rows(read_crop_raw(spark, table_dir))


def star_folder(spark: SparkSession, table_dir: str) -> str:
    """Where the star built from these exact input files is published.

    The folder is keyed by the inputs' paths, sizes and modification times, so a changed
    input never reads a star built from older data.
    """
    key = input_fingerprint(spark, table_path(table_dir, "crop_yield_raw"), table_path(table_dir, "zone_map"))
    return work_dir(spark, "star", key)


# Marker of a finished build, followed by its folder's name; the latest one counts.
PUBLISHED = "_PUBLISHED-"

# Dimension row counts of published stars, per star folder, measured once per process. A
# folder is keyed by its inputs and a rebuild from them gives the same tables, so the
# counts of a folder never change.
_DIM_ROWS: dict[str, dict[str, int]] = {}


def _sized(star: Star, folder: str) -> Star:
    if folder not in _DIM_ROWS:
        _DIM_ROWS[folder] = star.count_dims()
    return star.with_broadcast_dims(rows=_DIM_ROWS[folder])


def publish_star(spark: SparkSession, table_dir: str) -> Star:
    """Build the star from the source tables, publish its four tables together (replacing an
    earlier build) and return them read back."""
    folder = star_folder(spark, table_dir)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    star = write_star(prepared_rows(spark, table_dir), read_zone_map(spark, table_dir), f"{folder}/{version}")
    # One new marker switches readers to all four tables at once; until then they see the last build.
    mark_done(spark, folder, f"{PUBLISHED}{version}")
    return _sized(star, folder)


def published_tables(spark: SparkSession, folder: str) -> str | None:
    """Folder of the latest finished build of a star, None if there is none."""
    names = [name for name, _ in list_entries(spark, folder)] if path_exists(spark, folder) else []
    versions = [name.removeprefix(PUBLISHED) for name in names if name.startswith(PUBLISHED)]
    return f"{folder}/{max(versions)}" if versions else None


def published_star(spark: SparkSession, table_dir: str) -> Star:
    """The published star of these inputs, built first if there is none yet.

    Reports read the published tables instead of rebuilding the star from raw rows each
    time: the build is a full scan and a de-duplication shuffle, the reports then read a
    few columns of the fact and the small dimensions, which are counted and broadcast.
    """
    folder = star_folder(spark, table_dir)
    tables = published_tables(spark, folder)
    if tables:
        return _sized(Star.read(spark, tables), folder)
    return publish_star(spark, table_dir)


def job_folder(spark: SparkSession, job: str, table_dir: str) -> str:
    """Output folder of one job for one input folder."""
    return work_dir(spark, job, input_key(table_dir))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Reference SQL (DuckDB dialect) stating what the jobs compute, over views named after the
# source tables. The pieces below are shared WITH-clauses that the per-job statements extend.

_SPACE = r"[\s\p{Z}\x{85}\x{0B}]"


def title_case_sql(expr: str) -> str:
    """DuckDB expression: trimmed title case of ``expr``, as ``functions.text.title_case``."""
    stripped = f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    runs = f"regexp_extract_all({stripped}, '\\p{{L}}+|\\P{{L}}+')"
    return f"array_to_string(list_transform({runs}, lambda x: upper(x[1]) || lower(x[2:])), '')"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# crop_yield_raw with normalized headers and NaN as NULL.
CROP_ROWS_SQL = f"""crop_rows AS (
  SELECT Crop AS crop, Crop_Year AS crop_year, Season AS season, State AS state,
         {_nan_null('Area')} AS area, {_nan_null('Production')} AS production,
         {_nan_null('Annual_Rainfall')} AS annual_rainfall, {_nan_null('Fertilizer')} AS fertilizer,
         {_nan_null('Pesticide')} AS pesticide, {_nan_null('Yield')} AS yield
  FROM crop_yield_raw)"""

# The repair rules, judged on the values before repair.
CLEANED_ROWS_SQL = """cleaned_rows AS (
  SELECT crop, crop_year, season, state,
         CASE WHEN area = 0 AND production > 0 THEN NULL ELSE area END AS area,
         CASE WHEN production IS NULL AND area IS NOT NULL AND yield IS NOT NULL THEN area * yield
              ELSE production END AS production,
         annual_rainfall, fertilizer, pesticide,
         CASE WHEN yield IS NULL AND production IS NOT NULL AND area > 0 THEN production / area
              ELSE yield END AS yield
  FROM crop_rows)"""

PREPARED_ROWS_SQL = f"""prepared_rows AS (
  SELECT {title_case_sql('crop')} AS crop, crop_year, {title_case_sql('season')} AS season, state, area,
         production, annual_rainfall, fertilizer, pesticide, yield
  FROM cleaned_rows)"""

STAR_SQL = f"""WITH {CROP_ROWS_SQL},
{CLEANED_ROWS_SQL},
{PREPARED_ROWS_SQL},
distinct_rows AS (SELECT DISTINCT * FROM prepared_rows),
states AS (SELECT DISTINCT {title_case_sql('state')} AS state FROM distinct_rows WHERE state IS NOT NULL),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY s.state) AS BIGINT) AS location_id, s.state, z.zone
  FROM states s LEFT JOIN zone_map z ON z.state = s.state),
crop_pairs AS (SELECT DISTINCT crop, season FROM distinct_rows WHERE crop IS NOT NULL),
dim_crop AS (
  SELECT CAST(row_number() OVER (ORDER BY crop, season NULLS LAST) AS BIGINT) AS crop_id,
         crop AS crop_name, season AS crop_type
  FROM crop_pairs),
dim_year AS (
  SELECT year,
         CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
         CASE WHEN year < 2000 THEN 'Pre-2000 Era' WHEN year < 2010 THEN '2000''s Policy Era'
              WHEN year < 2020 THEN '2010''s Policy Era' ELSE '2020+ Policy Era' END AS policy_era
  FROM (SELECT DISTINCT crop_year AS year FROM distinct_rows WHERE crop_year IS NOT NULL)),
fact_production AS (
  SELECT l.location_id, c.crop_id, d.crop_year AS year, d.area, d.production,
         d.fertilizer AS fertilizer_qty, d.pesticide AS pesticide_qty, d.annual_rainfall,
         CASE WHEN d.area = 0 THEN NULL ELSE d.production / d.area END AS yield
  FROM distinct_rows d
  LEFT JOIN dim_location l ON l.state = {title_case_sql('d.state')}
  LEFT JOIN dim_crop c ON c.crop_name = d.crop AND c.crop_type IS NOT DISTINCT FROM d.season)
"""
