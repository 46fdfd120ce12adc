"""Analytic reports over the crop star schema, one job per report.

Each report reads the star published for its input tables (built on first use, see
``plans.common.published_star``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrilake.operators import analytics
from agrilake.plans.common import (
    CLEANED_ROWS_SQL,
    CROP_ROWS_SQL,
    PREPARED_ROWS_SQL,
    STAR_SQL,
    prepared_rows,
    published_star,
)


def zone_decade_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Production and area-weighted yield by zone and decade."""
    return analytics.zone_decade_yield(published_star(spark, table_dir))


def crop_panel_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Years without a report inside each crop, season and state series."""
    return analytics.crop_panel_gaps(published_star(spark, table_dir))


def production_by_state_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Production, area and weighted yield per state and year."""
    return analytics.production_by_state_year(published_star(spark, table_dir))


def crop_share_of_state_production(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crop's share of its state's production over all years."""
    return analytics.crop_share_of_state_production(published_star(spark, table_dir))


def yield_yoy_change_by_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted yield per crop and year, with the change from the previous observed year."""
    return analytics.yield_yoy_change_by_crop(published_star(spark, table_dir))


def top_crops_by_zone(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five crops with the largest production in each zone."""
    return analytics.top_crops_by_zone(published_star(spark, table_dir))


def policy_era_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Production, weighted yield and breadth of states and crops per policy era."""
    return analytics.policy_era_summary(published_star(spark, table_dir))


def rainfall_yield_correlation_by_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Correlation of yield with annual rainfall, per crop."""
    return analytics.rainfall_yield_correlation_by_crop(published_star(spark, table_dir))


def input_intensity_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fertilizer and pesticide per unit of area, per state and policy era."""
    return analytics.input_intensity_by_state(published_star(spark, table_dir))


def season_mix_by_zone(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each zone's cropped area per season."""
    return analytics.season_mix_by_zone(published_star(spark, table_dir))


def state_rank_by_yield_per_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """States ranked by weighted yield within each crop and year."""
    return analytics.state_rank_by_yield_per_crop(published_star(spark, table_dir))


def yield_gap_to_best_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each state's weighted yield per crop and year against the best state's."""
    return analytics.yield_gap_to_best_state(published_star(spark, table_dir))


def rainfall_band_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted yield per crop and 500-unit band of annual rainfall."""
    return analytics.rainfall_band_yield(published_star(spark, table_dir))


def cumulative_production_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Running total of each state's production across years."""
    return analytics.cumulative_production_by_state(published_star(spark, table_dir))


def crop_diversity_by_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct crops and crop-season pairs per state and year."""
    return analytics.crop_diversity_by_state(published_star(spark, table_dir))


def production_rollup_zone_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Production by zone and state with subtotals and a grand total."""
    return analytics.production_rollup_zone_state(published_star(spark, table_dir))


def approx_distinct_panel_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct crop, season and state combinations per crop year."""
    return analytics.approx_distinct_panel_keys(prepared_rows(spark, table_dir))


def approx_yield_quantiles_by_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate yield percentiles per crop."""
    return analytics.approx_yield_quantiles_by_crop(published_star(spark, table_dir))


def yield_outliers_by_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact rows whose yield is far from their crop's usual yield."""
    return analytics.yield_outliers_by_crop(published_star(spark, table_dir))


def crop_yield_trend_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Weighted yield per crop and state projected to 2021-2025 from its linear trend."""
    return analytics.crop_yield_trend_forecast(published_star(spark, table_dir))


def reported_vs_computed_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far reported yield departs from production / area, per crop."""
    return analytics.reported_vs_computed_yield(prepared_rows(spark, table_dir))


# Reference SQL (DuckDB) of the reports above, over the views crop_yield_raw and zone_map.

_WEIGHTED = "sum(CASE WHEN yield IS NOT NULL THEN production END) / NULLIF(sum(CASE WHEN yield IS NOT NULL THEN area END), 0)"

ZONE_DECADE_YIELD_SQL = STAR_SQL + f"""
SELECT l.zone, y.decade, count(*) AS fact_rows, sum(production) AS total_production,
       sum(CASE WHEN yield IS NOT NULL THEN area END) AS yield_area,
       {_WEIGHTED} AS weighted_yield
FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_year y USING (year)
WHERE l.zone IS NOT NULL
GROUP BY l.zone, y.decade"""

PRODUCTION_BY_STATE_YEAR_SQL = STAR_SQL + f"""
SELECT l.state, f.year, count(*) AS fact_rows, sum(f.production) AS total_production,
       sum(f.area) AS total_area, {_WEIGHTED} AS weighted_yield
FROM fact_production f JOIN dim_location l USING (location_id)
WHERE f.year IS NOT NULL
GROUP BY l.state, f.year"""

CROP_SHARE_OF_STATE_PRODUCTION_SQL = STAR_SQL + """,
per_crop AS (
  SELECT l.state, c.crop_name, sum(f.production) AS production
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  GROUP BY l.state, c.crop_name)
SELECT state, crop_name, production,
       production / NULLIF(sum(production) OVER (PARTITION BY state), 0) AS share
FROM per_crop"""

YIELD_YOY_CHANGE_BY_CROP_SQL = STAR_SQL + """,
per_year AS (
  SELECT c.crop_name, f.year, sum(f.production) / NULLIF(sum(f.area), 0) AS weighted_yield
  FROM fact_production f JOIN dim_crop c USING (crop_id)
  WHERE f.year IS NOT NULL AND f.yield IS NOT NULL
  GROUP BY c.crop_name, f.year)
SELECT crop_name, year, weighted_yield,
       lag(year) OVER w AS prev_year,
       (weighted_yield / NULLIF(lag(weighted_yield) OVER w, 0) - 1) * 100 AS change_pct
FROM per_year
WINDOW w AS (PARTITION BY crop_name ORDER BY year)"""

TOP_CROPS_BY_ZONE_SQL = STAR_SQL + """,
per_crop AS (
  SELECT l.zone, c.crop_name, sum(f.production) AS production
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  WHERE l.zone IS NOT NULL
  GROUP BY l.zone, c.crop_name
  HAVING sum(f.production) IS NOT NULL),
ranked AS (
  SELECT zone, CAST(row_number() OVER (PARTITION BY zone ORDER BY production DESC, crop_name) AS INTEGER) AS rank,
         crop_name, production
  FROM per_crop)
SELECT zone, rank, crop_name, production FROM ranked WHERE rank <= 5"""

POLICY_ERA_SUMMARY_SQL = STAR_SQL + f"""
SELECT y.policy_era, count(DISTINCT f.year) AS years, count(*) AS fact_rows,
       sum(f.production) AS total_production, {_WEIGHTED} AS weighted_yield,
       count(DISTINCT f.location_id) AS states, count(DISTINCT f.crop_id) AS crops
FROM fact_production f JOIN dim_year y USING (year)
GROUP BY y.policy_era"""

RAINFALL_YIELD_CORRELATION_BY_CROP_SQL = STAR_SQL + """
SELECT c.crop_name, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND var_pop(f.annual_rainfall) > 0 AND var_pop(f.yield) > 0
            THEN corr(f.annual_rainfall, f.yield) END AS correlation
FROM fact_production f JOIN dim_crop c USING (crop_id)
WHERE f.annual_rainfall IS NOT NULL AND f.yield IS NOT NULL
GROUP BY c.crop_name"""

INPUT_INTENSITY_BY_STATE_SQL = STAR_SQL + """
SELECT l.state, y.policy_era,
       sum(f.fertilizer_qty) / NULLIF(sum(CASE WHEN f.fertilizer_qty IS NOT NULL THEN f.area END), 0) AS fertilizer_per_area,
       sum(f.pesticide_qty) / NULLIF(sum(CASE WHEN f.pesticide_qty IS NOT NULL THEN f.area END), 0) AS pesticide_per_area
FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_year y USING (year)
WHERE f.area > 0
GROUP BY l.state, y.policy_era"""

SEASON_MIX_BY_ZONE_SQL = STAR_SQL + """,
per_season AS (
  SELECT l.zone, c.crop_type AS season, sum(f.area) AS area
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  WHERE f.area IS NOT NULL AND l.zone IS NOT NULL
  GROUP BY l.zone, c.crop_type)
SELECT zone, season, area, area / NULLIF(sum(area) OVER (PARTITION BY zone), 0) AS share
FROM per_season"""

STATE_RANK_BY_YIELD_PER_CROP_SQL = STAR_SQL + """,
per_state AS (
  SELECT c.crop_name, f.year, l.state, sum(f.production) / sum(f.area) AS weighted_yield
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  WHERE f.year IS NOT NULL AND f.yield IS NOT NULL
  GROUP BY c.crop_name, f.year, l.state
  HAVING sum(f.area) <> 0)
SELECT crop_name, year, state, weighted_yield,
       CAST(dense_rank() OVER (PARTITION BY crop_name, year ORDER BY weighted_yield DESC) AS INTEGER) AS rank
FROM per_state"""

YIELD_GAP_TO_BEST_STATE_SQL = STAR_SQL + """,
per_state AS (
  SELECT c.crop_name, f.year, l.state, sum(f.production) / sum(f.area) AS weighted_yield
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  WHERE f.year IS NOT NULL AND f.yield IS NOT NULL
  GROUP BY c.crop_name, f.year, l.state
  HAVING sum(f.area) <> 0),
with_best AS (SELECT *, max(weighted_yield) OVER (PARTITION BY crop_name, year) AS best_yield FROM per_state)
SELECT crop_name, year, state, weighted_yield, best_yield, weighted_yield / NULLIF(best_yield, 0) AS yield_ratio
FROM with_best"""

RAINFALL_BAND_YIELD_SQL = STAR_SQL + """
SELECT c.crop_name, CAST(floor(f.annual_rainfall / 500.0) * 500.0 AS DOUBLE) AS rainfall_band, count(*) AS fact_rows,
       sum(f.production) / sum(f.area) AS weighted_yield
FROM fact_production f JOIN dim_crop c USING (crop_id)
WHERE f.yield IS NOT NULL AND f.annual_rainfall IS NOT NULL
GROUP BY 1, 2
HAVING sum(f.area) <> 0"""

CUMULATIVE_PRODUCTION_BY_STATE_SQL = STAR_SQL + """,
per_year AS (
  SELECT l.state, f.year, coalesce(sum(f.production), 0) AS production
  FROM fact_production f JOIN dim_location l USING (location_id)
  WHERE f.year IS NOT NULL
  GROUP BY l.state, f.year)
SELECT state, year, production,
       sum(production) OVER (PARTITION BY state ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_production
FROM per_year"""

CROP_DIVERSITY_BY_STATE_SQL = STAR_SQL + """
SELECT l.state, f.year, count(DISTINCT c.crop_name) AS crops, count(DISTINCT f.crop_id) AS crop_seasons
FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
WHERE f.year IS NOT NULL
GROUP BY l.state, f.year"""

PRODUCTION_ROLLUP_ZONE_STATE_SQL = STAR_SQL + """
SELECT CASE grouping(l.zone, l.state) WHEN 0 THEN 'state' WHEN 1 THEN 'zone' ELSE 'total' END AS level,
       l.zone, l.state, count(*) AS fact_rows, sum(f.production) AS total_production
FROM fact_production f JOIN dim_location l USING (location_id)
GROUP BY ROLLUP (l.zone, l.state)"""

CROP_YIELD_TREND_FORECAST_SQL = STAR_SQL + """,
points AS (
  SELECT c.crop_name, l.state, f.year, sum(f.production) / sum(f.area) AS w
  FROM fact_production f JOIN dim_location l USING (location_id) JOIN dim_crop c USING (crop_id)
  WHERE f.year IS NOT NULL AND f.yield IS NOT NULL
  GROUP BY c.crop_name, l.state, f.year
  HAVING sum(f.area) <> 0),
fits AS (
  SELECT crop_name, state, count(*) AS n_years, regr_slope(w, year) AS slope, regr_intercept(w, year) AS icpt
  FROM points GROUP BY crop_name, state HAVING count(*) >= 2)
SELECT crop_name, state, CAST(y.year AS BIGINT) AS year, n_years, icpt + slope * y.year AS predicted_yield
FROM fits CROSS JOIN (SELECT range AS year FROM range(2021, 2026)) y"""

REPORTED_VS_COMPUTED_YIELD_SQL = f"""WITH {CROP_ROWS_SQL},
{CLEANED_ROWS_SQL},
{PREPARED_ROWS_SQL},
ratios AS (
  SELECT crop, yield / (production / area) AS r FROM prepared_rows
  WHERE crop IS NOT NULL AND yield IS NOT NULL AND production IS NOT NULL AND area IS NOT NULL
    AND area > 0 AND production <> 0)
SELECT crop, count(*) AS rows_compared, count(*) FILTER (WHERE abs(r - 1) <= 0.01) AS rows_agreeing,
       quantile_disc(r, 0.5) AS median_ratio
FROM ratios GROUP BY crop"""

CROP_PANEL_GAPS_SQL = STAR_SQL + """, reported AS (
  SELECT DISTINCT crop_id, location_id, year FROM fact_production
  WHERE crop_id IS NOT NULL AND location_id IS NOT NULL AND year IS NOT NULL),
followed AS (
  SELECT *, lead(year) OVER (PARTITION BY crop_id, location_id ORDER BY year) AS next FROM reported)
SELECT crop_name, crop_type AS season, state, year + 1 AS first_missing, next - 1 AS last_missing,
       next - year - 1 AS missing_years
FROM followed JOIN dim_crop USING (crop_id) JOIN dim_location USING (location_id) WHERE next > year + 1"""
