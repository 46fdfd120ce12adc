"""The steps of the crop chain as jobs: land, extend, publish by year, clean, conform,
profile and model the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from agrilake.operators import arrival, cleaning, star as star_ops
from agrilake.operators.synthesis import CROP_NOISE, extend_years, synthetic_years
from agrilake.plans.common import (
    CLEANED_ROWS_SQL,
    CROP_ROWS_SQL,
    STAR_SQL,
    crop_rows,
    job_folder,
    publish,
    publish_star,
    published_star,
    star_folder,
    title_case_sql,
)
from agrilake.schema import CROP_COLUMNS, CROP_RAW_SCHEMA, column_roles, normalize_columns, normalize_name, require_roles
from agrilake.sources.csv_io import read_csv, write_csv
from agrilake.sources.landing import land_raw, landed_crop_rows
from agrilake.sources.tables import ROW_KEY, read_crop_raw, read_zone_map, table_path
from agrilake.sources.yearly import read_all_years, write_by_year

# Seed of the synthetic crop years; a fixed seed repeats the same rows.
EXTEND_SEED = 2020


def land_raw_crop_yield(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land crop_yield_raw in the raw zone: declared types checked, headers kept, NaN as NULL."""
    target = f"{job_folder(spark, 'raw_zone', table_dir)}/crop_yield_data"
    return land_raw(read_crop_raw(spark, table_dir), target)


def crop_head_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The first five landed rows in (year, crop, season, state, measures) order."""
    landed = landed_crop_rows(read_crop_raw(spark, table_dir))
    order = ["Crop_Year", "Crop", "Season", "State", "Area", "Production", "Annual_Rainfall", "Fertilizer",
             "Pesticide", "Yield"]
    return cleaning.head_rows(landed, order, 5)


def extend_crop_years(spark: SparkSession, table_dir: str, seed: int = EXTEND_SEED) -> DataFrame:
    """Append synthetic 2021-2025 rows derived from the 2020 rows; write the whole table and
    one dataset per year, and return the whole table."""
    folder = job_folder(spark, "extended", table_dir)
    extended = extend_years(crop_rows(spark, table_dir, with_row_key=True), ROW_KEY, seed)
    whole = publish(extended, f"{folder}/crop_yield")
    write_by_year(whole, f"{folder}/by_year")
    return whole


def write_crop_yield_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish the crop table as one dataset per crop year and return all years read back."""
    target = f"{job_folder(spark, 'by_year', table_dir)}/crop_yield"
    write_by_year(crop_rows(spark, table_dir), target)
    return read_all_years(spark, target).select(*CROP_COLUMNS)


def cleaned_with_profile(rows: DataFrame, target: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the repaired rows to ``target`` and count NULLs per column during the same pass."""
    cleaned = cleaning.clean_crop_rows(rows.select(*CROP_COLUMNS))
    nulls = Observation("crop_nulls")
    observed = cleaned.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in CROP_COLUMNS])
    observed.write.mode("overwrite").parquet(target)
    return rows.sparkSession.read.parquet(target), {c: int(v) for c, v in nulls.get.items()}


def clean_crop_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repair crop rows, write them and their NULL profile, and return the cleaned rows."""
    folder = job_folder(spark, "cleaned", table_dir)
    cleaned, profile = cleaned_with_profile(crop_rows(spark, table_dir), f"{folder}/crop_yield")
    schema = StructType([StructField("column_name", StringType()), StructField("null_count", LongType())])
    spark.createDataFrame(list(profile.items()), schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/null_profile"
    )
    return cleaned


def crop_null_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """NULLs per column after cleaning."""
    return cleaning.null_profile(cleaning.clean_crop_rows(crop_rows(spark, table_dir).select(*CROP_COLUMNS)))


def conform_crop_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crop and season labels in trimmed title case."""
    return cleaning.conform_labels(crop_rows(spark, table_dir).select(*CROP_COLUMNS))


def crop_label_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw spellings of crop and season with their conformed label and row counts."""
    return cleaning.label_variants(crop_rows(spark, table_dir))


def repair_rule_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows each repair rule changes."""
    return cleaning.repair_rule_counts(crop_rows(spark, table_dir))


def dedup_crop_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per distinct full crop row."""
    return cleaning.dedup_rows(crop_rows(spark, table_dir).select(*CROP_COLUMNS))


def duplicate_row_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crop rows occurring more than once, with their number of copies."""
    return cleaning.duplicate_rows(crop_rows(spark, table_dir).select(*CROP_COLUMNS))


def missing_measure_rate_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of rows missing area, production and yield per crop year."""
    return cleaning.missing_measure_rates(crop_rows(spark, table_dir))


def late_crop_rows_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crop year: rows, rows arriving after a row of a later year in file order, their
    share and the largest lag in years, to measure reporting delay."""
    read_crop_raw(spark, table_dir)  # schema check
    raw = spark.read.parquet(table_path(table_dir, "crop_yield_raw"))
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
        F.col("Crop_Year").alias("crop_year"),
    )
    return arrival.late_rows_by_year(rows, "file_path", "row_index", "crop_year")


def received_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """crop_yield_raw with the columns its files have, names normalized, before any check of their types."""
    return normalize_columns(spark.read.parquet(table_path(table_dir, "crop_yield_raw")))


def validate_crop_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns per role (time, geography, crop, numeric); fails on an empty role or a missing
    required column."""
    rows = require_roles(received_columns(spark, table_dir))
    schema = StructType([StructField("role", StringType()), StructField("columns", ArrayType(StringType()))])
    return spark.createDataFrame(column_roles(rows), schema)


def normalize_column_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw header to normalized name, per table and position, as the files have them."""
    tables = {name: spark.read.parquet(table_path(table_dir, name)) for name in ("crop_yield_raw", "retail_orders")}
    rows = [
        (table, pos, name, normalize_name(name))
        for table, df in tables.items()
        for pos, name in enumerate(df.columns, start=1)
    ]
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("position", IntegerType()),
            StructField("raw_name", StringType()),
            StructField("normalized_name", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def crop_csv_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the landed crop table as headed CSV and read it back with the declared schema."""
    target = f"{job_folder(spark, 'csv', table_dir)}/crop_yield_raw"
    write_csv(landed_crop_rows(read_crop_raw(spark, table_dir)), target)
    return read_csv(spark, target, CROP_RAW_SCHEMA)


def synthetic_vs_base_check(spark: SparkSession, table_dir: str, seed: int = EXTEND_SEED) -> DataFrame:
    """Relative deviation of each noised column from its (trended) base value, per target year,
    and how many synthetic rows keep production = area * yield."""
    rows = crop_rows(spark, table_dir, with_row_key=True)
    pairs = synthetic_years(rows, ROW_KEY, seed, keep_base=True)
    stacked = pairs.select(
        "crop_year", "area", "production", "yield",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s.column).alias("column_name"),
                        F.col(s.column).alias("value"),
                        F.col(f"base_{s.column}").alias("base"),
                    )
                    for s in CROP_NOISE
                ]
            )
        ).alias("c"),
    )
    has_base = F.col("c.base").isNotNull() & (F.col("c.base") > 0)
    rel = (F.col("c.value") - F.col("c.base")) / F.col("c.base")
    product = F.col("area") * F.col("yield")
    identity = (
        F.col("area").isNotNull() & F.col("yield").isNotNull()
        & (F.abs(F.col("production") - product) <= F.lit(1e-9) * F.abs(product))
    )
    return stacked.groupBy(F.col("crop_year").alias("year"), F.col("c.column_name").alias("column_name")).agg(
        F.count_if(has_base).alias("pairs"),
        F.sqrt(F.avg(F.when(has_base, rel * rel))).alias("rel_dev"),
        F.count_if(identity).alias("prod_identity_rows"),
    )


def build_dim_location(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published location dimension (the star is built and written on first use)."""
    return published_star(spark, table_dir).dim_location


def build_dim_crop(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published crop dimension."""
    return published_star(spark, table_dir).dim_crop


def build_dim_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published year dimension."""
    return published_star(spark, table_dir).dim_year


def build_fact_production(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published production fact, with its missing-key audit written beside it."""
    fact = published_star(spark, table_dir).fact_production
    audit = f"{star_folder(spark, table_dir)}/audit/missing_key_audit"
    star_ops.missing_key_audit(fact).write.mode("overwrite").parquet(audit)
    return fact


def fact_missing_key_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact rows lacking a location key, a crop key or a year."""
    return star_ops.missing_key_audit(published_star(spark, table_dir).fact_production)


def reconcile_star_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and production of the published fact against the raw table, per crop year."""
    source = cleaning.source_balance(crop_rows(spark, table_dir))
    return star_ops.reconcile_by_year(source, published_star(spark, table_dir).fact_production)


def unmapped_states(spark: SparkSession, table_dir: str) -> DataFrame:
    """Normalized states without a zone."""
    return star_ops.unmapped_states(crop_rows(spark, table_dir), read_zone_map(spark, table_dir))


def model_star(spark: SparkSession, prepared: DataFrame, zones: DataFrame, folder: str, audit_folder: str) -> DataFrame:
    """Build and publish the four star tables under ``folder`` with their audits under
    ``audit_folder``; return the published fact."""
    published = star_ops.write_star(prepared, zones, folder)
    star_ops.unmapped_states(prepared, zones).write.mode("overwrite").parquet(f"{audit_folder}/unmapped_states")
    star_ops.missing_key_audit(published.fact_production).write.mode("overwrite").parquet(
        f"{audit_folder}/missing_key_audit"
    )
    return published.fact_production


def model_crop_star(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the star from the cleaned, conformed crop table, publish its four tables together
    with the audits (states without a zone, missing fact keys), and return the fact."""
    require_roles(received_columns(spark, table_dir))
    star = publish_star(spark, table_dir)
    audit = f"{star_folder(spark, table_dir)}/audit"
    star_ops.unmapped_states(crop_rows(spark, table_dir), read_zone_map(spark, table_dir)).write.mode(
        "overwrite"
    ).parquet(f"{audit}/unmapped_states")
    star_ops.missing_key_audit(star.fact_production).write.mode("overwrite").parquet(f"{audit}/missing_key_audit")
    return star.fact_production


# Reference SQL (DuckDB) of the steps above, over the views crop_yield_raw and zone_map.

_CROP_COLUMN_LIST = "crop, crop_year, season, state, area, production, annual_rainfall, fertilizer, pesticide, yield"

LAND_RAW_CROP_YIELD_SQL = """SELECT Crop, Crop_Year, Season, State,
  CASE WHEN isnan(Area) THEN NULL ELSE Area END AS Area,
  CASE WHEN isnan(Production) THEN NULL ELSE Production END AS Production,
  CASE WHEN isnan(Annual_Rainfall) THEN NULL ELSE Annual_Rainfall END AS Annual_Rainfall,
  CASE WHEN isnan(Fertilizer) THEN NULL ELSE Fertilizer END AS Fertilizer,
  CASE WHEN isnan(Pesticide) THEN NULL ELSE Pesticide END AS Pesticide,
  CASE WHEN isnan(Yield) THEN NULL ELSE Yield END AS Yield
FROM crop_yield_raw"""

CROP_HEAD_ROWS_SQL = f"""SELECT * FROM ({LAND_RAW_CROP_YIELD_SQL})
ORDER BY Crop_Year NULLS LAST, Crop NULLS LAST, Season NULLS LAST, State NULLS LAST, Area NULLS LAST,
         Production NULLS LAST, Annual_Rainfall NULLS LAST, Fertilizer NULLS LAST, Pesticide NULLS LAST,
         Yield NULLS LAST
LIMIT 5"""

WRITE_CROP_YIELD_BY_YEAR_SQL = f"""WITH {CROP_ROWS_SQL}
SELECT {_CROP_COLUMN_LIST} FROM crop_rows WHERE crop_year IS NOT NULL"""

CLEAN_CROP_DATA_SQL = f"""WITH {CROP_ROWS_SQL},
{CLEANED_ROWS_SQL}
SELECT {_CROP_COLUMN_LIST} FROM cleaned_rows"""

CROP_NULL_PROFILE_SQL = f"""WITH {CROP_ROWS_SQL},
{CLEANED_ROWS_SQL}
UNPIVOT (
  SELECT count(*) FILTER (WHERE crop IS NULL) AS crop, count(*) FILTER (WHERE crop_year IS NULL) AS crop_year,
         count(*) FILTER (WHERE season IS NULL) AS season, count(*) FILTER (WHERE state IS NULL) AS state,
         count(*) FILTER (WHERE area IS NULL) AS area, count(*) FILTER (WHERE production IS NULL) AS production,
         count(*) FILTER (WHERE annual_rainfall IS NULL) AS annual_rainfall,
         count(*) FILTER (WHERE fertilizer IS NULL) AS fertilizer,
         count(*) FILTER (WHERE pesticide IS NULL) AS pesticide, count(*) FILTER (WHERE yield IS NULL) AS yield
  FROM cleaned_rows)
ON {_CROP_COLUMN_LIST} INTO NAME column_name VALUE null_count"""

CONFORM_CROP_LABELS_SQL = f"""WITH {CROP_ROWS_SQL}
SELECT {title_case_sql('crop')} AS crop, crop_year, {title_case_sql('season')} AS season, state, area, production,
       annual_rainfall, fertilizer, pesticide, yield
FROM crop_rows"""

CROP_LABEL_VARIANTS_SQL = f"""WITH {CROP_ROWS_SQL},
stacked AS (
  SELECT 'crop' AS column_name, crop AS raw_value FROM crop_rows
  UNION ALL SELECT 'season', season FROM crop_rows)
SELECT column_name, {title_case_sql('raw_value')} AS conformed, raw_value, count(*) AS rows
FROM stacked WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value"""

REPAIR_RULE_COUNTS_SQL = f"""WITH {CROP_ROWS_SQL}
UNPIVOT (
  SELECT count(*) FILTER (WHERE production IS NULL AND area IS NOT NULL AND yield IS NOT NULL) AS impute_production,
         count(*) FILTER (WHERE yield IS NULL AND production IS NOT NULL AND area > 0) AS impute_yield,
         count(*) FILTER (WHERE area = 0 AND production > 0) AS null_suspicious_area
  FROM crop_rows)
ON impute_production, impute_yield, null_suspicious_area INTO NAME rule VALUE rows_changed"""

DEDUP_CROP_ROWS_SQL = f"""WITH {CROP_ROWS_SQL}
SELECT DISTINCT {_CROP_COLUMN_LIST} FROM crop_rows"""

DUPLICATE_ROW_REPORT_SQL = f"""WITH {CROP_ROWS_SQL}
SELECT {_CROP_COLUMN_LIST}, count(*) AS copies FROM crop_rows
GROUP BY {_CROP_COLUMN_LIST} HAVING count(*) > 1"""

MISSING_MEASURE_RATE_BY_YEAR_SQL = f"""WITH {CROP_ROWS_SQL}
SELECT crop_year, count(*) AS rows,
       avg(CASE WHEN area IS NULL THEN 1.0 ELSE 0.0 END) AS area_missing,
       avg(CASE WHEN production IS NULL THEN 1.0 ELSE 0.0 END) AS production_missing,
       avg(CASE WHEN yield IS NULL THEN 1.0 ELSE 0.0 END) AS yield_missing
FROM crop_rows GROUP BY crop_year"""

CROP_CSV_ROUND_TRIP_SQL = LAND_RAW_CROP_YIELD_SQL

BUILD_DIM_LOCATION_SQL = STAR_SQL + "SELECT location_id, state, zone FROM dim_location"
BUILD_DIM_CROP_SQL = STAR_SQL + "SELECT crop_id, crop_name, crop_type FROM dim_crop"
BUILD_DIM_YEAR_SQL = STAR_SQL + "SELECT year, decade, policy_era FROM dim_year"
BUILD_FACT_PRODUCTION_SQL = STAR_SQL + "SELECT * FROM fact_production"
MODEL_CROP_STAR_SQL = BUILD_FACT_PRODUCTION_SQL

FACT_MISSING_KEY_AUDIT_SQL = STAR_SQL + """
SELECT count(*) FILTER (WHERE location_id IS NULL) AS missing_location_id,
       count(*) FILTER (WHERE crop_id IS NULL) AS missing_crop_id,
       count(*) FILTER (WHERE year IS NULL) AS missing_year
FROM fact_production"""

RECONCILE_STAR_BY_YEAR_SQL = STAR_SQL + """, received AS (
  SELECT crop_year AS year, count(*) AS source_rows, coalesce(sum(production), 0) AS source_production,
         coalesce(sum(area * yield) FILTER (WHERE production IS NULL), 0) AS imputed_production
  FROM crop_rows GROUP BY ALL),
copies AS (SELECT *, count(*) - 1 AS n FROM prepared_rows GROUP BY ALL),
repeated AS (
  SELECT crop_year AS year, sum(n) AS repeated_rows, coalesce(sum(n * production), 0) AS repeated_production
  FROM copies GROUP BY ALL),
held AS (
  SELECT year, count(*) AS fact_rows, coalesce(sum(production), 0) AS fact_production
  FROM fact_production GROUP BY ALL)
SELECT s.year, source_rows, CAST(repeated_rows AS BIGINT) AS repeated_rows, fact_rows, source_production,
       imputed_production, repeated_production, fact_production, true AS balanced
FROM received s JOIN repeated r ON r.year IS NOT DISTINCT FROM s.year
JOIN held h ON h.year IS NOT DISTINCT FROM s.year"""

UNMAPPED_STATES_SQL = f"""SELECT DISTINCT {title_case_sql('State')} AS state FROM crop_yield_raw
WHERE State IS NOT NULL AND {title_case_sql('State')} NOT IN (SELECT state FROM zone_map)"""

NORMALIZE_COLUMN_NAMES_SQL = """SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name AS raw_name,
       replace(lower(trim(column_name)), ' ', '_') AS normalized_name
FROM duckdb_columns() WHERE table_name IN ('crop_yield_raw', 'retail_orders')"""
