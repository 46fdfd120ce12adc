"""Readers of the source tables, stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.schema import CROP_RAW_SCHEMA, SALES_RAW_SCHEMA, ZONE_SCHEMA, check_declared_schema

# Column added by ``read_crop_raw(..., with_row_key=True)``: file path in the table and row position,
# a stable identity for keyed random draws that survives re-execution.
ROW_KEY = "_row_key"


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_crop_raw(spark: SparkSession, table_dir: str, with_row_key: bool = False) -> DataFrame:
    """crop_yield_raw with its raw headers, checked against the declared schema."""
    df = spark.read.parquet(table_path(table_dir, "crop_yield_raw"))
    checked = check_declared_schema(df, CROP_RAW_SCHEMA)
    if with_row_key:
        # File names alone repeat across partition folders.
        in_table = F.substring_index("_metadata.file_path", "/crop_yield_raw.parquet", -1)
        key = F.concat_ws(":", in_table, F.col("_metadata.row_index").cast("string"))
        checked = df.select(*CROP_RAW_SCHEMA.fieldNames(), key.alias(ROW_KEY))
    return checked


def read_crop_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """crop_yield_new_year, the report of the next crop year, with the raw table's columns."""
    return check_declared_schema(spark.read.parquet(table_path(table_dir, "crop_yield_new_year")), CROP_RAW_SCHEMA)


def read_sales_raw(spark: SparkSession, table_dir: str) -> DataFrame:
    """retail_orders, order_date still text."""
    df = spark.read.parquet(table_path(table_dir, "retail_orders"))
    return check_declared_schema(df, SALES_RAW_SCHEMA)


def read_zone_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """State-to-zone lookup."""
    df = spark.read.parquet(table_path(table_dir, "zone_map"))
    return check_declared_schema(df, ZONE_SCHEMA)
