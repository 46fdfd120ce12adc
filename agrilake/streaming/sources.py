"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrilake.schema import CROP_RAW_SCHEMA, SALES_RAW_SCHEMA


def _stream(spark: SparkSession, folder: str, schema, pattern: str, files_per_trigger: int | None) -> DataFrame:
    # The pattern is part of the path, so a match may be a file or a folder of part files.
    # The declared columns are all in the files, so partition folders need no columns of their own.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def crop_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Raw crop rows arriving as Parquet files in ``folder`` (declared schema, raw headers)."""
    return _stream(spark, folder, CROP_RAW_SCHEMA, pattern, files_per_trigger)


def sales_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Raw sales rows arriving as Parquet files in ``folder``."""
    return _stream(spark, folder, SALES_RAW_SCHEMA, pattern, files_per_trigger)
