"""Landing: copy a raw table into the raw zone with declared types and unified missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agrilake.schema import CROP_RAW_SCHEMA, check_declared_schema, nan_to_null


def landed_crop_rows(raw: DataFrame) -> DataFrame:
    """Raw crop rows as landed: declared schema checked, headers kept, NaN as NULL.

    Text is left exactly as received (padding, Unicode spaces and case survive).
    """
    return nan_to_null(check_declared_schema(raw, CROP_RAW_SCHEMA))


def land_raw(raw: DataFrame, target: str) -> DataFrame:
    """Write the landed rows to ``target`` as Parquet, replacing an earlier landing, and
    return the landed table read back."""
    landed_crop_rows(raw).write.mode("overwrite").parquet(target)
    return raw.sparkSession.read.parquet(target)
