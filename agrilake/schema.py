"""Declared schemas of the source tables and header handling.

Raw crop statistics arrive with spreadsheet headers (``Crop``, ``Crop_Year`` ...). Jobs
normalize them (strip, lower-case, space to ``_``) before any other step, and treat NaN in
a floating column as a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Raw crop table, headers as the source spreadsheet spells them.
CROP_RAW_SCHEMA = StructType(
    [
        StructField("Crop", StringType()),
        StructField("Crop_Year", LongType()),
        StructField("Season", StringType()),
        StructField("State", StringType()),
        StructField("Area", DoubleType()),
        StructField("Production", DoubleType()),
        StructField("Annual_Rainfall", DoubleType()),
        StructField("Fertilizer", DoubleType()),
        StructField("Pesticide", DoubleType()),
        StructField("Yield", DoubleType()),
    ]
)

# Normalized crop columns, in table order.
CROP_COLUMNS = [
    "crop",
    "crop_year",
    "season",
    "state",
    "area",
    "production",
    "annual_rainfall",
    "fertilizer",
    "pesticide",
    "yield",
]

# Raw sales sheet; order_date stays text until it is parsed.
SALES_RAW_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("order_date", StringType()),
        StructField("product_name", StringType()),
        StructField("sales", DoubleType()),
        StructField("quantity", LongType()),
        StructField("year", LongType()),
    ]
)

SALES_COLUMNS = ["id", "order_date", "product_name", "sales", "quantity", "year"]

ZONE_SCHEMA = StructType([StructField("state", StringType()), StructField("zone", StringType())])

# Columns the star-schema build needs by exact name.
STAR_REQUIRED_COLUMNS = ["crop", "season", "state", "crop_year"]


def normalize_name(name: str) -> str:
    """Strip whitespace at both ends, lower-case, and turn each space into ``_``.

    Runs of spaces are not collapsed: ``'A  B'`` becomes ``'a__b'``.
    """
    return name.strip().lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column; NaN means missing here."""
    floating = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floating:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floating})


def check_declared_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Fail if a declared column is missing or has another type; return the declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise ValueError(f"column {field.name!r} is missing; expected {field.dataType.simpleString()}")
        if actual[field.name] != field.dataType:
            raise ValueError(
                f"column {field.name!r} has type {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select(*[F.col(f.name) for f in declared.fields])


# Column roles the star build checks, in the order they are checked.
ROLE_ORDER = ["time", "geography", "crop", "numeric"]
_ROLE_WORDS = {"time": "year", "geography": "state", "crop": "crop"}


def column_roles(df: DataFrame) -> list[tuple[str, list[str]]]:
    """Columns per role: name contains 'year', 'state', 'crop'; or integral/floating type."""
    names = df.columns
    numeric = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and isinstance(f.dataType, (IntegralType, DoubleType, FloatType))
    ]
    return [
        ("time", [c for c in names if "year" in c.lower()]),
        ("geography", [c for c in names if "state" in c.lower()]),
        ("crop", [c for c in names if "crop" in c.lower()]),
        ("numeric", numeric),
    ]


def require_roles(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Raise ``ValueError`` for the first empty role, then for any missing required column."""
    for role, cols in column_roles(df):
        if not cols:
            sought = f"named like {_ROLE_WORDS[role]!r}" if role in _ROLE_WORDS else "of a number type"
            raise ValueError(f"{role} role is empty: no column {sought} in {', '.join(df.columns)}")
    missing = [c for c in (required or STAR_REQUIRED_COLUMNS) if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def col_or_null(df: DataFrame, name: str, dtype) -> Column:
    """The named column, or a typed NULL when the table lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)
