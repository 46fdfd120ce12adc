"""Reading the corpus tables, and numbering rows within a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, on any file system Spark reads."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


# Hash buckets a key is split into before its rows are ordered.
RANK_BUCKETS = 1024


def rank_within(rows: DataFrame, keys: list[str], order: list[Column], seed: int, name: str) -> DataFrame:
    """Add ``name``: a seeded random but repeatable 0-based rank of each row among those equal in ``keys``.

    A key that holds a large share of the rows is split into hash buckets, each ordered on
    its own; the buckets' counts then turn positions in a bucket into ranks in the key. Rows
    equal in ``order`` get distinct ranks in no fixed order. Keys must not be null.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(RANK_BUCKETS)))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, "_bucket").orderBy(F.xxhash64(F.lit(seed + 1), *order), *order)
    placed = bucketed.withColumn("_at", F.row_number().over(within) - 1)
    ranked = placed.join(offsets, [*keys, "_bucket"]).withColumn(name, F.col("_before") + F.col("_at"))
    return ranked.drop("_bucket", "_before", "_at")
