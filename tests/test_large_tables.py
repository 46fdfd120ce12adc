"""Behaviour that shows only with many partitions, folder tables, odd columns or odd cells."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrilake.operators.forecast import extend_sales_forecast
from agrilake.operators.keys import gapless_ids
from agrilake.plans import crop_steps, stream_jobs
from agrilake.sources.storage import work_root
from agrilake.sources.tables import ROW_KEY, read_crop_raw


def test_ids_of_many_partitions_have_no_gaps(spark):
    rows = spark.range(500_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.col("id").alias("other"))
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = gapless_ids(rows, [F.col("name")], "key").agg(F.count("key"), F.countDistinct("key"), F.min("key"), F.max("key"))
        assert tuple(found.first()) == (500_000, 500_000, 1, 500_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


@pytest.fixture
def folder_tables(spark, small_dir, tmp_path):
    """The crop table as a folder partitioned by a copy of the state, beside the zone table."""
    rows = spark.read.parquet(f"{small_dir}/crop_yield_raw.parquet").withColumn("part", F.pmod(F.hash("State"), F.lit(5)))
    rows.coalesce(1).write.partitionBy("part").parquet(f"{tmp_path}/crop_yield_raw.parquet")
    spark.read.parquet(f"{small_dir}/zone_map.parquet").write.parquet(f"{tmp_path}/zone_map.parquet")
    return str(tmp_path)


def test_folder_tables_stream_and_have_a_key_per_row(spark, folder_tables, small_dir):
    streamed, file = (stream_jobs.stream_state_year_totals(spark, d) for d in (folder_tables, small_dir))
    assert streamed.count() == file.count() > 0 and streamed.agg(F.sum("rows")).first() == file.agg(F.sum("rows")).first()
    keyed = read_crop_raw(spark, folder_tables, with_row_key=True)
    assert keyed.select(ROW_KEY).distinct().count() == keyed.count()


def test_columns_are_checked_as_received(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/crop_yield_raw.parquet")
    rows.drop("State").withColumn("Extra One", F.lit(1)).write.parquet(f"{tmp_path}/crop_yield_raw.parquet")
    rows.limit(1).write.parquet(f"{tmp_path}/retail_orders.parquet")
    with pytest.raises(ValueError, match="geography"):
        crop_steps.validate_crop_columns(spark, str(tmp_path))
    names = [r["normalized_name"] for r in crop_steps.normalize_column_names(spark, str(tmp_path)).collect()]
    assert "extra_one" in names


def test_forecast_needs_sales(spark):
    history = spark.sql(
        "SELECT id, date_add(DATE'2020-01-01', CAST(id AS int)) AS order_date, 'x' AS product_name,"
        " CAST(NULL AS double) AS sales, 1L AS quantity, 2020L AS year FROM range(365)"
    )
    with pytest.raises(Exception, match="no sales rows"):
        extend_sales_forecast(history).collect()


def test_outputs_stay_in_the_configured_folder(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
