"""Streaming jobs fed file by file, stopped and restarted from their checkpoints."""

from __future__ import annotations

from pyspark.sql import functions as F

from agrilake.operators.cleaning import clean_crop_rows, normalized_crop_rows
from agrilake.operators.sales import clean_sales_history, daily_totals
from agrilake.schema import CROP_COLUMNS
from agrilake.sources.tables import read_crop_raw, read_sales_raw
from agrilake.streaming import queries
from agrilake.streaming.sources import crop_stream, sales_stream
from tests.compare import assert_same_rows


def _land_in_two_files(df, folder, split_col):
    lo, hi = df.agg(F.min(split_col), F.max(split_col)).first()
    middle = (lo + hi) // 2
    first = df.where(F.col(split_col) <= middle)
    second = df.where((F.col(split_col) > middle) | F.col(split_col).isNull())
    return first, second, folder


def test_clean_rows_resume_exactly_once(spark, odd_dir, tmp_path):
    raw = read_crop_raw(spark, odd_dir)
    first, second, landing = _land_in_two_files(raw, str(tmp_path / "landing"), "Crop_Year")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    first.write.mode("append").parquet(landing)
    queries.start_clean_crop_rows(crop_stream(spark, landing), sink, checkpoint).awaitTermination()
    second.write.mode("append").parquet(landing)
    queries.start_clean_crop_rows(crop_stream(spark, landing), sink, checkpoint).awaitTermination()
    queries.start_clean_crop_rows(crop_stream(spark, landing), sink, checkpoint).awaitTermination()
    expected = clean_crop_rows(normalized_crop_rows(raw).select(*CROP_COLUMNS))
    assert_same_rows([tuple(r) for r in spark.read.parquet(sink).collect()], [tuple(r) for r in expected.collect()])


def test_state_year_totals_take_late_rows(spark, odd_dir, tmp_path):
    raw = read_crop_raw(spark, odd_dir)
    first, second, landing = _land_in_two_files(raw, str(tmp_path / "landing"), "Crop_Year")
    sink, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    # Late rows: the second file holds the older years.
    second.write.mode("append").parquet(landing)
    queries.start_state_year_totals(crop_stream(spark, landing), sink, checkpoint).awaitTermination()
    first.write.mode("append").parquet(landing)
    queries.start_state_year_totals(crop_stream(spark, landing), sink, checkpoint).awaitTermination()
    got = queries.read_latest_snapshot(spark, sink)
    from agrilake.functions.text import title_case

    batch = (
        clean_crop_rows(normalized_crop_rows(raw).select(*CROP_COLUMNS))
        .withColumn("state", title_case("state"))
        .where(F.col("state").isNotNull() & F.col("crop_year").isNotNull())
        .groupBy("state", "crop_year")
        .agg(F.count(F.lit(1)), F.sum("production"), F.sum("area"))
    )
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_sales_totals_ignore_seen_ids(spark, odd_dir, tmp_path):
    raw = read_sales_raw(spark, odd_dir)
    first, second, landing = _land_in_two_files(raw, str(tmp_path / "landing"), "id")
    sink, checkpoint = str(tmp_path / "totals"), str(tmp_path / "checkpoint")
    first.write.mode("append").parquet(landing)
    # A repeated export of the first file's rows arrives again with the second file.
    first.limit(50).write.mode("append").parquet(landing)
    queries.start_snapshot(queries.sales_daily_totals(sales_stream(spark, landing)), sink, checkpoint).awaitTermination()
    second.write.mode("append").parquet(landing)
    first.limit(50).write.mode("append").parquet(landing)
    queries.start_snapshot(queries.sales_daily_totals(sales_stream(spark, landing)), sink, checkpoint).awaitTermination()
    expected = daily_totals(clean_sales_history(raw))
    got = queries.read_latest_snapshot(spark, sink)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_alerts_once_per_state(spark, odd_dir, tmp_path):
    from agrilake.operators.star import unmapped_states
    from agrilake.sources.tables import read_zone_map

    raw = read_crop_raw(spark, odd_dir)
    zones = read_zone_map(spark, odd_dir)
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    for _ in range(2):
        raw.write.mode("append").parquet(landing)
        queries.start_alerts(queries.unmapped_state_alerts(crop_stream(spark, landing), zones), sink,
                             checkpoint).awaitTermination()
    got = sorted(r.state for r in spark.read.parquet(sink).collect())
    expected = sorted(r.state for r in unmapped_states(normalized_crop_rows(raw), zones).collect())
    assert got == expected and len(got) == len(set(got))


def test_new_spelling_of_reported_state_raises_no_second_alert(spark, tmp_path):
    from agrilake.schema import CROP_RAW_SCHEMA

    def rows(*states):
        return spark.createDataFrame([("Rice", 2000, "Kharif", s, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for s in states],
                                     CROP_RAW_SCHEMA)

    zones = spark.createDataFrame([("Goa", "West")], "state string, zone string")
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "checkpoint")
    for batch in (rows("atlantis", "Goa", None), rows(" ATLANTIS ", "goa", "Lemuria", "atlantis")):
        batch.write.mode("append").parquet(landing)
        queries.start_alerts(queries.unmapped_state_alerts(crop_stream(spark, landing), zones), sink,
                             checkpoint).awaitTermination()
    assert sorted(r.state for r in spark.read.parquet(sink).collect()) == ["Atlantis", "Lemuria"]
