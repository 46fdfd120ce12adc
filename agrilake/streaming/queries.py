"""Streaming queries: cleaned rows, running totals, unmapped-state alerts.

Each ``start_*`` function starts a query and returns its handle; the caller chooses the
trigger (``available_now`` drains what has landed and stops, otherwise the query keeps
running). Running totals keep their state in the state store and publish a full snapshot
per epoch to ``<sink>/epoch=<id>``; readers take the latest committed epoch. A replayed epoch after a
restart rewrites the same folder, so the snapshots are exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrilake.functions.dates import parse_order_date
from agrilake.functions.text import title_case
from agrilake.operators.cleaning import clean_crop_rows, normalized_crop_rows
from agrilake.operators.sales import normalized_sales
from agrilake.schema import CROP_COLUMNS
from agrilake.sources.storage import is_done, list_entries


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def cleaned_crop_rows(stream: DataFrame) -> DataFrame:
    """Row-local repair of streaming crop rows (normalized headers, NaN as NULL)."""
    return clean_crop_rows(normalized_crop_rows(stream).select(*CROP_COLUMNS))


def start_clean_crop_rows(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned rows to a Parquet sink table."""
    writer = (
        cleaned_crop_rows(stream).writeStream.format("parquet").outputMode("append")
        .option("path", sink).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def spelling_year_totals(stream: DataFrame) -> DataFrame:
    """Running rows, production and area per raw state spelling and crop year. No watermark:
    a late row for any year still updates that year. The state store holds one row per
    spelling and year, and no row is title-cased in the stream."""
    rows = cleaned_crop_rows(stream)
    return (
        rows.where(F.col("state").isNotNull() & F.col("crop_year").isNotNull())
        .groupBy("state", "crop_year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("production").alias("total_production"),
            F.sum("area").alias("total_area"),
        )
    )


def merge_state_spellings(totals: DataFrame) -> DataFrame:
    """Totals per title-cased state and crop year, from totals per raw spelling and year."""
    return (
        totals.withColumn("state", title_case(F.col("state")))
        .groupBy("state", "crop_year")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("total_production").alias("total_production"),
            F.sum("total_area").alias("total_area"),
        )
    )


def start_state_year_totals(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep production and area per title-cased state and crop year; each snapshot merges
    the spellings of a state (a table bounded by spellings x years) before it is written."""
    return start_snapshot(spelling_year_totals(stream), sink, checkpoint, available_now, finish=merge_state_spellings)


def _snapshot_writer(sink: str, finish: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/epoch={epoch_id:012d}")

    return write


def start_snapshot(
    totals: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Publish the complete result of ``totals`` per epoch, passed through ``finish`` if given."""
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(sink, finish))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot written by a totals query.

    Only the folder of the newest committed epoch is read (found by listing the sink), so
    the cost does not grow with the number of epochs kept.
    """
    epochs = sorted(
        name for name, is_dir in list_entries(spark, sink)
        if is_dir and name.startswith("epoch=") and is_done(spark, f"{sink.rstrip('/')}/{name}")
    )
    if not epochs:
        raise FileNotFoundError(f"no committed snapshot in {sink}")
    return spark.read.parquet(f"{sink.rstrip('/')}/{epochs[-1]}")


def parsed_sales(stream: DataFrame) -> DataFrame:
    """Streaming sales rows with the order date parsed into ``_date`` (NULL when unreadable)."""
    return normalized_sales(stream).withColumn("_date", parse_order_date(F.col("order_date")))


def sales_daily_totals(stream: DataFrame) -> DataFrame:
    """Running totals per order day; a row whose id was already seen is ignored.

    Repeated export rows can arrive at any later time, so the ids seen are kept without a
    watermark: the state grows with the number of order lines. On a cluster, run it with
    the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which
    keeps that state on local disk instead of executor memory.
    """
    dated = parsed_sales(stream).where(F.col("_date").isNotNull()).dropDuplicates(["id"])
    return dated.groupBy(F.col("_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def start_sales_quarantine(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows whose order date cannot be read, with their raw text."""
    bad = parsed_sales(stream).where(F.col("_date").isNull()).drop("_date")
    writer = bad.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def unmapped_state_alerts(stream: DataFrame, zones: DataFrame) -> DataFrame:
    """One alert the first time a title-cased state without a zone is seen.

    Repeated raw spellings are dropped first, so only a spelling never seen before is
    title-cased and looked up; a second de-duplication keeps one alert per state when a
    new spelling of an already reported state arrives. Spark broadcasts the zones if they are
    small and shuffles both sides otherwise.
    """
    spellings = stream.select(F.col("State").alias("raw")).where(F.col("raw").isNotNull()).dropDuplicates(["raw"])
    states = spellings.select(title_case(F.col("raw")).alias("state"))
    unmapped = states.join(zones.select("state"), on="state", how="left_anti")
    return unmapped.dropDuplicates(["state"])


def start_alerts(alerts: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = alerts.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
