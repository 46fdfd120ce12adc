"""The sales sheet: date parsing, de-duplication, quarantine, audits and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.dates import order_date_format, parse_order_date
from agrilake.schema import SALES_COLUMNS, normalize_columns


def normalized_sales(raw: DataFrame) -> DataFrame:
    """Sales rows with normalized headers, order_date still text."""
    return normalize_columns(raw).select(*SALES_COLUMNS)


def split_sales_history(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean history, quarantine).

    Exact repeated rows collapse to one (partial aggregation first, so a large group of
    copies shrinks before the shuffle). Rows whose order date parses keep it as a date;
    the others go to the quarantine with their raw text.
    """
    distinct = normalized_sales(raw).dropDuplicates()
    parsed = distinct.withColumn("_date", parse_order_date(F.col("order_date")))
    clean = parsed.where(F.col("_date").isNotNull()).select(
        "id", F.col("_date").alias("order_date"), "product_name", "sales", "quantity", "year"
    )
    quarantine = parsed.where(F.col("_date").isNull()).drop("_date")
    return clean, quarantine


def clean_sales_history(raw: DataFrame) -> DataFrame:
    return split_sales_history(raw)[0]


def date_format_profile(raw: DataFrame) -> DataFrame:
    """Rows per order-date format class."""
    sales = normalized_sales(raw)
    return sales.groupBy(order_date_format(F.col("order_date")).alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def history_integrity(raw: DataFrame) -> DataFrame:
    """One audit row: rows, ids on more than one row, year disagreeing with the date, missing
    and negative sales, and the highest id.

    One shuffle on id with map-side partial counts, then a global aggregate of per-id rows.
    """
    sales = normalized_sales(raw).withColumn("_date", parse_order_date(F.col("order_date")))
    mismatch = F.col("_date").isNotNull() & F.col("year").isNotNull() & (F.col("year") != F.year("_date"))
    per_id = sales.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(mismatch).alias("mismatch"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("sales") < 0).alias("negative_sales"),
    )
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.coalesce(F.sum("mismatch"), F.lit(0)).cast("long").alias("year_mismatch"),
        F.coalesce(F.sum("null_sales"), F.lit(0)).cast("long").alias("null_sales"),
        F.coalesce(F.sum("negative_sales"), F.lit(0)).cast("long").alias("negative_sales"),
        F.max("id").cast("long").alias("max_id"),
    )


def daily_totals(history: DataFrame) -> DataFrame:
    """Per order day: order lines, total sales (returns negative) and units."""
    return history.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    )


def monthly_by_product(history: DataFrame) -> DataFrame:
    """Per month and product: sales, units, order lines and the product's share of the month.

    The share divides by a window sum over the month, on already aggregated rows.
    """
    monthly = history.groupBy(F.trunc("order_date", "month").alias("month"), "product_name").agg(
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
    )
    month_total = F.sum("total_sales").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.try_divide(F.col("total_sales"), month_total))


def return_rate_by_product(history: DataFrame) -> DataFrame:
    """Per month and product: order lines, lines that are returns (negative sales), their
    share of the lines, the value returned and the value sold (0 when there is none)."""
    monthly = history.groupBy(F.trunc("order_date", "month").alias("month"), "product_name").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_if(F.col("sales") < 0).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("sales") < 0, -F.col("sales"))), F.lit(0.0)).alias("returned_value"),
        F.coalesce(F.sum(F.when(F.col("sales") > 0, F.col("sales"))), F.lit(0.0)).alias("sold_value"),
    )
    return monthly.select(
        "month", "product_name", "order_lines", "return_lines",
        (F.col("return_lines") / F.col("order_lines")).alias("return_share"), "returned_value", "sold_value",
    )


def tail_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the highest id, in ascending id order; repeats count separately."""
    sales = normalized_sales(raw)
    return sales.orderBy(F.col("id").desc()).limit(n).orderBy("id")
