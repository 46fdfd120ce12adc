"""Arrival order of the crop rows: which rows come after rows of a later crop year.

The source is mostly in year order; a late row carries a year below the highest year of
any row before it in file order. A running maximum over the whole file would run in one
task, so rows are cut into fixed-size blocks of positions: the highest year per block is a
small table whose running maximum gives the highest year before each block, and a window
inside each block (a bounded number of rows, whatever the data) gives the highest year of
the earlier rows of the same block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.operators.keys import gapless_ids
from agrilake.sources.storage import work_root

# Rows per block: large enough that the table of block maxima stays small, small enough
# that one block sorts comfortably in one task.
BLOCK_ROWS = 1 << 20

# Largest number of files whose numbering is shipped whole to every task.
FILE_BROADCAST_MAX = 1_000_000


def late_rows(
    df: DataFrame,
    file_col: str,
    row_col: str,
    year_col: str,
    block_rows: int = BLOCK_ROWS,
    max_broadcast_files: int = FILE_BROADCAST_MAX,
) -> DataFrame:
    """``df`` with ``years_behind``: how far the row's year is below the highest year of
    all earlier rows (files in name order, rows in position order); 0 for a row that is
    not late. Rows without a year keep a NULL ``years_behind`` and raise no maximum. The
    file column is never NULL.

    The files are numbered 1..F in name order first, so the shuffle by block carries a
    file number instead of the file's path; the numbering is broadcast after its rows are
    counted, and past that bound joined by a shuffle.
    """
    work_root(df.sparkSession)
    # One row per file, written once (a reliable checkpoint) so its three uses below read
    # it instead of numbering the files again.
    files = gapless_ids(df.select(file_col).distinct(), [F.col(file_col)], "_file_no").checkpoint()
    if files.count() <= max_broadcast_files:
        files = F.broadcast(files)
    numbered = df.join(files, on=file_col, how="inner")
    rest = [c for c in df.columns if c != file_col]
    blocked = numbered.select("_file_no", *rest).withColumn("_block", F.floor(F.col(row_col) / F.lit(block_rows)))
    block_max = blocked.groupBy("_file_no", "_block").agg(F.max(year_col).alias("_block_max"))
    # One row per block of one file: the running maximum over blocks runs on that table.
    ordered = Window.orderBy("_file_no", "_block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = block_max.select("_file_no", "_block", F.max("_block_max").over(ordered).alias("_before_block"))
    earlier = Window.partitionBy("_file_no", "_block").orderBy(row_col).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_before_row", F.max(year_col).over(earlier))
    joined = within.join(before_block, on=["_file_no", "_block"], how="inner")
    highest_before = F.greatest(F.col("_before_block"), F.col("_before_row"))
    behind = F.when(F.col(year_col).isNull(), None).otherwise(
        F.greatest(F.lit(0), F.coalesce(highest_before - F.col(year_col), F.lit(0)))
    )
    flagged = joined.withColumn("years_behind", behind.cast("long"))
    return flagged.join(files, on="_file_no", how="inner").select(*df.columns, "years_behind")


def late_rows_by_year(df: DataFrame, file_col: str, row_col: str, year_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per year: rows, rows that arrive late, their share, and the largest lag in years."""
    flagged = late_rows(df, file_col, row_col, year_col, block_rows).where(F.col(year_col).isNotNull())
    per_year = flagged.groupBy(year_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("years_behind") > 0).alias("late_rows"),
        F.max("years_behind").alias("max_years_behind"),
    )
    return per_year.select(
        year_col, "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_years_behind"
    )
