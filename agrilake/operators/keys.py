"""Order-based numbering that scales: gapless surrogate keys and per-group positions.

``row_number()`` over a window without ``partitionBy`` moves every row to one task. Here
the rows are instead range-partitioned and sorted by the ordering columns, so a group that
holds a large share of the rows is split over many tasks. Each task then knows the
position of a row inside its partition (from ``monotonically_increasing_id``, whose upper
bits are the partition index and lower bits the position). A small table of per-partition
counts, one row per (partition, group), turns those local positions into global ones. Both
read one written copy of the placed rows: evaluated twice, range boundaries could differ.
Nothing is collected to the driver; the count table is bounded by partitions x groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.sources.storage import written

_POSITION_BITS = 33


def _cols(cols: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def positions(
    df: DataFrame,
    order_by: list[Column | str],
    name: str = "position",
    group_by: list[str] | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_by`` order within its group.

    The order must be total within each group (ties get distinct but arbitrary positions).
    Each range partition holds a contiguous run of groups, so the offsets table has at
    most partitions + groups - 1 rows; it is broadcast without groups, and with groups when
    the caller has counted them (``few_groups``), so the sorted rows are never reshuffled.
    """
    groups = list(group_by or [])
    order = _cols(order_by)
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + order
    sorted_rows = written(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    )
    per_part = sorted_rows.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    # Rows of one group before this partition: a running sum over a table that has one
    # row per (partition, group), so its single-window step stays small.
    running = Window.partitionBy(*groups).orderBy("_part") if groups else Window.orderBy("_part")
    offsets = per_part.withColumn(
        "_before", F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", *groups, "_before", "_first")
    if groups:
        renamed = offsets.select(
            F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in groups], "_before", "_first"
        )
        cond = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]
        offsets_side = F.broadcast(renamed) if few_groups else renamed
        joined = sorted_rows.join(offsets_side, on=cond, how="inner").drop("_o_part", *[f"_o_{g}" for g in groups])
    else:
        # One row per partition: a size bound set by the partition count, not by the data.
        joined = sorted_rows.join(F.broadcast(offsets), on="_part", how="inner")
    numbered = joined.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long"))
    return numbered.drop("_mid", "_part", "_before", "_first")


def gapless_ids(df: DataFrame, order_by: list[Column | str], name: str) -> DataFrame:
    """Surrogate keys 1..N in ``order_by`` order, with no gaps; the order must be total."""
    numbered = positions(df, order_by, name=name)
    return numbered.select(name, *[c for c in df.columns])
