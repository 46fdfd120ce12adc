"""Repair, conformance and profiling of crop rows.

All steps here are row-local projections (no shuffle) except the duplicate handling and
the profiles, which are aggregations with map-side partial aggregation, so a value or a
group of copies that holds a large share of the rows collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.text import title_case
from agrilake.schema import CROP_COLUMNS, nan_to_null, normalize_columns

# Names of the repair rules, in the order they are reported.
RULE_IMPUTE_PRODUCTION = "impute_production"
RULE_IMPUTE_YIELD = "impute_yield"
RULE_NULL_SUSPICIOUS_AREA = "null_suspicious_area"


def normalized_crop_rows(raw: DataFrame) -> DataFrame:
    """Headers normalized (strip, lower-case, space to '_') and NaN read as NULL."""
    return nan_to_null(normalize_columns(raw))


def repair_conditions(area: Column, production: Column, yield_: Column) -> dict[str, Column]:
    """When each repair rule applies, judged on the values before repair."""
    return {
        RULE_IMPUTE_PRODUCTION: production.isNull() & area.isNotNull() & yield_.isNotNull(),
        RULE_IMPUTE_YIELD: yield_.isNull() & production.isNotNull() & (area > 0),
        RULE_NULL_SUSPICIOUS_AREA: (area == 0) & (production > 0),
    }


def clean_crop_rows(df: DataFrame) -> DataFrame:
    """Repair measures without dropping a row.

    1. production missing, area and yield present: production = area * yield.
    2. yield missing, production present, area > 0: yield = production / area.
    3. area = 0 while production > 0: area becomes missing (the row stays).

    At most one rule fires per row and none enables another, so the step is idempotent.
    Area is never imputed and a negative area is kept.
    """
    area, production, yield_ = F.col("area"), F.col("production"), F.col("yield")
    rule = repair_conditions(area, production, yield_)
    return df.withColumns(
        {
            "production": F.when(rule[RULE_IMPUTE_PRODUCTION], area * yield_).otherwise(production),
            "yield": F.when(rule[RULE_IMPUTE_YIELD], production / area).otherwise(yield_),
            "area": F.when(rule[RULE_NULL_SUSPICIOUS_AREA], F.lit(None).cast("double")).otherwise(area),
        }
    )


def repair_rule_counts(df: DataFrame) -> DataFrame:
    """Rows each repair rule changes, as ``(rule, rows_changed)``; one pass, one row per rule."""
    rule = repair_conditions(F.col("area"), F.col("production"), F.col("yield"))
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rule.items()])
    return counts.unpivot([], list(rule), "rule", "rows_changed")


# Largest spelling lookup (a few short strings per row) shipped whole to every task.
LOOKUP_BROADCAST_MAX_ROWS = 200_000


def label_lookup(df: DataFrame, col_name: str) -> DataFrame:
    """``(raw, conformed)`` for each distinct non-null spelling of a label column.

    The distinct spellings are found with partial aggregation and title-cased after the
    shuffle, so the text work runs once per spelling and in parallel, not once per row.
    """
    spellings = df.select(F.col(col_name).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return spellings.select("raw", title_case(F.col("raw")).alias("conformed"))


def conform_labels(
    df: DataFrame, cols: tuple[str, ...] = ("crop", "season"), max_lookup_rows: int = LOOKUP_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Replace crop and season labels by their trimmed title case, so spelling variants agree.

    Title-casing is regex work, several times the cost of a hash probe, so it runs once per
    distinct spelling and each row picks its label up from that lookup through a broadcast
    join: the rows are neither shuffled nor re-cased. The lookup's rows are counted first;
    a lookup over ``max_lookup_rows`` is not broadcast and the rows are title-cased in
    place instead, which gives the same labels.
    """
    out = df
    for c in cols:
        lookup = label_lookup(df, c)
        if lookup.count() > max_lookup_rows:
            out = out.withColumn(c, title_case(F.col(c)))
            continue
        renamed = lookup.select(F.col("raw").alias(f"_raw_{c}"), F.col("conformed").alias(f"_label_{c}"))
        out = out.join(F.broadcast(renamed), F.col(c) == F.col(f"_raw_{c}"), "left").withColumn(c, F.col(f"_label_{c}"))
        out = out.drop(f"_raw_{c}", f"_label_{c}")
    return out.select(*df.columns)


# Bits of the table that marks repeated rows: at most some 1,000,000 words of 64 bits.
REPEAT_BITS = 1 << 26


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct full row; NULL equals NULL and text compares exactly.

    Grouping whole rows fills the memory of a task and spills, though few rows have an equal one.
    So the rows' hashes are counted first, and a table of fixed size marks those that occur again.
    Only marked rows are grouped. Rows marked by chance cost time but change no result. ``df`` is
    evaluated several times and must give the same rows each time.
    """
    bit = F.pmod(F.xxhash64(*df.columns), F.lit(REPEAT_BITS))
    repeated = df.select(F.xxhash64(*df.columns).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bits = repeated.select(F.pmod("hash", F.lit(REPEAT_BITS)).alias("bit"))
    words = bits.groupBy(F.expr("shiftright(bit, 6)").alias("_word")).agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS int)))").alias("_ones"))
    rows = df.withColumn("_bit", bit).join(F.broadcast(words), F.expr("shiftright(_bit, 6) = _word"), "left")
    marked = F.expr("_ones IS NOT NULL AND shiftright(_ones, CAST(_bit & 63 AS int)) & 1 = 1")
    return rows.where(~marked).select(df.columns).unionAll(rows.where(marked).select(df.columns).dropDuplicates())


def source_balance(df: DataFrame) -> DataFrame:
    """Per crop year, what cleaning and de-duplication add to and take from the received rows.

    ``df`` has normalized rows before cleaning. Equal rows are counted before they are
    shuffled, so a group of copies costs no more than one row.
    """
    prepared = conform_labels(clean_crop_rows(df.select(*CROP_COLUMNS, F.col("production").alias("_received"))))
    filled = F.when(F.col("_received").isNull(), F.col("production"))
    groups = prepared.groupBy(*CROP_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_received").alias("_received"), F.sum(filled).alias("_filled")
    )
    repeats = F.col("_rows") - 1
    return groups.groupBy(F.col("crop_year").alias("year")).agg(
        F.sum("_rows").alias("source_rows"),
        F.sum(repeats).alias("repeated_rows"),
        F.sum("_received").alias("source_production"),
        F.sum("_filled").alias("imputed_production"),
        F.sum(repeats * F.col("production")).alias("repeated_production"),
    )


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct full row occurring at least twice, with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column as ``(column_name, null_count)``, every column listed."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def missing_measure_rates(df: DataFrame, measures: tuple[str, ...] = ("area", "production", "yield")) -> DataFrame:
    """Per crop year (NULL year its own group): rows, and the share of rows missing each measure."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(F.col(m).isNull().cast("double")).alias(f"{m}_missing") for m in measures]
    return df.groupBy("crop_year").agg(*aggs)


def label_variants(df: DataFrame, cols: tuple[str, ...] = ("crop", "season")) -> DataFrame:
    """Each raw spelling of crop and season with the conformed label it maps to and its row count.

    Raw values are counted first (partial aggregation), so the title-casing runs once per
    distinct spelling rather than once per row.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
        ).alias("v")
    ).select("v.column_name", "v.raw_value")
    counted = (
        stacked.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select("column_name", title_case(F.col("raw_value")).alias("conformed"), "raw_value", "rows")


def prepared_crop_rows(raw: DataFrame) -> DataFrame:
    """Normalized, repaired and conformed crop rows: the input of the star schema."""
    return conform_labels(clean_crop_rows(normalized_crop_rows(raw).select(*CROP_COLUMNS)))


def head_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ascending order, NULLs last; a top-n per task, then a merge."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
