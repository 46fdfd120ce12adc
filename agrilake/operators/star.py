"""The crop star schema: location, crop and year dimensions around a production fact.

All four tables derive from one prepared (repaired, conformed) crop table. Rows equal in
every column are removed first; the dimensions are distinct projections of what remains,
so a single scan and one de-duplication exchange feed all of them. Surrogate keys are
gapless 1..N in name order and are only valid together with the fact built in the same
run, so the four tables are always published together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.numeric import decade_label, policy_era, safe_ratio
from agrilake.functions.text import title_case
from agrilake.operators.cleaning import LOOKUP_BROADCAST_MAX_ROWS, dedup_rows
from agrilake.operators.keys import gapless_ids
from agrilake.schema import CROP_COLUMNS, require_roles

STAR_TABLES = ("dim_location", "dim_crop", "dim_year", "fact_production")

FACT_COLUMNS = [
    "location_id",
    "crop_id",
    "year",
    "area",
    "production",
    "fertilizer_qty",
    "pesticide_qty",
    "annual_rainfall",
    "yield",
]


DIMENSIONS = ("dim_location", "dim_crop", "dim_year")

# Largest dimension, in rows, that reports ship whole to every task reading the fact.
DIM_BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class Star:
    """The four tables of one build; ``dim_rows`` holds the dimensions' row counts once
    they have been measured (see ``with_broadcast_dims``)."""

    dim_location: DataFrame
    dim_crop: DataFrame
    dim_year: DataFrame
    fact_production: DataFrame
    dim_rows: dict[str, int] | None = field(default=None, compare=False)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def with_broadcast_dims(self, max_rows: int = DIM_BROADCAST_MAX_ROWS, rows: dict[str, int] | None = None) -> Star:
        """The same star with every dimension of at most ``max_rows`` rows marked for
        broadcast joins, so joining the fact to it never shuffles the fact.

        The dimensions grow with the number of states, crops and years, not with the fact;
        their rows are counted (``rows`` passes counts already measured for these same
        tables) instead of trusting a size estimate. A dimension over the bound is left to
        the planner.
        """
        if rows is None:
            rows = self.count_dims()
        dims = [F.broadcast(getattr(self, d)) if rows[d] <= max_rows else getattr(self, d) for d in DIMENSIONS]
        return Star(*dims, self.fact_production, dim_rows=rows)

    def write(self, folder: str) -> None:
        """Publish all four tables under ``folder``, replacing an earlier build."""
        for name, df in self.tables().items():
            df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Star:
        """A published star."""
        base = folder.rstrip("/")
        return cls(*[spark.read.parquet(f"{base}/{name}") for name in STAR_TABLES])

    def count_dims(self) -> dict[str, int]:
        """Rows of each dimension, counted in one job."""
        tagged = [getattr(self, d).select(F.lit(d).alias("_dim")) for d in DIMENSIONS]
        union = tagged[0].unionAll(tagged[1]).unionAll(tagged[2])
        counted = union.groupBy("_dim").agg(F.count(F.lit(1)).alias("n")).collect()
        return {d: 0 for d in DIMENSIONS} | {r["_dim"]: r["n"] for r in counted}

    def crop_groups_bounded(self, max_rows: int = DIM_BROADCAST_MAX_ROWS) -> bool:
        """Whether a table with one row per crop name is known to fit a broadcast: it has
        at most as many rows as the measured crop dimension."""
        return self.dim_rows is not None and self.dim_rows["dim_crop"] <= max_rows


def normalized_states(df: DataFrame) -> DataFrame:
    """Distinct non-null states, trimmed and title-cased (title-cased once per spelling)."""
    return state_lookup(df).select("state").distinct()


def state_lookup(df: DataFrame) -> DataFrame:
    """``(raw_state, state)``: each distinct non-null raw spelling with its title-cased form."""
    spellings = df.select(F.col("state").alias("raw_state")).where(F.col("raw_state").isNotNull()).distinct()
    return spellings.select("raw_state", title_case(F.col("raw_state")).alias("state"))


def dim_location(df: DataFrame, zones: DataFrame) -> DataFrame:
    """``(location_id, state, zone)``: one row per normalized state, keyed in code-point order.

    The zone is an exact lookup of the title-cased state; an unknown state gets NULL.
    """
    states = normalized_states(df)
    zoned = states.join(zones.select("state", "zone"), on="state", how="left")
    return gapless_ids(zoned, [F.col("state")], "location_id").select("location_id", "state", "zone")


def unmapped_states(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Normalized states with no zone in the lookup: a warning, not a failure."""
    return normalized_states(df).join(zones.select("state"), on="state", how="left_anti")


def dim_crop(df: DataFrame) -> DataFrame:
    """``(crop_id, crop_name, crop_type)``: distinct (crop, season) pairs with a crop.

    A missing season is kept and sorts last; inner spaces are kept, so names compare by
    code point exactly as they are spelled.
    """
    pairs = df.where(F.col("crop").isNotNull()).select("crop", "season").distinct()
    keyed = gapless_ids(pairs, [F.col("crop").asc(), F.col("season").asc_nulls_last()], "crop_id")
    return keyed.select("crop_id", F.col("crop").alias("crop_name"), F.col("season").alias("crop_type"))


def dim_year(df: DataFrame) -> DataFrame:
    """``(year, decade, policy_era)`` for each observed crop year; gaps are not filled."""
    years = df.select(F.col("crop_year").alias("year")).where(F.col("year").isNotNull()).distinct()
    return years.select("year", decade_label(F.col("year")).alias("decade"), policy_era(F.col("year")).alias("policy_era"))


def fact_production(
    distinct_rows: DataFrame, locations: DataFrame, crops: DataFrame, max_lookup_rows: int = LOOKUP_BROADCAST_MAX_ROWS
) -> DataFrame:
    """One fact row per distinct source row, with surrogate keys and recomputed yield.

    The location key is found through the raw spelling of the state (each spelling maps to
    its title-cased state and that state's key), so rows that differ only in the spelling
    of the state stay separate rows, and no row is title-cased. The spelling lookup is
    broadcast after its rows are counted; past the bound each row's state is title-cased
    instead. A season of NULL matches a crop_type of NULL. Rows with no match keep NULL
    keys. Yield is production / area on every row (NULL for zero area).
    """
    spellings = state_lookup(distinct_rows)
    if spellings.count() <= max_lookup_rows:
        spelling_keys = spellings.join(locations.select("location_id", "state"), on="state", how="inner")
        with_location = distinct_rows.join(
            F.broadcast(spelling_keys.select("raw_state", "location_id")), F.col("state") == F.col("raw_state"), how="left"
        )
    else:
        # Too many spellings to broadcast: title-case each row's state and look its key up.
        keyed = locations.select("location_id", F.col("state").alias("_state"))
        with_location = distinct_rows.join(keyed, title_case(F.col("state")) == F.col("_state"), how="left")
    crop_keys = crops.select("crop_id", "crop_name", "crop_type")
    matched = with_location.join(
        crop_keys,
        (F.col("crop") == F.col("crop_name")) & F.col("season").eqNullSafe(F.col("crop_type")),
        how="left",
    )
    return matched.select(
        "location_id",
        "crop_id",
        F.col("crop_year").alias("year"),
        "area",
        "production",
        F.col("fertilizer").alias("fertilizer_qty"),
        F.col("pesticide").alias("pesticide_qty"),
        "annual_rainfall",
        safe_ratio(F.col("production"), F.col("area")).alias("yield"),
    )


def build_star(prepared: DataFrame, zones: DataFrame) -> Star:
    """Validate the column roles, then derive the dimensions and the fact from one table."""
    require_roles(prepared)
    distinct_rows = dedup_rows(prepared.select(*CROP_COLUMNS))
    locations = dim_location(distinct_rows, zones)
    crops = dim_crop(distinct_rows)
    years = dim_year(distinct_rows)
    return Star(locations, crops, years, fact_production(distinct_rows, locations, crops))


def write_star(prepared: DataFrame, zones: DataFrame, folder: str) -> Star:
    """Build the star and publish its four tables under ``folder``; return them read back.

    The de-duplicated rows are written once to ``folder/_staging`` and every table is
    derived from that copy, and the fact is joined to the dimensions as written, so the
    source is scanned and de-duplicated once and the surrogate keys are computed once.
    The written copy also cuts the lineage: a lost executor recomputes from it, not from
    the raw scan.
    """
    require_roles(prepared)
    spark = prepared.sparkSession
    base = folder.rstrip("/")
    staging = f"{base}/_staging/distinct_rows"
    dedup_rows(prepared.select(*CROP_COLUMNS)).write.mode("overwrite").parquet(staging)
    distinct_rows = spark.read.parquet(staging)
    dim_location(distinct_rows, zones).write.mode("overwrite").parquet(f"{base}/dim_location")
    dim_crop(distinct_rows).write.mode("overwrite").parquet(f"{base}/dim_crop")
    dim_year(distinct_rows).write.mode("overwrite").parquet(f"{base}/dim_year")
    locations = spark.read.parquet(f"{base}/dim_location")
    crops = spark.read.parquet(f"{base}/dim_crop")
    fact_production(distinct_rows, locations, crops).write.mode("overwrite").parquet(f"{base}/fact_production")
    return Star.read(spark, base)


def reconcile_by_year(source: DataFrame, fact: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per crop year, whether the fact holds the source's rows and production less its repeats.

    ``source`` comes from ``cleaning.source_balance``. A year on one side only has zeros for the
    other; rows without a year are a year of their own.
    """
    held = fact.groupBy("year").agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("production").alias("fact_production"))
    both = source.unionByName(held, allowMissingColumns=True)
    columns = ["source_rows", "repeated_rows", "fact_rows"]
    columns += ["source_production", "imputed_production", "repeated_production", "fact_production"]
    years = both.groupBy("year").agg(*[F.coalesce(F.sum(c), F.lit(0).cast(both.schema[c].dataType)).alias(c) for c in columns])
    expected = F.col("source_production") + F.col("imputed_production") - F.col("repeated_production")
    found = F.col("fact_production")
    same_sum = F.abs(found - expected) <= tolerance * F.greatest(F.abs(found), F.abs(expected))
    same_rows = F.col("fact_rows") == F.col("source_rows") - F.col("repeated_rows")
    return years.withColumn("balanced", same_rows & same_sum)


def missing_key_audit(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a location key, a crop key or a year (a row can count in several)."""
    return fact.agg(
        F.count_if(F.col("location_id").isNull()).alias("missing_location_id"),
        F.count_if(F.col("crop_id").isNull()).alias("missing_crop_id"),
        F.count_if(F.col("year").isNull()).alias("missing_year"),
    )
