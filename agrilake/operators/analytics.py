"""Reports over the crop star schema.

Each report joins the fact to the dimensions it needs (the dimensions are small, so the
adaptive planner broadcasts them after measuring their size at run time) and aggregates
with partial aggregation before the shuffle. Windows run only on aggregated rows, whose
number is bounded by the dimension sizes, never on fact rows. Weighted yield is
sum(production) / sum(area) over fact rows that have a yield.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilake.operators.cleaning import conform_labels
from agrilake.operators.keys import positions
from agrilake.operators.star import DIM_BROADCAST_MAX_ROWS, Star
from agrilake.sources.storage import work_root

def _has_yield() -> Column:
    return F.col("yield").isNotNull()


def _yield_production() -> Column:
    return F.sum(F.when(_has_yield(), F.col("production")))


def _yield_area() -> Column:
    return F.sum(F.when(_has_yield(), F.col("area")))


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num), F.col(den))


def _with_location(star: Star, fact: DataFrame | None = None) -> DataFrame:
    f = star.fact_production if fact is None else fact
    return f.join(star.dim_location.select("location_id", "state", "zone"), on="location_id", how="inner")


def _with_crop(df: DataFrame, star: Star) -> DataFrame:
    return df.join(star.dim_crop.select("crop_id", "crop_name", "crop_type"), on="crop_id", how="inner")


def _with_year(df: DataFrame, star: Star) -> DataFrame:
    return df.join(star.dim_year.select("year", "decade", "policy_era"), on="year", how="inner")


def zone_decade_yield(star: Star) -> DataFrame:
    """Production and area-weighted yield by zone and decade."""
    rows = _with_year(_with_location(star), star).where(F.col("zone").isNotNull())
    agg = rows.groupBy("zone", "decade").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("production").alias("total_production"),
        _yield_area().alias("yield_area"),
        _yield_production().alias("_yp"),
    )
    return agg.select(
        "zone", "decade", "fact_rows", "total_production", "yield_area",
        _ratio("_yp", "yield_area").alias("weighted_yield"),
    )


def production_by_state_year(star: Star) -> DataFrame:
    """Rows, production, area and weighted yield per state and year."""
    rows = _with_location(star).where(F.col("year").isNotNull())
    agg = rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("production").alias("total_production"),
        F.sum("area").alias("total_area"),
        _yield_production().alias("_yp"),
        _yield_area().alias("_ya"),
    )
    return agg.select(
        "state", "year", "fact_rows", "total_production", "total_area", _ratio("_yp", "_ya").alias("weighted_yield")
    )


def crop_share_of_state_production(star: Star) -> DataFrame:
    """Each crop's share of its state's production over all years (seasons pooled)."""
    rows = _with_crop(_with_location(star), star)
    per_crop = rows.groupBy("state", "crop_name").agg(F.sum("production").alias("production"))
    state_total = F.sum("production").over(Window.partitionBy("state"))
    return per_crop.withColumn("share", F.try_divide(F.col("production"), state_total))


def yield_yoy_change_by_crop(star: Star) -> DataFrame:
    """Weighted yield per crop and year with the change from the crop's previous observed year."""
    rows = _with_crop(star.fact_production.where(F.col("year").isNotNull() & _has_yield()), star)
    per_year = rows.groupBy("crop_name", "year").agg(
        F.sum("production").alias("_p"), F.sum("area").alias("_a")
    ).withColumn("weighted_yield", _ratio("_p", "_a"))
    w = Window.partitionBy("crop_name").orderBy("year")
    prev_yield = F.lag("weighted_yield").over(w)
    return per_year.select(
        "crop_name",
        "year",
        "weighted_yield",
        F.lag("year").over(w).alias("prev_year"),
        ((F.try_divide(F.col("weighted_yield"), prev_yield) - F.lit(1.0)) * F.lit(100.0)).alias("change_pct"),
    )


def top_crops_by_zone(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` crops with the largest production in each zone; ties by crop name."""
    rows = _with_crop(_with_location(star), star).where(F.col("zone").isNotNull())
    per_crop = rows.groupBy("zone", "crop_name").agg(F.sum("production").alias("production")).where(
        F.col("production").isNotNull()
    )
    w = Window.partitionBy("zone").orderBy(F.col("production").desc(), F.col("crop_name").asc())
    ranked = per_crop.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("zone", "rank", "crop_name", "production")


def policy_era_summary(star: Star) -> DataFrame:
    """Per policy era: distinct years, rows, production, weighted yield, distinct states and crops.

    The fact is first reduced to one row per (era, year, location, crop), so the three
    distinct counts run over a table bounded by the dimensions, not over fact rows.
    """
    rows = _with_year(star.fact_production, star)
    cells = rows.groupBy("policy_era", "year", "location_id", "crop_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("production").alias("_p"),
        _yield_production().alias("_yp"),
        _yield_area().alias("_ya"),
    )
    agg = cells.groupBy("policy_era").agg(
        F.countDistinct("year").alias("years"),
        F.sum("_n").cast("long").alias("fact_rows"),
        F.sum("_p").alias("total_production"),
        F.sum("_yp").alias("_yp"),
        F.sum("_ya").alias("_ya"),
        F.countDistinct("location_id").alias("states"),
        F.countDistinct("crop_id").alias("crops"),
    )
    return agg.select(
        "policy_era", "years", "fact_rows", "total_production", _ratio("_yp", "_ya").alias("weighted_yield"),
        "states", "crops",
    )


def rainfall_yield_correlation_by_crop(star: Star, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of annual rainfall and yield per crop; NULL below ``min_pairs``
    pairs or when either has zero variance."""
    rows = _with_crop(
        star.fact_production.where(F.col("annual_rainfall").isNotNull() & _has_yield()), star
    )
    agg = rows.groupBy("crop_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("annual_rainfall", "yield").alias("_r"),
        F.var_pop("annual_rainfall").alias("_vx"),
        F.var_pop("yield").alias("_vy"),
    )
    ok = (F.col("pairs") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_r")
    return agg.select("crop_name", "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def input_intensity_by_state(star: Star) -> DataFrame:
    """Fertilizer and pesticide per unit of cropped area, per state and policy era."""
    rows = _with_year(_with_location(star, star.fact_production.where(F.col("area") > 0)), star)
    agg = rows.groupBy("state", "policy_era").agg(
        F.sum("fertilizer_qty").alias("_f"),
        F.sum(F.when(F.col("fertilizer_qty").isNotNull(), F.col("area"))).alias("_fa"),
        F.sum("pesticide_qty").alias("_p"),
        F.sum(F.when(F.col("pesticide_qty").isNotNull(), F.col("area"))).alias("_pa"),
    )
    return agg.select(
        "state", "policy_era", _ratio("_f", "_fa").alias("fertilizer_per_area"),
        _ratio("_p", "_pa").alias("pesticide_per_area"),
    )


def season_mix_by_zone(star: Star) -> DataFrame:
    """Share of each zone's cropped area in each season (a missing season is its own group)."""
    rows = _with_crop(_with_location(star, star.fact_production.where(F.col("area").isNotNull())), star)
    per_season = rows.where(F.col("zone").isNotNull()).groupBy("zone", F.col("crop_type").alias("season")).agg(
        F.sum("area").alias("area")
    )
    zone_total = F.sum("area").over(Window.partitionBy("zone"))
    return per_season.withColumn("share", F.try_divide(F.col("area"), zone_total))


def _state_yield_per_crop_year(star: Star) -> DataFrame:
    """``(crop_name, year, state, weighted_yield)`` over fact rows with a year and a yield;
    a group whose area sums to 0 has no weighted yield and is left out."""
    fact = star.fact_production.where(F.col("year").isNotNull() & _has_yield())
    rows = _with_crop(_with_location(star, fact), star)
    return (
        rows.groupBy("crop_name", "year", "state")
        .agg(F.sum("production").alias("_p"), F.sum("area").alias("_a"))
        .where(F.col("_a") != 0)
        .select("crop_name", "year", "state", (F.col("_p") / F.col("_a")).alias("weighted_yield"))
    )


def state_rank_by_yield_per_crop(star: Star) -> DataFrame:
    """Dense rank of states by weighted yield within each crop and year."""
    per_state = _state_yield_per_crop_year(star)
    w = Window.partitionBy("crop_name", "year").orderBy(F.col("weighted_yield").desc())
    return per_state.select(
        "crop_name", "year", "state", "weighted_yield", F.dense_rank().over(w).cast("int").alias("rank")
    )


def yield_gap_to_best_state(star: Star) -> DataFrame:
    """Each state's weighted yield per crop and year beside the best state's, and their
    ratio (NULL when the best yield is 0), to show where yields lag.

    The best yield is a window maximum over the aggregated (crop, year, state) rows, whose
    number is bounded by the dimensions, not by the fact.
    """
    per_state = _state_yield_per_crop_year(star)
    best = F.max("weighted_yield").over(Window.partitionBy("crop_name", "year"))
    return per_state.withColumn("best_yield", best).withColumn(
        "yield_ratio", F.try_divide(F.col("weighted_yield"), F.col("best_yield"))
    )


def rainfall_band_yield(star: Star, band_width: float = 500.0) -> DataFrame:
    """Weighted yield per crop and band of annual rainfall (bands ``band_width`` wide,
    labelled by their lower edge), to see which crops hold up in dry years. Rows without
    rainfall or yield are left out, and so is a band whose area sums to 0."""
    fact = star.fact_production.where(_has_yield() & F.col("annual_rainfall").isNotNull())
    rows = _with_crop(fact, star).withColumn(
        "rainfall_band", F.floor(F.col("annual_rainfall") / F.lit(band_width)) * F.lit(band_width)
    )
    agg = rows.groupBy("crop_name", "rainfall_band").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("production").alias("_p"), F.sum("area").alias("_a")
    )
    return agg.where(F.col("_a") != 0).select(
        "crop_name", F.col("rainfall_band").cast("double").alias("rainfall_band"), "fact_rows",
        (F.col("_p") / F.col("_a")).alias("weighted_yield"),
    )


def cumulative_production_by_state(star: Star) -> DataFrame:
    """Production per state and year with its running total over the state's years."""
    rows = _with_location(star, star.fact_production.where(F.col("year").isNotNull()))
    per_year = rows.groupBy("state", "year").agg(F.coalesce(F.sum("production"), F.lit(0.0)).alias("production"))
    w = Window.partitionBy("state").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.withColumn("cumulative_production", F.sum("production").over(w))


def crop_diversity_by_state(star: Star) -> DataFrame:
    """Distinct crops and distinct crop-season pairs per state and year."""
    fact = star.fact_production.where(F.col("year").isNotNull())
    rows = _with_crop(_with_location(star, fact), star)
    pairs = rows.select("state", "year", "crop_id", "crop_name").distinct()
    return pairs.groupBy("state", "year").agg(
        F.countDistinct("crop_name").alias("crops"), F.count(F.lit(1)).alias("crop_seasons")
    )


def production_rollup_zone_state(star: Star) -> DataFrame:
    """Production by zone and state with zone subtotals and a grand total (level column)."""
    rows = _with_location(star)
    agg = rows.rollup("zone", "state").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("production").alias("total_production"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "zone").otherwise("total")
    return agg.select(level.alias("level"), "zone", "state", "fact_rows", "total_production")


def approx_distinct_panel_keys(prepared: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct (crop, season, state) triples per crop year (HyperLogLog++); a
    NULL part counts as a value. States are title-cased once per spelling (a broadcast
    lookup), so spelling variants of a state count once."""
    rows = conform_labels(prepared.where(F.col("crop_year").isNotNull()), ("state",))
    return rows.groupBy("crop_year").agg(
        F.approx_count_distinct(F.struct("crop", "season", "state"), relative_sd).alias("approx_keys")
    )


def approx_yield_quantiles_by_crop(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of recomputed yield per crop, exact row count."""
    rows = _with_crop(star.fact_production.where(_has_yield()), star)
    agg = rows.groupBy("crop_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("yield", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("crop_name", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def yield_outliers_by_crop(star: Star, threshold: float = 3.0) -> DataFrame:
    """Fact rows whose yield lies more than ``threshold`` population deviations from the
    crop's mean yield.

    The per-crop mean and deviation come from an aggregate (partial aggregation, so a crop
    with a large share of the rows is not gathered in one task), broadcast back to the rows
    when the measured crop dimension bounds its size.
    """
    rows = _with_crop(star.fact_production.where(_has_yield()), star)
    stats = rows.groupBy("crop_name").agg(F.avg("yield").alias("_m"), F.stddev_pop("yield").alias("_s"))
    # One row per crop name: no more rows than the crop dimension.
    joined = rows.join(F.broadcast(stats) if star.crop_groups_bounded() else stats, on="crop_name", how="inner")
    z = (F.col("yield") - F.col("_m")) / F.col("_s")
    return joined.where((F.col("_s") > 0) & (F.abs(F.col("yield") - F.col("_m")) > F.lit(threshold) * F.col("_s"))).select(
        "crop_name", "location_id", "year", "yield", z.alias("z")
    )


def crop_yield_trend_forecast(star: Star, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Linear trend of weighted yield on year per crop and state (at least two years),
    projected to ``first_year..last_year``; each observed year is one point."""
    fact = star.fact_production.where(F.col("year").isNotNull() & _has_yield())
    rows = _with_crop(_with_location(star, fact), star)
    points = (
        rows.groupBy("crop_name", "state", "year")
        .agg(F.sum("production").alias("_p"), F.sum("area").alias("_a"))
        .where(F.col("_a") != 0)
        .withColumn("_w", F.col("_p") / F.col("_a"))
    )
    x = F.col("year").cast("double")
    fits = points.groupBy("crop_name", "state").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.regr_slope(F.col("_w"), x).alias("_slope"),
        F.regr_intercept(F.col("_w"), x).alias("_icpt"),
    ).where(F.col("n_years") >= 2)
    projected = fits.withColumn("year", F.explode(F.sequence(F.lit(first_year).cast("long"), F.lit(last_year).cast("long"))))
    return projected.select(
        "crop_name", "state", "year", "n_years",
        (F.col("_icpt") + F.col("_slope") * F.col("year").cast("double")).alias("predicted_yield"),
    )


def reported_vs_computed_yield(
    prepared: DataFrame, tolerance: float = 0.01, max_groups: int = DIM_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per crop: rows compared, rows whose reported yield agrees with production / area
    within ``tolerance``, and the exact lower median of reported / computed.

    The median is exact and skew-safe: ratios are range-partitioned and numbered within
    each crop across many tasks (see ``operators.keys.positions``), then the row at
    position ceil(n / 2) is kept. Equal ratios are ordered by where they stood, so neither a
    crop nor a ratio that many rows share is gathered into one task.
    """
    ok = (
        F.col("crop").isNotNull() & F.col("yield").isNotNull() & F.col("production").isNotNull()
        & F.col("area").isNotNull() & (F.col("area") > 0) & (F.col("production") != 0)
    )
    ratios = prepared.where(ok).select("crop", (F.col("yield") / (F.col("production") / F.col("area"))).alias("r"))
    work_root(prepared.sparkSession)
    # The per-crop counts are written once (a reliable checkpoint) and counted, so the
    # joins below can broadcast them instead of reshuffling the numbered rows by crop.
    counts = ratios.groupBy("crop").agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.count_if(F.abs(F.col("r") - F.lit(1.0)) <= F.lit(tolerance)).alias("rows_agreeing"),
    ).checkpoint()
    few = counts.count() <= max_groups
    spread = ratios.withColumn("_spread", F.xxhash64(F.monotonically_increasing_id()))
    numbered = positions(spread, [F.col("r"), F.col("_spread")], name="_pos", group_by=["crop"], few_groups=few)
    medians = numbered.join(F.broadcast(counts) if few else counts, on="crop").where(
        F.col("_pos") == F.floor((F.col("rows_compared") + F.lit(1)) / F.lit(2))
    ).select("crop", F.col("r").alias("median_ratio"))
    return counts.join(F.broadcast(medians) if few else medians, on="crop", how="left").select(
        "crop", "rows_compared", "rows_agreeing", "median_ratio"
    )


def crop_panel_gaps(star: Star) -> DataFrame:
    """Runs of years without a report inside each crop, season and state series.

    The fact is reduced to one row per series and year before the window, whose partitions are
    then no longer than the number of years."""
    keys = ["crop_id", "location_id"]
    reported = star.fact_production.select(*keys, "year").na.drop().distinct()
    after = F.lead("year").over(Window.partitionBy(*keys).orderBy("year"))
    gaps = reported.withColumn("next", after).where(F.col("next") > F.col("year") + 1)
    named = gaps.join(star.dim_crop, "crop_id").join(star.dim_location, "location_id")
    return named.select(
        "crop_name",
        F.col("crop_type").alias("season"),
        "state",
        (F.col("year") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("year") - 1).alias("missing_years"),
    )
