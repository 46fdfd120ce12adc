"""A model of crop yields, scored on the latest year.

The model predicts by how much a row's log yield departs from its crop's usual one. It is a
linear regression on the season's and the place's own departures, the year, the area, the
rainfall and the inputs per area. All statistics come from the years before the latest.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.sources.storage import written

# Rows without any departure that each season and place starts with, so that few rows say little.
PRIOR_ROWS = 20
MEASURES = ["year", "area", "annual_rainfall", "fertilizer", "pesticide"]


def _log(value: Column) -> Column:
    return F.when(value > 0, F.ln(value))


def _departure(rows: DataFrame, key: str) -> DataFrame:
    """Add ``of_<key>``, the mean departure of the training rows that agree in ``key``.

    Means over all crops, so that even small tables give each one many rows. They are written first,
    so that Spark knows how few they are and doesn't gather all rows of a season or place for the join.
    """
    name = f"of_{key}"
    mean = (F.sum("_above") / (F.count("_above") + PRIOR_ROWS)).alias(name)
    means = written(rows.where("_train").groupBy(key).agg(mean))
    return rows.join(means, key, "left").withColumn(name, F.coalesce(name, F.lit(0.0)))


def score_yield_model(fact: DataFrame, crops: DataFrame) -> DataFrame:
    """Mean error of the model and of the crop's mean, per crop name, over the latest year's rows.

    An error is the distance between the logarithms of the predicted and the actual yield. Rows
    without a crop, a year or a yield above zero take no part. A missing measure counts as
    average. Crops without rows in either period are left out; with a single year, none remains.
    """
    usable = fact.where("crop_id is not null and year is not null and yield > 0")
    latest = usable.select(F.max("year")).first()[0]
    measures = {
        "year": F.col("year").cast("double"),
        "area": _log(F.col("area")),
        "annual_rainfall": _log(F.col("annual_rainfall")),
        "fertilizer": _log(F.col("fertilizer_qty") / F.col("area")),
        "pesticide": _log(F.col("pesticide_qty") / F.col("area")),
    }
    rows = usable.join(crops.select("crop_id", "crop_name", "crop_type"), "crop_id").select(
        "crop_name",
        F.coalesce("crop_type", F.lit("")).alias("season"),
        F.coalesce("location_id", F.lit(0)).alias("place"),
        (F.col("year") < F.lit(latest)).alias("_train"),
        F.ln("yield").alias("_actual"),
        *[value.alias(name) for name, value in measures.items()],
    )
    usual = rows.where("_train").groupBy("crop_name").agg(F.avg("_actual").alias("_usual"), F.count(F.lit(1)).alias("train_rows"))
    rows = rows.join(written(usual), "crop_name").withColumn("_above", F.col("_actual") - F.col("_usual"))
    rows = _departure(_departure(rows, "season"), "place")
    average = rows.where("_train").agg(*[F.avg(m).alias(m) for m in MEASURES]).first()
    rows = rows.withColumns({m: F.coalesce(F.col(m) - F.lit(average[m]), F.lit(0.0)) for m in MEASURES})
    inputs = VectorAssembler(inputCols=[*MEASURES, "of_season", "of_place"], outputCol="_inputs")
    rows = written(rows)

    tested = rows.where("not _train")
    if average["year"] is None:
        tested = tested.withColumn("_predicted", F.lit(0.0))  # no earlier year, so no rows either
    else:
        regression = LinearRegression(
            featuresCol="_inputs", labelCol="_above", predictionCol="_predicted", regParam=0.001, solver="normal"
        )
        tested = regression.fit(inputs.transform(rows.where("_train"))).transform(inputs.transform(tested))
    return tested.groupBy("crop_name").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs("_above")).alias("baseline_error"),
        F.avg(F.abs(F.col("_predicted") - F.col("_above"))).alias("model_error"),
    )
