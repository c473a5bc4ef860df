"""Forecast each station's mean PM2.5 one day ahead.

A linear model weighs a station's last day, its last days and its usual level.  It
learns from the earlier four fifths of each station's days; the later ones show how
good its forecasts are.  Every input of a forecast lies before the day forecast.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR

#: Inputs of the model: means over so many of the latest earlier days (None: all of them).
SPANS = {"baseline": 1, "days": 3, "week": 7, "usual": None}
TEST_PART = 5


def day_means(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """``station_id, date, actual_mean`` for each day with a value, error codes left out."""
    rows = readings.filter((F.year("date") == year) & (F.col("pm25") != ERROR_CODE))
    return rows.groupBy("station_id", "date").agg(F.avg("pm25").alias("actual_mean"))


def day_ahead_forecast(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """``station_id, date, actual_mean, baseline, predicted`` for test days and the day to come.

    ``baseline`` repeats the station's latest earlier mean.  Where no day can be learned from,
    the forecast is the baseline.
    """
    days = day_means(readings, year)
    to_come = days.groupBy("station_id").agg(F.date_add(F.max("date"), 1).alias("date")).withColumn(
        "actual_mean", F.lit(None).cast("double"))
    station = Window.partitionBy("station_id")
    ordered = station.orderBy("date")
    earlier = lambda n: ordered.rowsBetween(Window.unboundedPreceding if n is None else -n, -1)
    known = F.count("actual_mean").over(station)
    rows = days.union(to_come).select(
        "*", *[F.avg("actual_mean").over(earlier(n)).alias(name) for name, n in SPANS.items()],
        (F.row_number().over(ordered) > known - F.floor(known / TEST_PART)).alias("test"))

    inputs = VectorAssembler(inputCols=list(SPANS), outputCol="inputs")
    learned = inputs.transform(rows.filter("not test and baseline is not null"))
    asked = rows.filter("test")
    if learned.isEmpty():
        return asked.select("station_id", "date", "actual_mean", "baseline", F.col("baseline").alias("predicted"))
    model = LinearRegression(featuresCol="inputs", labelCol="actual_mean", predictionCol="predicted",
                             regParam=0.01).fit(learned)
    return model.transform(inputs.transform(asked)).select(
        "station_id", "date", "actual_mean", "baseline", "predicted")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: days with a measured mean, and the mean absolute error of forecast and baseline."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual_mean"))).alias(f"{c}_error")
    return forecast.agg(F.count("actual_mean").alias("days"), error("predicted"), error("baseline"))
