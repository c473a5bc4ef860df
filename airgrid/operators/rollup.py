"""Percentiles of long periods from small summaries of single days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE

#: Size of a sketch; ranks are then off by less than 0.5%, with a probability of 99%.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_sketches(readings: DataFrame) -> DataFrame:
    """A sketch of the PM2.5 values of each region and date; readings without a region form a group."""
    return readings.where(F.col("pm25") != ERROR_CODE).groupBy("region", "date").agg(
        F.kll_sketch_agg_double("pm25", F.lit(SKETCH_SIZE)).alias("sketch"), F.count("pm25").alias("n"))


def monthly_percentiles(sketches: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of each region and month, from ``daily_sketches`` alone."""
    months = sketches.groupBy("region", F.trunc("date", "month").alias("month")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return months.select("region", "month", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
