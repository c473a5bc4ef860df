"""Histograms and kernel densities of each station's PM2.5 values.

Every operator starts from ``value_counts``: one row per (station, distinct
value) with its multiplicity.  Readings carry two decimals, so this shrinks
the data before any join or Python step, and Spark computes it with map-side
partial aggregation.  Bins, quantiles and densities are then exact functions
of those counts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions.bands import bin_of, severity_band
from airgrid.operators.peaks import keep_separated, run_peaks
from airgrid.operators.sql_common import READINGS_CTE

GRID_POINTS = 1000
KDE_CAP = 500.0


def value_counts(readings: DataFrame, where: Column | None = None, key: str = "station_id",
                 value: str = "pm25") -> DataFrame:
    """(key, v, c): multiplicity of each present value per key."""
    rows = readings.filter(F.col(value).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    return rows.groupBy(key, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))


def _equal_width(counts: DataFrame, nbins: int, key: str = "station_id") -> DataFrame:
    stats = (counts.groupBy(key).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"),
                                     F.sum("c").alias("_n"))
             .filter(F.col("_hi") > F.col("_lo"))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / nbins))
    binned = (counts.join(stats, key)
              .withColumn("bin", bin_of(F.col("v"), F.col("_lo"), F.col("_w"), nbins))
              .groupBy(key, "bin").agg(F.sum("c").alias("_count")))
    grid = stats.select(key, "_lo", "_w", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    return (grid.join(binned, [key, "bin"], "left")
            .select(key, "bin",
                    (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("_count"), F.lit(0)).alias("count"),
                    "_n", "_w"))


def density_histogram(readings: DataFrame, nbins: int = 50) -> DataFrame:
    """Per station, ``nbins`` equal bins from min to max, normalised to area 1."""
    h = _equal_width(value_counts(readings), nbins)
    return h.select("station_id", "bin", "lower", "upper", "count",
                    (F.col("count") / (F.col("_n") * F.col("_w"))).alias("density"))


def positive_histogram(readings: DataFrame, nbins: int = 50) -> DataFrame:
    """Per station, ``nbins`` equal-bin counts of values above 0 with log10 of each count."""
    h = _equal_width(value_counts(readings, F.col("pm25") > 0), nbins)
    return h.select("station_id", "bin", "lower", "upper", "count",
                    F.when(F.col("count") > 0, F.log10(F.col("count"))).alias("log10_count"))


def tail_histogram(readings: DataFrame, nbins: int = 149, cap: float = KDE_CAP) -> DataFrame:
    """Per station, ``nbins`` bins from 0 to min(1.1 x max, cap), with band and p99.

    Values below 0 or above the top edge fall in no bin; the 99th percentile
    is over all present values (exact, from the value counts).
    """
    counts = value_counts(readings)
    stats = (counts.groupBy("station_id")
             .agg(F.max("v").alias("_max"), F.percentile(F.col("v"), 0.99, F.col("c")).alias("p99"))
             .filter(F.col("_max") > 0)
             .withColumn("_hi", F.least(F.col("_max") * 1.1, F.lit(cap)))
             .withColumn("_w", F.col("_hi") / nbins))
    inside = counts.join(stats, "station_id").filter(
        (F.col("v") >= 0) & (F.col("v") <= F.col("_hi")))
    binned = (inside.withColumn("bin", bin_of(F.col("v"), F.lit(0.0), F.col("_w"), nbins))
              .groupBy("station_id", "bin").agg(F.sum("c").alias("_count")))
    grid = stats.select("station_id", "_w", "p99",
                        F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    lower = F.col("bin") * F.col("_w")
    upper = (F.col("bin") + 1) * F.col("_w")
    return (grid.join(binned, ["station_id", "bin"], "left")
            .select("station_id", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("_count"), F.lit(0)).alias("count"),
                    severity_band((lower + upper) / 2).alias("band"), "p99"))


def kde_inputs(readings: DataFrame, cap: float = KDE_CAP) -> DataFrame:
    """Value counts joined with each station's n, bandwidth h and grid top hi.

    The sample deviation is computed in two passes over the (small) value
    counts; stations with n < 2, zero deviation or max <= 0 are left out.
    """
    counts = value_counts(readings)
    first = counts.groupBy("station_id").agg(
        F.sum("c").alias("n"), (F.sum(F.col("c") * F.col("v")) / F.sum("c")).alias("_mean"),
        F.min("v").alias("_min"),
        F.max("v").alias("_max")).filter("_min < _max")
    second = (counts.join(first, "station_id").groupBy("station_id", "n", "_max")
              .agg(F.sum(F.col("c") * (F.col("v") - F.col("_mean")) ** 2).alias("_ss")))
    stats = (second.filter(F.col("n") >= 2)
             .withColumn("_s", F.sqrt(F.col("_ss") / (F.col("n") - 1)))
             .filter((F.col("_s") > 0) & (F.col("_max") > 0))
             .select("station_id", "n",
                     (F.col("_s") * F.pow(0.75 * F.col("n"), -0.2)).alias("h"),
                     F.least(F.col("_max") * 1.1, F.lit(cap)).alias("hi")))
    return counts.join(stats, "station_id")


KDE_SCHEMA = "station_id string, j int, x double, density double"


def _kde_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Gaussian density of one station on the grid, from its distinct values and counts."""
    n, h, hi = float(pdf["n"].iat[0]), float(pdf["h"].iat[0]), float(pdf["hi"].iat[0])
    v = pdf["v"].to_numpy(dtype=float)
    c = pdf["c"].to_numpy(dtype=float)
    j = np.arange(GRID_POINTS)
    x = j * hi / (GRID_POINTS - 1)
    total = np.zeros(GRID_POINTS)
    for s in range(0, len(v), 2048):
        z = (x[:, None] - v[None, s:s + 2048]) / h
        total += (np.exp(-(z * z) / 2) * c[None, s:s + 2048]).sum(axis=1)
    dens = total / (n * h * math.sqrt(2 * math.pi))
    return pd.DataFrame({"station_id": pdf["station_id"].iat[0], "j": j.astype("int32"),
                         "x": x, "density": dens})


def kde_curve(readings: DataFrame) -> DataFrame:
    """Gaussian kernel density of each station's PM2.5 on a 1,000-point grid.

    Bandwidth h = s (3n/4)^(-1/5); grid x_j = j hi / 999 with hi = min(1.1 max, 500).
    Spark groups the distinct values of each station; a grouped pandas
    function evaluates the 1,000 sums with numpy for one station at a time.
    """
    return (kde_inputs(readings).groupBy("station_id")
            .applyInPandas(_kde_group, schema=KDE_SCHEMA))


def kde_modes(curve: DataFrame, min_share: float = 0.05, distance: int = 30) -> DataFrame:
    """Density peaks of at least ``min_share`` of the station's highest density,
    at least ``distance`` grid steps apart (greedy from the highest)."""
    station = Window.partitionBy("station_id")
    # The highest density and the top of the grid are the same for a whole curve.
    marked = curve.select("station_id", F.max("density").over(station).alias("_d"),
                          F.max("x").over(station).alias("_hi"), "j", "density")
    peaks = run_peaks(marked, ["station_id", "_d", "_hi"], "j", "density")
    high = peaks.filter(F.col("density") >= min_share * F.col("_d"))
    kept = keep_separated(high, ["station_id", "_hi"], "j", "density", distance)
    x = F.col("j") * F.col("_hi") / (GRID_POINTS - 1)
    return kept.select("station_id", "rank", "j", x.alias("x"), "density")


def _bins_sql(where: str, extra: str) -> str:
    return f"""
WITH {READINGS_CTE}, v AS (SELECT station_id, pm25 AS v FROM r WHERE pm25 IS NOT NULL {where}),
s AS (SELECT station_id, min(v) lo, max(v) hi, count(*) n, (max(v) - min(v)) / 50 w
      FROM v GROUP BY station_id HAVING max(v) > min(v)),
b AS (SELECT station_id, lo, w, n, CAST(range AS INTEGER) AS bin, lo + range * w AS lower,
             lo + (range + 1) * w AS upper FROM s, range(50)),
c AS (SELECT b.station_id, b.bin, count(v.v) AS cnt FROM b LEFT JOIN v
        ON v.station_id = b.station_id AND v.v >= b.lower AND (v.v < b.upper OR b.bin = 49)
      GROUP BY b.station_id, b.bin)
SELECT b.station_id, b.bin, lower, upper, cnt AS count, {extra}
FROM b JOIN c USING (station_id, bin)
"""


DENSITY_HISTOGRAM_SQL = _bins_sql("", "cnt / (n * w) AS density")
POSITIVE_HISTOGRAM_SQL = _bins_sql("AND pm25 > 0",
                                   "CASE WHEN cnt > 0 THEN log10(cnt) END AS log10_count")

TAIL_HISTOGRAM_SQL = f"""
WITH {READINGS_CTE}, v AS (SELECT station_id, pm25 AS v FROM r WHERE pm25 IS NOT NULL),
s AS (SELECT station_id, least(max(v) * 1.1, 500.0) AS hi, quantile_cont(v, 0.99) AS p99
      FROM v GROUP BY station_id HAVING max(v) > 0),
b AS (SELECT station_id, hi, p99, CAST(range AS INTEGER) AS bin, range * (hi / 149) AS lower,
             (range + 1) * (hi / 149) AS upper FROM s, range(149)),
c AS (SELECT b.station_id, b.bin, count(v.v) AS cnt FROM b LEFT JOIN v
        ON v.station_id = b.station_id AND v.v >= b.lower AND v.v <= b.hi
           AND (v.v < b.upper OR b.bin = 148)
      GROUP BY b.station_id, b.bin)
SELECT b.station_id, b.bin, lower, upper, cnt AS count,
       CASE WHEN (lower + upper) / 2 > 200 THEN 'extreme'
            WHEN (lower + upper) / 2 > 35 THEN 'violation' ELSE 'normal' END AS band, p99
FROM b JOIN c USING (station_id, bin)
"""

KDE_CURVE_SQL = f"""
WITH {READINGS_CTE}, v AS (SELECT station_id, pm25 AS v FROM r WHERE pm25 IS NOT NULL),
s AS (SELECT station_id, count(*) n, stddev_samp(v) sd, least(max(v) * 1.1, 500.0) hi
      FROM v GROUP BY station_id HAVING count(*) >= 2 AND stddev_samp(v) > 0 AND max(v) > 0),
g AS (SELECT station_id, n, hi, sd * pow(0.75 * n, -0.2) AS h, CAST(range AS INTEGER) AS j,
             range * hi / 999 AS x FROM s, range(1000))
SELECT g.station_id, g.j, g.x,
       sum(exp(-(((g.x - v.v) / g.h) ^ 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (station_id)
GROUP BY g.station_id, g.j, g.x, g.n, g.h
"""
