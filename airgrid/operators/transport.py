"""Which station follows which neighbour in PM2.5, and how many hours later."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR
from airgrid.functions.calendar import utc_hour, utc_hour_start
from airgrid.operators.filters import year_filter
from airgrid.operators.surface import EARTH_KM
from airgrid.session import cut_lineage

NEIGHBOURS = 5
MOST_HOURS = 48
FEWEST_COMMON = 100
LEAST_DEVIATION = 1e-6
TIE = 1e-9
#: Edges of the cubes in which neighbours are sought, in earth radii (6 km to the whole globe).
EDGES = (0.001, 0.01, 0.1, 0.5, 2.1)


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of two columns that hold ``latitude`` and ``longitude`` (haversine formula)."""
    angle = lambda column: F.radians(F.col(column))
    across = lambda part: F.pow(F.sin((angle(f"{b}.{part}") - angle(f"{a}.{part}")) / 2), 2)
    h = across("latitude") + F.cos(angle(f"{a}.latitude")) * F.cos(angle(f"{b}.latitude")) * across("longitude")
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def nearest_stations(stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``station_id, neighbour_id, distance_km`` of the ``k`` nearest others; within a metre the smaller id first.

    Stations are points on a globe of radius 1, cut into cubes.  A station meets those of its own
    and the adjacent cubes.  If the k-th of them is no farther than a cube's edge, no other can be
    nearer; stations for which that fails go on with larger cubes.  So dense regions are
    settled in small cubes, and only lonely stations look far.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    placed = stations.select("station_id", "latitude", "longitude", F.array(*point).alias("point"))
    left, settled = placed, []
    for edge in EDGES:
        cube = F.transform("point", lambda x: F.floor(x / edge))
        steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
        around = F.flatten(F.transform(steps, lambda x: F.flatten(F.transform(steps, lambda y: F.transform(
            steps, lambda z: F.array(F.get("cube", F.lit(0)) + x, F.get("cube", F.lit(1)) + y, F.get("cube", F.lit(2)) + z))))))
        mine = left.withColumn("cube", cube).select(F.struct("station_id", "latitude", "longitude").alias("a"),
                                                    F.explode(around).alias("cube"))
        theirs = placed.select(F.struct("station_id", "latitude", "longitude").alias("b"), cube.alias("cube"))
        order = Window.partitionBy("station_id").orderBy(F.round("distance_km", 3), "neighbour_id")
        near = mine.join(theirs, "cube").where("a.station_id <> b.station_id").select(
            F.col("a.station_id").alias("station_id"), F.col("b.station_id").alias("neighbour_id"),
            distance_km("a", "b").alias("distance_km")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
        if edge == EDGES[-1]:
            settled.append(near)
            break
        # A straight line is shorter than the way over the globe; a metre is left for ties.
        reach = 2 * EARTH_KM * float(np.arcsin(edge / 2)) - 0.001
        whole = Window.partitionBy("station_id")
        near = cut_lineage(near.withColumn("found", F.count("*").over(whole)).withColumn(
            "farthest", F.max("distance_km").over(whole)).where((F.col("found") == k) & (F.col("farthest") < reach)))
        settled.append(near.drop("found", "farthest"))
        left = cut_lineage(left.join(near.select("station_id").distinct(), "station_id", "left_anti"))
        if left.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found.drop("place")


def hourly_deviations(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """Per station, its hours (``hours``, counted from 1970) and how far PM2.5 was from usual at that time of day (``x``)."""
    values = year_filter(readings, year).where((F.col("pm25") != ERROR_CODE) & ~F.isnan("pm25"))
    hourly = values.groupBy("station_id", utc_hour_start("ts").alias("ts")).agg(F.avg("pm25").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("station_id", utc_hour("ts")))
    rows = hourly.select("station_id", F.struct(
        F.floor(F.unix_seconds("ts") / 3600).alias("hour"), (F.col("mean") - usual).alias("x")).alias("row"))
    return rows.groupBy("station_id").agg(F.sort_array(F.collect_list("row")).alias("rows")).select(
        "station_id", F.col("rows.hour").alias("hours"), F.col("rows.x").alias("x"))


def best_lag(hours: np.ndarray, x: np.ndarray, other_hours: np.ndarray, other: np.ndarray) -> tuple[int, float] | None:
    """The lag at which ``other`` follows ``x`` most closely, and the correlation there."""
    start = min(hours[0], other_hours[0]) - MOST_HOURS
    length = max(hours[-1], other_hours[-1]) + MOST_HOURS + 1 - start
    mine, theirs = np.full(length, np.nan), np.full(length, np.nan)
    mine[hours - start], theirs[other_hours - start] = x, other
    found = []
    for lag in range(-MOST_HOURS, MOST_HOURS + 1):
        a, b = mine[hours - start], theirs[hours - start + lag]
        both = ~np.isnan(b)
        if both.sum() < FEWEST_COMMON:
            continue
        a, b = a[both], b[both]
        if min(a.std(), b.std()) > LEAST_DEVIATION:
            found.append((lag, float(((a - a.mean()) * (b - b.mean())).mean() / (a.std() * b.std()))))
    highest = max((c for _, c in found), default=None)
    return min((f for f in found if f[1] >= highest - TIE), key=lambda f: (abs(f[0]), -f[0]), default=None)


def _lags(pairs: pd.DataFrame) -> pd.DataFrame:
    found = [best_lag(*row) or (None, None) for row in zip(
        pairs["hours"], pairs["x"], pairs["other_hours"], pairs["other"], strict=True)]
    best = pd.DataFrame(found, columns=["lag_hours", "correlation"]).astype({"lag_hours": "Int32", "correlation": "float64"})
    return pd.concat([pairs[["station_id", "neighbour_id", "distance_km"]].reset_index(drop=True), best], axis=1)


def pollution_transport(readings: DataFrame, stations: DataFrame, year: int = YEAR) -> DataFrame:
    """For each station and its nearest neighbours, the lag in hours with the highest correlation.

    A positive lag means that the neighbour follows.  Only what deviates from a station's usual
    daily course counts, else all stations would seem to follow each other by a day.  Pairs with too few
    common hours or without variation have no lag.  A row holds the hours of two stations of one year.
    """
    series = cut_lineage(hourly_deviations(readings, year))
    placed = stations.select("station_id", "latitude", "longitude").dropna().join(series.select("station_id"), "station_id")
    others = series.select(F.col("station_id").alias("neighbour_id"), F.col("hours").alias("other_hours"), F.col("x").alias("other"))
    pairs = nearest_stations(placed).join(others, "neighbour_id").join(series, "station_id")
    # A group is a station with its few neighbours; the last join has dealt the rows that way already.
    return pairs.groupBy("station_id").applyInPandas(
        _lags, "station_id string, neighbour_id string, distance_km double, lag_hours int, correlation double")


POLLUTION_TRANSPORT_SQL = """
WITH h AS (SELECT station_id, date_trunc('hour', timezone('UTC', ts)) AS hour, avg(pm25) AS mean FROM readings
           WHERE pm25 <> -999 AND NOT isnan(pm25) AND year(timezone('UTC', ts)) = 2025 GROUP BY ALL),
x AS (SELECT station_id, hour, mean - avg(mean) OVER (PARTITION BY station_id, hour(hour)) AS x FROM h),
s AS (SELECT station_id, latitude AS lat, longitude AS lon FROM stations
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station_id IN (SELECT station_id FROM h)),
d AS (SELECT a.station_id, b.station_id AS neighbour_id,
             2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
      FROM s AS a JOIN s AS b ON a.station_id <> b.station_id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 3), neighbour_id) <= 5),
c AS (SELECT n.station_id, n.neighbour_id, lag, corr(a.x, b.x) AS c
      FROM n CROSS JOIN range(-48, 49) AS l(lag) JOIN x AS a ON a.station_id = n.station_id
      JOIN x AS b ON b.station_id = n.neighbour_id AND b.hour = a.hour + to_hours(lag)
      GROUP BY ALL HAVING count(*) >= 100 AND least(stddev_pop(a.x), stddev_pop(b.x)) > 1e-6),
t AS (SELECT *, max(c) OVER (PARTITION BY station_id, neighbour_id) AS highest FROM c),
b AS (SELECT * FROM t WHERE c >= highest - 1e-9
      QUALIFY row_number() OVER (PARTITION BY station_id, neighbour_id ORDER BY abs(lag), lag DESC) = 1)
SELECT station_id, neighbour_id, distance_km, CAST(lag AS INT) AS lag_hours, c AS correlation
FROM n LEFT JOIN b USING (station_id, neighbour_id)
"""
