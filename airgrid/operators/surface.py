"""Estimates of PM2.5 between the stations, on a fixed grid over the globe."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR

EARTH_KM = 6371.0
CELL_DEGREES = 5
NEAREST = 5
#: Stations that one step compares with all cells.
BLOCK = 512


def grid_centres() -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude of the centre of each of the 2,592 cells."""
    half = CELL_DEGREES / 2
    lat, lon = np.meshgrid(np.arange(-90 + half, 90, CELL_DEGREES), np.arange(-180 + half, 180, CELL_DEGREES),
                           indexing="ij")
    return lat.ravel(), lon.ravel()


def great_circle_km(lat: np.ndarray, lon: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Distances between points given in degrees (haversine formula)."""
    a, b, c, d = map(np.radians, (lat, lon, lat2, lon2))
    h = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.minimum(np.sqrt(h), 1))


def monthly_station_means(readings: DataFrame, stations: DataFrame, year: int = YEAR) -> DataFrame:
    """Mean PM2.5 per station and month, for stations with coordinates."""
    values = readings.where((F.col("pm25") != ERROR_CODE) & (F.year("date") == year))
    placed = stations.select("station_id", "latitude", "longitude").dropna()
    return values.groupBy("station_id", F.month("date").alias("month")).agg(F.avg("pm25").alias("mean")).join(
        placed, "station_id")


def _nearest_in_part(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lat, lon = grid_centres()
    cells = np.arange(len(lat))
    for part in parts:
        for month, rows in part.sort_values("station_id").groupby("month"):
            for at in range(0, len(rows), BLOCK):
                block = rows.iloc[at:at + BLOCK]
                km = great_circle_km(lat[:, None], lon[:, None], block["latitude"].to_numpy(),
                                     block["longitude"].to_numpy())
                # Stations come by id, so a stable sort settles distances within a metre.
                near = np.argsort(km.round(3), axis=1, kind="stable")[:, :NEAREST]
                yield pd.DataFrame({
                    "month": month, "cell": np.repeat(cells, near.shape[1]), "km": np.take_along_axis(km, near, 1).ravel(),
                    "station_id": block["station_id"].to_numpy()[near.ravel()],
                    "mean": block["mean"].to_numpy()[near.ravel()]})


def pm25_surface(readings: DataFrame, stations: DataFrame, year: int = YEAR) -> DataFrame:
    """Mean PM2.5 of each month at the centre of each 5 by 5 degree cell.

    The average of the five nearest stations that have a mean in the month, weighted by the
    inverse square of their distance (1 km at least).  Every task keeps the nearest of its own
    stations for each cell; as the cells are fixed, the work grows with the stations alone.
    """
    near = monthly_station_means(readings, stations, year).mapInPandas(
        _nearest_in_part, "month int, cell int, km double, station_id string, mean double")
    order = Window.partitionBy("month", "cell").orderBy(F.round("km", 3), "station_id")
    weight = 1 / F.greatest(F.col("km"), F.lit(1.0)) ** 2
    cells = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEAREST).groupBy(
        "month", "cell").agg((F.sum(weight * F.col("mean")) / F.sum(weight)).alias("pm25"), F.min("km").alias("nearest_km"))
    across = 360 // CELL_DEGREES
    return cells.select(
        "month", (F.floor(F.col("cell") / across) * CELL_DEGREES - 90 + CELL_DEGREES / 2).alias("latitude"),
        (F.col("cell") % across * CELL_DEGREES - 180 + CELL_DEGREES / 2).alias("longitude"), "pm25", "nearest_km")


PM25_SURFACE_SQL = """
WITH m AS (SELECT station_id, CAST(month(date) AS INT) AS month, avg(pm25) AS mean FROM readings
           WHERE year(date) = 2025 AND pm25 <> -999 AND NOT isnan(pm25) GROUP BY ALL),
s AS (SELECT m.*, latitude AS y, longitude AS x FROM m JOIN stations USING (station_id)
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT a.i * 5 - 87.5 AS latitude, b.j * 5 - 177.5 AS longitude FROM range(36) a(i), range(72) b(j)),
d AS (SELECT c.*, s.*, 2 * 6371 * asin(least(1, sqrt(sin(radians(y - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(y)) * sin(radians(x - longitude) / 2) ** 2))) AS km FROM c, s),
n AS (SELECT *, row_number() OVER (PARTITION BY month, latitude, longitude ORDER BY round(km, 3), station_id) AS k FROM d)
SELECT month, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude,
       sum(mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS pm25, min(km) AS nearest_km
FROM n WHERE k <= 5 GROUP BY ALL
"""
