"""Trend, daily cycle and rest of each station's PM2.5, by local regression that ignores outliers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR
from airgrid.functions.calendar import utc_hour_start
from airgrid.operators.filters import year_filter

DAY = 24
TREND_HOURS = 14 * DAY
CYCLE_DAYS = 21
#: Fits with new weights for outliers, and steps between trend and cycle in each.
FITS, STEPS = 4, 6


def _near(reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps from -reach to reach and their weights, which fall to zero beyond (tricube)."""
    steps = np.arange(-reach, reach + 1)
    return steps, (1 - np.abs(steps / (reach + 1)) ** 3) ** 3


def _sums(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each place, the sum of the values around it times ``weights``, given from the left."""
    reach = len(weights) // 2
    return np.convolve(values, weights[::-1])[reach:reach + len(values)]


class _Line:
    """Local straight lines through weighted values at every hour."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.steps, self.near = _near(TREND_HOURS)
        self.s0, self.s1, self.s2 = (_sums(weights, self.near * self.steps**power) for power in range(3))

    def through(self, values: np.ndarray) -> np.ndarray:
        t0, t1 = (_sums(self.weights * values, self.near * self.steps**power) for power in range(2))
        spread = self.s0 * self.s2 - self.s1**2
        known = self.s0 > 1e-9
        line = spread > 1e-6 * self.s0 * self.s2 + 1e-9
        fitted = np.where(line, self.s2 * t0 - self.s1 * t1, t0) / np.where(line, spread, np.where(known, self.s0, 1))
        at = np.arange(len(values))
        return np.interp(at, at[known], fitted[known])


def _cycle(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean of each hour of day over the weeks around, less the mean of its day."""
    _, near = _near(CYCLE_DAYS)
    v, w = (x.reshape(-1, DAY) for x in (values * weights, weights))
    total, count = (np.apply_along_axis(_sums, 0, x, near) for x in (v, w))
    known = count > 1e-9
    cycle = np.where(known, total / np.where(known, count, 1), 0.0)
    return (cycle - cycle.mean(axis=1, keepdims=True)).ravel()


def _outlier_weights(rest: np.ndarray, present: np.ndarray) -> np.ndarray:
    """1 for a value that fits, falling to 0 at six times the usual distance (bisquare)."""
    size = np.abs(rest)
    most = 6 * np.median(size[present]) + 1e-6 * (1 + size[present].min())
    return np.where(present & (size < most), (1 - np.minimum(size / most, 1) ** 2) ** 2, 0.0)


def decompose(hours: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and cycle at ``hours``, which count from a midnight and are in order."""
    first = hours[0] // DAY * DAY
    at, length = hours - first, (hours[-1] // DAY + 1) * DAY - first
    y, present = np.zeros(length), np.zeros(length, bool)
    y[at], present[at] = values, True
    # Medians give a first idea of the outliers.
    table = pd.DataFrame(np.where(present, y, np.nan).reshape(-1, DAY))
    table = table.sub(table.median(axis=1), axis=0)
    rest = table.sub(table.median(axis=0), axis=1).to_numpy().ravel()
    cycle = np.zeros(length)
    for _ in range(FITS):
        weights = _outlier_weights(np.nan_to_num(rest), present)
        line = _Line(weights)
        for _ in range(STEPS):
            trend = line.through(y - cycle)
            cycle = _cycle(y - trend, weights)
        rest = y - trend - cycle
    return trend[at], cycle[at]


def _parts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("hour")
    trend, cycle = decompose(rows["hour"].to_numpy(), rows["value"].to_numpy())
    return rows.assign(trend=trend, cycle=cycle, rest=rows["value"] - trend - cycle).drop(columns="hour")


def seasonal_decomposition(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """``value`` of each station and hour as ``trend`` + ``cycle`` + ``rest``.

    The trend is a local straight line through about four weeks.  The cycle is what each hour of
    day differs from the day's mean in the weeks around.  Each is fitted to what the other leaves,
    and values far from both lose their weight.  A task holds a station's hours of one year.
    """
    values = year_filter(readings, year).where((F.col("pm25") != ERROR_CODE) & ~F.isnan("pm25"))
    hourly = values.groupBy("station_id", utc_hour_start("ts").alias("ts")).agg(F.avg("pm25").alias("value"))
    return hourly.withColumn("hour", F.floor(F.unix_seconds("ts") / 3600)).groupBy("station_id").applyInPandas(
        _parts, "station_id string, ts timestamp, value double, trend double, cycle double, rest double")
