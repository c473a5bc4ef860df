"""Lines that correct sensors to the values of a reference site, by medians of slopes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR
from airgrid.functions.calendar import utc_hour_start
from airgrid.operators.filters import year_filter
from airgrid.operators.ingest import LONG_MEASUREMENTS_SQL

REFERENCE_LOCATION = 17
#: Sensor values closer than this are equal.
SAME = 1e-9
#: Pairs of hours that are looked at to guess where the median slope lies.
GUESS_PAIRS = 100_000


def _slopes(s: np.ndarray, r: np.ndarray) -> Iterator[np.ndarray]:
    """The slopes between all pairs of points with different ``s``, which is in order."""
    for apart in range(1, len(s)):
        run = s[apart:] - s[:-apart]
        yield (r[apart:] - r[:-apart])[run > SAME] / run[run > SAME]


def median_slope(s: np.ndarray, r: np.ndarray) -> float | None:
    """The median slope over all pairs of points with different ``s``; None without such a pair.

    A year of hours has 38 million pairs.  Random pairs tell a narrow range that should hold
    the median, so only slopes in that range are kept; if it lies elsewhere, the range widens.
    """
    order = np.argsort(s, kind="stable")
    s, r = s[order], r[order]
    one, other = np.random.default_rng(0).integers(0, max(len(s), 1), (2, GUESS_PAIRS if len(s) else 0))
    run = s[one] - s[other]
    guess = (r[one] - r[other])[np.abs(run) > SAME] / run[np.abs(run) > SAME]
    for share in (0.02, 0.1, 0.5):
        low, high = np.quantile(guess, [0.5 - share, 0.5 + share]) if share < 0.5 and len(guess) else (-np.inf, np.inf)
        below = total = 0
        inside = []
        for slopes in _slopes(s, r):
            total += len(slopes)
            below += int((slopes < low).sum())
            inside.append(slopes[(slopes >= low) & (slopes <= high)])
        if not total:
            return None
        middle = [(total - 1) // 2 - below, total // 2 - below]
        if 0 <= middle[0] and middle[1] < sum(map(len, inside)):
            return float(np.partition(np.concatenate(inside), middle)[middle].mean())
    raise ValueError("slopes must be finite")


def _line(key: tuple[int, str], hours: pd.DataFrame) -> pd.DataFrame:
    s, r = hours["s"].to_numpy(), hours["r"].to_numpy()
    slope = median_slope(s, r)
    found = [] if slope is None else [(*key, len(s), slope, float(np.median(r - slope * s)))]
    return pd.DataFrame(found, columns=["sensor_id", "measure", "hours", "slope", "intercept"])


def sensor_calibration(measurements: DataFrame, reference: int = REFERENCE_LOCATION, year: int = YEAR) -> DataFrame:
    """For each sensor, the line ``intercept + slope * value`` that fits the ``reference`` location's values.

    ``measurements`` is the long table of archived values.  Hourly means are compared in the
    hours that both have.  The line is that of Theil and Sen: up to 29% of the hours may be
    outliers without moving it far.  Sensors of the reference itself, and those with fewer than
    two different values in common hours, have no line.  A task holds a sensor's hours of one year.
    """
    rows = year_filter(measurements, year).where(F.col("value") != ERROR_CODE)
    # A sensor that several locations list has all its rows at each of them.
    hourly = rows.groupBy("sensor_id", "measure", utc_hour_start("ts").alias("hour"), "location_id").agg(
        F.sum("value").alias("total"), F.count("value").alias("n"))
    site = hourly.where(F.col("location_id") == reference).groupBy("measure", "hour").agg(
        (F.sum("total") / F.sum("n")).alias("r"))
    sensors = hourly.groupBy("sensor_id", "measure", "hour").agg(
        F.min_by(F.col("total") / F.col("n"), "location_id").alias("s"),
        F.bool_or(F.col("location_id") == reference).alias("at_site")).where(~F.col("at_site"))
    return sensors.join(site, ["measure", "hour"]).select("sensor_id", "measure", "s", "r").groupBy(
        "sensor_id", "measure").applyInPandas(
        _line, "sensor_id long, measure string, hours long, slope double, intercept double")


SENSOR_CALIBRATION_SQL = f"""
WITH v AS (SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM ({LONG_MEASUREMENTS_SQL})
      WHERE value <> -999 AND NOT isnan(value) AND year(timezone('UTC', ts)) = 2025),
r AS (SELECT measure, date_trunc('hour', ts) AS hour, avg(value) AS r FROM v WHERE location_id = 17 GROUP BY ALL),
o AS (SELECT sensor_id, measure, min(location_id) AS location_id FROM v
      GROUP BY ALL HAVING NOT bool_or(location_id = 17)),
s AS (SELECT sensor_id, measure, date_trunc('hour', ts) AS hour, avg(value) AS s
      FROM v JOIN o USING (sensor_id, measure, location_id) GROUP BY ALL),
b AS (SELECT * FROM s JOIN r USING (measure, hour)),
l AS (SELECT a.sensor_id, a.measure, median((b.r - a.r) / (b.s - a.s)) AS slope
      FROM b AS a JOIN b ON a.sensor_id = b.sensor_id AND a.measure = b.measure AND b.s > a.s + 1e-9 GROUP BY ALL)
SELECT sensor_id, measure, count(*) AS hours, any_value(slope) AS slope, median(r - slope * s) AS intercept
FROM b JOIN l USING (sensor_id, measure) GROUP BY ALL
"""
