"""Median slopes against all pairs, and lines that outliers do not move."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from airgrid.operators import calibration


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 301])
def test_median_slope_is_that_of_all_pairs(n):
    rng = np.random.default_rng(n)
    s, r = rng.integers(0, 40, n) / 4, rng.normal(size=n)
    slopes = [(r[j] - r[i]) / (s[j] - s[i]) for i, j in combinations(range(n), 2) if s[i] != s[j]]
    assert calibration.median_slope(s, r) == (pytest.approx(np.median(slopes)) if slopes else None)


def test_median_slope_when_the_guess_misses():
    s = np.concatenate([np.arange(60.0), np.full(2000, 100.0)])  # nearly all pairs are equal in s
    r = np.concatenate([2 * np.arange(60.0), np.linspace(-1e6, 1e6, 2000)])
    slopes = [(r[j] - r[i]) / (s[j] - s[i]) for i in range(60) for j in range(i + 1, len(s))]
    assert calibration.median_slope(s, r) == pytest.approx(np.median(slopes))


def test_outliers_do_not_move_the_line(spark):
    start, rows = dt.datetime(2025, 5, 1), []
    for hour in range(40):
        ts, true = start + dt.timedelta(hours=hour), 10.0 + hour % 9
        rows += [(17, 101, "pm25", ts, true), (3, 7, "pm25", ts, 9000.0 if hour % 5 == 0 else (true - 4) / 2)]
        rows += [(4, 7, "pm25", *rows[-1][3:]), (3, 8, "pm25", ts, 5.0), (17, 9, "no2", ts, true), (3, 9, "no2", ts, true)]
    rows += [(3, 7, "pm25", None, 1.0), (3, 7, "pm25", start, None), (3, 7, "pm25", start, -999.0)]
    table = spark.createDataFrame(rows, "location_id long, sensor_id long, measure string, ts timestamp, value double")
    (line,) = calibration.sensor_calibration(table).collect()
    assert (line["sensor_id"], line["measure"], line["hours"]) == (7, "pm25", 40)
    assert (line["slope"], line["intercept"]) == (pytest.approx(2, rel=0.01), pytest.approx(4, abs=0.1))
