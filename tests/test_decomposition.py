"""A line and a fixed daily pattern are found again, and one outlier moves neither."""

import numpy as np
import pytest

from airgrid.operators import decomposition
from airgrid.plans import jobs


def gappy_hours(rng, days):
    hours = np.arange(days * 24) + 5
    out = rng.integers(0, len(hours) - 80)
    return hours[(rng.random(len(hours)) < 0.93) & ((np.arange(len(hours)) < out) | (np.arange(len(hours)) > out + 60))]


@pytest.mark.parametrize("days", [28, 60, 300])
def test_a_line_and_a_daily_pattern_are_found_again(days):
    rng = np.random.default_rng(days)
    for size in (0.1, 5, 80):
        hours, pattern = gappy_hours(rng, days), size * rng.random(24) ** 3
        pattern -= pattern.mean()
        line, cycle = 20 + rng.normal(0, 0.05) * hours, pattern[hours % 24]
        trend, found = decomposition.decompose(hours, line + cycle)
        most = 0.01 * np.ptp(line + cycle)
        assert np.abs(trend - line).max() < most and np.abs(found - cycle).max() < most


def test_one_outlier_moves_neither_trend_nor_cycle(spark, root):
    rows = jobs.seasonal_decomposition(spark, root).toPandas()
    assert not rows.isna().any().any()
    assert np.abs(rows["value"] - rows["trend"] - rows["cycle"] - rows["rest"]).max() < 1e-6
    rng = np.random.default_rng(1)
    for _, station in rows.sort_values("ts").groupby("station_id"):
        hours = (station["ts"].astype("int64") // (3600 * 10**6 if station["ts"].dt.unit == "us" else 3600 * 10**9)).to_numpy()
        before = decomposition.decompose(hours, station["value"].to_numpy())
        for at in [0, len(hours) - 1, *rng.integers(0, len(hours), 12)]:
            values = station["value"].to_numpy().copy()
            values[at] += 1000
            after = decomposition.decompose(hours, values)
            assert max(np.abs(a - b).max() for a, b in zip(before, after, strict=True)) < 10


@pytest.mark.parametrize("hours", [[7], [7, 8], [7, 5000], list(range(7, 40))])
def test_few_values_have_finite_parts(hours):
    trend, cycle = decomposition.decompose(np.array(hours), np.linspace(3, 9, len(hours)))
    assert np.isfinite(trend).all() and np.isfinite(cycle).all()
