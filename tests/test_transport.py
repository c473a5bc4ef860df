"""Nearest stations against all pairs, and lags against a plain search."""

import datetime as dt

import numpy as np
import pytest

from airgrid.operators import transport
from airgrid.operators.surface import great_circle_km

from . import builders


def test_nearest_stations_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    lat = np.concatenate([rng.uniform(-90, 90, 60), 48 + rng.normal(0, 0.02, 80), [90, -90, 10, 10, 10]])
    lon = np.concatenate([rng.uniform(-180, 180, 60), 11 + rng.normal(0, 0.02, 80), [0, 0, 179.99, -179.99, 179.99]])
    names = [f"S{i:03}" for i in range(len(lat))]
    table = spark.createDataFrame(list(zip(names, lat.tolist(), lon.tolist(), strict=True)),
                                  "station_id string, latitude double, longitude double")
    got = {}
    for r in transport.nearest_stations(table).collect():
        got.setdefault(r["station_id"], set()).add((r["neighbour_id"], round(r["distance_km"], 6)))
    km = great_circle_km(lat[:, None], lon[:, None], lat, lon)
    for i, name in enumerate(names):
        near = sorted((round(km[i, j], 3), names[j], j) for j in range(len(names)) if j != i)[:5]
        assert got[name] == {(n, round(km[i, j], 6)) for _, n, j in near}
    assert transport.nearest_stations(table.limit(3)).count() == 6
    assert transport.nearest_stations(table.limit(0)).count() == 0


def test_a_neighbour_that_follows_has_a_positive_lag(spark):
    rng = np.random.default_rng(5)
    wave, start = rng.normal(60, 9, 500), dt.datetime(2025, 2, 1)
    rows = []
    for hour in range(60, 400):
        ts = start + dt.timedelta(hours=hour)
        values = {"A": wave[hour], "B": wave[hour - 7] + rng.normal(), "C": 5.0, "D": wave[hour] if hour < 150 else None}
        rows += [{"station_id": s, "ts": ts, "pm25": v} for s, v in values.items() if hour % 11]
    stations = spark.createDataFrame([(s, 10.0, float(k)) for k, s in enumerate("ABCD")] + [("E", 1.0, 1.0), ("F", None, None)],
                                     "station_id string, latitude double, longitude double")
    got = {(r["station_id"], r["neighbour_id"]): r for r in transport.pollution_transport(
        builders.readings(spark, rows), stations).collect()}
    assert set(got) == {(a, b) for a in "ABCD" for b in "ABCD" if a != b}
    assert (got["A", "B"]["lag_hours"], got["B", "A"]["lag_hours"]) == (7, -7)
    assert got["A", "B"]["correlation"] == pytest.approx(got["B", "A"]["correlation"]) and got["A", "B"]["correlation"] > 0.9
    assert got["A", "C"]["lag_hours"] is None and got["A", "D"]["correlation"] is None


def test_equal_correlations_take_the_shortest_lag():
    hours, day = np.arange(960), np.tile(np.sin(np.arange(12) * np.pi / 6), 80)
    assert transport.best_lag(hours, day, hours, np.roll(day, 6))[0] == 6
    assert transport.best_lag(hours, day, hours, day)[0] == 0
