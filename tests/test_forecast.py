"""The day-ahead forecast: what it may look at, and how good it is."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.operators import forecast, outliers
from airgrid.plans import jobs
from tests.builders import T0, hours, readings, series


def _days(spark, values, station):
    """One reading a day."""
    return readings(spark, [{"ts": t, "station_id": station, "pm25": v}
                            for t, v in zip(hours(24 * len(values), T0)[::24], values)])


def test_later_days_change_no_earlier_forecast(spark):
    rng = np.random.default_rng(3)
    values = (30 + 5 * rng.normal(size=50)).tolist()
    changed = values[:44] + [500.0] * 6
    a, b = (forecast.day_ahead_forecast(_days(spark, v, "S1")).orderBy("date").collect() for v in (values, changed))
    assert len(a) == len(b) == 11
    assert [r.predicted for r in a[:5]] == pytest.approx([r.predicted for r in b[:5]])
    assert [r.baseline for r in a] == values[39:]
    assert a[-1].actual_mean is None and b[-1].predicted != pytest.approx(a[-1].predicted)


def test_short_stations_still_get_a_forecast(spark):
    one = forecast.day_ahead_forecast(_days(spark, [7.0], "S1")).collect()
    assert [(r.baseline, r.predicted) for r in one] == [(7.0, 7.0)]
    assert forecast.day_ahead_forecast(_days(spark, [None, -999.0], "S1")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_day(spark, root, scale):
    found = jobs.pm25_day_ahead_forecast(spark, root.replace("sf0.01", scale))
    errors = forecast.forecast_errors(found).first()
    assert found.filter(F.isnull("predicted") | F.isnan("predicted")).count() == 0
    assert errors.predicted_error < errors.baseline_error


def test_anomaly_score_ignores_the_level(spark):
    values = [10.0, 11.0, 12.0, 13.0, 90.0]
    low, high = (outliers.station_anomalies(_days(spark, [v + c for v in values], "S1")).collect() for c in (0, 40))
    assert [(r.measure, r.value, r.usual) for r in low] == [("pm25", 90.0, 12.0)]
    assert low[0].score == pytest.approx(0.6745 * 78) and high[0].score == pytest.approx(low[0].score)
    assert outliers.station_anomalies(series(spark, [5.0, 5.0, 900.0])).count() == 0
