"""Operators on degenerate readings: empty, one row, a constant column, an all-NULL measure."""

import pytest

from airgrid.operators import (
    clean,
    coverage,
    density,
    distribution,
    filters,
    pca,
    spectral,
    summary,
    temporal,
)
from tests.builders import series

OPERATORS = {
    "daily_violations": temporal.daily_violations,
    "daily_means": temporal.daily_means,
    "matrix": lambda r: temporal.station_day_matrix(temporal.daily_violations(r)),
    "threshold_scale": lambda r: temporal.threshold_scale(
        temporal.station_day_matrix(temporal.daily_violations(r))),
    "zone_order": lambda r: temporal.zone_station_order(
        temporal.station_zone_lookup(temporal.daily_violations(r))),
    "hourly_profile": temporal.hourly_profile,
    "network_series": temporal.network_series,
    "tail_statistics": distribution.tail_statistics,
    "station_kpis": distribution.station_kpis,
    "approx_tail": distribution.approx_tail_statistics,
    "worst_station": distribution.worst_station,
    "region_zone_summary": summary.region_zone_summary,
    "describe": summary.describe_measures,
    "minmax": summary.minmax_scale,
    "scorecard": summary.station_health_scorecard,
    "filter_domains": summary.filter_domains,
    "density_histogram": density.density_histogram,
    "positive_histogram": density.positive_histogram,
    "tail_histogram": density.tail_histogram,
    "kde_curve": density.kde_curve,
    "kde_modes": lambda r: density.kde_modes(density.kde_curve(r)),
    "power_spectrum": spectral.power_spectrum,
    "cycle_flags": spectral.network_cycle_flags,
    "station_cycle_flags": spectral.station_cycle_flags,
    "clean": clean.clean_readings,
    "interpolate": clean.interpolate_gaps,
    "sort": clean.sort_readings,
    "dedup": clean.readings_dedup,
    "quarantine": clean.readings_quarantine,
    "outages": coverage.station_outages,
    "calendar": filters.calendar_features,
    "pca_scores": lambda r: pca.pca_analysis(r).scores,
    "pca_variance": lambda r: pca.pca_analysis(r).variance,
}

N = None


def _inputs(spark):
    empty = series(spark, [1.0]).limit(0)
    one = series(spark, [42.0])
    constant = series(spark, [7.0] * 30)
    all_null = series(spark, [N] * 30)
    return {"empty": empty, "one": one, "constant": constant, "all_null": all_null}


@pytest.mark.parametrize("op", sorted(OPERATORS))
def test_operator_handles_degenerate_tables(spark, op):
    for kind, df in _inputs(spark).items():
        rows = OPERATORS[op](df).collect()
        if kind == "empty":
            assert op in ("cycle_flags", "pca_variance", "describe") or rows == [], (op, rows)


def test_expected_values_on_degenerate_tables(spark):
    ins = _inputs(spark)
    assert density.kde_curve(ins["constant"]).count() == 0
    assert density.density_histogram(ins["constant"]).count() == 0
    t = distribution.tail_statistics(ins["all_null"]).first()
    assert t["count"] == 30 and t.mean is None and t.violations_pct == 0.0
    m = summary.minmax_scale(ins["constant"]).select("scaled").distinct().collect()
    assert [r.scaled for r in m] == [0.0]
    assert clean.clean_readings(ins["all_null"]).count() == 0
    flags = spectral.network_cycle_flags(ins["empty"]).first()
    assert (flags.n_top, flags.daily_cycle, flags.monthly_cycle) == (0, False, False)
