"""Every query with a DuckDB statement gives the same rows as DuckDB does, at sf0.01."""

import pytest

from airgrid.operators import (
    calibration,
    clean,
    coverage,
    density,
    distribution,
    feed,
    filters,
    ingest,
    outliers,
    pca,
    reconciliation,
    spectral,
    summary,
    surface,
    temporal,
    transport,
)
from airgrid.operators.sql_common import READINGS_CTE
from airgrid.plans import cleaning, ingest as ingest_jobs, jobs, reports
from airgrid.plans import feed as feed_jobs
from airgrid.streaming import episodes, silence
from tests.support import assert_frames_match, duck_frame

CASES = {
    "daily_violations": (jobs.daily_violations, temporal.DAILY_VIOLATIONS_SQL),
    "daily_means": (jobs.daily_means, temporal.DAILY_MEANS_SQL),
    "station_day_matrix": (jobs.station_day_matrix, temporal.STATION_DAY_MATRIX_SQL),
    "station_zone_lookup": (jobs.station_zone_lookup, temporal.STATION_ZONE_LOOKUP_SQL),
    "zone_station_order": (jobs.zone_station_order, temporal.ZONE_STATION_ORDER_SQL),
    "network_series": (jobs.network_series, temporal.NETWORK_SERIES_SQL),
    "hourly_profile": (jobs.hourly_profile, temporal.HOURLY_PROFILE_SQL),
    "monthly_profile": (jobs.monthly_profile, temporal.MONTHLY_PROFILE_SQL),
    "threshold_scale": (jobs.threshold_scale, temporal.THRESHOLD_SCALE_SQL),
    "year_filter": (jobs.year_filter, filters.YEAR_FILTER_SQL),
    "month_range_filter": (jobs.month_range_filter, filters.MONTH_RANGE_FILTER_SQL),
    "zone_region_filter": (jobs.zone_region_filter, filters.ZONE_REGION_FILTER_SQL),
    "station_series": (jobs.station_series, filters.STATION_SERIES_SQL),
    "violation_flags": (jobs.violation_flags, filters.VIOLATION_FLAGS_SQL),
    "severity_bands": (jobs.severity_bands, filters.SEVERITY_BANDS_SQL),
    "floor_negatives": (jobs.floor_negatives, filters.FLOOR_NEGATIVES_SQL),
    "clip_ranges": (jobs.clip_ranges, filters.CLIP_RANGES_SQL),
    "drop_empty_rows": (jobs.drop_empty_rows, filters.DROP_EMPTY_ROWS_SQL),
    "calendar_features": (jobs.calendar_features, filters.CALENDAR_FEATURES_SQL),
    "read_readings": (jobs.read_readings_job, f"WITH {READINGS_CTE} SELECT * FROM r"),
    "region_zone_summary": (jobs.region_zone_summary, summary.REGION_ZONE_SUMMARY_SQL),
    "network_kpis": (jobs.network_kpis, summary.NETWORK_KPIS_SQL),
    "filter_domains": (jobs.filter_domains, summary.FILTER_DOMAINS_SQL),
    "zone_counts": (jobs.zone_counts, summary.ZONE_COUNTS_SQL),
    "describe_measures": (jobs.describe_measures, summary.DESCRIBE_MEASURES_SQL),
    "minmax_scale": (jobs.minmax_scale, summary.MINMAX_SCALE_SQL),
    "station_health_scorecard": (jobs.station_health_scorecard,
                                 summary.STATION_HEALTH_SCORECARD_SQL),
    "tail_statistics": (jobs.tail_statistics, distribution.TAIL_STATISTICS_SQL),
    "station_kpis": (jobs.station_kpis, distribution.STATION_KPIS_SQL),
    "worst_station": (jobs.worst_station, distribution.WORST_STATION_SQL),
    "worst_station_tail_statistics": (jobs.worst_station_tail_statistics,
                                      distribution.WORST_STATION_TAIL_STATISTICS_SQL),
    "interpolate_gaps": (cleaning.interpolate_gaps, clean.INTERPOLATE_GAPS_SQL),
    "fill_remaining": (cleaning.fill_remaining, clean.FILL_REMAINING_SQL),
    "clean_readings": (cleaning.clean_readings, clean.CLEAN_READINGS_SQL),
    "retention_report": (cleaning.retention_report, clean.RETENTION_REPORT_SQL),
    "sort_readings": (cleaning.sort_readings, clean.SORT_READINGS_SQL),
    "readings_dedup": (cleaning.readings_dedup, clean.READINGS_DEDUP_SQL),
    "readings_quarantine": (cleaning.readings_quarantine, clean.READINGS_QUARANTINE_SQL),
    "write_readings": (cleaning.write_readings, f"WITH {READINGS_CTE} SELECT * FROM r"),
    "write_stations": (cleaning.write_stations, "SELECT * FROM stations"),
    "incremental_readings": (cleaning.incremental_readings,
                             f"WITH {READINGS_CTE} SELECT * FROM r"),
    "density_histogram": (jobs.density_histogram, density.DENSITY_HISTOGRAM_SQL),
    "positive_histogram": (jobs.positive_histogram, density.POSITIVE_HISTOGRAM_SQL),
    "tail_histogram": (jobs.tail_histogram, density.TAIL_HISTOGRAM_SQL),
    "kde_curve": (jobs.kde_curve, density.KDE_CURVE_SQL),
    "power_spectrum": (jobs.power_spectrum, spectral.POWER_SPECTRUM_SQL),
    "spectral_peaks": (jobs.spectral_peaks, spectral.SPECTRAL_PEAKS_SQL),
    "top_periods": (jobs.top_periods, spectral.TOP_PERIODS_SQL),
    "cycle_flags": (jobs.cycle_flags, spectral.CYCLE_FLAGS_SQL),
    "station_cycle_flags": (jobs.station_cycle_flags, spectral.STATION_CYCLE_FLAGS_SQL),
    "station_means": (jobs.station_means, pca.STATION_MEANS_SQL),
    "impute_means": (jobs.impute_means, pca.IMPUTE_MEANS_SQL),
    "standardize": (jobs.standardize, pca.STANDARDIZE_SQL),
    "scan_locations": (ingest_jobs.scan_locations, ingest.SCAN_LOCATIONS_SQL),
    "explode_sensors": (ingest_jobs.explode_sensors, ingest.EXPLODE_SENSORS_SQL),
    "normalize_parameters": (ingest_jobs.normalize_parameters, ingest.NORMALIZE_PARAMETERS_SQL),
    "scan_measurement_pages": (ingest_jobs.scan_measurement_pages,
                               ingest.SCAN_MEASUREMENT_PAGES_SQL),
    "coerce_numeric": (ingest_jobs.coerce_numeric, ingest.COERCE_NUMERIC_SQL),
    "extract_timestamps": (ingest_jobs.extract_timestamps, ingest.EXTRACT_TIMESTAMPS_SQL),
    "page_audit": (ingest_jobs.page_audit, ingest.PAGE_AUDIT_SQL),
    "long_measurements": (ingest_jobs.long_measurements, ingest.LONG_MEASUREMENTS_SQL),
    "location_coverage": (ingest_jobs.location_coverage, ingest.LOCATION_COVERAGE_SQL),
    "pivot_measurements": (ingest_jobs.pivot_measurements, ingest.PIVOT_MEASUREMENTS_SQL),
    "resample_hourly": (ingest_jobs.resample_hourly, ingest.RESAMPLE_HOURLY_SQL),
    "attach_stations": (ingest_jobs.attach_stations, ingest.ATTACH_STATIONS_SQL),
    "region_density": (ingest_jobs.region_density, ingest.REGION_DENSITY_SQL),
    "feed_late_arrivals": (feed_jobs.feed_late_arrivals, feed.FEED_LATE_ARRIVALS_SQL),
    "feed_quarantine": (feed_jobs.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    "feed_hourly_wide": (feed_jobs.feed_hourly_wide, feed.FEED_HOURLY_WIDE_SQL),
    "feed_latest_values": (feed_jobs.feed_latest_values, feed.FEED_LATEST_VALUES_SQL),
    "feed_hourly_means_stream": (feed_jobs.feed_hourly_means_stream, feed.FEED_HOURLY_MEANS_SQL),
    "feed_daily_violations_stream": (feed_jobs.feed_daily_violations_stream,
                                     feed.FEED_DAILY_VIOLATIONS_SQL),
    "regional_report": (reports.regional_report, reports.REGIONAL_REPORT_SQL),
    "station_outages": (jobs.station_outages, coverage.STATION_OUTAGES_SQL),
    "station_exceedance_streaks": (jobs.station_exceedance_streaks, coverage.EXCEEDANCE_STREAKS_SQL),
    "regional_daily_trend": (jobs.regional_daily_trend, summary.REGIONAL_DAILY_TREND_SQL),
    "feed_coverage_daily": (feed_jobs.feed_coverage_daily, feed.FEED_COVERAGE_DAILY_SQL),
    "feed_archive_reconciliation": (feed_jobs.feed_archive_reconciliation,
                                    reconciliation.FEED_ARCHIVE_RECONCILIATION_SQL),
    "station_anomalies": (jobs.station_anomalies, outliers.STATION_ANOMALIES_SQL),
    "zone_profile_audit": (jobs.zone_profile_audit, outliers.ZONE_PROFILE_AUDIT_SQL),
    "network_incidents": (jobs.network_incidents, coverage.NETWORK_INCIDENTS_SQL),
    "pm25_surface": (jobs.pm25_surface, surface.PM25_SURFACE_SQL),
    "daily_mean_revisions": (feed_jobs.daily_mean_revisions, feed.DAILY_MEAN_REVISIONS_SQL),
    "pollution_transport": (jobs.pollution_transport, transport.POLLUTION_TRANSPORT_SQL),
    "sensor_calibration": (feed_jobs.sensor_calibration, calibration.SENSOR_CALIBRATION_SQL),
    "episode_sessions_stream": (feed_jobs.episode_sessions_stream, episodes.EPISODES_SQL),
    "sensor_silence_alerts": (feed_jobs.sensor_silence_alerts, silence.SILENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, root, name):
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    want = duck_frame(sql, root)
    assert_frames_match(got, want)


def test_power_spectrum_within_stated_tolerance(spark, root):
    got = jobs.power_spectrum(spark, root).toPandas()
    want = duck_frame(spectral.POWER_SPECTRUM_SQL, root)
    scale = float(want["power"].max())
    assert_frames_match(got, want, rel=0.0, abs_tol=1e-9 * scale)
