"""Jobs over the stored readings table (and the small regions table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import (
    coverage,
    daily_courses,
    decomposition,
    density,
    distribution,
    filters,
    forecast,
    outliers,
    pca,
    rollup,
    spectral,
    summary,
    surface,
    temporal,
    transport,
)
from airgrid.session import cut_lineage, table_store
from airgrid.sources.storage import write_table
from airgrid.sources.tables import read_readings, read_table


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_readings(spark, root)


def read_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored readings with a declared schema, NaN measures as NULL."""
    return _readings(spark, root)


def daily_violations(spark: SparkSession, root: str) -> DataFrame:
    return temporal.daily_violations(_readings(spark, root))


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    return temporal.daily_means(_readings(spark, root))


def station_day_matrix(spark: SparkSession, root: str) -> DataFrame:
    return temporal.station_day_matrix(temporal.daily_violations(_readings(spark, root)))


def station_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    return temporal.station_zone_lookup(temporal.daily_violations(_readings(spark, root)))


def zone_station_order(spark: SparkSession, root: str) -> DataFrame:
    lookup = temporal.station_zone_lookup(temporal.daily_violations(_readings(spark, root)))
    return temporal.zone_station_order(lookup)


def network_series(spark: SparkSession, root: str) -> DataFrame:
    return temporal.network_series(_readings(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return temporal.hourly_profile(_readings(spark, root))


def monthly_profile(spark: SparkSession, root: str) -> DataFrame:
    return temporal.monthly_profile(_readings(spark, root))


def threshold_scale(spark: SparkSession, root: str) -> DataFrame:
    cells = temporal.station_day_matrix(temporal.daily_violations(_readings(spark, root)))
    return temporal.threshold_scale(cells)


def year_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.year_filter(_readings(spark, root))


def month_range_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.month_range_filter(_readings(spark, root))


def zone_region_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.zone_region_filter(_readings(spark, root),
                                      regions=read_table(spark, root, "regions"))


def station_series(spark: SparkSession, root: str) -> DataFrame:
    return filters.station_series(_readings(spark, root))


def violation_flags(spark: SparkSession, root: str) -> DataFrame:
    return filters.violation_flags(_readings(spark, root))


def severity_bands(spark: SparkSession, root: str) -> DataFrame:
    return filters.severity_bands(_readings(spark, root))


def floor_negatives(spark: SparkSession, root: str) -> DataFrame:
    return filters.floor_negatives(_readings(spark, root))


def clip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return filters.clip_ranges(_readings(spark, root))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    return filters.drop_empty_rows(_readings(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return filters.calendar_features(_readings(spark, root))


def region_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.region_zone_summary(_readings(spark, root))


def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    return summary.network_kpis(_readings(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return summary.filter_domains(_readings(spark, root))


def zone_counts(spark: SparkSession, root: str) -> DataFrame:
    return summary.zone_counts(_readings(spark, root))


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    return summary.describe_measures(_readings(spark, root))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return summary.minmax_scale(_readings(spark, root))


def station_health_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return summary.station_health_scorecard(_readings(spark, root))


def tail_statistics(spark: SparkSession, root: str) -> DataFrame:
    return distribution.tail_statistics(_readings(spark, root))


def station_kpis(spark: SparkSession, root: str) -> DataFrame:
    return distribution.station_kpis(_readings(spark, root))


def approx_tail_statistics(spark: SparkSession, root: str) -> DataFrame:
    return distribution.approx_tail_statistics(_readings(spark, root))


def worst_station(spark: SparkSession, root: str) -> DataFrame:
    return distribution.worst_station(_readings(spark, root))


def worst_station_tail_statistics(spark: SparkSession, root: str) -> DataFrame:
    return distribution.worst_station_tail_statistics(_readings(spark, root))


def density_histogram(spark: SparkSession, root: str) -> DataFrame:
    return density.density_histogram(_readings(spark, root))


def positive_histogram(spark: SparkSession, root: str) -> DataFrame:
    return density.positive_histogram(_readings(spark, root))


def tail_histogram(spark: SparkSession, root: str) -> DataFrame:
    return density.tail_histogram(_readings(spark, root))


def kde_curve(spark: SparkSession, root: str) -> DataFrame:
    return density.kde_curve(_readings(spark, root))


def kde_modes(spark: SparkSession, root: str) -> DataFrame:
    return density.kde_modes(density.kde_curve(_readings(spark, root)))


def power_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return spectral.power_spectrum(_readings(spark, root))


def spectral_peaks(spark: SparkSession, root: str) -> DataFrame:
    return spectral.network_peaks(_readings(spark, root)).select("k", "period_hours", "power")


def top_periods(spark: SparkSession, root: str) -> DataFrame:
    return spectral.network_top_periods(_readings(spark, root))


def cycle_flags(spark: SparkSession, root: str) -> DataFrame:
    return spectral.network_cycle_flags(_readings(spark, root))


def station_cycle_flags(spark: SparkSession, root: str) -> DataFrame:
    return spectral.station_cycle_flags(_readings(spark, root))


def station_means(spark: SparkSession, root: str) -> DataFrame:
    return pca.station_means(_readings(spark, root))


def impute_means(spark: SparkSession, root: str) -> DataFrame:
    return pca.impute_means(pca.station_means(_readings(spark, root)))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return pca.standardize(pca.station_means(_readings(spark, root)))


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    return pca.pca_analysis(_readings(spark, root)).scores


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    return pca.pca_analysis(_readings(spark, root)).loadings


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    return pca.pca_analysis(_readings(spark, root)).variance


def biplot_vectors(spark: SparkSession, root: str) -> DataFrame:
    return pca.pca_analysis(_readings(spark, root)).biplot


def top_loadings(spark: SparkSession, root: str) -> DataFrame:
    return pca.pca_analysis(_readings(spark, root)).top


def station_exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return coverage.exceedance_streaks(_readings(spark, root))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    return coverage.station_outages(_readings(spark, root))


def regional_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return summary.regional_daily_trend(_readings(spark, root))


def station_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return outliers.station_anomalies(_readings(spark, root))


def zone_profile_audit(spark: SparkSession, root: str) -> DataFrame:
    means = cut_lineage(pca.station_means(_readings(spark, root)))  # one row per station, read four times
    return outliers.zone_profile_audit(pca.standardize(means))


def pm25_day_ahead_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each station's day means; their mean absolute error is stored beside them."""
    path = table_store(spark, root, "pm25_forecast")
    write_table(forecast.day_ahead_forecast(_readings(spark, root)), path)
    stored = spark.read.parquet(path)
    write_table(forecast.forecast_errors(stored), f"{path}_errors")
    return stored


def network_incidents(spark: SparkSession, root: str) -> DataFrame:
    return coverage.network_incidents(_readings(spark, root))


def level_shifts(spark: SparkSession, root: str) -> DataFrame:
    return daily_courses.level_shifts(_readings(spark, root))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    return daily_courses.unusual_days(_readings(spark, root))


def pm25_surface(spark: SparkSession, root: str) -> DataFrame:
    """The monthly map of PM2.5, stored as a table."""
    path = table_store(spark, root, "pm25_surface")
    write_table(surface.pm25_surface(_readings(spark, root), read_table(spark, root, "stations")), path)
    return spark.read.parquet(path)


def quantile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly percentiles per region, from the stored summaries of single days."""
    path = table_store(spark, root, "daily_sketches")
    write_table(rollup.daily_sketches(_readings(spark, root)), path)
    return rollup.monthly_percentiles(spark.read.parquet(path))


def pollution_transport(spark: SparkSession, root: str) -> DataFrame:
    return transport.pollution_transport(_readings(spark, root), read_table(spark, root, "stations"))


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return decomposition.seasonal_decomposition(_readings(spark, root))
