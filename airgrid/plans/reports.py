"""Composite jobs: the four analyses, their filtered form, ingest and table upkeep.

Report jobs write every result table under one folder of the shared store
and return a manifest (table, path, rows).  The cleaned readings they share
are written once and read back, which cuts the lineage the analyses would
otherwise each recompute.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.config import INDUSTRIAL, MEASURES, YEAR
from airgrid.operators import (
    clean,
    density,
    distribution,
    feed,
    filters,
    ingest,
    pca,
    spectral,
    summary,
    temporal,
)
from airgrid.plans.cleaning import clean_and_store
from airgrid.session import table_store
from airgrid.sources import storage
from airgrid.sources.tables import read_readings, read_table, select_readings

log = logging.getLogger(__name__)


@dataclass
class Report:
    """Result tables of one report run, written under ``folder``.

    Tables are queued by ``add`` and written by ``manifest``: the writes are
    independent Spark jobs, submitted from a few threads so that the
    scheduler runs their (mostly small) stages side by side.
    """

    spark: SparkSession
    folder: str
    parallelism: int = 8

    def __post_init__(self):
        self.pending: list[tuple[str, DataFrame]] = []
        self.kept: list[DataFrame] = []
        self.entries: list[tuple[str, str, int]] = []

    def add(self, name: str, df: DataFrame) -> None:
        self.pending.append((name, df))

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist an intermediate that several tables share, until the report is written."""
        self.kept.append(df.persist())
        return df

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table at once and return the stored copy, for tables derived from it."""
        self.entries.append(self._write((name, df)))
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def _write(self, item: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, df = item
        path = f"{self.folder}/{name}"
        rows = storage.write_counted(df, path)
        log.info("wrote %s (%s rows) to %s", name, rows, path)
        return name, path, rows

    def manifest(self) -> DataFrame:
        if self.pending:
            with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
                self.entries += list(pool.map(self._write, self.pending))
            self.pending = []
        for df in self.kept:
            df.unpersist()
        self.kept = []
        return self.spark.createDataFrame(self.entries, "table string, path string, rows bigint")


def cleaned_readings(spark: SparkSession, root: str, report: str) -> DataFrame:
    """Clean the readings under ``root`` into a table of this ``report``'s own; return it."""
    return clean_and_store(spark, read_readings(spark, root),
                           table_store(spark, root, "report_readings", report))


def add_pca(report: Report, readings: DataFrame, min_stations: int = 1) -> None:
    means = pca.station_means(readings)
    # Stations with no value at all cannot be placed; they are left out of the fit.
    present = F.lit(False)
    for m in MEASURES:
        present = present | F.col(m).isNotNull()
    means = report.keep(means.filter(present))
    if means.count() < min_stations:
        log.info("too few stations for components (%s required)", min_stations)
        return
    result = pca.pca_analysis_from_means(means)
    report.add("pca_scores", result.scores)
    report.add("pca_loadings", result.loadings)
    report.add("pca_variance", result.variance)
    report.add("biplot_vectors", result.biplot)
    report.add("top_loadings", result.top)


def add_temporal(report: Report, readings: DataFrame, with_spectrum: bool = True) -> None:
    daily = report.store("daily_violations", temporal.daily_violations(readings))
    cells = report.store("station_day_matrix", temporal.station_day_matrix(daily))
    report.add("threshold_scale", temporal.threshold_scale(cells))
    report.add("zone_station_order",
               temporal.zone_station_order(temporal.station_zone_lookup(daily)))
    report.add("hourly_profile", temporal.hourly_profile(readings))
    report.add("monthly_profile", temporal.monthly_profile(readings))
    if with_spectrum:
        # The spectrum feeds three tables; keep it so the FFT runs once.
        spec = report.keep(spectral.network_spectrum(readings))
        report.store("power_spectrum", spec.select("k", "frequency", "period_hours", "power"))
        tops = spectral.top_periods(spectral.spectral_peaks(spec))
        report.add("top_periods", tops.select("rank", "k", "period_hours", "power"))
        network = readings.sparkSession.range(1).select(F.lit("network").alias(spectral.SERIES))
        report.add("cycle_flags", spectral.cycle_flags(network, tops)
                   .select("n_top", "daily_cycle", "monthly_cycle"))


def add_distribution(report: Report, readings: DataFrame, station: str | None = None) -> None:
    if station is None:
        series_rows = readings.join(F.broadcast(distribution.worst_station_id(readings)),
                                    "station_id", "left_semi")
        series_rows = series_rows.filter(F.col("zone") == INDUSTRIAL)
    else:
        series_rows = readings.filter(F.col("station_id") == station)
    series_rows = report.keep(series_rows)
    report.store("station_series", series_rows.select("station_id", "ts", "pm25"))
    report.add("tail_statistics", distribution.tail_statistics(series_rows))
    report.add("station_kpis", distribution.station_kpis(series_rows))
    curve = report.keep(density.kde_curve(series_rows))
    report.add("kde_curve", curve)
    report.add("kde_modes", density.kde_modes(curve))
    report.add("tail_histogram", density.tail_histogram(series_rows))
    report.add("density_histogram", density.density_histogram(series_rows))
    report.add("positive_histogram", density.positive_histogram(series_rows))


def regional_table(readings: DataFrame) -> DataFrame:
    """Region x zone means, density and station count, with 0-1 scaled PM2.5 and density."""
    s = summary.region_zone_summary(readings)
    s = summary.scale_01(s, "mean_pm25", "pm25_scaled")
    return summary.scale_01(s, "population_density", "density_scaled")


def regional_report(spark: SparkSession, root: str) -> DataFrame:
    """Region by zone comparison of the cleaned readings, stored as a result table."""
    cleaned = cleaned_readings(spark, root, "regional_report")
    path = table_store(spark, root, "regional_report")
    storage.write_table(regional_table(cleaned), path)
    return spark.read.parquet(path)


def pca_report(spark: SparkSession, root: str) -> DataFrame:
    report = Report(spark, table_store(spark, root, "pca_report"))
    add_pca(report, cleaned_readings(spark, root, "pca_report"))
    return report.manifest()


def temporal_report(spark: SparkSession, root: str) -> DataFrame:
    report = Report(spark, table_store(spark, root, "temporal_report"))
    add_temporal(report, cleaned_readings(spark, root, "temporal_report"))
    return report.manifest()


def distribution_report(spark: SparkSession, root: str) -> DataFrame:
    report = Report(spark, table_store(spark, root, "distribution_report"))
    add_distribution(report, cleaned_readings(spark, root, "distribution_report"))
    return report.manifest()


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The four analyses on one cleaned readings table; every result table is stored."""
    cleaned = cleaned_readings(spark, root, "analysis_report")
    report = Report(spark, table_store(spark, root, "analysis_report"))
    add_pca(report, cleaned)
    add_temporal(report, cleaned)
    add_distribution(report, cleaned)
    report.add("regional_report", regional_table(cleaned))
    return report.manifest()


def filtered_report(spark: SparkSession, root: str, zones: Sequence[str] | None = None,
                    regions: Sequence[str] | None = None, months: tuple[int, int] = (1, 12),
                    station: str | None = None) -> DataFrame:
    """The analyses under user choices, on the stored (uncleaned) readings.

    Zones and regions slice every tab; the month range applies to the time
    patterns; one industrial station (default: the smallest id in the slice)
    is used for its indicators and histograms; components are refitted on
    the stations of the slice and need at least three of them.
    """
    readings = read_readings(spark, root)
    zones = list(zones) if zones is not None else ["Industrial", "Residential"]
    region_names = regions if regions is not None else read_table(spark, root, "regions")
    sliced = filters.zone_region_filter(readings, zones, region_names)
    report = Report(spark, table_store(spark, root, "filtered_report"))
    report.add("network_kpis", summary.network_kpis(readings))
    report.add("filter_domains", summary.filter_domains(readings))
    add_pca(report, sliced, min_stations=3)
    months_slice = filters.month_range_filter(sliced, *months)
    report.add("daily_means", temporal.daily_means(months_slice))
    daily = report.keep(temporal.daily_violations(months_slice))
    report.store("station_day_matrix", temporal.station_day_matrix(daily))
    report.add("zone_station_order", temporal.zone_station_order(temporal.station_zone_lookup(daily)))
    report.add("hourly_profile", temporal.hourly_profile(months_slice))
    report.add("monthly_profile", temporal.monthly_profile(months_slice))
    one = filters.station_series(sliced.filter(F.col("zone") == INDUSTRIAL), station, "all")
    rows = sliced.join(F.broadcast(one.select("station_id").distinct()), "station_id", "left_semi")
    report.add("station_kpis", distribution.station_kpis(rows))
    report.add("density_histogram", density.density_histogram(rows))
    report.add("positive_histogram", density.positive_histogram(rows))
    report.add("region_zone_summary", summary.region_zone_summary(sliced))
    return report.manifest()


def ingest_archive(locations: DataFrame, pages: DataFrame, stations: DataFrame,
                   regions: DataFrame, year: int = YEAR) -> DataFrame:
    """Feed archive to readings: long values, per-instant pivot, hourly grid in ``year``,
    station attributes by location, density by region, negatives floored, calendar."""
    long = ingest.long_measurements(locations, pages)
    hourly = ingest.resample_hourly(ingest.pivot_measurements(long), year)
    st = (ingest.region_density(stations, regions)
          .join(stations.select("station_id", "location_id", "zone"), "station_id"))
    rows = hourly.join(st.filter(F.col("location_id").isNotNull()), "location_id")
    return filters.conform_schema(filters.floor_negatives(rows.drop("location_id")))


def ingest_feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """Build the stored readings table from the feed archive and read it back."""
    path = table_store(spark, root, "readings_from_feed")
    built = ingest_archive(read_table(spark, root, "locations"),
                           read_table(spark, root, "measurement_pages"),
                           read_table(spark, root, "stations"), read_table(spark, root, "regions"))
    storage.write_readings(built, path)
    return storage.read_stored_readings(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_or_build(spark: SparkSession, root: str, force: bool = False,
                  use_feed: bool = False) -> DataFrame:
    """Reuse the stored readings unless forced or told to ingest the feed; else build
    and store them (from the feed archive, or from the readings under ``root``); clean."""
    path = table_store(spark, root, "readings")
    if force or use_feed or not _exists(spark, f"{path}/_SUCCESS"):
        if use_feed:
            built = ingest_archive(read_table(spark, root, "locations"),
                                   read_table(spark, root, "measurement_pages"),
                                   read_table(spark, root, "stations"),
                                   read_table(spark, root, "regions"))
        else:
            built = read_readings(spark, root)
        storage.write_stations(read_table(spark, root, "stations"), table_store(spark, root, "stations"))
        storage.write_readings(built, path, counted=None if use_feed else built)
    stored = storage.read_stored_readings(spark, path)
    return clean.clean_readings(stored)


def merge_hourly_into_readings(readings: DataFrame, hourly: DataFrame, year: int = YEAR) -> DataFrame:
    """Upsert station-hour rows into readings, measure by measure.

    A present feed value replaces the stored one in every row of its (station_id, ts); what
    the feed lacks stays.  Hours that are not stored are added, but for times outside ``year``.
    """
    incoming = filters.conform_schema(filters.year_filter(hourly, year))
    new = incoming.select("station_id", "ts", *[F.col(m).alias(f"_{m}") for m in MEASURES])
    merged = readings.join(new, ["station_id", "ts"], "left").withColumns(
        {m: F.coalesce(f"_{m}", m) for m in MEASURES})
    added = incoming.join(readings.select("station_id", "ts"), ["station_id", "ts"], "left_anti")
    return select_readings(merged).unionByName(select_readings(added))


def feed_to_readings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed's hourly station rows into the stored readings and store the result."""
    latest = feed.latest_values(read_table(spark, root, "sensor_feed"))
    hourly = feed.hourly_wide(latest, read_table(spark, root, "stations"))
    merged = merge_hourly_into_readings(read_readings(spark, root), hourly)
    path = table_store(spark, root, "readings_merged")
    storage.write_readings(merged, path)
    return storage.read_stored_readings(spark, path)


# DuckDB check statement for the regional report: the cleaning statement, then the summary.
REGIONAL_REPORT_SQL = f"""
WITH c AS ({clean.CLEAN_READINGS_SQL}),
s AS (SELECT region, zone, avg(pm25) AS mean_pm25, avg(pm10) AS mean_pm10, avg(no2) AS mean_no2,
             min(population_density) AS population_density,
             count(DISTINCT station_id) AS station_count
      FROM c WHERE region IS NOT NULL GROUP BY region, zone),
b AS (SELECT min(mean_pm25) lp, max(mean_pm25) hp, min(population_density) ld,
             max(population_density) hd FROM s)
SELECT region, zone, mean_pm25, mean_pm10, mean_no2, population_density, station_count,
       CASE WHEN mean_pm25 IS NULL THEN NULL WHEN hp = lp THEN 0.0
            ELSE (mean_pm25 - lp) / (hp - lp) END AS pm25_scaled,
       CASE WHEN population_density IS NULL THEN NULL WHEN hd = ld THEN 0.0
            ELSE (population_density - ld) / (hd - ld) END AS density_scaled
FROM s, b
"""
