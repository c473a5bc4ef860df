"""Jobs over the feed archive: location listing, archived pages, stations and regions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from airgrid.operators import ingest
from airgrid.session import table_store
from airgrid.sources import storage
from airgrid.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def scan_locations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.scan_locations(_t(spark, root, "locations"))


def explode_sensors(spark: SparkSession, root: str) -> DataFrame:
    return ingest.explode_sensors(_t(spark, root, "locations"))


def normalize_parameters(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_parameters(ingest.explode_sensors(_t(spark, root, "locations")))


def scan_measurement_pages(spark: SparkSession, root: str) -> DataFrame:
    """Flattened results; unreadable bodies are stored apart, from the same parse."""
    path = table_store(spark, root, "page_results")
    scanned = ingest.scan_with_corrupt_pages(_t(spark, root, "measurement_pages"))
    storage.write_table(scanned, path, partition_by=["corrupt"])
    return storage.read_parquet_frame(spark, path, scanned.schema).filter("not corrupt").select(
        "sensor_id", "page", "position", "value", "datetime_from")


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return ingest.coerce_numeric(_t(spark, root, "measurement_pages"))


def extract_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_timestamps(_t(spark, root, "measurement_pages"))


def page_audit(spark: SparkSession, root: str) -> DataFrame:
    return ingest.page_audit(_t(spark, root, "measurement_pages"))


def long_measurements(spark: SparkSession, root: str) -> DataFrame:
    return ingest.long_measurements(_t(spark, root, "locations"),
                                    _t(spark, root, "measurement_pages"))


def location_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.location_coverage(_t(spark, root, "locations"),
                                    _t(spark, root, "measurement_pages"))


def pivot_measurements(spark: SparkSession, root: str) -> DataFrame:
    return ingest.pivot_measurements(long_measurements(spark, root))


def resample_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ingest.resample_hourly(pivot_measurements(spark, root))


def attach_stations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.attach_stations(_t(spark, root, "sensor_feed"), _t(spark, root, "stations"))


def region_density(spark: SparkSession, root: str) -> DataFrame:
    return ingest.region_density(_t(spark, root, "stations"), _t(spark, root, "regions"))
