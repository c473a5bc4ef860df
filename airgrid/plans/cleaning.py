"""Jobs that clean, order, deduplicate, validate and store the readings table.

Jobs that write put their tables under the session's shared store (see
``airgrid.session.store_path``) and return the table read back, so the
result a caller sees is what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import clean
from airgrid.session import table_store
from airgrid.sources import storage
from airgrid.sources.tables import read_readings, read_table, table_path
from airgrid.streaming.incremental import incremental_readings as _incremental


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    return clean.interpolate_gaps(read_readings(spark, root))


def fill_remaining(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_remaining(read_readings(spark, root))


def clean_and_store(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Clean ``readings``, overwrite the table at ``path`` and its row counts, read back."""
    storage.write_readings(clean.clean_readings(readings), path, counted=readings)
    storage.write_table(clean.retention_report(readings), f"{path}_counts")
    return storage.read_stored_readings(spark, path)


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean the stored readings and store the result as the cleaned readings table."""
    return clean_and_store(spark, read_readings(spark, root), table_store(spark, root, "readings_clean"))


def retention_report(spark: SparkSession, root: str) -> DataFrame:
    return clean.retention_report(read_readings(spark, root))


def sort_readings(spark: SparkSession, root: str) -> DataFrame:
    return clean.sort_readings(read_readings(spark, root))


def readings_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Merge repeated (station, ts) rows and store the deduplicated table."""
    path = table_store(spark, root, "readings_dedup")
    storage.write_table(clean.readings_dedup(read_readings(spark, root)), path)
    return storage.read_parquet_frame(spark, path)


def readings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route readings: valid rows and quarantined rows (with reason) in one write.

    One pass writes ``route=valid`` and ``route=quarantine`` partitions of the
    same table; the rows per reason are stored next to it.
    """
    path = table_store(spark, root, "readings_routed")
    routed = clean.readings_quarantine(read_readings(spark, root))
    routed = routed.withColumn(
        "route", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    storage.write_table(routed, path, partition_by=["route"])
    stored = spark.read.parquet(path)
    storage.write_table(stored.groupBy("reason").count(), f"{path}_counts")
    return stored.select("station_id", "ts", "reason")


def write_readings(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the stored readings copy (month partitions, zstd) and read it back."""
    path = table_store(spark, root, "readings")
    readings = read_readings(spark, root)
    storage.write_readings(readings, path, counted=readings)
    return storage.read_stored_readings(spark, path)


def write_stations(spark: SparkSession, root: str) -> DataFrame:
    path = table_store(spark, root, "stations")
    storage.write_stations(read_table(spark, root, "stations"), path)
    return storage.read_stored_stations(spark, path)


def incremental_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings files of ``root`` into a stored copy, in batches of files.

    The sink and checkpoint are named after the source path, so running the
    job again resumes where it stopped instead of starting over.
    """
    return _incremental(spark, table_path(root, "readings"), table_store(spark, root, "incremental", "data"),
                        table_store(spark, root, "incremental", "checkpoint"))
