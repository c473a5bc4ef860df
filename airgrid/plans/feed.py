"""Jobs over the pushed sensor feed, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.operators import calibration, feed, ingest, reconciliation
from airgrid.session import table_store
from airgrid.sources import storage
from airgrid.sources.tables import read_table, table_path
from airgrid.streaming import feed as feedstream
from airgrid.streaming import episodes, silence


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_feed")


def feed_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_arrivals(_feed(spark, root))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route feed rows into valid and quarantine partitions of one table; store the rows per reason."""
    path = table_store(spark, root, "feed_routed")
    routed = feed.feed_quarantine(_feed(spark, root)).withColumn(
        "route", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    storage.write_table(routed, path, partition_by=["route"])
    stored = spark.read.parquet(path)
    storage.write_table(stored.groupBy("reason").count(), f"{path}_counts")
    return stored.select("sensor_id", "ts", "received_at", "reason")


def feed_hourly_wide(spark: SparkSession, root: str) -> DataFrame:
    return feed.hourly_wide(feed.latest_values(_feed(spark, root)),
                            read_table(spark, root, "stations"))


def approx_daily_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    return feed.approx_daily_active_sensors(_feed(spark, root))


def feed_tables(spark: SparkSession, root: str) -> feedstream.FeedTables:
    """Keyed tables of the stream over ``root``'s feed (stable, so reruns resume)."""
    return feedstream.FeedTables(table_store(spark, root, "feed_tables"))


def run_feed_stream(spark: SparkSession, root: str) -> feedstream.FeedTables:
    """Process the feed files that have arrived, resuming from the last checkpoint."""
    tables = feed_tables(spark, root)
    query = feedstream.run_feed_stream(spark, table_path(root, "sensor_feed"), tables)
    query.awaitTermination()
    return tables


def feed_latest_values(spark: SparkSession, root: str) -> DataFrame:
    return feedstream.latest_view(spark, run_feed_stream(spark, root))


def feed_hourly_means_stream(spark: SparkSession, root: str) -> DataFrame:
    return feedstream.hourly_view(spark, run_feed_stream(spark, root))


def feed_daily_violations_stream(spark: SparkSession, root: str) -> DataFrame:
    return feedstream.daily_view(spark, run_feed_stream(spark, root))


def feed_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    return feed.coverage_daily(feed.latest_values(_feed(spark, root)))


def feed_archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    archive = ingest.long_measurements(read_table(spark, root, "locations"),
                                       read_table(spark, root, "measurement_pages"))
    return reconciliation.feed_archive_reconciliation(feed.latest_values(_feed(spark, root)), archive)


def daily_mean_revisions(spark: SparkSession, root: str) -> DataFrame:
    return feed.daily_mean_revisions(_feed(spark, root))


def sensor_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Silences of all sensors, from the stream over the feed files that have arrived."""
    table = table_store(spark, root, "sensor_silence")
    silence.run_silence_stream(spark, table_path(root, "sensor_feed"), table, f"{table}/_checkpoint").awaitTermination()
    return silence.stored_silences(spark, table)


def sensor_calibration(spark: SparkSession, root: str) -> DataFrame:
    return calibration.sensor_calibration(ingest.long_measurements(
        read_table(spark, root, "locations"), read_table(spark, root, "measurement_pages")))


def episode_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """All episodes of the feed as far as it has been processed, those still open included."""
    tables = episodes.EpisodeTables(table_store(spark, root, "episodes"))
    for query in episodes.run_episode_stream(spark, table_path(root, "sensor_feed"), tables):
        query.awaitTermination()
    return episodes.reported_episodes(spark, tables).union(episodes.open_episodes(spark, tables))
