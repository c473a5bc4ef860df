"""Streaming maintenance of the pushed feed's keyed tables.

One streaming query reads the feed files in bounded batches.  It keeps no state
but its tables: which row of a (sensor, ts, measure) was received last can be told
from the stored rows, so no row is dropped for lateness and no key is held in memory.
For each batch, ``foreachBatch``

1. writes the batch's latest row of every key to the latest-values table, whose
   reader takes the row received last over all batches,
2. recomputes the hourly means and daily PM2.5 violations of the UTC days that the
   batch touched, from all stored rows of these days, and writes them as a whole.
   Readers take each day from the last batch that touched it, so a group that a
   correction emptied or moved to another location is gone.

A batch's rows lie under ``<table>/deltas/batch=<id>``, and that folder is replaced
if the batch is replayed after a failure.  Every ``SNAPSHOT_EVERY``
batches the current table is also written as ``<table>/snapshots/<id>``;
readers then start from the newest snapshot and read only the later delta
folders (partition pruning on the batch number), so read cost stays bounded
as batches accumulate.  With the checkpoint, a restarted query resumes at the
first uncommitted batch and neither loses nor counts a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airgrid.functions.calendar import utc_date, utc_hour_start
from airgrid.operators import feed as feedops
from airgrid.operators.ordering import spread
from airgrid.sources.tables import FEED_SCHEMA
from airgrid.streaming.files import BYTES_PER_BATCH, stream_parquet

BATCH = "batch"


@dataclass(frozen=True)
class FeedTables:
    """Folders of the keyed tables maintained by the feed stream."""

    root: str

    @property
    def latest(self) -> str:
        return f"{self.root}/latest_values"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_means"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_violations"

    @property
    def days(self) -> str:
        return f"{self.root}/touched_days"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


SNAPSHOT_EVERY = 20


def upsert(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's rows into ``table`` (idempotent per batch id)."""
    df.write.mode("overwrite").parquet(f"{table}/deltas/{BATCH}={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Id of the newest complete snapshot (one with a _SUCCESS marker), if any, from a batch ``before``."""
    p, fs = _fs(spark, f"{table}/snapshots")
    if not fs.exists(p):
        return None
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name))
    return max((i for i in ids if before is None or i < before), default=None)


def stored(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the newest snapshot and of all later batches, or those ``before`` a batch, with their ``batch``."""
    parts = []
    snap = _latest_snapshot(spark, table, before)
    if snap is not None:
        parts.append(spark.read.parquet(f"{table}/snapshots/{snap}")
                     .withColumn(BATCH, F.lit(snap)))
    if _exists(spark, f"{table}/deltas"):
        deltas = spark.read.parquet(f"{table}/deltas")
        if snap is not None:
            deltas = deltas.filter(F.col(BATCH) > snap)
        if before is not None:
            deltas = deltas.filter(F.col(BATCH) < before)
        parts.append(deltas)
    if not parts:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows


def current(spark: SparkSession, table: str, key: tuple[str, ...], schema: str,
            before: int | None = None) -> DataFrame:
    """The table as of its last batch, or the last one ``before`` a batch: per key, the newest row."""
    w = Window.partitionBy(*key).orderBy(F.col(BATCH).desc())
    newest = stored(spark, table, schema, before).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return newest.select(*StructType.fromDDL(schema).names)


def write_snapshot(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df``, the current table, as the snapshot of ``batch_id``, unless a replayed batch has it already."""
    if _latest_snapshot(df.sparkSession, table) != batch_id:
        df.write.mode("overwrite").parquet(f"{table}/snapshots/{batch_id}")


def snapshot(spark: SparkSession, table: str, key: tuple[str, ...], schema: str,
             batch_id: int) -> None:
    """Write the newest row of each ``key`` as the snapshot of ``batch_id``."""
    write_snapshot(current(spark, table, key, schema), table, batch_id)


LATEST_SCHEMA = ("sensor_id bigint, ts timestamp, measure string, location_id bigint, "
                 "value double, received_at timestamp")
HOURLY_SCHEMA = "location_id bigint, measure string, hour timestamp, n bigint, mean double"
DAILY_SCHEMA = ("location_id bigint, date date, rows bigint, violation_rate double, "
                "pm25_mean double")


def _only_batch(spark: SparkSession, table: str) -> bool:
    """Whether the table holds one batch, in which each key is unique."""
    p, fs = _fs(spark, f"{table}/deltas")
    return fs.exists(p) and len(fs.listStatus(p)) == 1


def latest_view(spark: SparkSession, tables: FeedTables) -> DataFrame:
    rows = stored(spark, tables.latest, LATEST_SCHEMA)
    if not _only_batch(spark, tables.latest):
        rows = feedops.received_last(spread(rows, "sensor_id", "ts"))
    return rows.select(*StructType.fromDDL(LATEST_SCHEMA).names)


def _newest_days(spark: SparkSession, tables: FeedTables, table: str, schema: str, date: Column) -> DataFrame:
    """The rows of each day as the last batch that touched the day wrote them."""
    last = stored(spark, tables.days, "date date").groupBy(F.col("date").alias("_date")).agg(F.max(BATCH).alias("_last"))
    # A snapshot holds all days that no later batch touched.
    snap = _latest_snapshot(spark, table)
    rows = stored(spark, table, schema).join(F.broadcast(last), date == F.col("_date"))
    return rows.filter(F.col(BATCH) == F.greatest("_last", F.lit(-1 if snap is None else snap))).select(
        *StructType.fromDDL(schema).names)


def hourly_view(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return _newest_days(spark, tables, tables.hourly, HOURLY_SCHEMA, utc_date("hour"))


def daily_view(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return _newest_days(spark, tables, tables.daily, DAILY_SCHEMA, F.col("date"))


def _process_batch(tables: FeedTables):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        upsert(feedops.latest_values(batch), tables.latest, batch_id)
        latest = stored(spark, tables.latest, LATEST_SCHEMA)
        updates = spark.read.parquet(f"{tables.latest}/deltas/{BATCH}={batch_id}")
        days = updates.select(utc_date("ts").alias("date")).distinct()
        if not _only_batch(spark, tables.latest):
            touched = latest.join(F.broadcast(days), utc_date("ts") == F.col("date"), "left_semi")
            latest = feedops.received_last(spread(touched, "sensor_id", "ts"))
        upsert(feedops.hourly_means(latest), tables.hourly, batch_id)
        upsert(feedops.daily_violations(latest), tables.daily, batch_id)
        # Written last: until then, readers keep to the former rows of these days.
        upsert(days.coalesce(1), tables.days, batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            write_snapshot(latest_view(spark, tables), tables.latest, batch_id)
            write_snapshot(hourly_view(spark, tables), tables.hourly, batch_id)
            write_snapshot(daily_view(spark, tables), tables.daily, batch_id)
    return run


def run_feed_stream(spark: SparkSession, source: str, tables: FeedTables,
                    max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the feed stream on ``source``; with ``available_now`` it
    processes what has arrived and stops.  Returns the streaming query.

    Every batch reads the stored rows of the days it touches, so many small files
    are taken at once, up to ``BYTES_PER_BATCH`` unless their number is given.
    """
    stream = stream_parquet(spark, source, FEED_SCHEMA, max_files_per_trigger, BYTES_PER_BATCH)
    writer = (stream.writeStream.option("checkpointLocation", tables.checkpoint)
              .foreachBatch(_process_batch(tables)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
