"""Alerts for sensors that have stopped sending, kept current as the feed arrives.

What is known of a sensor is when it was alive: stretches of time in which it never
paused for longer than the limit.  Each batch is first reduced to short stretches, of
which even a busy sensor has few, and these are merged into the stored ones.  Between
two stretches lies a silence, and so does the time after the last one once the feed
has moved on by more than the limit.  The alert is thus known while the sensor is
silent, and rows may come in any order.

Stretches are stored as a keyed table of one row per sensor, upserted by batch; a
replayed batch replaces its own rows, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.sources.tables import FEED_SCHEMA
from airgrid.streaming.feed import SNAPSHOT_EVERY, current, snapshot, upsert
from airgrid.streaming.files import FILES_PER_BATCH, stream_parquet

LIMIT_HOURS = 6.0
KEY = ("sensor_id",)
SCHEMA = "sensor_id bigint, alive array<struct<first:timestamp,last:timestamp>>"


def alive_stretches(rows: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """``sensor_id, first, last`` of short stretches; each row counts as a sign of life.

    Rows of one period of the limit's length are never further apart than the limit.
    """
    period = F.floor(F.unix_micros("received_at") / F.lit(int(limit_hours * 3_600_000_000)))
    return rows.groupBy("sensor_id", period).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")).select("sensor_id", "first", "last")


def merged(stretches: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """One row per sensor with all its stretches (``alive``), joined where no silence lies between."""
    in_order = Window.partitionBy("sensor_id").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("first") - F.unix_micros(before)
    new = (before.isNull() | (pause > F.lit(int(limit_hours * 3_600_000_000)))).cast("int")
    joined = stretches.withColumn("new", new).withColumn("number", F.sum("new").over(in_order)).groupBy(
        "sensor_id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("sensor_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("alive"))


def silences(alive: DataFrame, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """``sensor_id, last_received, alert_at, resumed_at`` of each silence; the last is null while it lasts."""
    limit = int(limit_hours * 3_600_000_000)
    now = alive.agg(F.max(F.element_at("alive", -1)["last"]).alias("now"))
    each = alive.select("sensor_id", "alive", F.posexplode("alive").alias("place", "stretch"))
    rows = each.crossJoin(F.broadcast(now)).select(
        "sensor_id", F.col("stretch.last").alias("last_received"),
        F.timestamp_micros(F.unix_micros("stretch.last") + F.lit(limit)).alias("alert_at"),
        F.get("alive", F.col("place") + 1)["first"].alias("resumed_at"), "now")
    return rows.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") < F.col("now"))).drop("now")


def stored_silences(spark: SparkSession, table: str, limit_hours: float = LIMIT_HOURS) -> DataFrame:
    """All silences of the feed as far as it has been processed."""
    return silences(current(spark, table, KEY, SCHEMA), limit_hours)


def run_silence_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       limit_hours: float = LIMIT_HOURS, max_files_per_trigger: int = FILES_PER_BATCH):
    """Process the feed files that have arrived, or resume after a stop; returns the query."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        fresh = alive_stretches(batch, limit_hours).persist()
        # Earlier batches only: a replayed batch overwrites its own rows.
        known = current(spark, table, KEY, SCHEMA, before=batch_id).join(fresh.select("sensor_id").distinct(), "sensor_id", "left_semi").select(
            "sensor_id", F.inline("alive"))
        upsert(merged(fresh.unionByName(known), limit_hours), table, batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            snapshot(spark, table, KEY, SCHEMA, batch_id)
        fresh.unpersist()

    stream = stream_parquet(spark, source, FEED_SCHEMA, max_files_per_trigger).select("sensor_id", "received_at")
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep)
            .trigger(availableNow=True).start())


SILENCES_SQL = """
WITH r AS (SELECT DISTINCT sensor_id, received_at FROM sensor_feed),
n AS (SELECT *, lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at,
             max(received_at) OVER () AS now FROM r)
SELECT sensor_id, received_at AS last_received, received_at + INTERVAL 6 HOUR AS alert_at, resumed_at
FROM n WHERE coalesce(resumed_at, now) > received_at + INTERVAL 6 HOUR
"""
