"""Episodes of high PM2.5 at each location, reported from the feed as they happen.

Values above the threshold are session windows: one that follows the last by no more
than the gap belongs to the same episode.  Rows may arrive late by a stated time, and
the watermark lags by it, so an episode is reported once no row can extend it.  This
relies on files that arrive in the order of ``received_at``.  Rows that are later still, or
claim a time after their arrival, go to a table of their own.

Both tables are written by Spark's file sink, which records each batch: a query that
resumes from its checkpoint neither loses nor repeats a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airgrid.config import HEALTH_THRESHOLD
from airgrid.operators.feed import LATEST_VALUES_SQL_CTE, with_measure
from airgrid.sources.tables import FEED_SCHEMA
from airgrid.streaming.files import FILES_PER_BATCH, stream_parquet

GAP_HOURS = 1
LATENESS_HOURS = 24
EPISODES = "location_id bigint, episode_start timestamp, episode_end timestamp, peak double"


@dataclass(frozen=True)
class EpisodeTables:
    """Folders of the stream's two tables and their checkpoints."""

    root: str

    @property
    def episodes(self) -> str:
        return f"{self.root}/episodes"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _in_time(lateness_hours: int) -> Column:
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return delay.between(0, lateness_hours * 3_600_000_000)


def episodes(rows: DataFrame, threshold: float = HEALTH_THRESHOLD, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per episode of ``rows``, which hold PM2.5 values; NULL and NaN are not high."""
    high = rows.where((F.col("value") > threshold) & ~F.isnan("value"))
    window = F.session_window("ts", f"{gap_hours} hours")  # a row right at the gap still belongs to it
    return high.groupBy("location_id", window).agg(
        F.min("ts").alias("episode_start"), F.max("ts").alias("episode_end"), F.max("value").alias("peak")).drop("session_window")


def run_episode_stream(spark: SparkSession, source: str, tables: EpisodeTables, threshold: float = HEALTH_THRESHOLD,
                       gap_hours: int = GAP_HOURS, lateness_hours: int = LATENESS_HOURS,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Process the feed files that have arrived, or resume after a stop; returns both queries."""
    rows = with_measure(stream_parquet(spark, source, FEED_SCHEMA, max_files_per_trigger)).where("measure = 'pm25'")
    in_time = rows.where(_in_time(lateness_hours)).withWatermark("ts", f"{lateness_hours} hours")
    late = rows.where(~_in_time(lateness_hours))
    written = {"episodes": episodes(in_time, threshold, gap_hours), "late": late}
    return [df.writeStream.format("parquet").option("path", f"{tables.root}/{name}").option(
        "checkpointLocation", tables.checkpoint(name)).outputMode("append").trigger(availableNow=True).start()
        for name, df in written.items()]


def reported_episodes(spark: SparkSession, tables: EpisodeTables) -> DataFrame:
    """Episodes that can't change any more."""
    return spark.read.schema(EPISODES).parquet(tables.episodes)


def open_episodes(spark: SparkSession, tables: EpisodeTables) -> DataFrame:
    """Episodes that later rows may still extend, read from the state that the stream left when it stopped."""
    state = spark.read.format("statestore").load(tables.checkpoint("episodes"))
    row = "struct<location_id:bigint,session:struct<start:timestamp,end:timestamp>," \
          "episode_start:timestamp,episode_end:timestamp,peak:double>"
    return state.select(F.col("value").cast(row).alias("value")).select("value.*").drop("session")


EPISODES_SQL = f"""
WITH {LATEST_VALUES_SQL_CTE},
h AS (SELECT location_id, ts, v AS value FROM fm WHERE measure = 'pm25' AND v > 35
      AND received_at >= ts AND received_at <= ts + INTERVAL 24 HOUR),
b AS (SELECT *, ts > lag(ts) OVER (PARTITION BY location_id ORDER BY ts) + INTERVAL 1 HOUR AS new FROM h),
n AS (SELECT *, count_if(new) OVER (PARTITION BY location_id ORDER BY ts) AS number FROM b)
SELECT location_id, min(ts) AS episode_start, max(ts) AS episode_end, max(value) AS peak
FROM n GROUP BY location_id, number
"""
