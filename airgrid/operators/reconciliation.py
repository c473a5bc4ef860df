"""Compare the pushed feed with the archived pages, sensor by sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, YEAR
from airgrid.functions.calendar import utc_hour_start
from airgrid.operators import filters
from airgrid.operators.feed import LATEST_VALUES_SQL_CTE
from airgrid.operators.ingest import LONG_SQL_CTE

SOURCES = ("feed", "archive")


def feed_archive_reconciliation(latest: DataFrame, long: DataFrame, year: int = YEAR) -> DataFrame:
    """Per sensor and measure: hours that one source lacks, and how far the others differ.

    ``latest`` holds the feed's latest values, ``long`` the archive's results; a result of a
    sensor listed at several locations counts once.  An hour's value is the mean of its
    present values.  Both sources meet in one aggregation by hour, without a join.
    """
    archived = long.select("sensor_id", "measure", "page", "position", "ts", "value").distinct()

    def tagged(rows: DataFrame, source: str) -> DataFrame:
        present = filters.year_filter(rows, year).filter(F.col("value") != ERROR_CODE)
        return present.select("sensor_id", "measure", utc_hour_start("ts").alias("hour"), *[
            (F.col("value") if s == source else F.lit(None).cast("double")).alias(s) for s in SOURCES])

    hours = tagged(latest, "feed").union(tagged(archived, "archive")).groupBy(
        "sensor_id", "measure", "hour").agg(*[F.avg(s).alias(s) for s in SOURCES])
    feed, archive = F.col("feed"), F.col("archive")
    both = feed.isNotNull() & archive.isNotNull()
    return hours.groupBy("sensor_id", "measure").agg(
        F.count_if(both).alias("both_hours"),
        F.count_if(archive.isNull()).alias("feed_only_hours"),
        F.count_if(feed.isNull()).alias("archive_only_hours"),
        F.avg(F.when(both, feed)).alias("feed_mean"), F.avg(F.when(both, archive)).alias("archive_mean"),
        F.avg(F.abs(feed - archive)).alias("mean_abs_diff"))


FEED_ARCHIVE_RECONCILIATION_SQL = f"""
WITH {LATEST_VALUES_SQL_CTE},{LONG_SQL_CTE},
ar AS (SELECT DISTINCT sensor_id, measure, page, position, ts, value FROM lm),
un AS (SELECT sensor_id, measure, ts, value, 'feed' AS source FROM lv
       UNION ALL SELECT sensor_id, measure, ts, value, 'archive' FROM ar),
hv AS (SELECT sensor_id, measure, date_trunc('hour', timezone('UTC', ts)) AS h,
              avg(value) FILTER (WHERE source = 'feed') AS f, avg(value) FILTER (WHERE source = 'archive') AS a
       FROM un WHERE value <> -999 AND ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                 AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ALL)
SELECT sensor_id, measure, count(f + a) AS both_hours, count(*) FILTER (WHERE a IS NULL) AS feed_only_hours,
       count(*) FILTER (WHERE f IS NULL) AS archive_only_hours, avg(f) FILTER (WHERE a IS NOT NULL) AS feed_mean,
       avg(a) FILTER (WHERE f IS NOT NULL) AS archive_mean, avg(abs(f - a)) AS mean_abs_diff
FROM hv GROUP BY sensor_id, measure
"""
