"""The pushed sensor feed: latest values, lateness, validation and hourly tables.

The feed arrives in ``received_at`` order with resends, later corrections and
rows days late.  ``latest_values`` reduces it to one row per (sensor, ts,
measure) -- the row received last -- and every other feed table is defined
on those latest values, so batch and streaming runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, HEALTH_THRESHOLD, MEASURES, YEAR
from airgrid.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_hour_start, year_bounds
from airgrid.functions.parameters import resolve_measure
from airgrid.functions.values import nan_to_null
from airgrid.operators.ordering import spread

LATEST_KEY = ("sensor_id", "ts", "measure")


def with_measure(feed: DataFrame) -> DataFrame:
    """Feed rows of the six measures, tagged with the resolved measure name."""
    return (feed.withColumn("measure", resolve_measure(F.col("parameter")))
            .filter(F.col("measure").isNotNull()))


def latest_struct() -> Column:
    """Ordering struct: latest received_at, then present over missing, then largest value."""
    v = nan_to_null("value")
    return F.struct(F.col("received_at").alias("received_at"), v.isNotNull().alias("_present"),
                    v.alias("value"), F.col("location_id").alias("location_id"))


def received_last(rows: DataFrame) -> DataFrame:
    """Of ``rows`` with a measure, the one received last per (sensor_id, ts, measure).

    ``max`` over a struct picks the latest ``received_at``, then a present
    value over a missing one, then the larger value.
    """
    agg = rows.groupBy(*LATEST_KEY).agg(F.max(latest_struct()).alias("_l"))
    return agg.select(*LATEST_KEY, F.col("_l.location_id").alias("location_id"),
                      F.col("_l.value").alias("value"),
                      F.col("_l.received_at").alias("received_at"))


def latest_values(feed: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts, measure): the row received last (NaN as NULL).

    Few rows are sent again, so all are dealt by key first and sorted once, in tasks that
    stay small however long the feed is.
    """
    return received_last(with_measure(spread(feed, "sensor_id", "ts")))


def daily_mean_revisions(feed: DataFrame, wait_hours: float = 6.0) -> DataFrame:
    """Each location's daily PM2.5 mean as known ``wait_hours`` after the day's end, and the final one.

    Both are means of the latest values known by then; missing values and error codes do not
    count.  A correction can remove a value, so either mean may be missing.
    """
    pm25 = with_measure(feed).where("measure = 'pm25'")
    day_end = (F.unix_date(utc_date("ts")) + 1) * F.lit(MICROS_PER_DAY)
    known = F.unix_micros("received_at") <= day_end + F.lit(int(wait_hours * MICROS_PER_HOUR))
    last = pm25.groupBy(*LATEST_KEY).agg(
        F.max(F.when(known, latest_struct())).alias("early"), F.max(latest_struct()).alias("final"))
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), f"{side}.location_id", f"{side}.value")
                                for side in ("early", "final")])).alias("s")
    values = last.select(utc_date("ts").alias("date"), sides).select("date", "s.*").where(F.col("value") != ERROR_CODE)
    of = lambda side: F.when(F.col("side") == side, F.col("value"))
    return values.groupBy("location_id", "date").agg(
        F.count(of("early")).alias("early_n"), F.count(of("final")).alias("final_n"),
        F.avg(of("early")).alias("early_mean"), F.avg(of("final")).alias("final_mean")).withColumn(
            "change", F.col("final_mean") - F.col("early_mean"))


def late_arrivals(feed: DataFrame, lateness_s: float = 3600.0) -> DataFrame:
    """Per sensor: rows, rows later than ``lateness_s`` seconds, their share, largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6
    n = F.count(F.lit(1))
    late = F.count_if(delay > lateness_s)
    return feed.groupBy("sensor_id").agg(
        n.alias("rows"), late.alias("late_rows"), (100.0 * late / n).alias("late_pct"),
        F.max(delay).alias("max_delay_s"))


def feed_reason(year: int = YEAR) -> Column:
    """First failing rule of a feed row, or NULL when it is valid."""
    start, end = year_bounds(year)
    ts, v = F.col("ts"), F.col("value")
    return (F.when((ts < start) | (ts >= end), "bad_time")
            .when(resolve_measure(F.col("parameter")).isNull(), "unknown_measure")
            .when(v.isNull() | F.isnan(v), "missing_value")
            .when(v == ERROR_CODE, "error_code"))


def feed_quarantine(feed: DataFrame, year: int = YEAR) -> DataFrame:
    return feed.withColumn("reason", feed_reason(year))


def hourly_means(latest: DataFrame) -> DataFrame:
    """Per (location, measure, UTC hour): count and mean of present latest values."""
    return (latest.filter(F.col("value").isNotNull())
            .groupBy("location_id", "measure", utc_hour_start("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")))


def daily_violations(latest: DataFrame, threshold: float = HEALTH_THRESHOLD) -> DataFrame:
    """Per (location, UTC day): PM2.5 rows, share above ``threshold`` and mean."""
    v = F.col("value")
    n = F.count(F.lit(1))
    return (latest.filter(F.col("measure") == "pm25")
            .groupBy("location_id", utc_date("ts").alias("date"))
            .agg(n.alias("rows"), (F.count_if(v > threshold) / n).alias("violation_rate"),
                 F.avg(v).alias("pm25_mean")))


def hourly_wide(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings-shaped hourly rows per station from the latest feed values.

    Each latest value belongs to every station whose location is its location;
    the station table is a dimension joined by location (broadcast when its
    measured size allows).
    """
    st = stations.filter(F.col("location_id").isNotNull()).select(
        "location_id", "station_id", "zone", "region", "population_density")
    rows = latest.filter(F.col("value").isNotNull()).join(st, "location_id")
    wide = (rows.groupBy("station_id", "zone", "region", "population_density",
                         utc_hour_start("ts").alias("ts"))
            .pivot("measure", list(MEASURES)).avg("value"))
    return wide.select("station_id", "ts", "zone", "region", "population_density", *MEASURES)


def approx_daily_active_sensors(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per UTC day (HyperLogLog++, ~1% relative error)."""
    return (feed.groupBy(utc_date("ts").alias("date"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("active_sensors")))


_FEED_MEASURE = ("CASE replace(replace(lower(trim(parameter, ' ' || chr(9) || chr(10) || chr(13))), '.', ''), '_', '') "
                 "WHEN 'pm25' THEN 'pm25' WHEN 'pm10' THEN 'pm10' WHEN 'no2' THEN 'no2' "
                 "WHEN 'o3' THEN 'ozone' WHEN 'temperature' THEN 'temperature' "
                 "WHEN 'relativehumidity' THEN 'humidity' END")

LATEST_VALUES_SQL_CTE = f"""
fm AS (SELECT *, {_FEED_MEASURE} AS measure,
              CASE WHEN isnan(value) THEN NULL ELSE value END AS v FROM sensor_feed),
lv AS (SELECT sensor_id, ts, measure,
              arg_max_null(location_id, (received_at, v IS NOT NULL, v, location_id)) AS location_id,
              arg_max_null(v, (received_at, v IS NOT NULL, v, location_id)) AS value,
              max(received_at) AS received_at
       FROM fm WHERE measure IS NOT NULL GROUP BY sensor_id, ts, measure)"""

FEED_LATEST_VALUES_SQL = f"WITH {LATEST_VALUES_SQL_CTE} SELECT * FROM lv"

FEED_HOURLY_MEANS_SQL = f"""WITH {LATEST_VALUES_SQL_CTE}
SELECT location_id, measure, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour,
       count(*) AS n, avg(value) AS mean
FROM lv WHERE value IS NOT NULL GROUP BY ALL
"""

FEED_DAILY_VIOLATIONS_SQL = f"""WITH {LATEST_VALUES_SQL_CTE}
SELECT location_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS rows,
       CAST(count(*) FILTER (WHERE value > 35) AS DOUBLE) / count(*) AS violation_rate, avg(value) AS pm25_mean
FROM lv WHERE measure = 'pm25' GROUP BY ALL
"""

FEED_HOURLY_WIDE_SQL = f"""WITH {LATEST_VALUES_SQL_CTE},
j AS (SELECT s.station_id, s.zone, s.region, s.population_density,
             timezone('UTC', date_trunc('hour', timezone('UTC', lv.ts))) AS ts, lv.measure, lv.value
      FROM lv JOIN stations s ON s.location_id = lv.location_id WHERE lv.value IS NOT NULL)
SELECT station_id, ts, zone, region, population_density,
       {", ".join(f"avg(CASE WHEN measure = '{m}' THEN value END) AS {m}" for m in MEASURES)}
FROM j GROUP BY station_id, ts, zone, region, population_density
"""

FEED_LATE_ARRIVALS_SQL = """
SELECT sensor_id, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late_rows,
       100.0 * count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) / count(*) AS late_pct,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM sensor_feed GROUP BY sensor_id
"""

FEED_QUARANTINE_SQL = f"""
SELECT sensor_id, ts, received_at,
  CASE WHEN ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
         THEN 'bad_time'
       WHEN ({_FEED_MEASURE}) IS NULL THEN 'unknown_measure'
       WHEN value IS NULL OR isnan(value) THEN 'missing_value'
       WHEN value = -999 THEN 'error_code' END AS reason
FROM sensor_feed
"""


def coverage_daily(latest: DataFrame) -> DataFrame:
    """Per sensor and UTC day: latest values, hours holding one, and that share of 24.

    Missing values and error codes do not count, so a broken sensor shows.
    """
    present = latest.filter(F.col("value") != ERROR_CODE)
    hours = F.count_distinct(utc_hour_start("ts"))
    return (present.groupBy("sensor_id", utc_date("ts").alias("date"))
            .agg(F.count(F.lit(1)).alias("values"), hours.alias("hours"),
                 (100.0 * hours / 24).alias("coverage_pct")))


FEED_COVERAGE_DAILY_SQL = f"""WITH {LATEST_VALUES_SQL_CTE}
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS values,
       count(DISTINCT date_trunc('hour', timezone('UTC', ts))) AS hours,
       100.0 * count(DISTINCT date_trunc('hour', timezone('UTC', ts))) / 24 AS coverage_pct
FROM lv WHERE value <> -999 GROUP BY ALL
"""

DAILY_MEAN_REVISIONS_SQL = f"""WITH {LATEST_VALUES_SQL_CTE},
k AS (SELECT * FROM fm WHERE measure = 'pm25' AND timezone('UTC', received_at)
             <= date_trunc('day', timezone('UTC', ts)) + INTERVAL 30 HOUR),
e AS (SELECT sensor_id, ts, arg_max_null(location_id, (received_at, v IS NOT NULL, v, location_id)) AS location_id,
             arg_max_null(v, (received_at, v IS NOT NULL, v, location_id)) AS value FROM k GROUP BY sensor_id, ts),
b AS (SELECT location_id, ts, value AS early, NULL AS final FROM e
      UNION ALL SELECT location_id, ts, NULL, value FROM lv WHERE measure = 'pm25')
SELECT location_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(early) AS early_n, count(final) AS final_n,
       avg(early) AS early_mean, avg(final) AS final_mean, avg(final) - avg(early) AS change
FROM b WHERE coalesce(early, final) <> -999 GROUP BY ALL
"""
