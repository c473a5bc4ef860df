"""Runs of hours: where readings stop and resume, at one station or many at once, and where they stay high."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import HEALTH_THRESHOLD, YEAR
from airgrid.functions.calendar import MICROS_PER_HOUR, utc_hour_start
from airgrid.operators import filters


def station_outages(readings: DataFrame, min_hours: int = 1, year: int = YEAR) -> DataFrame:
    """Runs of consecutive hours without any reading, per station.

    One row per gap of at least ``min_hours`` missing hours between two hours
    that have readings: ``gap_start`` and ``gap_end`` are the first and last
    missing hour starts (UTC), ``missing_hours`` their number.  Repeated rows
    of one hour count once; hours before the first or after the last reading
    are not gaps.  Rows outside ``year`` are left out, as one stray time would
    make a gap of months.
    """
    hours = filters.year_filter(readings, year).select("station_id", utc_hour_start("ts").alias("h")).distinct()
    before = F.lag("h").over(Window.partitionBy("station_id").orderBy("h"))
    steps = (F.unix_micros("h") - F.unix_micros("_p")) / F.lit(MICROS_PER_HOUR)
    gaps = hours.withColumn("_p", before).select("station_id", "h", "_p", (steps - 1).cast("long").alias("n"))
    return (gaps.filter(F.col("n") >= min_hours)
            .select("station_id",
                    F.timestamp_micros(F.unix_micros("_p") + F.lit(MICROS_PER_HOUR)).alias("gap_start"),
                    F.timestamp_micros(F.unix_micros("h") - F.lit(MICROS_PER_HOUR)).alias("gap_end"),
                    F.col("n").alias("missing_hours")))


def exceedance_streaks(readings: DataFrame, threshold: float = HEALTH_THRESHOLD) -> DataFrame:
    """Each station's longest run of consecutive hours with a PM2.5 value above ``threshold``.

    ``longest_hours`` with the starts of its first and last hour; the earliest of equally long
    runs, and 0 without times for a station that never exceeds.
    """
    high = readings.filter(F.col("pm25") > threshold).select(
        "station_id", (F.unix_micros(utc_hour_start("ts")) / F.lit(MICROS_PER_HOUR)).cast("long").alias("h"))
    # Within a run the hour and its position rise together, so their difference stays.
    run = F.col("h") - F.row_number().over(Window.partitionBy("station_id").orderBy("h"))
    runs = high.distinct().withColumn("run", run).groupBy("station_id", "run").agg(
        F.count(F.lit(1)).alias("n"), (-F.min("h")).alias("first"))
    best = runs.groupBy("station_id").agg(F.max(F.struct("n", "first")).alias("b"))
    at = lambda hour: F.timestamp_micros(hour * F.lit(MICROS_PER_HOUR))
    return readings.select("station_id").distinct().join(best, "station_id", "left").select(
        "station_id", F.coalesce("b.n", F.lit(0)).cast("long").alias("longest_hours"),
        at(-F.col("b.first")).alias("streak_start"),
        at(F.col("b.n") - F.col("b.first") - 1).alias("streak_end"))


def network_incidents(readings: DataFrame, percent: float = 5.0, year: int = YEAR) -> DataFrame:
    """Unbroken series of hours in which at least ``percent`` % of the watched stations, and two, are out.

    A station is watched from its first to its last hour with a reading.  Watched and out
    stations are counted by a sweep: each stretch adds one at its start and takes it away after
    its end.  The sweep sees one row per hour of the year, however many stations there are.
    """
    hour = (F.unix_micros(utc_hour_start("ts")) / F.lit(MICROS_PER_HOUR)).cast("long")
    watched = filters.year_filter(readings, year).groupBy("station_id").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last"))
    out = station_outages(readings, year=year).select("station_id", *[
        (F.unix_micros(c) / F.lit(MICROS_PER_HOUR)).cast("long").alias(name)
        for c, name in (("gap_start", "first"), ("gap_end", "last"))])

    def edges(stretches: DataFrame, name: str) -> DataFrame:
        step = F.explode(F.array(F.struct(F.col("first").alias("h"), F.lit(1).alias("n")),
                                 F.struct((F.col("last") + 1).alias("h"), F.lit(-1).alias("n")))).alias("e")
        return stretches.select(step).groupBy(F.col("e.h").alias("h")).agg(F.sum("e.n").alias(name))

    by_hour = Window.orderBy("h")
    counts = edges(watched, "watched").join(edges(out, "out"), "h", "full").select(
        "h", F.lead("h").over(by_hour).alias("until"), *[
            F.sum(F.coalesce(c, F.lit(0))).over(by_hour).alias(c) for c in ("watched", "out")])
    bad = counts.where((F.col("out") >= 2) & (100 * F.col("out") >= F.lit(percent) * F.col("watched"))).select(
        F.explode(F.sequence("h", F.col("until") - 1)).alias("h"), "out")
    # Hours of one incident and their positions rise together.
    bad = bad.withColumn("incident", F.col("h") - F.row_number().over(by_hour))
    missing = out.select("station_id", F.explode(F.sequence("first", "last")).alias("h"))
    stations = missing.join(F.broadcast(bad.drop("out")), "h").groupBy("incident").agg(
        F.countDistinct("station_id").alias("stations"))
    at = lambda h: F.timestamp_micros(h * F.lit(MICROS_PER_HOUR))
    return bad.groupBy("incident").agg(
        at(F.min("h")).alias("incident_start"), at(F.max("h")).alias("incident_end"), F.count("*").alias("hours"),
        F.max("out").alias("peak_out")).join(stations, "incident").select(
            "incident_start", "incident_end", "hours", "stations", "peak_out")


NETWORK_INCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT station_id, date_trunc('hour', timezone('UTC', ts)) AS h FROM readings
           WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
w AS (SELECT station_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM r GROUP BY station_id),
o AS (SELECT w.*, r.h IS NULL AS is_out FROM w LEFT JOIN r USING (station_id, h)),
c AS (SELECT h, count(*) AS watched, count(*) FILTER (WHERE is_out) AS n FROM o GROUP BY h),
b AS (SELECT h, n, h - row_number() OVER (ORDER BY h) * INTERVAL 1 HOUR AS incident FROM c
      WHERE n >= 2 AND 100 * n >= 5 * watched)
SELECT timezone('UTC', min(b.h)) AS incident_start, timezone('UTC', max(b.h)) AS incident_end,
       count(DISTINCT b.h) AS hours, count(DISTINCT station_id) AS stations, max(b.n) AS peak_out
FROM b JOIN o ON o.h = b.h AND is_out GROUP BY incident
"""

STATION_OUTAGES_SQL = """
WITH h AS (SELECT DISTINCT station_id, date_trunc('hour', timezone('UTC', ts)) AS h FROM readings
           WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
p AS (SELECT station_id, h, lag(h) OVER (PARTITION BY station_id ORDER BY h) AS p FROM h),
g AS (SELECT station_id, p, h, CAST(epoch(h - p) / 3600 AS BIGINT) - 1 AS n FROM p WHERE p IS NOT NULL)
SELECT station_id, timezone('UTC', p + INTERVAL 1 HOUR) AS gap_start,
       timezone('UTC', h - INTERVAL 1 HOUR) AS gap_end, n AS missing_hours
FROM g WHERE n >= 1
"""

EXCEEDANCE_STREAKS_SQL = """
WITH h AS (SELECT DISTINCT station_id, date_trunc('hour', timezone('UTC', ts)) AS h FROM readings
           WHERE pm25 > 35 AND NOT isnan(pm25)),
r AS (SELECT *, h - row_number() OVER (PARTITION BY station_id ORDER BY h) * INTERVAL 1 HOUR AS run FROM h),
g AS (SELECT station_id, count(*) AS n, min(h) AS a, max(h) AS b FROM r GROUP BY station_id, run),
t AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, a) AS k FROM g)
SELECT s.station_id, coalesce(n, 0) AS longest_hours, timezone('UTC', a) AS streak_start,
       timezone('UTC', b) AS streak_end
FROM (SELECT DISTINCT station_id FROM readings) s LEFT JOIN t ON t.station_id = s.station_id AND k = 1
"""
