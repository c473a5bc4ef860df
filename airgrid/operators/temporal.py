"""Time patterns of PM2.5: daily violation rates, station-by-day matrix, profiles.

All operators take readings whose NaN measures are already NULL (see
``airgrid.sources.tables.read_readings``) and aggregate for every station in
one pass; Spark plans the partial (map-side) aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import HEALTH_THRESHOLD, ZONE_ORDER
from airgrid.operators.sql_common import READINGS_CTE


def daily_violations(readings: DataFrame, threshold: float = HEALTH_THRESHOLD) -> DataFrame:
    """Share of readings above ``threshold`` and mean PM2.5 per station, day and zone.

    A missing PM2.5 counts as no violation but stays in the denominator; the
    mean is over present values (the -999 error code included).
    """
    pm = F.col("pm25")
    n = F.count(F.lit(1))
    return readings.groupBy("station_id", "date", "zone").agg(
        n.alias("rows"),
        (F.count_if(pm > threshold) / n).alias("violation_rate"),
        F.avg(pm).alias("pm25_mean"),
    )


DAILY_VIOLATIONS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, date, zone, count(*) AS rows,
       CAST(count(*) FILTER (WHERE pm25 > 35) AS DOUBLE) / count(*) AS violation_rate,
       avg(pm25) AS pm25_mean
FROM r GROUP BY station_id, date, zone
"""


def daily_means(readings: DataFrame) -> DataFrame:
    """Daily mean PM2.5 per station, with the zone of the day's earliest reading."""
    return readings.groupBy("station_id", "date").agg(
        F.min_by("zone", F.struct("ts", "zone")).alias("zone"),
        F.avg("pm25").alias("pm25_mean"),
    )


DAILY_MEANS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, date, arg_min(zone, (ts, zone)) AS zone, avg(pm25) AS pm25_mean
FROM r GROUP BY station_id, date
"""


def station_day_matrix(daily: DataFrame) -> DataFrame:
    """Long-form station x date matrix of daily mean PM2.5 (cells with no day are absent)."""
    return daily.groupBy("station_id", "date").agg(F.avg("pm25_mean").alias("pm25_mean"))


STATION_DAY_MATRIX_SQL = f"""
WITH {READINGS_CTE}, d AS (
  SELECT station_id, date, zone, avg(pm25) AS pm25_mean FROM r GROUP BY ALL)
SELECT station_id, date, avg(pm25_mean) AS pm25_mean FROM d GROUP BY station_id, date
"""


def station_zone_lookup(daily: DataFrame) -> DataFrame:
    """One zone per station: that of its earliest daily row, ties to the smallest zone."""
    return daily.groupBy("station_id").agg(
        F.min_by("zone", F.struct("date", "zone")).alias("zone"))


STATION_ZONE_LOOKUP_SQL = f"""
WITH {READINGS_CTE}, d AS (SELECT DISTINCT station_id, date, zone FROM r)
SELECT station_id, arg_min(zone, (date, zone)) AS zone FROM d GROUP BY station_id
"""


def zone_rank(zone) -> F.Column:
    """0 for Industrial, 1 for Residential, 2 for any other zone."""
    expr = F.lit(len(ZONE_ORDER))
    for i, z in reversed(list(enumerate(ZONE_ORDER))):
        expr = F.when(zone == z, F.lit(i)).otherwise(expr)
    return expr


def zone_station_order(lookup: DataFrame) -> DataFrame:
    """Display position of each station: industrial first, then residential, then others.

    Positions come from range partitioning plus per-partition counts
    (``sequence_number``), so no single task has to hold every station.
    """
    from airgrid.operators.ordering import sequence_number

    ranked = lookup.withColumn("_zr", zone_rank(F.col("zone")))
    out = sequence_number(ranked, [F.col("_zr"), F.col("zone"), F.col("station_id")], "position")
    return out.select("station_id", "zone", F.col("position").cast("int").alias("position"))


ZONE_STATION_ORDER_SQL = f"""
WITH {READINGS_CTE}, d AS (SELECT DISTINCT station_id, date, zone FROM r),
l AS (SELECT station_id, arg_min(zone, (date, zone)) AS zone FROM d GROUP BY station_id)
SELECT station_id, zone,
       CAST(row_number() OVER (ORDER BY CASE zone WHEN 'Industrial' THEN 0
                                               WHEN 'Residential' THEN 1 ELSE 2 END,
                                        zone, station_id) AS INTEGER) AS position
FROM l
"""


def network_series(readings: DataFrame) -> DataFrame:
    """Mean PM2.5 over all stations at each distinct timestamp."""
    return readings.groupBy("ts").agg(F.avg("pm25").alias("pm25_mean"))


NETWORK_SERIES_SQL = f"""
WITH {READINGS_CTE}
SELECT ts, avg(pm25) AS pm25_mean FROM r GROUP BY ts
"""


def _profile(readings: DataFrame, key: str) -> DataFrame:
    pm = F.col("pm25")
    agg = (readings.filter(pm.isNotNull()).groupBy("zone", key)
           .agg(F.count(pm).alias("n"), F.avg(pm).alias("mean"),
                F.stddev_samp(pm).alias("std")))
    return agg.withColumns({"upper": F.col("mean") + F.col("std"),
                            "lower": F.col("mean") - F.col("std")})


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Daily cycle per zone: mean, sample deviation and mean +- deviation per hour of day."""
    return _profile(readings, "hour")


def monthly_profile(readings: DataFrame) -> DataFrame:
    """Seasonal cycle per zone: the same per month."""
    return _profile(readings, "month")


def _profile_sql(key: str) -> str:
    return f"""
WITH {READINGS_CTE}
SELECT zone, {key}, count(pm25) AS n, avg(pm25) AS mean, stddev_samp(pm25) AS std,
       avg(pm25) + stddev_samp(pm25) AS upper, avg(pm25) - stddev_samp(pm25) AS lower
FROM r WHERE pm25 IS NOT NULL GROUP BY zone, {key}
"""


HOURLY_PROFILE_SQL = _profile_sql("hour")
MONTHLY_PROFILE_SQL = _profile_sql("month")


def threshold_scale(cells: DataFrame, threshold: float = HEALTH_THRESHOLD) -> DataFrame:
    """Two-slope score of each cell's mean: 0 -> 0, threshold -> 0.5, network maximum -> 1.

    The maximum is a scalar subquery (one partial aggregate per partition), not
    a window over all cells.
    """
    mx = cells.select(F.max("pm25_mean")).scalar()
    x = F.col("pm25_mean")
    t = F.lit(threshold)
    score = (F.when(x.isNull(), F.lit(None).cast("double"))
             .when(x < 0, F.lit(0.0))
             .when(x <= t, x / (2 * t))
             .otherwise(F.lit(0.5) + (x - t) / (2 * (mx - t))))
    return cells.select("station_id", "date", "pm25_mean", score.alias("score"))


THRESHOLD_SCALE_SQL = f"""
WITH {READINGS_CTE}, d AS (
  SELECT station_id, date, zone, avg(pm25) AS pm25_mean FROM r GROUP BY ALL),
c AS (SELECT station_id, date, avg(pm25_mean) AS pm25_mean FROM d GROUP BY station_id, date),
m AS (SELECT max(pm25_mean) AS mx FROM c)
SELECT station_id, date, pm25_mean,
       CASE WHEN pm25_mean IS NULL THEN NULL
            WHEN pm25_mean < 0 THEN 0.0
            WHEN pm25_mean <= 35 THEN pm25_mean / 70.0
            ELSE 0.5 + (pm25_mean - 35) / (2 * (mx - 35)) END AS score
FROM c, m
"""
