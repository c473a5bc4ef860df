"""Tail of the PM2.5 distribution: statistics, indicators and the worst station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import HAZARD_THRESHOLD, HEALTH_THRESHOLD, INDUSTRIAL
from airgrid.operators.sql_common import READINGS_CTE

TAIL_QUANTILES = (0.5, 0.95, 0.99, 0.999)


def tail_statistics(readings: DataFrame, health: float = HEALTH_THRESHOLD,
                    hazard: float = HAZARD_THRESHOLD, key: str = "station_id") -> DataFrame:
    """Per station: row count, moments, high percentiles, maximum, violation and extreme shares.

    ``count`` includes missing PM2.5 and is the denominator of both shares;
    moments and percentiles are over present values (population deviation).
    All four percentiles share one exact ``percentile`` buffer.
    """
    pm = F.col("pm25")
    n = F.count(F.lit(1))
    q = F.percentile(pm, list(TAIL_QUANTILES))
    stats = readings.groupBy(key).agg(
        n.alias("count"),
        F.avg(pm).alias("mean"),
        q.alias("_q"),
        F.stddev_pop(pm).alias("std"),
        F.max(pm).alias("max"),
        (100.0 * F.count_if(pm > health) / n).alias("violations_pct"),
        (100.0 * F.count_if(pm > hazard) / n).alias("extreme_pct"),
        F.count_if(pm > hazard).alias("extreme_count"),
    )
    return stats.select(
        key, "count", "mean", F.col("_q")[0].alias("median"), "std",
        F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), F.col("_q")[3].alias("p99_9"),
        "max", "violations_pct", "extreme_pct", "extreme_count")


def _tail_sql(source: str) -> str:
    return f"""
SELECT station_id, count(*) AS count, avg(pm25) AS mean, quantile_cont(pm25, 0.5) AS median,
       stddev_pop(pm25) AS std, quantile_cont(pm25, 0.95) AS p95,
       quantile_cont(pm25, 0.99) AS p99, quantile_cont(pm25, 0.999) AS p99_9, max(pm25) AS max,
       100.0 * count(*) FILTER (WHERE pm25 > 35) / count(*) AS violations_pct,
       100.0 * count(*) FILTER (WHERE pm25 > 200) / count(*) AS extreme_pct,
       count(*) FILTER (WHERE pm25 > 200) AS extreme_count
FROM {source} GROUP BY station_id
"""


TAIL_STATISTICS_SQL = f"WITH {READINGS_CTE}" + _tail_sql("r")


def station_kpis(readings: DataFrame, health: float = HEALTH_THRESHOLD,
                 hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """Per station over present PM2.5: p99, extreme count, violation count and percentage."""
    pm = F.col("pm25")
    n = F.count(pm)
    return (readings.filter(pm.isNotNull()).groupBy("station_id").agg(
        n.alias("n_values"),
        F.percentile(pm, 0.99).alias("p99"),
        F.count_if(pm > hazard).alias("extreme_count"),
        F.count_if(pm > health).alias("violation_count"),
        (100.0 * F.count_if(pm > health) / n).alias("violation_pct")))


STATION_KPIS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, count(pm25) AS n_values, quantile_cont(pm25, 0.99) AS p99,
       count(*) FILTER (WHERE pm25 > 200) AS extreme_count, count(*) FILTER (WHERE pm25 > 35) AS violation_count,
       100.0 * count(*) FILTER (WHERE pm25 > 35) / count(pm25) AS violation_pct
FROM r WHERE pm25 IS NOT NULL GROUP BY station_id
"""


def approx_tail_statistics(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 per station for very large groups.

    ``percentile_approx`` keeps a bounded sketch per group; its rank error is
    at most n / ``accuracy`` (0.01% of n by default), far inside 1% of n.
    """
    pm = F.col("pm25")
    q = F.percentile_approx(pm, [0.5, 0.95, 0.99], accuracy)
    return (readings.filter(pm.isNotNull()).groupBy("station_id")
            .agg(F.count(pm).alias("n"), q.alias("_q"))
            .select("station_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def worst_station_id(readings: DataFrame, hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """One-row frame with the industrial station that has most values above ``hazard``.

    If no station has any, the highest maximum wins (stations without a value
    last); ties go to the smallest id.  Only a per-station summary is sorted,
    and only its first row is kept.
    """
    pm = F.col("pm25")
    per_station = (readings.filter(F.col("zone") == INDUSTRIAL).groupBy("station_id")
                   .agg(F.count_if(pm > hazard).alias("c"), F.max(pm).alias("m")))
    return (per_station
            .orderBy(F.col("c").desc(),
                     F.when(F.col("c") == 0, F.col("m")).desc_nulls_last(),
                     F.col("station_id"))
            .limit(1).select("station_id"))


def worst_station(readings: DataFrame, hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """All industrial rows of the worst station (a semi join, not a driver-side lookup)."""
    industrial = readings.filter(F.col("zone") == INDUSTRIAL)
    return (industrial.join(F.broadcast(worst_station_id(readings, hazard)), "station_id",
                            "left_semi")
            .select("station_id", "ts", "pm25"))


WORST_STATION_SQL = f"""
WITH {READINGS_CTE}, i AS (SELECT * FROM r WHERE zone = 'Industrial'),
s AS (SELECT station_id, count(*) FILTER (WHERE pm25 > 200) c, max(pm25) m FROM i GROUP BY station_id),
w AS (SELECT station_id FROM s
      ORDER BY c DESC, CASE WHEN c = 0 THEN m END DESC NULLS LAST, station_id LIMIT 1)
SELECT station_id, ts, pm25 FROM i WHERE station_id IN (SELECT station_id FROM w)
"""


def worst_station_tail_statistics(readings: DataFrame) -> DataFrame:
    """Tail statistics of the worst industrial station's rows (no row if there is none)."""
    return tail_statistics(worst_station(readings))


WORST_STATION_TAIL_STATISTICS_SQL = f"""
WITH {READINGS_CTE}, i AS (SELECT * FROM r WHERE zone = 'Industrial'),
s AS (SELECT station_id, count(*) FILTER (WHERE pm25 > 200) c, max(pm25) m FROM i GROUP BY station_id),
w AS (SELECT station_id FROM s
      ORDER BY c DESC, CASE WHEN c = 0 THEN m END DESC NULLS LAST, station_id LIMIT 1),
x AS (SELECT station_id, ts, pm25 FROM i WHERE station_id IN (SELECT station_id FROM w))
""" + _tail_sql("x")
