"""Network, zone and region summaries of readings.

Each summary is one aggregation with map-side partial aggregation; exact
percentiles use Spark's ``percentile``, whose buffer holds one count per
distinct value (readings carry two decimals, so that is bounded by the value
range, not by the row count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, HAZARD_THRESHOLD, HEALTH_THRESHOLD, INDUSTRIAL, MEASURES
from airgrid.operators.sql_common import READINGS_CTE


def region_zone_summary(readings: DataFrame) -> DataFrame:
    """Pollutant means (rows weigh equally), density and station count per region and zone."""
    return (readings.filter(F.col("region").isNotNull())
            .groupBy("region", "zone")
            .agg(F.avg("pm25").alias("mean_pm25"),
                 F.avg("pm10").alias("mean_pm10"),
                 F.avg("no2").alias("mean_no2"),
                 F.min("population_density").alias("population_density"),
                 F.count_distinct("station_id").alias("station_count")))


REGION_ZONE_SUMMARY_SQL = f"""
WITH {READINGS_CTE}
SELECT region, zone, avg(pm25) AS mean_pm25, avg(pm10) AS mean_pm10, avg(no2) AS mean_no2,
       min(population_density) AS population_density,
       count(DISTINCT station_id) AS station_count
FROM r WHERE region IS NOT NULL GROUP BY region, zone
"""


def scale_01(df: DataFrame, column: str, name: str) -> DataFrame:
    """(x - min) / (max - min) over the whole table; 0 when constant, NULL stays NULL.

    The bounds are scalar subqueries over ``df`` (partial aggregates), so no
    single-partition window is needed.
    """
    bounds = df.select(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    x = F.col(column)
    return df.withColumn(
        name, F.when(x.isNull(), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.0))
        .otherwise((x - lo) / (hi - lo)))


def network_kpis(readings: DataFrame, health: float = HEALTH_THRESHOLD,
                 hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """Totals on the unfiltered table: rows, stations, violations, extreme events."""
    pm = F.col("pm25")
    return readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"),
        F.count_if(pm > health).alias("violations"),
        F.count_if(pm > hazard).alias("extreme_events"),
    )


NETWORK_KPIS_SQL = f"""
WITH {READINGS_CTE}
SELECT count(*) AS rows, count(DISTINCT station_id) AS stations,
       count(*) FILTER (WHERE pm25 > 35) AS violations, count(*) FILTER (WHERE pm25 > 200) AS extreme_events
FROM r
"""


def filter_domains(readings: DataFrame) -> DataFrame:
    """Choice lists: distinct regions and distinct industrial stations, ranked by code point."""
    regions = (readings.filter(F.col("region").isNotNull())
               .select(F.lit("region").alias("domain"), F.col("region").alias("value")))
    stations = (readings.filter(F.col("zone") == INDUSTRIAL)
                .select(F.lit("industrial_station").alias("domain"),
                        F.col("station_id").alias("value")))
    from airgrid.operators.ordering import sequence_number

    values = regions.union(stations).distinct()
    seq = sequence_number(values, [F.col("domain"), F.col("value")], "_seq")
    # Each domain's first global position (a two-row table) turns positions into ranks.
    starts = seq.groupBy("domain").agg(F.min("_seq").alias("_start"))
    return (seq.join(F.broadcast(starts), "domain")
            .select("domain", "value", (F.col("_seq") - F.col("_start") + 1).cast("int")
                    .alias("position")))


FILTER_DOMAINS_SQL = f"""
WITH {READINGS_CTE}, v AS (
  SELECT DISTINCT 'region' AS domain, region AS value FROM r WHERE region IS NOT NULL
  UNION
  SELECT DISTINCT 'industrial_station', station_id FROM r WHERE zone = 'Industrial')
SELECT domain, value,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM v
"""


def zone_counts(readings: DataFrame) -> DataFrame:
    """Rows and distinct stations per zone."""
    return readings.groupBy("zone").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("station_id").alias("stations"))


ZONE_COUNTS_SQL = """
SELECT zone, count(*) AS rows, count(DISTINCT station_id) AS stations FROM readings GROUP BY zone
"""


def describe_measures(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of each measure.

    Equal values are counted first; values have two decimals, so the summaries
    are made from few counts and not from all rows.  Deviations are taken from the mean before
    they are squared, so that equal values have none.
    """
    named = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in measures])
    counts = readings.select(F.inline(named)).filter(F.col("v").isNotNull()).groupBy("measure", "v").agg(
        F.count(F.lit(1)).alias("c"))
    v, c, n = F.col("v"), F.col("c"), F.sum("c")
    of_measure = Window.partitionBy("measure")
    centred = counts.withColumn("mean", F.sum(v * c).over(of_measure) / F.sum(c).over(of_measure))
    found = centred.groupBy("measure", "mean").agg(
        n.alias("count"), F.when(n > 1, F.sqrt(F.sum((v - F.col("mean")) ** 2 * c) / (n - 1))).alias("std"),
        F.min("v").alias("min"), F.percentile("v", [0.25, 0.5, 0.75], c).alias("q"), F.max("v").alias("max"))
    every = readings.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


DESCRIBE_MEASURES_SQL = f"""
WITH {READINGS_CTE}, u AS (UNPIVOT r ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
SELECT m.measure, count(u.value) AS count, avg(u.value) AS mean, stddev_samp(u.value) AS std,
       min(u.value) AS min, quantile_cont(u.value, 0.25) AS p25,
       quantile_cont(u.value, 0.5) AS p50, quantile_cont(u.value, 0.75) AS p75,
       max(u.value) AS max
FROM (VALUES {", ".join(f"('{m}')" for m in MEASURES)}) m(measure)
LEFT JOIN u ON u.measure = m.measure
GROUP BY m.measure
"""


def minmax_scale(readings: DataFrame) -> DataFrame:
    """PM2.5 scaled to [0, 1] within each station (0 for a constant station).

    Station bounds come from a grouped aggregate joined back on station_id;
    Spark broadcasts it when its measured size allows, and adaptive
    execution splits a skewed station otherwise.
    """
    bounds = readings.groupBy("station_id").agg(F.min("pm25").alias("_lo"),
                                                F.max("pm25").alias("_hi"))
    x = F.col("pm25")
    lo, hi = F.col("_lo"), F.col("_hi")
    scaled = (F.when(x.isNull(), F.lit(None).cast("double"))
              .when(hi == lo, F.lit(0.0))
              .otherwise((x - lo) / (hi - lo)))
    return (readings.select("station_id", "ts", "pm25").join(bounds, "station_id", "left")
            .select("station_id", "ts", "pm25", scaled.alias("scaled")))


MINMAX_SCALE_SQL = f"""
WITH {READINGS_CTE}, b AS (SELECT station_id, min(pm25) lo, max(pm25) hi FROM r GROUP BY station_id)
SELECT r.station_id, r.ts, r.pm25,
       CASE WHEN r.pm25 IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (r.pm25 - lo) / (hi - lo) END AS scaled
FROM r JOIN b USING (station_id)
"""


def station_health_scorecard(readings: DataFrame, health: float = HEALTH_THRESHOLD,
                             hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """One row per station: level, tail and threshold counts for network-wide ranking."""
    pm = F.col("pm25")
    n = F.count(pm)
    return readings.groupBy("station_id").agg(
        F.min("zone").alias("zone"),
        F.count(F.lit(1)).alias("rows"),
        n.alias("n_values"),
        F.avg(pm).alias("pm25_mean"),
        F.percentile(pm, 0.99).alias("pm25_p99"),
        F.when(n > 0, 100.0 * F.count_if(pm > health) / n).alias("violation_pct"),
        F.count_if(pm > hazard).alias("extreme_count"),
        F.count_distinct(F.when(pm > health, F.col("date"))).alias("violation_days"),
    )


STATION_HEALTH_SCORECARD_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, min(zone) AS zone, count(*) AS rows, count(pm25) AS n_values,
       avg(pm25) AS pm25_mean, quantile_cont(pm25, 0.99) AS pm25_p99,
       CASE WHEN count(pm25) > 0 THEN 100.0 * count(*) FILTER (WHERE pm25 > 35) / count(pm25) END AS violation_pct,
       count(*) FILTER (WHERE pm25 > 200) AS extreme_count,
       count(DISTINCT CASE WHEN pm25 > 35 THEN date END) AS violation_days
FROM r GROUP BY station_id
"""


def regional_daily_trend(readings: DataFrame, days: int = 7) -> DataFrame:
    """Per region and day: mean PM2.5 over the region's readings, and its rolling mean.

    ``rolling_mean`` averages the daily means of the ``days`` calendar days
    ending on that day (days without readings are skipped, not zero).  Error
    codes are left out.  The
    window holds one region's days (a few hundred per year), not its readings.
    """
    from pyspark.sql import Window

    daily = (readings.filter(F.col("region").isNotNull())
             .groupBy("region", "date")
             .agg(F.avg(F.when(F.col("pm25") != ERROR_CODE, F.col("pm25"))).alias("pm25_mean"),
                  F.count(F.lit(1)).alias("rows")))
    w = (Window.partitionBy("region").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select("region", "date", "rows", "pm25_mean",
                        F.avg("pm25_mean").over(w).alias("rolling_mean"))


REGIONAL_DAILY_TREND_SQL = f"""
WITH {READINGS_CTE},
d AS (SELECT region, date, avg(CASE WHEN pm25 <> -999 THEN pm25 END) AS pm25_mean, count(*) AS rows
      FROM r WHERE region IS NOT NULL GROUP BY region, date)
SELECT region, date, rows, pm25_mean,
       avg(pm25_mean) OVER (PARTITION BY region ORDER BY date
                            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_mean
FROM d
"""
