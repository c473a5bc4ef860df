"""Readings and stations that differ from what is usual for their kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import ERROR_CODE, MEASURES
from airgrid.operators.pca import STANDARDIZE_SQL
from airgrid.operators.sql_common import READINGS_CTE

#: Scales a median distance to a standard deviation for normally distributed values.
NORMAL_MAD = 0.6745
ANOMALY_LIMIT = 3.5
#: Distances closer than this are equal up to rounding.
TIE = 1e-9


def station_anomalies(readings: DataFrame, limit: float = ANOMALY_LIMIT) -> DataFrame:
    """Values far from what their station usually measures at that hour of day.

    ``usual`` is the median of a station's values at the hour, and ``score`` the distance from
    it in units of the median distance.  Missing values and error codes take no part; where the
    median distance is 0, nothing is reported.  All measures share one window, so the rows
    are shuffled once; a station has one row a day in each.
    """
    alike = Window.partitionBy("station_id", "hour")
    rows = readings.select("station_id", "ts", "hour", *[
        F.when(F.col(m) != ERROR_CODE, F.col(m)).alias(m) for m in MEASURES])
    rows = rows.withColumns({f"{m}_usual": F.median(m).over(alike) for m in MEASURES})
    rows = rows.withColumns({f"{m}_spread": F.median(F.abs(F.col(m) - F.col(f"{m}_usual"))).over(alike)
                             for m in MEASURES})

    def scored(m: str) -> F.Column:
        value, usual, spread = F.col(m), F.col(f"{m}_usual"), F.col(f"{m}_spread")
        score = F.when(spread > 0, NORMAL_MAD * (value - usual) / spread)
        return F.struct(F.lit(m).alias("measure"), value.alias("value"), usual.alias("usual"),
                        score.alias("score"))

    far = F.filter(F.array(*map(scored, MEASURES)), lambda s: F.abs(s["score"]) > limit)
    return rows.select("station_id", "ts", F.inline(far))


STATION_ANOMALIES_SQL = f"""
WITH {READINGS_CTE},
v AS (SELECT station_id, ts, hour, measure, value
      FROM r UNPIVOT (value FOR measure IN ({", ".join(MEASURES)})) WHERE value <> -999),
u AS (SELECT *, median(value) OVER (PARTITION BY station_id, measure, hour) AS usual FROM v),
s AS (SELECT *, median(abs(value - usual)) OVER (PARTITION BY station_id, measure, hour) AS spread FROM u)
SELECT station_id, ts, measure, value, usual, 0.6745 * (value - usual) / spread AS score
FROM s WHERE spread > 0 AND abs(0.6745 * (value - usual) / spread) > 3.5
"""


def zone_profile_audit(standardized: DataFrame) -> DataFrame:
    """Whether each station measures like its own zone: distances to the zones' mean profiles.

    ``standardized`` has one row per station, zone and region.  On ties the station's own zone
    is the nearest, else the first by name.  The profiles are one small row, as there are few
    zones.  Measures without any value do not count.
    """
    centres = standardized.groupBy("zone").agg(*[F.avg(m).alias(m) for m in MEASURES]).select(
        F.collect_list(F.struct("zone", *MEASURES))).scalar()

    def distance(centre: F.Column) -> F.Column:
        parts = [F.coalesce(F.pow(F.col(m) - centre[m], F.lit(2.0)), F.lit(0.0)) for m in MEASURES]
        return F.sqrt(reduce(lambda a, b: a + b, parts))

    rows = standardized.withColumn("_centres", centres).withColumn("_to", F.transform("_centres", lambda c: F.struct(
        (c["zone"] != F.col("zone")).alias("other"), c["zone"].alias("zone"), distance(c).alias("distance"))))
    least = F.array_min(F.transform("_to", lambda t: t["distance"]))
    # Own zone first, then by name.
    rows = rows.withColumn("_least", least).withColumn(
        "_near", F.array_min(F.filter("_to", lambda t: t["distance"] <= F.col("_least") + TIE)))
    return rows.select(
        "station_id", "zone", "region",
        F.filter("_to", lambda t: ~t["other"])[0]["distance"].alias("own_distance"),
        F.col("_near.zone").alias("nearest_zone"), F.col("_near.distance").alias("nearest_distance"),
        F.col("_near.other").alias("mismatch"))


ZONE_PROFILE_AUDIT_SQL = f"""
WITH z AS ({STANDARDIZE_SQL}),
c AS (SELECT zone AS near, {", ".join(f"avg({m}) AS {m}" for m in MEASURES)} FROM z GROUP BY zone),
d AS (SELECT station_id, zone, region, near,
             sqrt({" + ".join(f"coalesce((z.{m} - c.{m}) ** 2, 0)" for m in MEASURES)}) AS d FROM z, c),
l AS (SELECT *, min(d) OVER (PARTITION BY station_id, zone, region) AS least,
             max(CASE WHEN near = zone THEN d END) OVER (PARTITION BY station_id, zone, region) AS own FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY station_id, zone, region ORDER BY near <> zone, near) AS k
      FROM l WHERE d <= least + 1e-9)
SELECT station_id, zone, region, own AS own_distance, near AS nearest_zone, d AS nearest_distance,
       near <> zone AS mismatch
FROM n WHERE k = 1
"""
