"""Row-level slices, flags and transforms of readings.

Filters are written as plain predicates on stored columns so that Catalyst
pushes them into the Parquet scan (``PushedFilters``); transforms are single
projections that stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.config import (
    HAZARD_THRESHOLD,
    HEALTH_THRESHOLD,
    INDUSTRIAL,
    MEASURES,
    RANGES,
    YEAR,
)
from airgrid.functions.bands import severity_band
from airgrid.functions.calendar import (
    month_abbreviation,
    utc_date,
    utc_hour,
    year_bounds,
)
from airgrid.functions.values import clamp
from airgrid.operators.sql_common import READINGS_CTE
from airgrid.sources.tables import select_readings


def year_filter(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """Rows with year-01-01 <= ts < (year+1)-01-01 in UTC (a range that pushes down)."""
    start, end = year_bounds(year)
    return readings.filter((F.col("ts") >= start) & (F.col("ts") < end))


YEAR_FILTER_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM r
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-01-01 00:00:00+00'
"""


def month_range_filter(readings: DataFrame, lo: int = 3, hi: int = 8) -> DataFrame:
    """Rows whose stored month lies in [lo, hi]; nothing when lo > hi."""
    return readings.filter(F.col("month").between(lo, hi))


MONTH_RANGE_FILTER_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM r WHERE month BETWEEN 3 AND 8
"""


def zone_region_filter(readings: DataFrame, zones: Sequence[str] = (INDUSTRIAL,),
                       regions: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Rows whose zone is in ``zones`` and region in ``regions``; exact text, NULL never matches.

    ``regions`` may be a list of names or a DataFrame with a ``region``
    column (such as the fixed-size regions table), used as a semi join.
    An empty list selects nothing.
    """
    out = readings.filter(F.col("zone").isin(list(zones)))
    if isinstance(regions, DataFrame):
        names = F.broadcast(regions.select("region").distinct())
        return out.join(names, "region", "left_semi").select(*readings.columns)
    if regions is None:
        return out.filter(F.col("region").isNotNull())
    return out.filter(F.col("region").isin(list(regions)))


ZONE_REGION_FILTER_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM r
WHERE zone IN ('Industrial') AND region IN (SELECT region FROM regions)
"""


def station_series(readings: DataFrame, station: str | None = None,
                   mode: str = "present") -> DataFrame:
    """One station's PM2.5 series: 'all' rows, 'present' values or 'positive' values.

    The default station is the smallest industrial station id, found with a
    scalar subquery rather than on the driver.
    """
    if station is None:
        sid = readings.filter(F.col("zone") == INDUSTRIAL).select(F.min("station_id")).scalar()
    else:
        sid = F.lit(station)
    rows = readings.filter(F.col("station_id") == sid)
    if mode == "present":
        rows = rows.filter(F.col("pm25").isNotNull())
    elif mode == "positive":
        rows = rows.filter(F.col("pm25") > 0)
    elif mode != "all":
        raise ValueError(f"unknown mode {mode!r}")
    return rows.select("station_id", "ts", "pm25")


STATION_SERIES_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts, pm25 FROM r
WHERE station_id = (SELECT min(station_id) FROM r WHERE zone = 'Industrial')
  AND pm25 IS NOT NULL
"""


def violation_flags(readings: DataFrame, health: float = HEALTH_THRESHOLD,
                    hazard: float = HAZARD_THRESHOLD) -> DataFrame:
    """1/0 flags strictly above the health and hazard thresholds; missing gives 0."""
    pm = F.col("pm25")
    return readings.select(
        "station_id", "ts", "pm25",
        F.when(pm > health, 1).otherwise(0).alias("health_flag"),
        F.when(pm > hazard, 1).otherwise(0).alias("hazard_flag"),
    )


VIOLATION_FLAGS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts, pm25,
       CAST(CASE WHEN pm25 > 35 THEN 1 ELSE 0 END AS INTEGER) AS health_flag,
       CAST(CASE WHEN pm25 > 200 THEN 1 ELSE 0 END AS INTEGER) AS hazard_flag
FROM r
"""


def severity_bands(readings: DataFrame) -> DataFrame:
    """Label each PM2.5 reading normal, violation or extreme (NULL when missing)."""
    return readings.select("station_id", "ts", "pm25", severity_band(F.col("pm25")).alias("band"))


SEVERITY_BANDS_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts, pm25,
       CASE WHEN pm25 > 200 THEN 'extreme' WHEN pm25 > 35 THEN 'violation'
            WHEN pm25 IS NOT NULL THEN 'normal' END AS band
FROM r
"""


def floor_negatives(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Raise negative values (the -999 error code, sub-zero temperatures) to 0.0."""
    return readings.withColumns(
        {m: F.when(F.col(m) < 0, F.lit(0.0)).otherwise(F.col(m)) for m in measures})


FLOOR_NEGATIVES_SQL = f"""
WITH {READINGS_CTE}
SELECT * REPLACE ({", ".join(f"CASE WHEN {m} < 0 THEN 0.0 ELSE {m} END AS {m}" for m in MEASURES)})
FROM r
"""


def clip_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Clamp each measure into its physical range; NULL stays NULL."""
    return df.withColumns({m: clamp(m, *RANGES[m]) for m in measures})


def clip_ranges(readings: DataFrame) -> DataFrame:
    """Clamped measures with their keys (ts, station_id)."""
    return clip_measures(readings).select("ts", "station_id", *MEASURES)


CLIP_RANGES_SQL = f"""
WITH {READINGS_CTE}
SELECT ts, station_id,
  {", ".join(f"CASE WHEN {m} < {RANGES[m][0]} THEN {RANGES[m][0]} WHEN {m} > {RANGES[m][1]} THEN {RANGES[m][1]} ELSE {m} END::DOUBLE AS {m}" for m in MEASURES)}
FROM r
"""


def any_measure_present(measures: Sequence[str] = MEASURES) -> F.Column:
    cond = F.lit(False)
    for m in measures:
        cond = cond | F.col(m).isNotNull()
    return cond


def drop_empty_rows(readings: DataFrame) -> DataFrame:
    """Drop rows in which all six measures are missing."""
    return readings.filter(any_measure_present())


DROP_EMPTY_ROWS_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM r WHERE {" OR ".join(f"{m} IS NOT NULL" for m in MEASURES)}
"""


def calendar_features(readings: DataFrame) -> DataFrame:
    """Calendar columns derived again from ts in UTC, with month name and month-start flag."""
    d = utc_date("ts")
    return readings.select(
        "station_id", "ts",
        utc_hour("ts").alias("hour"),
        F.month(d).alias("month"),
        F.weekday(d).alias("day_of_week"),
        d.alias("date"),
        month_abbreviation(F.month(d)).alias("month_abbr"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
    )


CALENDAR_FEATURES_SQL = """
WITH u AS (SELECT station_id, ts, timezone('UTC', ts) AS t FROM readings)
SELECT station_id, ts, CAST(hour(t) AS INTEGER) AS hour, CAST(month(t) AS INTEGER) AS month,
       CAST(isodow(t) - 1 AS INTEGER) AS day_of_week, CAST(t AS DATE) AS date,
       strftime(t, '%b') AS month_abbr, day(t) = 1 AS is_month_start
FROM u
"""


def conform_schema(partial: DataFrame) -> DataFrame:
    """Bring a partial readings table to the 15-column schema.

    Absent measures and station attributes become NULL; absent calendar
    columns are derived from ts in UTC.
    """
    cols = set(partial.columns)
    d = utc_date("ts")
    derived = {
        "hour": utc_hour("ts"),
        "month": F.month(d),
        "day_of_week": F.weekday(d),
        "date": d,
    }
    add = {}
    for m in MEASURES:
        if m not in cols:
            add[m] = F.lit(None).cast("double")
    for c in ("zone", "region"):
        if c not in cols:
            add[c] = F.lit(None).cast("string")
    if "population_density" not in cols:
        add["population_density"] = F.lit(None).cast("int")
    for c, e in derived.items():
        if c not in cols:
            add[c] = e
    return select_readings(partial.withColumns(add) if add else partial)


def union_readings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two feeds by column name, absent columns NULL, repeats kept."""
    return select_readings(first.unionByName(second, allowMissingColumns=True))
