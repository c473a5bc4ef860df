"""Cleaning of readings: gap filling, clamping, empty-row removal, ordering, dedup, routing.

Gap filling looks along one station's rows.  The table is hourly, about 8,760 rows
a year, so a station stays small however many stations there are, and one window
per station needs one shuffle.  The number of tasks follows the number of rows, so
that what a task sorts stays small too.

Rows with equal station and ts are ordered by their measure values (NULLs
first) so that the result does not depend on the input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.config import INTERPOLATION_LIMIT, MEASURES, RANGES, YEAR, ERROR_CODE
from airgrid.functions.calendar import year_bounds
from airgrid.operators.filters import any_measure_present, clip_measures
from airgrid.operators.ordering import sequence_number, spread
from airgrid.operators.sql_common import READINGS_CTE

_I = "_i"


def _row_order(measures: Sequence[str], order: str) -> list[Column]:
    return [F.col(order).asc()] + [F.col(m).asc_nulls_first() for m in measures]


def neighbours(df: DataFrame, measures: Sequence[str] = MEASURES, key: str = "station_id",
               order: str = "ts") -> DataFrame:
    """Add, per measure m, the nearest present value before and after each row.

    Output columns: ``_i`` (1-based row position within ``key`` by ``order``)
    and, per measure, ``_pi_<m>``/``_px_<m>`` (position and value of the
    previous present row, the row itself when present) and ``_ni_<m>``/
    ``_nx_<m>`` (the next one); NULL when there is none.  The columns are flat
    scalars so that the fill expressions stay small enough for whole-stage code
    generation.
    """
    forward = Window.partitionBy(key).orderBy(*_row_order(measures, order))
    rows = spread(df, key).withColumn(_I, F.row_number().over(forward))
    # The previous rows are found in the order of the row numbers, without another sort.
    for side, window in (("p", forward), ("n", Window.partitionBy(key).orderBy(F.col(_I).desc()))):
        upto = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.select(
            "*",
            *[F.last(F.when(F.col(m).isNotNull(), F.col(_I)), ignorenulls=True).over(upto)
              .alias(f"_{side}i_{m}") for m in measures],
            *[F.last(m, ignorenulls=True).over(upto).alias(f"_{side}x_{m}") for m in measures])
    return rows


def _linear(m: str) -> Column:
    xp, xn = F.col(f"_px_{m}"), F.col(f"_nx_{m}")
    ip, i_n, i = F.col(f"_pi_{m}"), F.col(f"_ni_{m}"), F.col(_I)
    # Only reached for a missing row, where the neighbours are at least two rows apart;
    # try_divide keeps a present row (distance 0) from ever raising under ANSI mode.
    return xp + F.try_divide((xn - xp) * (i - ip), (i_n - ip).cast("double"))


def _within(m: str, limit: int) -> Column:
    return F.col(_I) - F.col(f"_pi_{m}") <= limit


def interpolated(m: str, limit: int = INTERPOLATION_LIMIT) -> Column:
    """Present value, else linear between neighbours (or the previous value at a
    trailing gap) for the first ``limit`` rows of a gap, else NULL."""
    fill = F.when(_within(m, limit),
                  F.when(F.col(f"_ni_{m}").isNotNull(), _linear(m)).otherwise(F.col(f"_px_{m}")))
    return F.coalesce(F.col(m), fill)


def filled(m: str) -> Column:
    """Present value, else the next present value, else the previous one."""
    return F.coalesce(F.col(m), F.col(f"_nx_{m}"), F.col(f"_px_{m}"))


def cleaned(m: str, limit: int = INTERPOLATION_LIMIT) -> Column:
    """Interpolation for short gaps, then next/previous value for the rest."""
    short = _within(m, limit) & F.col(f"_ni_{m}").isNotNull()
    return F.coalesce(F.col(m), F.when(short, _linear(m)), F.col(f"_nx_{m}"), F.col(f"_px_{m}"))


def interpolate_gaps(readings: DataFrame, limit: int = INTERPOLATION_LIMIT,
                     measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fill the first ``limit`` rows of each gap linearly by row position."""
    nb = neighbours(readings, measures)
    return nb.select("ts", "station_id", *[interpolated(m, limit).alias(m) for m in measures])


def fill_remaining(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fill every gap with the next present value, else the previous one."""
    nb = neighbours(readings, measures)
    return nb.select("ts", "station_id", *[filled(m).alias(m) for m in measures])


def clean_readings(readings: DataFrame, limit: int = INTERPOLATION_LIMIT) -> DataFrame:
    """Fill gaps per station and measure, clamp to physical ranges, drop rows left empty.

    The result keeps the 15 readings columns; cleaning it again changes nothing.
    """
    nb = neighbours(readings, MEASURES)
    # A filled value is NULL only when its station has no present value of that measure at
    # all; testing the neighbour positions keeps the fill expressions out of the filter.
    has_value = F.lit(False)
    for m in MEASURES:
        has_value = has_value | F.col(f"_pi_{m}").isNotNull() | F.col(f"_ni_{m}").isNotNull()
    kept = nb.filter(has_value)
    out = kept.select(*[cleaned(c, limit).alias(c) if c in MEASURES else F.col(c)
                        for c in readings.columns])
    return clip_measures(out)


def retention_report(readings: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows lost and the percentage kept.

    Cleaning keeps a row exactly when its station has any present value.
    """
    stations = readings.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(any_measure_present()).alias("kept"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    kept = F.coalesce(F.sum(F.when(F.col("kept"), F.col("n"))), F.lit(0))
    return stations.agg(total.alias("rows_before"), kept.alias("rows_after")).select(
        "*", (F.col("rows_before") - F.col("rows_after")).alias("rows_lost"),
        F.try_divide(100.0 * F.col("rows_after"), F.col("rows_before")).alias("pct_kept"))


def sort_readings(readings: DataFrame) -> DataFrame:
    """Position of each row when ordered by station and then time (see ``sequence``)."""
    keyed = readings.select("station_id", "ts")
    return sequence_number(keyed, [F.col("station_id"), F.col("ts")], "seq").select(
        "seq", "station_id", "ts")


def readings_dedup(readings: DataFrame) -> DataFrame:
    """One row per (station_id, ts): measure means, smallest attribute values."""
    attrs = ["zone", "region", "population_density", "hour", "month", "day_of_week", "date"]
    agg = readings.groupBy("station_id", "ts").agg(
        *[F.min(a).alias(a) for a in attrs], *[F.avg(m).alias(m) for m in MEASURES])
    return agg.select("station_id", "ts", "zone", "region", "population_density", *MEASURES,
                      "hour", "month", "day_of_week", "date")


def quarantine_reason(year: int = YEAR) -> Column:
    """First failing rule of a readings row, or NULL when the row is valid."""
    start, end = year_bounds(year)
    ts = F.col("ts")
    no_measures = ~any_measure_present()
    error = F.lit(False)
    out_of_range = F.lit(False)
    for m in MEASURES:
        lo, hi = RANGES[m]
        error = error | (F.col(m) == ERROR_CODE)
        out_of_range = out_of_range | (F.col(m) < lo) | (F.col(m) > hi)
    return (F.when((ts < start) | (ts >= end), "bad_time")
            .when(no_measures, "no_measures")
            .when(F.coalesce(error, F.lit(False)), "error_code")
            .when(F.coalesce(out_of_range, F.lit(False)), "out_of_range"))


def readings_quarantine(readings: DataFrame, year: int = YEAR) -> DataFrame:
    """Readings with the reason of their first failing rule (NULL when valid)."""
    return readings.withColumn("reason", quarantine_reason(year))


def _fill_base_sql() -> str:
    """Station-wide row numbers and nearest present rows per measure, as CTEs n, p, q."""
    order = ", ".join(f"{m} ASC NULLS FIRST" for m in MEASURES)
    parts = []
    for m in MEASURES:
        parts.append(f"""
    max(CASE WHEN {m} IS NOT NULL THEN i END) OVER (PARTITION BY station_id ORDER BY i
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ip_{m},
    min(CASE WHEN {m} IS NOT NULL THEN i END) OVER (PARTITION BY station_id ORDER BY i
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS in_{m}""")
    lookups = ",\n".join(
        f"(SELECT {m} FROM n x WHERE x.station_id = p.station_id AND x.i = p.ip_{m}) AS xp_{m},"
        f"(SELECT {m} FROM n x WHERE x.station_id = p.station_id AND x.i = p.in_{m}) AS xn_{m}"
        for m in MEASURES)
    return f"""
WITH {READINGS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, {order}) AS i FROM r),
p AS (SELECT *, {",".join(parts)} FROM n),
q AS (SELECT p.*, {lookups} FROM p)
"""


def _fill_select_sql(kind: str, keep: str) -> str:
    """The DuckDB check statement of one fill mode: 'interpolate', 'remaining' or 'clean'."""
    base = _fill_base_sql()
    cols = []
    for m in MEASURES:
        lin = f"xp_{m} + (xn_{m} - xp_{m}) * (i - ip_{m}) / (in_{m} - ip_{m})"
        if kind == "interpolate":
            e = (f"coalesce({m}, CASE WHEN ip_{m} IS NOT NULL AND i - ip_{m} <= 3 THEN "
                 f"CASE WHEN in_{m} IS NOT NULL THEN {lin} ELSE xp_{m} END END)")
        elif kind == "remaining":
            e = f"coalesce({m}, xn_{m}, xp_{m})"
        else:
            lo, hi = RANGES[m]
            raw = (f"coalesce({m}, CASE WHEN in_{m} IS NOT NULL "
                   f"AND i - ip_{m} <= 3 THEN {lin} END, xn_{m}, xp_{m})")
            e = (f"CASE WHEN ({raw}) < {lo} THEN {lo} WHEN ({raw}) > {hi} THEN {hi} "
                 f"ELSE ({raw}) END::DOUBLE")
        cols.append(f"{e} AS {m}")
    return base + f"SELECT {keep.format(measures=', '.join(cols))} FROM q"


INTERPOLATE_GAPS_SQL = _fill_select_sql("interpolate", "ts, station_id, {measures}")
FILL_REMAINING_SQL = _fill_select_sql("remaining", "ts, station_id, {measures}")
CLEAN_READINGS_SQL = (
    "SELECT * FROM ("
    + _fill_select_sql(
        "clean", "ts, station_id, zone, region, population_density, {measures}, "
                 "hour, month, day_of_week, date")
    + ") c WHERE " + " OR ".join(f"{m} IS NOT NULL" for m in MEASURES)
)

RETENTION_REPORT_SQL = (
    "WITH c AS (" + CLEAN_READINGS_SQL + ")\n"
    "SELECT (SELECT count(*) FROM readings) AS rows_before, (SELECT count(*) FROM c) AS rows_after,"
    " (SELECT count(*) FROM readings) - (SELECT count(*) FROM c) AS rows_lost,"
    " 100.0 * (SELECT count(*) FROM c) / nullif((SELECT count(*) FROM readings), 0) AS pct_kept"
)

READINGS_DEDUP_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts, min(zone) AS zone, min(region) AS region,
       min(population_density) AS population_density,
       {", ".join(f"avg({m}) AS {m}" for m in MEASURES)},
       min(hour) AS hour, min(month) AS month, min(day_of_week) AS day_of_week, min(date) AS date
FROM r GROUP BY station_id, ts
"""

READINGS_QUARANTINE_SQL = f"""
WITH {READINGS_CTE}
SELECT station_id, ts,
  CASE WHEN ts < TIMESTAMPTZ '2025-01-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
         THEN 'bad_time'
       WHEN {" AND ".join(f"{m} IS NULL" for m in MEASURES)} THEN 'no_measures'
       WHEN coalesce({" OR ".join(f"{m} = -999" for m in MEASURES)}, false) THEN 'error_code'
       WHEN coalesce({" OR ".join(f"{m} < {RANGES[m][0]} OR {m} > {RANGES[m][1]}" for m in MEASURES)}, false)
         THEN 'out_of_range'
  END AS reason
FROM r
"""

SORT_READINGS_SQL = """
SELECT row_number() OVER (ORDER BY station_id, ts) AS seq, station_id, ts FROM readings
"""
