"""Power spectra of PM2.5 series and cycle detection, for the network and per station.

A series is the present values of one key in time order.  The FFT of each
series runs in a grouped pandas function (numpy's real FFT); everything
after it -- percentiles, peaks, top periods and cycle flags -- is Spark
aggregation and windows over the spectrum rows, keyed by series.

A series holds one value per reading of its key (about 8,760 per
station-year for hourly data), so one group stays small even for the
network-wide series, which has one value per distinct timestamp.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgrid.operators.peaks import run_peaks
from airgrid.operators.sql_common import READINGS_CTE

SERIES = "series"


def _spectrum_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["_t", "_x"], kind="mergesort")
    x = pdf["_x"].to_numpy(dtype=float)
    n = len(x)
    power = np.abs(np.fft.rfft(x - x.mean())) ** 2
    power[0] = 0.0  # the mean is removed, so this term is zero up to rounding
    k = np.arange(len(power))
    with np.errstate(divide="ignore"):
        period = np.where(k > 0, n / np.maximum(k, 1), np.nan)
    return pd.DataFrame({SERIES: pdf[SERIES].iat[0], "n": np.int64(n), "k": k.astype("int32"),
                         "frequency": k / n, "period_hours": period, "power": power})


SPECTRUM_SCHEMA = (f"{SERIES} string, n long, k int, frequency double, period_hours double, "
                   "power double")


def spectrum(series: DataFrame, key: str | None, time: str, value: str) -> DataFrame:
    """Power spectrum of each keyed series: rows (series, n, k, frequency, period_hours, power).

    ``power[k] = |sum_j (x_j - mean) exp(-2 pi i j k / n)|^2`` for k = 0..floor(n/2);
    values are taken one step apart in ``time`` order, even across gaps.
    """
    sid = F.col(key).cast("string") if key else F.lit("network")
    # Time goes to pandas as epoch microseconds, so the order never depends on the
    # session time zone (no repeated local hour at a daylight-saving change).
    rows = series.filter(F.col(value).isNotNull()).select(
        sid.alias(SERIES), F.unix_micros(F.col(time)).alias("_t"), F.col(value).alias("_x"))
    out = rows.groupBy(SERIES).applyInPandas(_spectrum_group, schema=SPECTRUM_SCHEMA)
    return out.withColumn("period_hours", F.nanvl("period_hours", F.lit(None).cast("double")))


def spectral_peaks(spec: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Local maxima (k >= 1, both neighbours lower) with power >= the series' quantile."""
    level = F.percentile("power", quantile).over(Window.partitionBy(SERIES))
    positive = spec.filter(F.col("k") >= 1).select(SERIES, "n", level.alias("_t"), "k", "power")
    # The length and the level are the same for a whole series, so they can be part of its key.
    peaks = run_peaks(positive, [SERIES, "n", "_t"], "k", "power")
    return peaks.filter(F.col("power") >= F.col("_t")).select(
        SERIES, "k", (F.col("n") / F.col("k")).alias("period_hours"), "power")


def top_periods(peaks: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` strongest peaks of each series, ranked by power (ties to smaller k)."""
    w = Window.partitionBy(SERIES).orderBy(F.col("power").desc(), F.col("k"))
    return (peaks.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select(SERIES, F.col("rank").cast("int").alias("rank"), "k", "period_hours", "power"))


def cycle_flags(series_keys: DataFrame, tops: DataFrame, daily: float = 24.0,
                daily_tol: float = 3.0, monthly: float = 720.0,
                monthly_tol: float = 100.0) -> DataFrame:
    """Per series: number of top periods and whether one is near 24 h / 720 h (strict)."""
    p = F.col("period_hours")
    flags = tops.groupBy(SERIES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_or(F.abs(p - daily) < daily_tol).alias("_d"),
        F.bool_or(F.abs(p - monthly) < monthly_tol).alias("_m"))
    return (series_keys.join(flags, SERIES, "left")
            .select("*", F.coalesce("_n", F.lit(0)).cast("int").alias("n_top"),
                    F.coalesce("_d", F.lit(False)).alias("daily_cycle"),
                    F.coalesce("_m", F.lit(False)).alias("monthly_cycle"))
            .drop("_n", "_d", "_m"))


def network_spectrum(readings: DataFrame) -> DataFrame:
    """Spectrum of the network mean PM2.5 series (mean over stations per timestamp)."""
    series = readings.groupBy("ts").agg(F.avg("pm25").alias("pm25_mean"))
    return spectrum(series, None, "ts", "pm25_mean")


def power_spectrum(readings: DataFrame) -> DataFrame:
    return network_spectrum(readings).select("k", "frequency", "period_hours", "power")


def network_peaks(readings: DataFrame) -> DataFrame:
    return spectral_peaks(network_spectrum(readings))


def network_top_periods(readings: DataFrame, top: int = 10) -> DataFrame:
    return top_periods(network_peaks(readings), top).select("rank", "k", "period_hours", "power")


def network_cycle_flags(readings: DataFrame) -> DataFrame:
    """One row: number of top periods and the daily / monthly cycle flags of the network."""
    network = readings.sparkSession.range(1).select(F.lit("network").alias(SERIES))
    flags = cycle_flags(network, top_periods(network_peaks(readings)))
    return flags.select("n_top", "daily_cycle", "monthly_cycle")


def station_cycle_flags(readings: DataFrame) -> DataFrame:
    """Daily and monthly cycle detection on every station's own PM2.5 series at once."""
    spec = spectrum(readings, "station_id", "ts", "pm25")
    keys = readings.filter(F.col("pm25").isNotNull()).groupBy(
        F.col("station_id").alias(SERIES)).agg(F.count(F.lit(1)).alias("n"))
    flags = cycle_flags(keys, top_periods(spectral_peaks(spec)))
    return flags.select(F.col(SERIES).alias("station_id"), "n", "daily_cycle", "monthly_cycle")


def _dft_sql(series_cte: str, keyed: bool) -> str:
    """Direct DFT in SQL (quadratic in n): a check for short test series."""
    key = "key" if keyed else "'network'"
    return f"""
WITH {READINGS_CTE}, {series_cte},
x AS (SELECT {key} AS key, x, row_number() OVER (PARTITION BY {key} ORDER BY t, x) - 1 AS j,
             count(*) OVER (PARTITION BY {key}) AS n, avg(x) OVER (PARTITION BY {key}) AS m FROM s),
k AS (SELECT key, n, CAST(range AS INTEGER) AS k FROM (SELECT DISTINCT key, n FROM x), range(0, n // 2 + 1)),
p AS (SELECT k.key, k.n, k.k,
             CASE WHEN k.k = 0 THEN 0.0 ELSE
               pow(sum((x.x - x.m) * cos(2 * pi() * ((x.j * k.k) % k.n) / k.n)), 2)
             + pow(sum((x.x - x.m) * sin(2 * pi() * ((x.j * k.k) % k.n) / k.n)), 2) END AS power
      FROM k JOIN x ON x.key = k.key GROUP BY k.key, k.n, k.k)
"""


_NETWORK_SERIES = ("s AS (SELECT ts AS t, avg(pm25) AS x FROM r GROUP BY ts "
                   "HAVING avg(pm25) IS NOT NULL)")

POWER_SPECTRUM_SQL = _dft_sql(_NETWORK_SERIES, False) + """
SELECT k, k / n AS frequency, CASE WHEN k > 0 THEN n / k END AS period_hours, power FROM p
"""


def _peaks_sql() -> str:
    return """,
q AS (SELECT key, quantile_cont(power, 0.95) AS t FROM p WHERE k >= 1 GROUP BY key),
z AS (SELECT *, CASE WHEN lag(power) OVER (PARTITION BY key ORDER BY k) = power THEN 0 ELSE 1 END AS nw
      FROM p WHERE k >= 1),
ru AS (SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY k ROWS UNBOUNDED PRECEDING) AS run FROM z),
rr AS (SELECT key, n, run, min(k) a, max(k) b, any_value(power) power FROM ru GROUP BY key, n, run),
fl AS (SELECT *, lag(power) OVER (PARTITION BY key ORDER BY run) pv,
              lead(power) OVER (PARTITION BY key ORDER BY run) nx FROM rr),
pk AS (SELECT fl.key, CAST((a + b) // 2 AS INTEGER) AS k, n / ((a + b) // 2) AS period_hours, power
       FROM fl JOIN q USING (key) WHERE pv < power AND nx < power AND power >= t),
tp AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY power DESC, k) AS rank FROM pk)
"""


SPECTRAL_PEAKS_SQL = _dft_sql(_NETWORK_SERIES, False) + _peaks_sql() + """
SELECT k, period_hours, power FROM pk
"""
TOP_PERIODS_SQL = _dft_sql(_NETWORK_SERIES, False) + _peaks_sql() + """
SELECT CAST(rank AS INTEGER) AS rank, k, period_hours, power FROM tp WHERE rank <= 10
"""
CYCLE_FLAGS_SQL = _dft_sql(_NETWORK_SERIES, False) + _peaks_sql() + """
SELECT CAST(count(*) AS INTEGER) AS n_top, coalesce(bool_or(abs(period_hours - 24) < 3), false) AS daily_cycle,
       coalesce(bool_or(abs(period_hours - 720) < 100), false) AS monthly_cycle
FROM tp WHERE rank <= 10
"""
STATION_CYCLE_FLAGS_SQL = _dft_sql(
    "s AS (SELECT station_id AS key, ts AS t, pm25 AS x FROM r WHERE pm25 IS NOT NULL)", True
) + _peaks_sql() + """,
f AS (SELECT key, bool_or(abs(period_hours - 24) < 3) AS d, bool_or(abs(period_hours - 720) < 100) AS m
      FROM tp WHERE rank <= 10 GROUP BY key)
SELECT ks.key AS station_id, ks.n, coalesce(f.d, false) AS daily_cycle,
       coalesce(f.m, false) AS monthly_cycle
FROM (SELECT DISTINCT key, n FROM x) ks LEFT JOIN f USING (key)
"""
