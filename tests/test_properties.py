"""Properties checked against brute-force versions written here with numpy/pandas."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airgrid.operators import clean, density, distribution, feed, summary, temporal
from airgrid.sources.tables import SchemaMismatch, read_parquet, READINGS_SCHEMA
from tests.builders import T0, readings


def _brute_fill(xs, limit=3, mode="clean"):
    """Station-wide gap fill on a list, by the documented rule."""
    out = []
    present = [i for i, x in enumerate(xs) if x is not None]
    for i, x in enumerate(xs):
        if x is not None:
            out.append(x)
            continue
        prev = max((j for j in present if j < i), default=None)
        nxt = min((j for j in present if j > i), default=None)
        if mode == "interpolate":
            if prev is not None and i - prev <= limit:
                out.append(xs[prev] + (xs[nxt] - xs[prev]) * (i - prev) / (nxt - prev)
                           if nxt is not None else xs[prev])
            else:
                out.append(None)
        else:
            if prev is not None and nxt is not None and i - prev <= limit:
                out.append(xs[prev] + (xs[nxt] - xs[prev]) * (i - prev) / (nxt - prev))
            elif nxt is not None:
                out.append(xs[nxt])
            elif prev is not None:
                out.append(xs[prev])
            else:
                out.append(None)
    return out


def test_gap_fill_matches_station_wide_rule(spark):
    rng = random.Random(7)
    rows, expect = [], {}
    for s in range(4):
        n = rng.randint(200, 900)  # several weekly buckets, uneven spacing
        t, xs = T0, []
        for _ in range(n):
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 2, 30]))
            run = rng.random()
            xs.append(None if run < 0.35 else round(rng.uniform(-5, 80), 2))
            rows.append({"ts": t, "station_id": f"S{s}", "pm25": xs[-1]})
        if s == 3:
            for r in rows[-n:]:
                r["pm25"] = None
            xs = [None] * n
        expect[f"S{s}"] = xs
    df = readings(spark, rows)
    interp = clean.interpolate_gaps(df).select("station_id", "ts", "pm25").toPandas()
    filled = clean.fill_remaining(df).select("station_id", "ts", "pm25").toPandas()
    for sid, xs in expect.items():
        got_i = interp[interp.station_id == sid].sort_values("ts").pm25.tolist()
        want_i = _brute_fill(xs, mode="interpolate")
        assert [None if pd.isna(v) else pytest.approx(v) for v in got_i] == \
            [None if v is None else pytest.approx(v) for v in want_i]
        got_f = filled[filled.station_id == sid].sort_values("ts").pm25.tolist()
        want_f = [x if x is not None else
                  next((y for y in xs[i:] if y is not None),
                       next((y for y in reversed(xs[:i]) if y is not None), None))
                  for i, x in enumerate(xs)]
        assert [None if pd.isna(v) else v for v in got_f] == want_f


def test_results_do_not_depend_on_partitioning(spark, root):
    from airgrid.sources.tables import read_readings
    r = read_readings(spark, root)
    a = temporal.daily_violations(r).orderBy("station_id", "date", "zone").collect()
    b = temporal.daily_violations(r.repartition(13, "ts")).orderBy("station_id", "date", "zone").collect()
    assert [(x.station_id, x.date, x.rows, x.violation_rate) for x in a] == \
        [(x.station_id, x.date, x.rows, x.violation_rate) for x in b]


def test_histogram_counts_add_up(spark, root):
    from airgrid.sources.tables import read_readings
    r = read_readings(spark, root)
    h = density.density_histogram(r).groupBy("station_id").agg(F.sum("count").alias("c"))
    n = r.filter(F.col("pm25").isNotNull()).groupBy("station_id").count()
    got = {x.station_id: x.c for x in h.collect()}
    assert got == {x.station_id: x["count"] for x in n.collect()}
    d = density.density_histogram(r).toPandas()
    area = (d.density * (d.upper - d.lower)).groupby(d.station_id).sum()
    assert np.allclose(area.to_numpy(), 1.0)


def test_kde_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.gamma(2.0, 15.0, 500), 2)
    vals[:5] = [-999.0, 0.0, 0.0, 12.5, 450.0]  # odd values: error code, repeats
    df = readings(spark, [{"ts": T0 + dt.timedelta(hours=i), "pm25": float(v)}
                          for i, v in enumerate(vals)])
    got = density.kde_curve(df).orderBy("j").toPandas()
    n, s = len(vals), vals.std(ddof=1)
    h = s * (0.75 * n) ** -0.2
    hi = min(1.1 * vals.max(), 500.0)
    x = np.arange(1000) * hi / 999
    want = np.exp(-((x[:, None] - vals[None, :]) / h) ** 2 / 2).sum(1) / (n * h * np.sqrt(2 * np.pi))
    assert np.allclose(got.x, x) and np.allclose(got.density, want, rtol=1e-10)

    modes = density.kde_modes(density.kde_curve(df)).orderBy("rank").toPandas()
    d = want
    cands = [j for j in range(1, 999) if d[j - 1] < d[j] > d[j + 1] and d[j] >= 0.05 * d.max()]
    kept = []
    for j in sorted(cands, key=lambda j: (-d[j], j)):
        if all(abs(j - k) >= 30 for k in kept):
            kept.append(j)
    assert modes.j.tolist() == kept


def test_approx_percentiles_within_rank_error(spark, root):
    from airgrid.sources.tables import read_readings
    r = read_readings(spark, root)
    approx = distribution.approx_tail_statistics(r).toPandas().set_index("station_id")
    values = r.filter(F.col("pm25").isNotNull()).select("station_id", "pm25").toPandas()
    for sid, g in values.groupby("station_id"):
        v = np.sort(g.pm25.to_numpy())
        n = len(v)
        assert approx.loc[sid, "n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            x = approx.loc[sid, col]
            assert x in set(v)
            r_le, r_lt = np.sum(v <= x), np.sum(v < x)
            assert r_lt - 0.01 * n <= q * n <= r_le + 0.01 * n


def test_approx_distinct_sensors_within_five_percent(spark, root):
    from airgrid.sources.tables import read_table
    f = read_table(spark, root, "sensor_feed")
    approx = feed.approx_daily_active_sensors(f).toPandas().set_index("date")
    exact = (f.groupBy(F.to_date("ts").alias("date")).agg(F.count_distinct("sensor_id").alias("n"))
             .toPandas().set_index("date"))
    joined = approx.join(exact)
    assert (abs(joined.active_sensors - joined.n) <= 0.05 * joined.n).all()


def test_declared_schema_rejects_other_columns(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.range(3).withColumnRenamed("id", "station_id").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, path, READINGS_SCHEMA)


def test_minmax_laws(spark, root):
    from airgrid.sources.tables import read_readings
    out = summary.minmax_scale(read_readings(spark, root)).toPandas()
    s = out.scaled.dropna()
    assert s.between(0, 1).all()
    for _, g in out.dropna().groupby("station_id"):
        if g.pm25.nunique() > 1:
            assert g.scaled.min() == 0 and g.scaled.max() == 1


def test_station_outages_match_hour_differences(spark):
    from airgrid.operators.coverage import station_outages
    rng = random.Random(11)
    rows, want = [], []
    for s in ("A", "B"):
        t, hrs = T0, []
        for _ in range(600):  # long and repeated gaps, into the next year
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 2, 5, 40]))
            if t.year == T0.year:  # times outside the year are left out
                hrs.append(t)
            rows.append({"ts": t, "station_id": s, "pm25": 1.0})
            if rng.random() < 0.05:  # a repeated row of the same hour
                rows.append({"ts": t + dt.timedelta(minutes=0), "station_id": s, "pm25": 2.0})
        for a, b in zip(hrs, hrs[1:]):
            n = int((b - a).total_seconds() // 3600) - 1
            if n >= 1:
                want.append((s, a + dt.timedelta(hours=1), b - dt.timedelta(hours=1), n))
    got = station_outages(readings(spark, rows)).collect()
    norm = sorted((r.station_id, r.gap_start.replace(tzinfo=None), r.gap_end.replace(tzinfo=None),
                   r.missing_hours) for r in got)
    assert norm == sorted((s, a.replace(tzinfo=None), b.replace(tzinfo=None), n)
                          for s, a, b, n in want)
