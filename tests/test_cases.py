"""Small exact cases: each input is built here and the expected values are worked out by hand
or with numpy, following the documented semantics of each operator."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.functions.bands import bin_of
from airgrid.functions.values import parse_number_text
from airgrid.operators import clean, density, distribution, feed, ingest, ordering, pca, spectral, summary, temporal
from airgrid.operators.peaks import keep_separated, run_peaks
from airgrid.plans.cleaning import clean_and_store
from airgrid.sources import storage
from airgrid.sources.tables import FEED_SCHEMA, LOCATIONS_SCHEMA
from tests.builders import T0, hours, readings, series

N = None


def _col(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_interpolation_reaches_three_rows(spark):
    df = series(spark, [N, N, 10, N, N, N, N, N, 70, N, N, N, N, N])
    got = _col(clean.interpolate_gaps(df), "pm25")
    assert got == [N, N, 10, 20, 30, 40, N, N, 70, 70, 70, 70, N, N]


def test_full_fill_takes_next_then_previous(spark):
    df = series(spark, [N, N, 10, N, N, N, N, N, 70, N, N, N, N, N])
    got = _col(clean.clean_readings(df), "pm25")
    assert got == [10, 10, 10, 20, 30, 40, 70, 70, 70, 70, 70, 70, 70, 70]
    remaining = _col(clean.fill_remaining(df), "pm25")
    assert remaining == [10, 10, 10, 70, 70, 70, 70, 70, 70, 70, 70, 70, 70, 70]


def test_fill_comes_before_clip(spark):
    got = _col(clean.clean_readings(series(spark, [400, N, 800])), "pm25")
    assert got == [400, 500, 500]


def test_gaps_span_week_buckets(spark):
    # A gap crossing several weekly buckets still interpolates by row distance.
    values = [5.0] + [N] * 400 + [405.0, N, N]
    got = _col(clean.clean_readings(series(spark, values)), "pm25")
    assert got[1:4] == pytest.approx([5 + 400 * k / 401 for k in (1, 2, 3)])
    assert got[4:401] == [405.0] * 397
    assert got[-2:] == [405.0, 405.0]


def test_station_without_values_is_dropped(spark):
    a = series(spark, [1.0, N, N], station="A")
    b = series(spark, [N, N], station="B")
    out = clean.clean_readings(a.unionByName(b))
    assert sorted(r.station_id for r in out.collect()) == ["A", "A", "A"]
    assert all(r.pm10 is None for r in out.collect())


def test_cleaning_is_idempotent(spark, tmp_path):
    from airgrid.plans.cleaning import clean_and_store
    df = series(spark, [N, 3.0, N, N, 700.0, N, -999.0, N])
    once = clean_and_store(spark, df, str(tmp_path / "once"))
    twice = clean_and_store(spark, once, str(tmp_path / "twice"))
    assert once.orderBy("ts").collect() == twice.orderBy("ts").collect()


@pytest.mark.parametrize("text,want", [
    ("1.5", 1.5), (" 2 ", 2.0), ("x", N), ("", N), ("1e3", 1000.0), ("inf", math.inf),
    ("-Infinity", -math.inf), ("1d", N), ("NaN", N), ("12.50", 12.5)])
def test_coercion(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number_text("t")).first()[0]
    assert got == want


def test_mean_of_means_and_grid(spark):
    rows = [(7, 1, "pm25", 1, 0, T0, 10.0), (7, 2, "pm25", 1, 0, T0, 20.0),
            (7, 1, "pm25", 1, 1, T0.replace(minute=30), 45.0),
            (7, 1, "pm25", 1, 2, T0.replace(hour=3), 7.0),
            (7, 1, "pm25", 1, 3, T0.replace(hour=5), N)]
    long = spark.createDataFrame(rows, "location_id long, sensor_id long, measure string, "
                                       "page int, position int, ts timestamp, value double")
    hourly = ingest.resample_hourly(ingest.pivot_measurements(long))
    assert _col(hourly, "pm25") == [30.0, N, N, 7.0]


def test_error_code_floors_after_averaging(spark):
    from airgrid.operators.filters import floor_negatives
    rows = [(7, 1, "pm25", 1, 0, T0, 40.0), (7, 1, "pm25", 1, 1, T0.replace(minute=10), -999.0)]
    long = spark.createDataFrame(rows, "location_id long, sensor_id long, measure string, "
                                       "page int, position int, ts timestamp, value double")
    hourly = floor_negatives(ingest.resample_hourly(ingest.pivot_measurements(long)))
    assert _col(hourly, "pm25") == [0.0]


def test_page_cutoff(spark):
    good = '{"results": [{"value": 1}]}'
    rows = [(1, 1, 200, good), (1, 2, 200, good), (1, 3, 200, '{"results": []}'), (1, 4, 200, good),
            (2, 2, 200, good), (3, 1, 429, '{"message": "slow down"}'), (3, 2, 200, good),
            (4, 1, 200, "<html>502</html>")]
    pages = spark.createDataFrame(rows, "sensor_id long, page int, status int, body string")
    got = {(r.sensor_id, r.page): r.accepted for r in ingest.page_audit(pages).collect()}
    assert got == {(1, 1): True, (1, 2): True, (1, 3): False, (1, 4): False, (2, 2): False,
                   (3, 1): False, (3, 2): False, (4, 1): False}
    n = {(r.sensor_id, r.page): r.n_results for r in ingest.page_audit(pages).collect()}
    assert n[(1, 3)] == 0 and n[(4, 1)] is None and n[(3, 1)] is None


def test_page_cap(spark):
    good = '{"results": [{"value": 1}]}'
    pages = spark.createDataFrame([(1, p, 200, good) for p in range(1, 24)],
                                  "sensor_id long, page int, status int, body string")
    accepted = [r.page for r in ingest.page_audit(pages).filter("accepted").collect()]
    assert sorted(accepted) == list(range(1, 21))


def test_strict_threshold(spark):
    out = temporal.daily_violations(series(spark, [35.0, 36.0, N, 10.0])).first()
    assert out.rows == 4 and out.violation_rate == 0.25 and out.pm25_mean == 27.0


def test_tied_worst_station(spark):
    df = (series(spark, [201.0], "S001").unionByName(series(spark, [400.0], "S002"))
          .unionByName(series(spark, [300.0, 300.0], "S003", zone="Residential")))
    assert {r.station_id for r in distribution.worst_station(df).collect()} == {"S001"}


def test_fallback_worst_station(spark):
    df = series(spark, [150.0], "S001").unionByName(series(spark, [200.0], "S002"))
    assert {r.station_id for r in distribution.worst_station(df).collect()} == {"S002"}


def test_no_industrial_station_gives_no_rows(spark):
    df = series(spark, [300.0], "S009", zone="Residential")
    assert distribution.worst_station(df).count() == 0


def test_tail_statistics(spark):
    r = distribution.tail_statistics(series(spark, [10, 20, 35, 36, 200, 201.0])).first()
    assert r["count"] == 6
    assert r.mean == pytest.approx(83.666667, abs=1e-6)
    assert r.median == pytest.approx(35.5)
    assert r.std == pytest.approx(83.087638, abs=1e-6)
    assert r.p95 == pytest.approx(200.75)
    assert r.p99 == pytest.approx(200.95)
    assert r.p99_9 == pytest.approx(200.995)
    assert r.violations_pct == pytest.approx(50.0) and r.extreme_count == 1


def test_kde_bandwidth(spark):
    r = density.kde_inputs(series(spark, [10, 20, 35, 36, 200, 201.0])).first()
    assert r.h == pytest.approx(67.372790, abs=1e-6)


def test_closed_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [-1, 0, 1, 2, 3, 4, 5]], "v double")
    inside = df.filter((F.col("v") >= 0) & (F.col("v") <= 4))
    b = inside.select(bin_of(F.col("v"), F.lit(0.0), F.lit(1.0), 4).alias("b"))
    counts = {r.b: r["count"] for r in b.groupBy("b").count().collect()}
    assert counts == {0: 1, 1: 1, 2: 1, 3: 2}


def test_two_tones(spark):
    t = np.arange(1440)
    x = 50 + 10 * np.sin(2 * np.pi * t / 24) + 5 * np.sin(2 * np.pi * t / 720)
    df = series(spark, [float(v) for v in x])
    spec = {r.k: r.power for r in spectral.power_spectrum(df).collect()}
    assert spec[60] == pytest.approx(5.184e7, rel=1e-9)
    assert spec[2] == pytest.approx(1.296e7, rel=1e-9)
    flags = spectral.network_cycle_flags(df).first()
    assert flags.daily_cycle


def test_flat_top_peak_reported_once(spark):
    curve = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([9, 1, 4, 4, 4, 4, 1, 9])],
                                  "s string, k int, p double")
    assert [(r.k, r.p) for r in run_peaks(curve, ["s"], "k", "p").collect()] == [(3, 4.0)]


def test_peak_distance(spark):
    cands = spark.createDataFrame([("a", 100, 3.0), ("a", 125, 2.0), ("a", 150, 1.0)],
                                  "s string, j int, d double")
    kept = keep_separated(cands, ["s"], "j", "d", 30).orderBy("rank").collect()
    assert [(r.rank, r.j) for r in kept] == [(1, 100), (2, 150)]


def test_small_pca(spark):
    rows = [("S1", "Industrial", "R", 1.0, 2.0), ("S2", "Industrial", "R", 2.0, 1.0),
            ("S3", "Residential", "R", 3.0, 4.0), ("S4", "Residential", "R", 4.0, 3.0)]
    means = spark.createDataFrame(rows, "station_id string, zone string, region string, "
                                        "pm25 double, pm10 double")
    for m in ("no2", "ozone", "temperature", "humidity"):
        means = means.withColumn(m, F.lit(None).cast("double"))
    res = pca.pca_analysis_from_means(means)
    var = {r.component: r.variance_pct for r in res.variance.collect()}
    assert var[1] == pytest.approx(80.0) and var[2] == pytest.approx(20.0)
    pc1 = {r.station_id: r.pc1 for r in res.scores.collect()}
    assert pc1["S1"] == pytest.approx(-1.264911, abs=1e-6)
    assert pc1["S3"] == pytest.approx(1.264911, abs=1e-6)
    assert all(abs(abs(r.pc2) - 0.632456) < 1e-6 for r in res.scores.collect())
    load = res.loadings.toPandas()
    for c in (1, 2):
        assert float((load[load.component == c].loading ** 2).sum()) == pytest.approx(1.0)


def test_feed_latest_value_rules(spark):
    import datetime as dt
    r0 = T0 + dt.timedelta(minutes=1)
    rows = [(1, 7, "PM2.5", T0, 10.0, r0),
            (1, 7, "pm25 ", T0, 12.0, r0 + dt.timedelta(minutes=5)),     # later correction
            (1, 7, "pm25", T0, float("nan"), r0 + dt.timedelta(minutes=9)),  # later NaN wins as NULL
            (2, 7, "o3", T0, 5.0, r0), (2, 7, "o3", T0, 6.0, r0),           # tie: larger value
            (3, 7, "so2", T0, 1.0, r0)]                                     # not a measure
    from airgrid.operators import feed
    df = spark.createDataFrame(rows, "sensor_id long, location_id long, parameter string, "
                                     "ts timestamp, value double, received_at timestamp")
    got = {(r.sensor_id, r.measure): r.value for r in feed.latest_values(df).collect()}
    assert got == {(1, "pm25"): None, (2, "ozone"): 6.0}


def test_calendar_is_utc_whatever_the_session_zone(spark):
    from airgrid.operators.filters import calendar_features
    df = readings(spark, [{"ts": T0.replace(hour=23)}])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = calendar_features(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.hour, r.month, r.day_of_week, r.month_abbr, r.is_month_start) == (23, 3, 5, "Mar", True)


def test_equal_values_have_no_deviation(spark):
    found = summary.describe_measures(series(spark, [35.7] * 1000)).where("measure = 'pm25'").first()
    assert found["count"] == 1000 and found["mean"] == pytest.approx(35.7)
    assert found["std"] == pytest.approx(0, abs=1e-9)


def test_tasks_that_fill_gaps_stay_small_in_a_large_table(spark, monkeypatch):
    rows = [{"ts": t, "station_id": f"S{s}", "pm25": None if t.hour % 3 else s} for s in range(30) for t in hours(10)]
    table = readings(spark, rows)
    usual = clean.clean_readings(table).collect()
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    cleaned = clean.clean_readings(table)
    assert cleaned.rdd.getNumPartitions() == 30
    assert sorted(cleaned.collect()) == sorted(usual)


def test_tasks_that_store_a_large_month_stay_small(spark, monkeypatch, tmp_path):
    rows = [{"ts": t, "station_id": f"S{s}", "pm25": float(s)} for s in range(30) for t in hours(10)]
    table = readings(spark, rows)
    monkeypatch.setattr(storage, "ROWS_PER_FILE", 30)
    storage.write_readings(table, str(tmp_path / "readings"), counted=table)
    stored = storage.read_stored_readings(spark, str(tmp_path / "readings"))
    most = stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert most <= 100  # of 300, whole stations of 10 rows each
    assert sorted(stored.collect()) == sorted(table.collect())


def test_tasks_that_store_a_large_cleaned_month_stay_small(spark, monkeypatch, tmp_path):
    table = readings(spark, [{"ts": t, "station_id": f"S{s}", "pm25": float(s)} for s in range(30) for t in hours(10)])
    monkeypatch.setattr(storage, "ROWS_PER_FILE", 30)
    stored = clean_and_store(spark, table, str(tmp_path / "readings"))
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 100
    assert sorted(stored.collect()) == sorted(table.collect())


def test_tasks_that_read_feed_and_archive_stay_small(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(ingest, "PAGES_PER_TASK", 2)
    sent = spark.createDataFrame([(s, 1, "pm25", t, 1.0, t) for s in range(30) for t in hours(10)], FEED_SCHEMA)
    body = '{"results": [{"value": 1}]}'
    pages = spark.createDataFrame([(s, p, 200, T0, body) for s in range(30) for p in (1, 2)],
                                  "sensor_id long, page int, status int, fetched_at timestamp, body string")
    sensors = [(s, "pm25", None) for s in range(30)]
    places = spark.createDataFrame([(1, "Here", 0.0, 0.0, sensors, T0)], LOCATIONS_SCHEMA)
    latest, archived = feed.latest_values(sent), ingest.long_measurements(places, pages)
    assert latest.rdd.getNumPartitions() == ordering.spread(pages, "sensor_id", rows=2).rdd.getNumPartitions() == 30
    assert latest.count() == 300 and archived.count() == 60
