"""Stored reports hold what the operators give on the same cleaned readings, and jobs keep tables apart."""

import os

import pytest

from airgrid.operators import density, distribution, filters, pca, spectral, summary, temporal
from airgrid.plans import cleaning, reports
from airgrid.sources.tables import read_readings
from tests.builders import T0, hours, readings, series
from tests.support import assert_frames_match, data_dir

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def small():
    return data_dir(SMALL)


@pytest.fixture(scope="module")
def cleaned(spark, small):
    from airgrid.operators import clean

    return clean.clean_readings(read_readings(spark, small)).persist()


def tables(spark, manifest):
    found = {}
    for row in manifest.collect():
        found[row["table"]] = spark.read.parquet(row["path"]).toPandas()
        assert len(found[row["table"]]) == row["rows"]
    return found


def same(got, want, keys):
    assert_frames_match(got, want.toPandas(), rel=1e-6, abs_tol=1e-6, keys=keys)


def test_analysis_report_tables_match_operators(spark, small, cleaned):
    got = tables(spark, reports.analysis_report(spark, small))
    daily = temporal.daily_violations(cleaned)
    same(got["daily_violations"], daily, ["station_id", "date", "zone"])
    same(got["station_day_matrix"], temporal.station_day_matrix(daily), ["station_id", "date"])
    same(got["hourly_profile"], temporal.hourly_profile(cleaned), ["zone", "hour"])
    same(got["top_periods"], spectral.network_top_periods(cleaned), ["rank"])
    same(got["regional_report"], reports.regional_table(cleaned), ["region", "zone"])
    worst = cleaned.join(distribution.worst_station_id(cleaned), "station_id", "left_semi")
    same(got["tail_statistics"], distribution.tail_statistics(worst), ["station_id"])
    same(got["kde_modes"], density.kde_modes(density.kde_curve(worst)), ["station_id", "rank"])
    fit = pca.pca_analysis(cleaned)
    same(got["pca_loadings"], fit.loadings, ["measure", "component"])
    same(got["biplot_vectors"], fit.biplot, ["measure"])
    same(got["top_loadings"], fit.top, ["component", "rank"])


@pytest.mark.parametrize("job, table", [
    (reports.pca_report, "pca_scores"), (reports.temporal_report, "monthly_profile"),
    (reports.distribution_report, "station_kpis")])
def test_single_reports_hold_their_tables(spark, small, job, table):
    assert len(tables(spark, job(spark, small))[table])


def test_filtered_report_follows_the_choices(spark, small):
    got = tables(spark, reports.filtered_report(spark, small, zones=["Industrial"], months=(1, 12)))
    sliced = filters.zone_region_filter(
        read_readings(spark, small), ["Industrial"], spark.read.parquet(f"{small}/regions.parquet"))
    same(got["region_zone_summary"], summary.region_zone_summary(sliced), ["region", "zone"])
    same(got["hourly_profile"], temporal.hourly_profile(sliced), ["zone", "hour"])


def test_folders_keep_their_own_tables_and_results_stay_readable(spark, small, root):
    one = cleaning.clean_readings(spark, small)
    n = one.count()
    first, second = reports.load_or_build(spark, small), reports.load_or_build(spark, root)
    assert first.count() == n < second.count()
    reports.pca_report(spark, small)
    assert one.count() == n


def test_archive_ingest_gives_hourly_rows(spark, small):
    built = reports.ingest_feed_archive(spark, small)
    assert built.columns == read_readings(spark, small).columns
    assert built.count() == built.select("station_id", "ts").distinct().count()


def test_feed_merge_keeps_measures_that_the_feed_lacks(spark):
    stored = readings(spark, [{"ts": T0, "pm25": 1, "no2": 7}, {"ts": hours(2)[1], "pm25": 2}])
    late = T0.replace(year=1970)
    feed = readings(spark, [{"ts": T0, "pm25": 5}, {"ts": hours(3)[2], "pm25": 6}, {"ts": late, "pm25": 9}])
    rows = reports.merge_hourly_into_readings(stored, feed).orderBy("ts").collect()
    assert [(r["pm25"], r["no2"]) for r in rows] == [(5.0, 7.0), (2.0, None), (6.0, None)]


def test_feed_merge_job_loses_no_stored_value(spark, small):
    merged = reports.feed_to_readings_merge(spark, small)
    before = read_readings(spark, small).selectExpr("count(no2)", "count(humidity)").first()
    after = merged.selectExpr("count(no2)", "count(humidity)").first()
    assert after[0] >= before[0] and after[1] >= before[1]


def test_constant_series_has_no_density(spark):
    assert density.kde_curve(series(spark, [0.36] * 48)).count() == 0


def test_tied_loadings_take_the_earlier_measure(spark):
    rows = [{"ts": T0, "station_id": f"S{i}", "pm25": a, "no2": b}
            for i, (a, b) in enumerate([(1, 9), (2, 5), (4, 6), (8, 1), (9, 3)])]
    fit = pca.pca_analysis(readings(spark, rows))
    first = {r["component"]: r for r in fit.top.where("rank = 1").collect()}
    assert all(r["measure"] == "pm25" and r["loading"] > 0 for r in first.values())


def test_page_bodies_and_times(spark):
    from airgrid.operators import ingest
    from pyspark.sql import functions as F

    body = '{"results": [{"value": 1}]}'
    pages = spark.createDataFrame(
        [(1, 1, 200, body), (1, 2, 200, body + " trailing"), (1, 3, 200, body + ", {}"), (1, 4, 200, "")],
        "sensor_id long, page int, status int, body string")
    read = {r["page"]: r["corrupt"] for r in ingest.scan_with_corrupt_pages(pages).collect()}
    assert read == {1: False, 2: True, 3: True, 4: True}
    times = spark.createDataFrame([("2025-01-01T06:00+05:00",), ("2025-01-01T01:00:00Z",)], "t string")
    micros = times.select(F.unix_micros(ingest.parse_instant(F.col("t")))).collect()
    assert micros[0] == micros[1]


def test_stored_paths_stay_the_same_in_a_new_application(spark, monkeypatch):
    from airgrid import session

    monkeypatch.setattr(session, "_configured", lambda s: "/shared/checkpoints")
    kept = spark.conf.get("airgrid.store.dir")
    spark.conf.unset("airgrid.store.dir")
    try:
        path = session.table_store(spark, "/data", "feed_stream")
    finally:
        spark.conf.set("airgrid.store.dir", kept)
    assert os.path.dirname(path) == "/shared/checkpoints/airgrid/feed_stream"
