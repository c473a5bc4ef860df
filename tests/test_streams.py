"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from airgrid.operators import feed as feedops
from airgrid.sources.tables import FEED_SCHEMA, read_readings, read_table
from airgrid.streaming import silence
from airgrid.streaming.feed import FeedTables, daily_view, hourly_view, latest_view, run_feed_stream
from airgrid.streaming.incremental import incremental_readings
from tests.builders import T0, hours
from tests.support import assert_frames_match


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``folder``, in ``order`` (arrival order)."""
    n = df.count()
    ranked = df.withColumn("_n", F.row_number().over(
        __import__("pyspark.sql").sql.Window.orderBy(*order)))
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        (ranked.filter((F.col("_n") > lo) & (F.col("_n") <= hi)).drop("_n")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}")))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _landing(folder, paths, upto):
    """Make the first ``upto`` batches visible in the landing folder."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(folder, f"b{i}-{f}")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


def test_incremental_readings_resume(spark, root, tmp_path):
    r = read_readings(spark, root)
    parts = _split(r, str(tmp_path / "src"), 4, ["station_id", "ts"])
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _landing(landing, parts, 2)
    first = incremental_readings(spark, landing, sink, ckpt).count()
    _landing(landing, parts, 4)
    out = incremental_readings(spark, landing, sink, ckpt)
    assert first < r.count()
    assert out.count() == r.count()
    assert out.exceptAll(r).count() == 0 and r.exceptAll(out).count() == 0


def test_feed_stream_restart_matches_batch(spark, root, tmp_path):
    f = read_table(spark, root, "sensor_feed")
    parts = _split(f, str(tmp_path / "src"), 3, ["received_at", "sensor_id"])
    landing = str(tmp_path / "landing")
    tables = FeedTables(str(tmp_path / "tables"))
    _landing(landing, parts, 1)
    run_feed_stream(spark, landing, tables).awaitTermination()
    _landing(landing, parts, 3)
    run_feed_stream(spark, landing, tables).awaitTermination()

    latest = feedops.latest_values(f)
    assert_frames_match(latest_view(spark, tables).toPandas(), latest.toPandas())
    assert_frames_match(hourly_view(spark, tables).toPandas(),
                        feedops.hourly_means(latest).toPandas())
    assert_frames_match(daily_view(spark, tables).toPandas(),
                        feedops.daily_violations(latest).toPandas())


def test_feed_stream_snapshots_keep_the_same_tables(spark, root, tmp_path, monkeypatch):
    import airgrid.streaming.feed as fs
    monkeypatch.setattr(fs, "SNAPSHOT_EVERY", 2)
    f = read_table(spark, root, "sensor_feed")
    parts = _split(f, str(tmp_path / "src"), 5, ["received_at", "sensor_id"])
    landing = str(tmp_path / "landing")
    tables = FeedTables(str(tmp_path / "tables"))
    _landing(landing, parts, 5)
    run_feed_stream(spark, landing, tables, max_files_per_trigger=1).awaitTermination()
    assert os.path.isdir(os.path.join(tables.latest, "snapshots", "3"))
    latest = feedops.latest_values(f)
    assert_frames_match(latest_view(spark, tables).toPandas(), latest.toPandas())
    assert_frames_match(hourly_view(spark, tables).toPandas(),
                        feedops.hourly_means(latest).toPandas())


def test_many_small_feed_files_make_one_batch(spark, tmp_path):
    landing, tables = str(tmp_path / "landing"), FeedTables(str(tmp_path / "tables"))
    rows = [(s, 1, "pm25", T0, float(s), T0) for s in range(300)]
    spark.createDataFrame(rows, FEED_SCHEMA).repartitionById(300, F.col("sensor_id").cast("int")).write.parquet(landing)
    run_feed_stream(spark, landing, tables).awaitTermination()
    assert [d for d in os.listdir(f"{tables.latest}/deltas") if d.startswith("batch=")] == ["batch=0"]
    assert latest_view(spark, tables).count() == 300


def test_late_corrections_leave_no_trace_in_hourly_and_daily_means(spark, tmp_path):
    ts = T0.replace(hour=5)
    batches = [[(1, 10, "pm25", ts, 40.0, hours(9)[6]), (2, 10, "pm25", hours(9)[2], 8.0, hours(9)[6])],
               [(1, 11, "pm25", ts, 50.0, hours(9)[8])],  # the sensor has moved to another location
               [(1, 10, "pm25", ts, 60.0, hours(9)[7]), (2, 10, "pm25", hours(9)[2], None, hours(9)[8])]]
    landing, tables = str(tmp_path / "landing"), FeedTables(str(tmp_path / "tables"))
    for rows in batches:
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = run_feed_stream(spark, landing, tables)
        query.awaitTermination()
        # Memory does not grow with the keys that the stream has seen.
        assert not any(p["stateOperators"] for p in query.recentProgress)
    assert [(r["location_id"], r["n"], r["mean"]) for r in hourly_view(spark, tables).collect()] == [(11, 1, 50.0)]
    daily = {r["location_id"]: (r["rows"], r["pm25_mean"]) for r in daily_view(spark, tables).collect()}
    assert daily == {10: (1, None), 11: (1, 50.0)}


def test_silences_are_known_while_they_last_and_after_a_restart(spark, root, tmp_path):
    feed = read_table(spark, root, "sensor_feed")
    parts = _split(feed, str(tmp_path / "src"), 4, ["received_at"])
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")

    def run():
        silence.run_silence_stream(spark, landing, table, str(tmp_path / "ckpt"), max_files_per_trigger=1).awaitTermination()
        return {(r["sensor_id"], r["last_received"]): r["resumed_at"]
                for r in silence.stored_silences(spark, table).collect()}

    _landing(landing, parts[::-1], 1)  # the newest rows come first
    run()
    _landing(landing, parts[::-1], 4)
    late = run()
    whole = silence.silences(silence.merged(silence.alive_stretches(feed))).collect()
    assert late == {(r["sensor_id"], r["last_received"]): r["resumed_at"] for r in whole}
    assert any(resumed is None for resumed in late.values())
    assert run() == late
