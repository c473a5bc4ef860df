"""Episodes across batches, gaps to the microsecond, late rows and a restart."""

import datetime as dt
import random

import pytest

from airgrid.sources.tables import FEED_SCHEMA
from airgrid.streaming import episodes

START = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)
TICK = dt.timedelta(microseconds=1)


def expected(rows):
    """Episodes of (location, ts, value) by one pass in order of time."""
    found = []
    for place, ts, value in sorted(r for r in rows if r[2] and r[2] > 35):
        if found and found[-1][0] == place and ts - found[-1][2] <= HOUR:
            found[-1] = (place, found[-1][1], ts, max(found[-1][3], value))
        else:
            found.append((place, ts, ts, value))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_a_restarted_stream_finds_each_episode_once(spark, tmp_path, seed):
    rng = random.Random(seed)
    tables, source, rows, late = episodes.EpisodeTables(f"{tmp_path}/out"), f"{tmp_path}/feed", [], 0
    for day in (0, 1, 4):  # one file and one run of the stream for each
        batch = []
        for place in (1, 2):
            ts = START + dt.timedelta(days=day)
            for _ in range(12):
                ts += rng.choice([HOUR, HOUR + TICK, HOUR - TICK, HOUR / 2, 3 * HOUR])
                batch.append((place, ts, rng.choice([36.0, 50.5, 90.0, 35.0, None, float("nan")])))
        batch += batch[:3]
        rows += batch
        feed = [(place, place, "PM2.5", ts, value, ts + HOUR / 60) for place, ts, value in batch]
        feed += [(1, 1, "pm25", START, 99.0, START + 25 * HOUR), (1, 1, "pm25", START + HOUR, 99.0, START),
                 (1, 1, "no2", START, 99.0, START)]
        late += 2
        spark.createDataFrame(feed, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for query in episodes.run_episode_stream(spark, source, tables):
            query.awaitTermination()
    reported = [tuple(r) for r in episodes.reported_episodes(spark, tables).collect()]
    still_open = [tuple(r) for r in episodes.open_episodes(spark, tables).collect()]
    assert sorted(reported + still_open) == expected(rows)
    assert reported and min(e[1] for e in still_open) >= START + dt.timedelta(days=4)
    assert spark.read.parquet(tables.late).count() == late
