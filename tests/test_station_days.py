"""Level shifts, unusual days and percentiles from sketches against plain definitions."""

import datetime as dt
import itertools

import numpy as np
import pytest
from airgrid.operators.rollup import daily_sketches, monthly_percentiles
from airgrid.plans import jobs


def cost_of(levels, cuts, cost):
    return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + cost for a, b in itertools.pairwise(cuts))


def test_every_counted_day_has_a_neighbour(spark, root):
    rows = jobs.unusual_days(spark, root).collect()
    assert len({(r["station_id"], r["date"]) for r in rows}) == len(rows) > 50
    assert all(r["nearest_date"] != r["date"] and r["distance"] >= 0 for r in rows)


def test_percentiles_from_stored_days_keep_their_error(spark):
    rng = np.random.default_rng(6)
    values = np.round(rng.lognormal(3, 1, 60_000), 2)
    rows = [("North" if k % 3 else None, dt.date(2025, 1, 1 + k % 31), float(v)) for k, v in enumerate(values)]
    readings = spark.createDataFrame([*rows, ("North", dt.date(2025, 1, 1), None), ("North", dt.date(2025, 2, 1), -999.0)],
                                     "region string, date date, pm25 double")
    found = monthly_percentiles(daily_sketches(readings)).collect()
    assert len(found) == 2
    for row in found:
        own = np.array([v for region, _, v in rows if region == row["region"]])
        assert row["n"] == len(own)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert (own < row[name]).mean() - 0.01 <= q <= (own <= row[name]).mean() + 0.01
