"""Small input tables built inside tests (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airgrid.config import MEASURES
from airgrid.sources.tables import READINGS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def hours(n: int, start: dt.datetime = T0) -> list[dt.datetime]:
    return [start + dt.timedelta(hours=i) for i in range(n)]


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Readings rows from partial dicts; calendar columns follow ts, the rest default to NULL."""
    full = []
    for r in rows:
        ts = r["ts"]
        base = {f.name: None for f in READINGS_SCHEMA.fields}
        base.update(station_id="S001", zone="Industrial", region="Amber Coast",
                    population_density=140, hour=ts.hour, month=ts.month,
                    day_of_week=ts.weekday(), date=ts.date())
        base.update(r)
        for m in MEASURES:
            if base[m] is not None:
                base[m] = float(base[m])
        full.append(tuple(base[f.name] for f in READINGS_SCHEMA.fields))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def series(spark: SparkSession, values: list[float | None], station: str = "S001",
           measure: str = "pm25", start: dt.datetime = T0, zone: str = "Industrial") -> DataFrame:
    return readings(spark, [{"ts": t, "station_id": station, "zone": zone, measure: v}
                            for t, v in zip(hours(len(values), start), values)])
