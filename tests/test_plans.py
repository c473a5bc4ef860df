"""Physical plans: filters reach the scan, projections are pruned, Python runs only where needed."""

import re

from airgrid.operators import clean, density, filters, ingest, spectral, temporal
from airgrid.sources.tables import read_readings, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_into_the_scan(spark, root):
    plan = _plan(filters.year_filter(read_readings(spark, root)))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_month_filter_is_pushed_into_the_scan(spark, root):
    plan = _plan(filters.month_range_filter(read_readings(spark, root)))
    assert "GreaterThanOrEqual(month,3)" in plan and "LessThanOrEqual(month,8)" in plan


def test_flagship_reads_only_its_columns_and_runs_no_python(spark, root):
    plan = _plan(temporal.daily_violations(read_readings(spark, root)))
    assert "ReadSchema: struct<station_id:string,zone:string,pm25:double,date:date>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_gap_fill_reads_and_shuffles_rows_once(spark, root):
    plan = _plan(clean.clean_readings(read_readings(spark, root)))
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"\bExchange\b", plan)) == 1
    assert "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan


def test_curves_are_computed_once(spark, root):
    readings = read_readings(spark, root)
    for df in (spectral.station_cycle_flags(readings), spectral.network_top_periods(readings),
               density.kde_modes(density.kde_curve(readings))):
        assert _plan(df).count("FlatMapGroupsIn") == 1


def test_archive_is_read_once(spark, root):
    tables = [read_table(spark, root, t) for t in ("locations", "measurement_pages")]
    assert len(re.findall(r"FileScan parquet [^\n]*measurement_pages", _plan(ingest.long_measurements(*tables)))) == 1
