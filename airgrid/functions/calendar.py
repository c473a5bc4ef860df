"""Calendar fields of an instant, always in UTC.

Spark's ``hour``/``to_date`` follow the session time zone.  These helpers use
integer arithmetic on epoch microseconds instead, so results are the same in
every session and the expressions stay code-generated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _floor_div(m: Column, step: int) -> Column:
    # (m - pmod(m, step)) / step is exact integer floor division, also before 1970.
    return ((m - F.pmod(m, F.lit(step))) / F.lit(step)).cast("long")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of ``ts``."""
    return F.date_from_unix_date(_floor_div(_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    m = _micros(ts)
    return (F.pmod(m, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(ts: Column | str) -> Column:
    return F.month(utc_date(ts))


def utc_day_of_week(ts: Column | str) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(utc_date(ts))


def year_bounds(year: int) -> tuple[Column, Column]:
    """Literal instants [year-01-01, year+1-01-01) in UTC, for pushed-down range filters."""
    utc = _dt.timezone.utc
    return (
        F.lit(_dt.datetime(year, 1, 1, tzinfo=utc)),
        F.lit(_dt.datetime(year + 1, 1, 1, tzinfo=utc)),
    )


MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_abbreviation(month: Column) -> Column:
    """English three-letter month name, independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month)
