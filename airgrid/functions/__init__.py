"""Column expressions: built-in Spark functions composed into named helpers.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; nothing runs Python per row.
"""

from airgrid.functions.values import (
    clamp,
    nan_to_null,
    parse_number_text,
    present,
)
from airgrid.functions.calendar import (
    utc_date,
    utc_day_of_week,
    utc_hour,
    utc_hour_start,
    utc_month,
    year_bounds,
)
from airgrid.functions.parameters import resolve_measure, raw_parameter_text
from airgrid.functions.bands import severity_band, bin_of

__all__ = [
    "clamp",
    "nan_to_null",
    "parse_number_text",
    "present",
    "utc_date",
    "utc_day_of_week",
    "utc_hour",
    "utc_hour_start",
    "utc_month",
    "year_bounds",
    "resolve_measure",
    "raw_parameter_text",
    "severity_band",
    "bin_of",
]
