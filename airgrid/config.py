"""Names, physical ranges and thresholds shared by all operators."""

from __future__ import annotations

# The six measures of a readings row, in the order every wide table uses.
MEASURES = ("pm25", "pm10", "no2", "ozone", "temperature", "humidity")

# Physical range of each measure (lower, upper); cleaning clamps into it.
RANGES = {
    "pm25": (0.0, 500.0),
    "pm10": (0.0, 600.0),
    "no2": (0.0, 300.0),
    "ozone": (0.0, 250.0),
    "temperature": (-50.0, 60.0),
    "humidity": (0.0, 100.0),
}

# Health threshold and hazard threshold for PM2.5 (ug/m3); both are strict.
HEALTH_THRESHOLD = 35.0
HAZARD_THRESHOLD = 200.0

# Error code some sensors send in place of a value.
ERROR_CODE = -999.0

# Default observation year of the network.
YEAR = 2025

# Feed parameter names that resolve to a measure, after lower-casing,
# trimming and (as a second try) removing '.' and '_'.
PARAMETER_MEASURES = {
    "pm25": "pm25",
    "pm10": "pm10",
    "no2": "no2",
    "o3": "ozone",
    "temperature": "temperature",
    "relativehumidity": "humidity",
}

# Zones in display order; other zone values sort after these by code point.
ZONE_ORDER = ("Industrial", "Residential")
INDUSTRIAL = "Industrial"

# Most pages of one sensor that the feed ingest reads.
PAGE_CAP = 20

# Interpolation reaches at most this many rows into a gap.
INTERPOLATION_LIMIT = 3

# Calendar columns derived from ts.
CALENDAR_COLUMNS = ("hour", "month", "day_of_week", "date")

# Station attribute columns carried on readings rows.
STATION_ATTRIBUTES = ("zone", "region", "population_density")

READINGS_COLUMNS = (
    ("ts", "timestamp"),
    ("station_id", "string"),
    ("zone", "string"),
    ("region", "string"),
    ("population_density", "int"),
) + tuple((m, "double") for m in MEASURES) + (
    ("hour", "int"),
    ("month", "int"),
    ("day_of_week", "int"),
    ("date", "date"),
)
