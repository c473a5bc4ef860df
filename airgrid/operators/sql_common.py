"""Fragments shared by the DuckDB statements that check the operators in tests.

Each statement reads the tables as views under their own names and first
turns NaN measures into NULL, as the Spark readers do.
"""

from airgrid.config import MEASURES

# readings with NaN measures as NULL, as a CTE named r.
READINGS_CTE = "r AS (SELECT * REPLACE ({})  FROM readings)".format(
    ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES))
