"""Missing values, numeric text and range clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.config import RANGES

# Numeric text accepted after trimming: optional sign, digits with an optional
# fraction, optional exponent.  Infinity is spelt inf or infinity in any case.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^(?i)[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN (the error code counts)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def parse_number_text(c: Column | str) -> Column:
    """Parse numeric text strictly; anything else gives NULL, never NaN.

    ``'1.5'``, ``' 2 '``, ``'1e3'`` parse; ``'inf'``/``'-Infinity'`` give
    infinities; ``'NaN'``, ``''``, ``'x'`` and ``'1d'`` give NULL.  Spark's own
    cast would accept ``'1d'`` and ``'NaN'``, hence the pattern guard.
    """
    t = F.trim(_col(c), F.lit(" \t\r\n"))
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(
            t.rlike(INFINITY_PATTERN),
            F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    )


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``least``/``greatest`` would not)."""
    c = _col(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def clamp_measure(name: str) -> Column:
    lo, hi = RANGES[name]
    return clamp(name, lo, hi)
