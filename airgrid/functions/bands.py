"""Severity labels and equal-width bin assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.config import HAZARD_THRESHOLD, HEALTH_THRESHOLD


def severity_band(v: Column, health: float = HEALTH_THRESHOLD,
                  hazard: float = HAZARD_THRESHOLD) -> Column:
    """'extreme' above hazard, else 'violation' above health, else 'normal'; NULL stays NULL."""
    return (F.when(v > hazard, "extreme")
            .when(v > health, "violation")
            .when(v.isNotNull(), "normal"))


def bin_of(v: Column, lo: Column, width: Column, nbins: int) -> Column:
    """Bin b with lo + b*width <= v < lo + (b+1)*width, the last bin closed.

    The division gives a first guess that floating point can put one bin off
    at an edge; the guess is then corrected against the edges computed the
    same way as the reported bounds.  Values outside the range are the
    caller's to drop.
    """
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int"), F.lit(0)), F.lit(nbins - 1))
    down = F.when((guess > 0) & (v < lo + guess * width), guess - 1).otherwise(guess)
    return F.when((down < nbins - 1) & (v >= lo + (down + 1) * width), down + 1).otherwise(down)
