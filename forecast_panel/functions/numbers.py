"""Helpers for differences of floating-point numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Differences below this size come from rounding.
NOISE = 1e-9


def settled(difference: Column) -> Column:
    """``difference``, or 0 where it is no more than rounding noise."""
    return F.when(F.abs(difference) < NOISE, F.lit(0.0)).otherwise(difference)
