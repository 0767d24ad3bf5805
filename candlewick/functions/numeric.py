"""Numeric helpers for comparing floating results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Differences smaller than this fraction of the price level count as zero when a sign matters:
#: two averages that are equal in exact arithmetic can differ by rounding noise (about 1e-15).
ZERO_TOLERANCE = 1e-12


def snapped(value: Column, scale: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """``value``, or exactly 0 when it is within rounding noise of zero relative to ``scale``."""
    return F.when(F.abs(value) <= F.lit(tolerance) * F.abs(scale), F.lit(0.0)).otherwise(value)
