"""Punctuality aggregates.

All are plain aggregate expressions, so Spark computes them with a partial
(map-side) and a final hash aggregate: a hot airport or carrier is reduced
to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def on_time_ratio(flag: str) -> Column:
    """1 minus the mean of a late flag (1 = at least 15 minutes late)."""
    return F.lit(1.0) - F.avg(F.col(flag))


def on_time_pct(flag: str) -> Column:
    """Integer part of (1 - mean flag) x 100 in double precision; null flags ignored.

    It truncates, so 9 late of 10 gives 9 (0.1 x 100 is just below 10).
    """
    return ((F.lit(1.0) - F.avg(F.col(flag))) * F.lit(100.0)).cast("int")


def late_pct(flag: str) -> Column:
    """100 x (rows with flag above 0) div (rows with a flag), rounded down."""
    late = F.count_if(F.col(flag) > 0).cast("bigint") * F.lit(100)
    total = F.count(F.col(flag))
    # Integer arithmetic throughout: subtracting the remainder first makes the
    # division exact, so no rounding can lift the result to the next integer.
    return F.when(total > 0, ((late - late % total) / total).cast("int"))
