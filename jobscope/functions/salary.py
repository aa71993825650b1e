"""Salary expressions: midpoint, width, bands and thresholds.

Bounds are used in whatever unit the posting states; hourly and daily pay is
never rescaled to annual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from jobscope.functions.columns import is_floating

# Upper edges (exclusive) of the salary levels, and the level names in order.
SALARY_LEVEL_EDGES = (50000, 80000, 120000)
SALARY_LEVEL_LABELS = ("Entry-Level", "Mid-Level", "Senior-Level", "Executive-Level")

# A midpoint at or above this value is a high salary.
HIGH_SALARY_AT = 100000


def midpoint(low: Column, high: Column) -> Column:
    """(low + high) / 2 as a double; the sum is taken in double so it cannot overflow."""
    return (low.cast("double") + high.cast("double")) / F.lit(2.0)


def range_width(low: Column, high: Column) -> Column:
    """high - low; negative when the range is inverted."""
    return high - low


def band(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first edge the value lies below, else the last label.

    A null value fails every comparison and takes the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(value < edge, label) if expr is None else expr.when(value < edge, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def salary_level(value: Column) -> Column:
    return band(value, SALARY_LEVEL_EDGES, SALARY_LEVEL_LABELS)


def threshold_flag(value: Column, at: float = HIGH_SALARY_AT) -> Column:
    """1 when value >= at, else 0 (also 0 for null)."""
    return F.when(value >= at, 1).otherwise(0)


def zero_if_missing(c: Column, dtype: DataType) -> Column:
    """Null, and NaN for floating types, become 0; the type is kept."""
    if is_floating(dtype):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dtype)).otherwise(c)
    return F.coalesce(c, F.lit(0).cast(dtype))


def is_positive(c: Column, dtype: DataType) -> Column:
    """True when the value is a number above 0; null and NaN read as 0 (false)."""
    if is_floating(dtype):
        return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))
    return F.coalesce(c > 0, F.lit(False))
