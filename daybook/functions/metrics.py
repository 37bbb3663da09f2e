"""Aggregates and predicates for numeric columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default mean to record when there are no values to average.
FALLBACK_MEAN = 1.0


def mean_or_fallback(column: Column | str, fallback: float = FALLBACK_MEAN) -> Column:
    """Return the mean of the non-null values, or `fallback` if there are none. NaN propagates."""
    return F.coalesce(F.avg(column).cast("double"), F.lit(fallback))


def is_finite(value: Column) -> Column:
    """Return whether a value is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def array_median(values: Column) -> Column:
    """Return the median of a small array, or null if it is empty.

    For even-length arrays, the two middle values are averaged.
    """
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return lower / 2 + upper / 2
