"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Otherwise the optimizer may inline the expression at every reference, including inside a
    lambda, where it would be re-evaluated for each element.
    """
    return F.get(F.transform(F.array(value), body), 0)
