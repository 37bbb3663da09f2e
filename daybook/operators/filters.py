"""Filter and sample input data for test environments that run on small datasets."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.quoting import identifier, literal


def filter_by_allow_lists(
    df: DataFrame, allow_lists: Mapping[str, Collection | None]
) -> DataFrame:
    """Keep the rows whose value in every named column is in that column's allow list.

    An allow list of None keeps all rows, an empty one keeps none, and null values never match
    a list. The predicates are pushed down to the Parquet scan.
    """
    for column, allowed_values in allow_lists.items():
        if allowed_values is not None:
            df = df.filter(
                is_one_of(
                    column, [value for value in allowed_values if value is not None]
                )
            )
    return df


def is_one_of(column: str, values: Collection) -> Column:
    """Return a predicate that tests whether a column is in `values`, where None matches null.

    The values are passed as a single SQL expression; `isin` would make a JVM call for each value.
    """
    name = identifier(column)
    literals = sorted({_typed_literal(value) for value in values if value is not None})
    conditions = [f"{name} IN ({', '.join(literals)})"] if literals else []
    if any(value is None for value in values):
        conditions.append(f"{name} IS NULL")
    return F.expr(" OR ".join(conditions) or "false")


def sample_groups(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample whole groups of rows, keeping each group with probability `fraction`.

    Sampling depends only on a hash of the key and the seed, so it needs no shuffle, is
    deterministic across runs, and is stable as the table grows. Rows with a null key are dropped.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return df.dropna(subset=list(keys)).filter(key_hash < int(fraction * 2**53))


def _typed_literal(value: object) -> str:
    if isinstance(value, date):
        return f"DATE {literal(value)}"
    return str(value) if isinstance(value, int) else literal(value)
