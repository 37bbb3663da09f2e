"""Rebalance DataFrames for writing and track which table partitions they contain."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from daybook.functions.quoting import identifier, literal
from daybook.sources.tables import Table

# Up to this many shuffle partitions, a task streams rows directly to shuffle files. Above it, the
# task buffers and sorts its whole input split, which takes many times the compressed file size.
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
# With fewer shuffle partitions, each would hold many table partitions. AQE coalesces small ones.
_MIN_BUCKETS = 32
# With more shuffle partitions, Spark tracks only their average size and would miss skew.
_MAX_BUCKETS = 2000


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle by the partition columns. Unlike `repartition`, this splits skewed partitions.

    Splitting requires adaptive query execution (AQE). Without it, `df` is returned unchanged,
    because many small files are preferable to one task writing a large share of the table.
    """
    conf = df.sparkSession.conf
    if not partition_by or conf.get("spark.sql.adaptive.enabled").lower() != "true":
        return df
    bypass_threshold = int(conf.get(_BYPASS_MERGE_THRESHOLD_SETTING, "200"))
    n_partitions = min(max(_MIN_BUCKETS, bypass_threshold), _MAX_BUCKETS)
    return df.hint(
        "rebalance", n_partitions, *(F.col(identifier(name)) for name in partition_by)
    )


def consolidate_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per input split."""
    return df.hint("rebalance")


def with_partition_values(df: DataFrame, table: Table, partition: tuple) -> DataFrame:
    """Set the partition columns of all rows to one partition's values."""
    constants = {
        name: F.expr(
            f"CAST({literal(value)} AS {table.schema[name].dataType.simpleString()})"
        )
        for name, value in zip(table.partition_by, partition, strict=True)
    }
    return df.withColumns(constants)


def observed_partitions_metric(table: Table) -> Column:
    """Build an `observe` metric that collects partition values for `decode_observed_partitions`.

    Dates are encoded as days since the epoch because observed dates pass through the hybrid
    Julian-Gregorian calendar, which skips ten days in October 1582.
    """
    values = [
        (
            f"unix_date({identifier(name)})"
            if _is_date_column(table, name)
            else identifier(name)
        )
        for name in table.partition_by
    ]
    return F.expr(f"collect_set(struct({', '.join(values)}))")


def decode_observed_partitions(
    table: Table, observed_partitions: Iterable[Sequence]
) -> list[tuple]:
    """Convert the result of `observed_partitions_metric` to tuples of partition values."""
    return [
        tuple(
            DateType().fromInternal(value) if _is_date_column(table, name) else value
            for name, value in zip(table.partition_by, values, strict=True)
        )
        for values in observed_partitions
    ]


def _is_date_column(table: Table, column: str) -> bool:
    return table.schema[column].dataType == DateType()
