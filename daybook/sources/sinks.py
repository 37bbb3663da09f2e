"""Validated writes to registered tables.

Every write enforces the table's declared schema and fails on any invalid row. Tasks write to a
hidden staging directory, and partitions are swapped in only after all tasks have succeeded, so a
failed write leaves the table unchanged. However, Parquet has no transactions: partitions are
swapped one by one, and a table must have only one writer at a time. If the application crashes
during the swap, the next writer completes it.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.errors import SchemaError, TableError
from daybook.operators.conform import enforce_schema, reporting_rejections
from daybook.sources import catalog, files, partitioning
from daybook.sources.evolution import write_schema_file
from daybook.sources.folder_names import encode_partition_columns
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import Table

logger = logging.getLogger(__name__)

Metrics = Mapping[str, Column]

_DROPS_PER_STATEMENT = 100


@dataclass(frozen=True)
class WriteResult:
    """The row count, partitions and metrics of a write, collected by the write tasks."""

    n_rows: int
    partitions: list[tuple]
    metrics: dict[str, Any]


def overwrite_partitions(
    df: DataFrame, table: Table, *, metrics: Metrics | None = None, spread: bool = True
) -> WriteResult:
    """Overwrite the partitions present in `df`, leaving all others unchanged.

    Registers the table if needed and adds any newly declared columns. An empty batch overwrites
    nothing. `metrics` are aggregates computed over the written rows in the same pass.

    With `spread`, rows are rebalanced by partition and skewed partitions are split across tasks
    to avoid very small or very large files. Disable it to skip the shuffle when the data is
    already clustered, such as when it is read from a table with the same partitioning.
    """
    if not table.partition_by:
        raise SchemaError(f"{table} has no partitions to overwrite; replace it instead")
    validated_df = enforce_schema(df, table.schema)
    output_df = (
        partitioning.rebalance_by_partition(validated_df, table.partition_by)
        if spread
        else validated_df
    )
    return _write_registered(output_df, table, "overwrite", metrics)


def overwrite_partition(
    df: DataFrame, table: Table, partition: tuple, *, metrics: Metrics | None = None
) -> WriteResult:
    """Like `overwrite_partitions`, but set every row's partition values to `partition`.

    The write requires no shuffle or sort.
    """
    if len(partition) != len(table.partition_by) or not partition:
        raise SchemaError(f"{partition} does not name one partition of {table}")
    validated_df = enforce_schema(
        partitioning.with_partition_values(df, table, partition), table.schema
    )
    return _write_registered(validated_df, table, "overwrite", metrics, partition)


def rewrite_partitions(
    df: DataFrame, table: Table, partition_values: Collection
) -> None:
    """Overwrite the given partitions with `df`, dropping those that receive no rows."""
    if not partition_values:
        return
    result = overwrite_partitions(df, table)
    if empty_partitions := {(value,) for value in partition_values} - set(
        result.partitions
    ):
        drop_partitions(df.sparkSession, table, empty_partitions)


def append_rows(df: DataFrame, table: Table, *, spread: bool = True) -> WriteResult:
    """Append rows to the table. This is not idempotent: a retry writes duplicates."""
    validated_df = enforce_schema(df, table.schema)
    output_df = (
        partitioning.rebalance_by_partition(validated_df, table.partition_by)
        if spread
        else validated_df
    )
    return _write_registered(output_df, table, "append")


def append_idempotent(df: DataFrame, table: Table, staging_dir: str) -> None:
    """Append rows unless an earlier call with the same `staging_dir` has already done so.

    Each attempt writes to a new subdirectory of `staging_dir`, which must be on the table's file
    system, and then moves the files into the table. The `_SUCCESS` marker is left in place, so a
    retry moves only the files left by an interrupted attempt. No existing rows are read.
    """
    spark = df.sparkSession
    validated_df = enforce_schema(df, table.schema)
    result = None
    with _schema_evolution(spark, table):
        if success_markers := files.glob_paths(spark, staging_dir, "*/_SUCCESS"):
            attempt_dir = posixpath.dirname(success_markers[0])
        else:
            attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
            output_df = partitioning.rebalance_by_partition(
                validated_df, table.partition_by
            )
            result = _write(output_df, replace(table, path=attempt_dir), "append")
            files.touch(spark, f"{attempt_dir}/_SUCCESS")
        files.move_into(spark, attempt_dir, table.path, len(table.partition_by))
    if result:
        catalog.add_partitions(spark, table, result.partitions)
    else:
        catalog.recover_partitions(spark, table)


def replace_table(df: DataFrame, table: Table) -> WriteResult:
    """Replace the table's data, schema and partitioning, keeping its name and location.

    Before existing data is deleted, `df` is validated and materialized in scratch storage, where
    it remains if the replacement fails. It may therefore be derived from the table itself. Raises
    `TableError` if the location is not empty and the table is not registered.
    """
    spark = df.sparkSession
    validated_df = enforce_schema(df, table.schema)
    scratch = ScratchDir(spark, outlives_application=True)
    registered = catalog.is_registered(spark, table)
    if not files.is_missing_or_empty(spark, table.path):
        if not registered:
            raise TableError(
                f"{table.path} is not empty; register {table} before replacing it"
            )
        with reporting_rejections():
            validated_df = scratch.store(validated_df)
        logger.info("replacing %s with the rows in %s", table, scratch.root)
    result = _write(
        partitioning.rebalance_by_partition(validated_df, table.partition_by),
        table,
        "replace",
    )
    write_schema_file(spark, table.path, table.schema)
    catalog.redefine_table(spark, table)
    catalog.add_partitions(spark, table, result.partitions)
    scratch.discard()
    return result


def write_folder(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned Parquet to a new directory without registering it in the catalog."""
    encoded_df = encode_partition_columns(
        partitioning.rebalance_by_partition(df, partition_by), partition_by
    )
    encoded_df.write.partitionBy(*partition_by).parquet(path)
    write_schema_file(df.sparkSession, path, df.schema)


def drop_partitions(
    spark: SparkSession, table: Table, partitions: Iterable[tuple]
) -> None:
    """Drop partitions from a registered table, removing both their data and catalog entries.

    Dropping a partition of an external table keeps its files, so each is first overwritten with
    an empty result. This takes two statements per batch of 100 partitions.
    """
    if not catalog.is_registered(spark, table):
        raise TableError(f"{table} is not registered")
    definition, _ = catalog.prepare_table(spark, table)
    null_columns = ", ".join(
        ["NULL"] * (len(definition.schema) - len(definition.partition_by))
    )
    existing = catalog.find_existing_partitions(spark, table, partitions)
    for start in range(0, len(existing), _DROPS_PER_STATEMENT):
        chunk = existing[start : start + _DROPS_PER_STATEMENT]
        clauses = [catalog.build_partition_clause(table, values) for values in chunk]
        inserts = [
            f"INSERT OVERWRITE {table.sql_name} {c} SELECT {null_columns}"
            for c in clauses
        ]
        spark.sql(f"FROM (SELECT 1 WHERE false) {' '.join(inserts)}")
        spark.sql(f"ALTER TABLE {table.sql_name} DROP IF EXISTS {', '.join(clauses)}")


def _write_registered(
    df: DataFrame,
    table: Table,
    mode: str,
    metrics: Metrics | None = None,
    static_partition: tuple | None = None,
) -> WriteResult:
    spark = df.sparkSession
    with _schema_evolution(spark, table):
        result = _write(df, table, mode, metrics, static_partition)
    catalog.add_partitions(spark, table, result.partitions)
    return result


@contextmanager
def _schema_evolution(spark: SparkSession, table: Table) -> Iterator[None]:
    """Validate the declaration before a write and evolve the schema once the write succeeds."""
    definition, schema = catalog.prepare_table(spark, table)
    if files.exists(spark, f"{table.path}/_spark_metadata"):
        raise TableError(
            f"{table} belongs to a file sink; readers would not see this write"
        )
    yield
    positions = {name: position for position, name in enumerate(table.schema.names)}
    ordered_fields = sorted(
        schema, key=lambda field: positions.get(field.name, len(positions))
    )
    write_schema_file(spark, table.path, StructType(ordered_fields))
    catalog.apply_schema_evolution(spark, table, definition, schema)


def _write(
    df: DataFrame,
    table: Table,
    mode: str,
    metrics: Metrics | None = None,
    static_partition: tuple | None = None,
) -> WriteResult:
    """Write by path, because `insertInto` ignores the `partitionOverwriteMode` writer option.

    `mode` is `append`, `overwrite` (dynamic partition overwrite) or `replace` (full overwrite).
    `static_partition`, if given, is the partition that all rows are known to belong to.
    """
    metric_exprs = [
        aggregate.alias(name) for name, aggregate in (metrics or {}).items()
    ]
    metric_exprs.append(F.expr("count(*) AS _n_rows"))
    if table.partition_by and not static_partition:
        metric_exprs.append(
            partitioning.observed_partitions_metric(table).alias("_partitions")
        )
    # Observe after the last shuffle, where Spark counts a retried task only once.
    observation = Observation()
    df = df.observe(observation, *metric_exprs)
    if static_partition:
        # Spark sorts by the partition columns unless they are constants at this point in the plan.
        df = partitioning.with_partition_values(df, table, static_partition)
    df = encode_partition_columns(df, table.partition_by)
    options = {
        "partitionOverwriteMode": "static" if mode == "replace" else "dynamic",
        # Version 2 exposes each task's files before the whole job has succeeded.
        "mapreduce.fileoutputcommitter.algorithm.version": 1,
    }
    writer = df.write.mode("append" if mode == "append" else "overwrite").options(
        **options
    )
    with reporting_rejections():
        writer.partitionBy(*table.partition_by).parquet(table.path)

    observed = dict(observation.get)
    n_rows = observed.pop("_n_rows")
    partitions = partitioning.decode_observed_partitions(
        table, observed.pop("_partitions", [])
    )
    return WriteResult(
        n_rows,
        [static_partition] if static_partition and n_rows else partitions,
        observed,
    )
