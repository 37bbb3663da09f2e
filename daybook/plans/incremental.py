"""Update tables incrementally by rewriting only the partitions affected by new rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

from daybook.config import JobConfig
from daybook.errors import SchemaError
from daybook.functions.dates import timestamp_ntz_literal
from daybook.functions.quoting import identifier, literal
from daybook.operators.conform import enforce_schema, reporting_rejections
from daybook.operators.filters import is_one_of
from daybook.session import small_task_defaults
from daybook.sources import catalog, files
from daybook.sources.partitioning import (
    decode_observed_partitions,
    observed_partitions_metric,
)
from daybook.sources.scratch import ScratchDir, force_evaluation
from daybook.sources.sinks import overwrite_partitions, rewrite_partitions
from daybook.sources.tables import Layout, Table, read_table
from daybook.tracking.log import record_run, read_recorded_runs

# Key bitmap size in 64-bit words. It is independent of the key count so it can be broadcast.
_MARK_WORDS = 1 << 20
# Up to this row count, comparing full rows is cheaper than finding duplicate keys first.
_FEW_ROWS = 500_000
# These types preserve their ordering when collected and converted back to literals.
_EXACT_TYPES = (IntegralType, DateType, TimestampNTZType)


@dataclass(frozen=True)
class IncrementStats:
    """Statistics about an increment that a merge needs before scanning the target table.

    `oldest` is the minimum of the first precedence column. It is None if that column contains a
    null or is not an integer, a date or a timestamp without a time zone.
    """

    partitions: frozenset
    key_range: tuple
    oldest: Any


def recompute_affected_partitions(
    df: DataFrame,
    config: JobConfig,
    target: Layout,
    summarize: Callable[[DataFrame], DataFrame],
    *,
    arrival_column: str = "received_at",
    until: datetime | None = None,
    rows_of: Callable[[Collection], DataFrame] | None = None,
) -> list:
    """Recompute the summary table partitions that have new input rows since the last call.

    `df` is the full input. It must include the target's partition column and be appended to in
    `arrival_column` order. Rows arriving at or after `until` are deferred to the next call.
    Returns the rewritten partition values. If the partition column is derived, `rows_of` should
    return the rows for the given values using a filter that can be pushed down to the scan.

    The high-water mark is saved in the run record after the write. Partitions are fully
    recomputed, so a failure between those two steps cannot cause double counting.
    """
    spark = df.sparkSession
    table = config.table(target)
    partition_column = table.partition_column
    high_water_mark = _get_high_water_mark(spark, config, table)
    rows_of = rows_of or (lambda values: df.filter(is_one_of(partition_column, values)))
    if until is not None:
        df = df.filter(F.col(arrival_column) < timestamp_ntz_literal(until))
    # An initial load with a known cutoff can skip this scan because all partitions are new.
    if high_water_mark is not None or until is None:
        new_df = (
            df
            if high_water_mark is None
            else df.filter(
                F.col(arrival_column) >= timestamp_ntz_literal(high_water_mark)
            )
        )
        latest_arrivals = dict(
            new_df.groupBy(partition_column).agg(F.max(arrival_column)).collect()
        )
        if not latest_arrivals:
            catalog.register_table(spark, table)
            return []
        until = until or max(latest_arrivals.values()) + timedelta(microseconds=1)
        df = rows_of(latest_arrivals.keys()).filter(
            F.col(arrival_column) < timestamp_ntz_literal(until)
        )

    write_result = overwrite_partitions(summarize(df), table)
    run_config = config.overridden(
        restated=str(table), processed_until=until.isoformat()
    )
    metrics = {
        "n_rows": write_result.n_rows,
        "n_partitions": len(write_result.partitions),
    }
    record_run(spark, run_config, "RestateTask", metrics)
    return [value for (value,) in write_result.partitions]


def compute_increment_stats(
    df: DataFrame,
    table: Table,
    key: str,
    precedence: Sequence[str],
    by: Sequence[str] = (),
) -> dict[tuple, IncrementStats]:
    """Compute statistics for each increment in `df` in one pass, keyed by its `by` values."""
    df = enforce_schema(
        df, StructType([*table.schema, *(df.schema[name] for name in by)])
    )
    exact_columns = [
        field.name for field in table.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    oldest_expr = F.lit(None)
    if precedence and precedence[0] in exact_columns:
        oldest_expr = F.when(F.every(F.isnotnull(precedence[0])), F.min(precedence[0]))
    partition_stats_df = df.groupBy(*by, table.partition_column).agg(
        F.min(key), F.max(key), oldest_expr
    )
    grouped_stats = defaultdict(list)
    increment_stats = {}
    with reporting_rejections():
        for row in partition_stats_df.collect():
            grouped_stats[row[: len(by)]].append(row[len(by) :])
    for group_key, partition_stats in grouped_stats.items():
        partitions, min_keys, max_keys, oldest_values = zip(*partition_stats)
        oldest = None if None in oldest_values else min(oldest_values)
        increment_stats[group_key] = IncrementStats(
            frozenset(partitions), (min(min_keys), max(max_keys)), oldest
        )
    return increment_stats


def merge_latest(
    increment_df: DataFrame,
    table: Table,
    key: str,
    precedence: Sequence[str],
    *,
    extent: IncrementStats | None = None,
) -> set:
    """Merge an increment into a table, keeping only the latest version of each key.

    The latest version has the highest `precedence` values, so increments can be replayed or
    applied out of order. If it belongs to a different partition, the key is removed from the old one.

    Existing keys in the increment's key range are scanned to find partitions with matching keys.
    Those and the increment's own partitions are rewritten, and their values are returned.
    Rows with other keys are preserved. The increment is evaluated more than once, so it must be
    deterministic. Pass `extent`, from `compute_increment_stats`, to save a scan.
    """
    spark = increment_df.sparkSession
    partition_column = table.partition_column
    if table.schema[key].nullable:
        raise SchemaError(
            f"{key} must be declared as not null to be the key of {table}"
        )
    incoming_df = enforce_schema(increment_df, table.schema)
    declared_table, table = table, catalog.with_stored_schema(spark, table)
    extent = extent or compute_increment_stats(
        increment_df, declared_table, key, precedence
    ).get(())
    if extent is None:
        return set()
    in_range = F.col(key).between(
        *(_column_literal(table, key, bound) for bound in extent.key_range)
    )
    existing_df = read_table(spark, table)
    if files.is_missing_or_empty(spark, table.path):
        # Otherwise Spark shuffles the increment's keys before discovering that the table is empty.
        existing_df = existing_df.limit(0)
    value_columns = [
        name for name in table.schema.names if name != key and name not in precedence
    ]
    with ScratchDir(spark) as scratch:
        candidates_df = existing_df.filter(in_range).select(
            key, _lookup_partition(table, precedence, extent)
        )
        # Avoid a semi join: Spark would push it below the projection and shuffle a third column.
        matched_df = candidates_df.join(incoming_df.select(key).distinct(), key)
        # Materialize the few matched keys so Spark knows they are small enough to broadcast.
        with small_task_defaults(spark):
            matched_df, matched_partitions = _materialize_with_partitions(
                matched_df, table, scratch
            )
        if not table.schema[partition_column].nullable:
            matched_partitions.discard(None)
        affected_partitions = matched_partitions.union(extent.partitions)
        keys_df = matched_df.select(key)
        latest_df = (
            existing_df.filter(
                in_range & is_one_of(partition_column, matched_partitions)
            )
            .join(keys_df, key, "semi")
            .unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(key)
            .agg(F.max(F.struct(*precedence, *value_columns)).alias("winner"))
            .select(key, "winner.*")
        )
        unchanged_df = existing_df.filter(
            is_one_of(partition_column, affected_partitions)
        ).join(keys_df, key, "anti")
        rewrite_partitions(
            latest_df.unionByName(unchanged_df), table, affected_partitions
        )
    return affected_partitions


def unseen_rows(
    df: DataFrame, seen: DataFrame, key: str, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return the distinct rows of `df` that are not in `seen`, using null-safe equality.

    A key-only scan over the key range of `df` builds a bitmap of duplicate keys. Rows that miss
    the bitmap are new and skip the shuffle. The rest are compared on all columns, so hash
    collisions affect only performance. Duplicates are combined before the shuffle to avoid skew.
    `key` must not be null. `df` is evaluated more than once, so it must be deterministic.

    The result reads the bitmap from `scratch`. If omitted, the bitmap is kept until the
    application exits.
    """
    columns = [identifier(name) for name in df.columns]
    key_type = seen.schema[key].dataType
    # Persist the keys because a streaming micro-batch is read in full, without column pruning.
    keys_df = df.select(key).persist(StorageLevel.DISK_ONLY)
    try:
        n_rows, *key_range = _get_count_and_key_range(keys_df, key)
        in_range = F.col(key).between(
            *(F.expr(literal(bound)).cast(key_type) for bound in key_range)
        )
        existing_df = seen.filter(in_range).selectExpr(*columns, "true AS _seen")
        all_keys_df = keys_df.withColumn("_seen", F.lit(False)).union(
            existing_df.select(key, "_seen")
        )
        duplicate_flags_df = all_keys_df.groupBy(key).agg(
            F.expr("count(*) > 1 AND NOT min(_seen) AS _repeats")
        )
        compare_all = n_rows <= _FEW_ROWS
        candidate_keys_df = (
            keys_df if compare_all else duplicate_flags_df.filter("_repeats")
        )
        bitmap_df, in_bitmap = _build_key_bitmap(
            candidate_keys_df, key, scratch or ScratchDir(df.sparkSession)
        )
    finally:
        keys_df.unpersist()
    combined_df = df.selectExpr(*columns, "false AS _seen").union(existing_df)
    deduplicated_df = (
        combined_df.join(bitmap_df, in_bitmap, "semi")
        .groupBy(columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter("NOT _seen")
        .select(columns)
    )
    return (
        deduplicated_df
        if compare_all
        else df.join(bitmap_df, in_bitmap, "anti").union(deduplicated_df)
    )


def add_once(
    sums_df: DataFrame,
    batch_id: int,
    table: Table,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> None:
    """Idempotently merge a micro-batch's sums into the stored totals of the affected partitions.

    Every row stores the last batch ID applied to its partition in the `piece` column, so a retry
    skips partitions that a failed attempt already rewrote. Batch IDs must not decrease.
    """
    spark = sums_df.sparkSession
    partition_column = table.partition_column
    with ScratchDir(spark) as scratch:
        sums_df, affected_partitions = _materialize_with_partitions(
            sums_df, table, scratch
        )
        table = catalog.with_stored_schema(spark, table)
        existing_df = read_table(spark, table).filter(
            is_one_of(partition_column, affected_partitions)
        )
        applied_partitions = (
            existing_df.filter(F.col("piece") >= batch_id)
            .select(partition_column)
            .distinct()
            .collect()
        )
        pending_partitions = affected_partitions - {
            value for (value,) in applied_partitions
        }
        combined_df = (
            existing_df.select(sums_df.columns)
            .union(sums_df)
            .filter(is_one_of(partition_column, pending_partitions))
        )
        totals_df = (
            combined_df.groupBy(partition_column, *keys)
            .agg(*agg_exprs)
            .withColumn("piece", F.lit(batch_id))
        )
        rewrite_partitions(totals_df, table, pending_partitions)


def upsert_rows(
    spark: SparkSession, df: DataFrame, table: Table, keys: Sequence[str]
) -> set:
    """Upsert rows into a table, matching on the partition column and `keys`.

    `df` is evaluated once. The table is rewritten using `spark`, which may differ from the session
    of `df`. The operation is idempotent. Returns the rewritten partition values.
    """
    partition_column = table.partition_column
    if any(table.schema[name].nullable for name in (partition_column, *keys)):
        raise SchemaError(
            f"{partition_column} and {list(keys)} must be declared as not null to be a key"
        )
    df = enforce_schema(df, table.schema)
    with ScratchDir(spark) as scratch, reporting_rejections():
        df, affected_partitions = _materialize_with_partitions(df, table, scratch)
        table = catalog.with_stored_schema(spark, table)
        unchanged_df = (
            read_table(spark, table)
            .filter(is_one_of(partition_column, affected_partitions))
            .join(df, [partition_column, *keys], "left_anti")
        )
        rewrite_partitions(
            unchanged_df.unionByName(df, allowMissingColumns=True),
            table,
            affected_partitions,
        )
    return affected_partitions


def delete_by_keys(deletes_df: DataFrame, table: Table, key: str) -> set:
    """Delete all rows whose `key` is in `deletes_df` and return the rewritten partition values.

    Only partitions with a matching key are rewritten, and any left empty are dropped.
    Deleted rows are never copied. After a failure, retry with the same keys.
    """
    spark = deletes_df.sparkSession
    partition_column = table.partition_column
    table = catalog.with_stored_schema(spark, table)
    existing_df = read_table(spark, table)
    with ScratchDir(spark) as scratch:
        keys_df = scratch.store(deletes_df.select(key).distinct())
        partitions_df = (
            existing_df.join(keys_df, key, "semi").select(partition_column).distinct()
        )
        affected_partitions = {value for (value,) in partitions_df.collect()}
        retained_df = existing_df.filter(
            is_one_of(partition_column, affected_partitions)
        ).join(keys_df, key, "anti")
        rewrite_partitions(retained_df, table, affected_partitions)
    return affected_partitions


def _materialize_with_partitions(
    df: DataFrame, table: Table, scratch: ScratchDir
) -> tuple[DataFrame, set]:
    """Materialize `df` and return it with its distinct values of the table's partition column."""
    observation = Observation()
    df = scratch.store(
        df.observe(observation, observed_partitions_metric(table).alias("partitions"))
    )
    return df, {
        value
        for (value,) in decode_observed_partitions(table, observation.get["partitions"])
    }


def _lookup_partition(
    table: Table, precedence: Sequence[str], extent: IncrementStats
) -> Column:
    """Return an existing row's partition value, or null if the merge needs only its key.

    A row older than the entire increment cannot be the latest version. If its partition is being
    rewritten anyway, it only needs to be excluded. When the partition column is nullable, null is
    a valid partition, so the actual value is always returned.
    """
    partition_column = table.partition_column
    if extent.oldest is None or table.schema[partition_column].nullable:
        return F.col(partition_column)
    is_stale = F.col(precedence[0]) < _column_literal(
        table, precedence[0], extent.oldest
    )
    needs_key_only = is_stale & is_one_of(partition_column, extent.partitions)
    return (
        F.when(needs_key_only, None)
        .otherwise(F.col(partition_column))
        .alias(partition_column)
    )


def _column_literal(table: Table, column: str, value: object) -> Column:
    return F.expr(literal(value)).cast(table.schema[column].dataType)


def _get_count_and_key_range(
    df: DataFrame, key: str
) -> tuple[int, str | None, str | None]:
    """Return the row count and the min and max keys (as strings) without a shuffle."""
    observation = Observation()
    min_key = F.min(key).cast("string").alias("low")
    max_key = F.max(key).cast("string").alias("high")
    force_evaluation(
        df.observe(observation, F.count("*").alias("n_rows"), min_key, max_key)
    )
    return observation.get["n_rows"], observation.get["low"], observation.get["high"]


def _build_key_bitmap(
    df: DataFrame, key: str, scratch: ScratchDir
) -> tuple[DataFrame, Column]:
    """Return a bitmap of the hashed keys in `df` and a join condition that tests membership."""
    key_hash = f"xxhash64({identifier(key)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_MARK_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    # Use scratch storage: Spark doesn't reuse broadcasts of cached data, so each join would rebuild it.
    bitmap_df = scratch.store(
        df.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return F.broadcast(bitmap_df), (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )


def _get_high_water_mark(
    spark: SparkSession, config: JobConfig, table: Table
) -> datetime | None:
    previous_runs_df = read_recorded_runs(spark, config).filter(
        F.col("tags.restated") == str(table)
    )
    return previous_runs_df.selectExpr(
        "max(CAST(tags.processed_until AS timestamp_ntz))"
    ).first()[0]
