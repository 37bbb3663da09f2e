"""Table maintenance: publishing, repairing and compacting partitions.

Each plan aggregates the table to one row per partition, uses that summary to decide which
partitions need rewriting, and rewrites only those. Each is safe to rerun after an interruption.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import JobConfig
from daybook.functions.metrics import is_finite
from daybook.operators.conform import enforce_schema, reporting_rejections
from daybook.operators.filters import is_one_of
from daybook.operators.partitions import compute_fingerprints
from daybook.sources import catalog, files
from daybook.sources.folder_names import PLACEHOLDER_PREFIX
from daybook.sources.local import create_literal_df
from daybook.sources.sinks import overwrite_partitions
from daybook.sources.tables import Layout, Table, read_table
from daybook.tracking.log import record_run

TARGET_FILE_BYTES = 256 << 20

# Schema of Spark's `binaryFile` source. Files are opened only if `content` is selected.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


@dataclass(frozen=True)
class PublishRules:
    """Data quality rules for a staged partition. Fractions keep threshold comparisons exact."""

    measure: str = "bar"
    max_null_share: Fraction = Fraction(1, 10)
    max_size_change: Fraction = Fraction(1, 5)


def publish(
    spark: SparkSession,
    staging_config: JobConfig,
    prod_config: JobConfig,
    layout: Layout,
    rules: PublishRules = PublishRules(),
) -> DataFrame:
    """Validate every staged partition, then copy those that pass to production and record a run.

    Returns `n_staged`, `n_before` and the `decision` for each partition in either table:
    `not_staged`, `not_finite`, `too_many_nulls`, `size_change` or `published`.
    """
    source = staging_config.table(layout)
    target = replace(
        prod_config.table(layout), schema=catalog.register_table(spark, source).schema
    )
    catalog.prepare_table(spark, target)
    partition_col = target.partition_column
    staged_df = read_table(spark, source)
    staged_stats_df = staged_df.groupBy(partition_col).agg(
        F.count("*").alias("n_staged"),
        F.count_if(F.isnull(rules.measure)).alias("n_null"),
        F.count_if(~is_finite(F.col(rules.measure))).alias("n_not_finite"),
    )
    prod_counts_df = (
        spark.table(target.sql_name)
        .groupBy(partition_col)
        .agg(F.count("*").alias("n_before"))
    )
    decisions_df = (
        _join_partition_summaries(staged_stats_df, prod_counts_df, partition_col)
        .fillna(0, ["n_staged", "n_before"])
        .select(
            partition_col,
            "n_staged",
            "n_before",
            _publish_decision(rules).alias("decision"),
        )
    )
    decision_rows = decisions_df.collect()
    valid_partitions = [
        row[partition_col] for row in decision_rows if row.decision == "published"
    ]
    overwrite_partitions(
        staged_df.filter(is_one_of(partition_col, valid_partitions)),
        target,
        spread=False,
    )
    record_run(
        spark, prod_config, "PublishTask", {"n_published": len(valid_partitions)}
    )
    return create_literal_df(spark, decision_rows, decisions_df.schema)


def repair_partitions(table: Table, rebuilt_df: DataFrame) -> DataFrame:
    """Overwrite partitions that differ from `rebuilt_df` and add those missing from the table.

    Partitions are compared by fingerprint to avoid shuffling their rows. Returns the `action`
    for each partition on either side: `unchanged`, `replaced`, `added` or `kept`.
    """
    spark = rebuilt_df.sparkSession
    partition_col = table.partition_column
    stored_df = read_table(spark, catalog.with_stored_schema(spark, table)).select(
        *table.schema.names
    )
    validated_df = enforce_schema(rebuilt_df, table.schema)
    old_df = compute_fingerprints(stored_df, partition_col).selectExpr(
        partition_col, "fingerprint AS old"
    )
    new_df = compute_fingerprints(validated_df, partition_col).selectExpr(
        partition_col, "fingerprint AS new"
    )
    action_expr = (
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'added'"
        " WHEN old = new THEN 'unchanged' ELSE 'replaced' END AS action"
    )
    actions_df = _join_partition_summaries(old_df, new_df, partition_col).selectExpr(
        partition_col, action_expr
    )
    with reporting_rejections():
        action_rows = actions_df.collect()
    changed_partitions = [
        row[partition_col] for row in action_rows if row.action in ("added", "replaced")
    ]
    if changed_partitions:
        overwrite_partitions(
            rebuilt_df.filter(is_one_of(partition_col, changed_partitions)), table
        )
    return create_literal_df(spark, action_rows, actions_df.schema)


def get_file_statistics(spark: SparkSession, table: Table) -> DataFrame:
    """Return `n_files` and `n_bytes` per partition, using only the file listing."""
    partition_col = table.partition_column
    partition_type = table.schema[partition_col].dataType.simpleString()
    if files.is_missing_or_empty(spark, table.path):
        return create_literal_df(
            spark,
            [],
            f"`{partition_col}` {partition_type}, n_files bigint, n_bytes bigint",
        )
    reader = spark.read.format("binaryFile").schema(
        f"{_FILE_LISTING_SCHEMA}, `{partition_col}` {partition_type}"
    )
    return (
        reader.load(table.path)
        .groupBy(partition_col)
        .agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
    )


def compact(
    spark: SparkSession, table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have at least twice as many files as their size requires.

    Returns `files_before` and `files_after` for each partition. A partition whose value cannot
    be used as a directory name is reported under its placeholder and is not compacted.
    """
    table = catalog.with_stored_schema(spark, table)
    partition_col = table.partition_column
    partition_type = table.schema[partition_col].dataType.simpleString()
    plan_rows = [
        (value, n_files, n_bytes / target_file_bytes)
        for value, n_files, n_bytes in get_file_statistics(spark, table).collect()
    ]
    # One row per partition, like the catalog's partition list, so it is safe to broadcast.
    plan_df = create_literal_df(
        spark, plan_rows, f"_value {partition_type}, files_before bigint, _size double"
    )
    join_condition = F.col(partition_col).eqNullSafe(F.col("_value"))
    fragmented_partitions = {
        value: size_ratio
        for value, n_files, size_ratio in plan_rows
        if n_files >= 2 * math.ceil(size_ratio)
        and not str(value).startswith(PLACEHOLDER_PREFIX)
    }
    if fragmented_partitions:
        # Hash each input file to one of its partition's output files, so a large partition
        # is spread across as many tasks as it has output files.
        file_bucket = F.pmod(F.xxhash64("_file"), F.ceil("_size"))
        n_tasks = max(
            math.ceil(sum(fragmented_partitions.values())),
            spark.sparkContext.defaultParallelism,
        )
        repartitioned_df = (
            spark.table(table.sql_name)
            .selectExpr("*", "_metadata.file_path AS _file")
            .filter(is_one_of(partition_col, fragmented_partitions))
            .join(F.broadcast(plan_df), join_condition)
            .repartition(n_tasks, partition_col, file_bucket)
        )
        overwrite_partitions(repartitioned_df, table, spread=False)
    return (
        get_file_statistics(spark, table)
        .join(F.broadcast(plan_df), join_condition)
        .select(partition_col, "files_before", F.col("n_files").alias("files_after"))
    )


def _join_partition_summaries(
    left_df: DataFrame, right_df: DataFrame, partition_col: str
) -> DataFrame:
    """Join two summaries on their partition column with a null-safe full outer join."""
    keyed_dfs = [
        df.withColumn(partition_col, F.struct(partition_col))
        for df in (left_df, right_df)
    ]
    return (
        keyed_dfs[0]
        .join(keyed_dfs[1], partition_col, "full")
        .withColumn(partition_col, F.col(partition_col)[partition_col])
    )


def _publish_decision(rules: PublishRules) -> Column:
    def exceeds_ratio(count: Column, total: Column, max_ratio: Fraction) -> Column:
        return count * max_ratio.denominator > total * max_ratio.numerator

    n_staged = F.col("n_staged")
    n_before = F.col("n_before")
    size_change_exceeded = exceeds_ratio(
        F.abs(n_staged - n_before), n_before, rules.max_size_change
    )
    return (
        F.when(n_staged == 0, "not_staged")
        .when(F.col("n_not_finite") > 0, "not_finite")
        .when(
            exceeds_ratio(F.col("n_null"), n_staged, rules.max_null_share),
            "too_many_nulls",
        )
        .when((n_before > 0) & size_change_exceeded, "size_change")
        .otherwise("published")
    )
