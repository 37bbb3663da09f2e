"""Load a batch: add the execution date, enforce the schema, overwrite the partition, record the run.

The run is recorded last. A launch that fails before then leaves no run record and can be
recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructType

from daybook.concurrency import run_together
from daybook.config import JobConfig, read_config
from daybook.errors import SchemaError
from daybook.functions.equality import FLOAT_TYPES
from daybook.functions.metrics import FALLBACK_MEAN
from daybook.functions.quoting import identifier
from daybook.operators.compare import exact_differences
from daybook.operators.conform import (
    DATE_COLUMN,
    enforce_schema,
    reporting_rejections,
    with_execution_date,
)
from daybook.operators.filters import is_one_of, filter_by_allow_lists
from daybook.sources import catalog, files
from daybook.sources.partitioning import consolidate_partitions
from daybook.sources.scratch import ScratchDir
from daybook.sources.sinks import WriteResult, overwrite_partition, overwrite_partitions
from daybook.sources.tables import Layout, Table, read_location, read_table
from daybook.tracking.log import Run, RunLog

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

DEFAULT_RUN_NAME = "SampleTask"

# Default output layout: a measure and its label, partitioned by execution date.
MEASURES = Layout(
    "output",
    StructType()
    .add("bar", DoubleType())
    .add("foo", StringType(), nullable=False)
    .add("dt", DateType(), nullable=False),
    partition_by=("dt",),
)


@dataclass(frozen=True)
class Load:
    """The result of a completed load: its target table, run ID and metrics."""

    table: Table
    run_id: str
    metrics: dict[str, float]


@dataclass(frozen=True)
class Task:
    """A transformation from a source table to a target table. Call it to run in one environment.

    `compute` receives the source rows, filtered by the environment's allow-lists. Its result is
    passed to `load_batch` along with the task's `name` and `means`.
    """

    name: str
    source: Layout
    target: Layout
    compute: Callable[[DataFrame, JobConfig], DataFrame]
    means: Sequence[str] | None = None

    def __call__(self, spark: SparkSession, config: JobConfig) -> Load:
        batch = self.compute(read_source(spark, config, self.source), config)
        if config.allow_lists(self.source.schema.names):
            batch = consolidate_partitions(batch)
        return load_batch(batch, config, self.target, name=self.name, means=self.means)


def launch(
    spark: SparkSession,
    task: Callable[[SparkSession, JobConfig], Result],
    conf_file: str | Path,
    env: str | None = None,
    overrides: Mapping[str, Any] | None = None,
    today: date | None = None,
) -> Result:
    """Run a task with one environment's config from `conf_file`. Entry point for scheduled jobs."""
    return task(spark, read_config(conf_file, env, overrides, today))


def read_source(spark: SparkSession, config: JobConfig, layout: Layout) -> DataFrame:
    """Read an environment's table with its declared schema and apply the column allow-lists."""
    df = read_location(spark, config.table(layout).path, layout.schema)
    return filter_by_allow_lists(df, config.allow_lists(layout.schema.names))


def load_batch(
    batch: DataFrame,
    config: JobConfig,
    target: Layout = MEASURES,
    *,
    name: str = DEFAULT_RUN_NAME,
    means: Sequence[str] | None = None,
    log: RunLog | None = None,
) -> Load:
    """Load a batch into an environment's table and record the run.

    If the target declares `dt`, it is set to the execution date on every row and only that
    partition is overwritten. Otherwise, the partitions present in the batch are overwritten.

    The run records the row count and the mean of each column in `means`, which defaults to all
    floating-point columns. These metrics are collected during the write, without an extra pass.
    """
    table = config.table(target)
    write_result = write_batch(
        batch, table, config.execution_date, _resolve_mean_columns(table, means)
    )
    metrics = _build_metrics(write_result.n_rows, write_result.metrics)
    log = log or RunLog(batch.sparkSession, config.run_log)
    return Load(table, log.record(Run.of(config, name, metrics)), metrics)


def write_batch(
    batch: DataFrame, table: Table, execution_date: date, means: Sequence[str] = ()
) -> WriteResult:
    """Write a batch as `load_batch` does, without recording a run."""
    metrics = {f"avg_{column}": F.avg(identifier(column)) for column in means}
    if table.partition_by == (DATE_COLUMN,):
        write_result = overwrite_partition(
            batch, table, (execution_date,), metrics=metrics
        )
    else:
        output_df = _with_date_if_declared(batch, table, execution_date)
        write_result = overwrite_partitions(output_df, table, metrics=metrics)
    logger.info("wrote %d rows to %s", write_result.n_rows, table)
    return write_result


def preview_load(
    batch: DataFrame, config: JobConfig, target: Layout = MEASURES
) -> DataFrame:
    """Dry-run `load_batch` against a table partitioned by `dt` and return the differences.

    Returns each row whose occurrence count would change, with `n_before` and `n_after`. A batch
    that the load would reject is also rejected here, and an empty batch produces no changes.
    """
    spark = batch.sparkSession
    table = _get_date_partitioned_table(config, target)
    after_df = enforce_schema(
        with_execution_date(batch, config.execution_date), table.schema
    )
    before_df = after_df.filter("false")
    if catalog.is_registered(spark, table):
        catalog.resolve_evolved_schema(
            spark, table, catalog.register_table(spark, table)
        )
    if files.exists(spark, table.path) and not batch.isEmpty():
        existing_df = read_location(spark, table.path, table.schema)
        before_df = existing_df.filter(is_one_of(DATE_COLUMN, [config.execution_date]))
    column_renames = {"n_expected": "n_before", "n_actual": "n_after"}
    return exact_differences(before_df, after_df).withColumnsRenamed(column_renames)


def load_to_targets(
    batch: DataFrame,
    config: JobConfig,
    targets: Sequence[Layout],
    *,
    name: str = DEFAULT_RUN_NAME,
    means: Sequence[str] | None = None,
) -> list[Load]:
    """Load a batch into multiple tables and record a single run after all writes complete.

    The batch is materialized first, so the tables stay consistent even if it is nondeterministic.
    It is validated against every target before any table is modified.
    """
    spark = batch.sparkSession
    execution_date = config.execution_date
    tables = [config.table(target) for target in targets]
    with ScratchDir(spark) as scratch, reporting_rejections():
        staged_df = scratch.store(batch)
        # Targets with identical schemas all pass or fail validation together, so need no dry run.
        if any(table.schema != tables[0].schema for table in tables):
            for table in tables:
                validated_df = enforce_schema(
                    _with_date_if_declared(staged_df, table, execution_date),
                    table.schema,
                )
                validated_df.write.format("noop").mode("append").save()
        writes = [
            partial(
                write_batch,
                staged_df,
                tables[0],
                execution_date,
                _resolve_mean_columns(tables[0], means),
            )
        ]
        writes += [
            partial(write_batch, staged_df, table, execution_date)
            for table in tables[1:]
        ]
        write_result = run_together(spark, writes)[0]
    metrics = _build_metrics(write_result.n_rows, write_result.metrics)
    run_id = RunLog(spark, config.run_log).record(Run.of(config, name, metrics))
    return [Load(table, run_id, metrics) for table in tables]


def load_dates(
    batches: DataFrame,
    config: JobConfig,
    days: Sequence[date] | None = None,
    target: Layout = MEASURES,
    *,
    name: str = DEFAULT_RUN_NAME,
    means: Sequence[str] | None = None,
) -> list[date]:
    """Load multiple execution dates in one pass, using `dt` to assign each row to a batch.

    Records one run per date and returns the dates. If `days` is given, exactly those dates are
    loaded and recorded, including any with an empty batch. Otherwise, all dates with rows are loaded.
    """
    spark = batches.sparkSession
    table = _get_date_partitioned_table(config, target)
    means = _resolve_mean_columns(table, means)
    if days is not None:
        batches = batches.filter(is_one_of(DATE_COLUMN, days))
    written_days = {day for (day,) in overwrite_partitions(batches, table).partitions}
    daily_stats_df = (
        read_table(spark, table)
        .filter(is_one_of(DATE_COLUMN, written_days))
        .groupBy(DATE_COLUMN)
        .agg(F.count("*"), *map(F.avg, means))
    )
    stats_by_day = {day: values for day, *values in daily_stats_df.collect()}
    loaded_days = sorted(written_days if days is None else days)
    runs = []
    for day in loaded_days:
        n_rows, *averages = stats_by_day.get(day, [0] + [None] * len(means))
        metrics = _build_metrics(
            n_rows, {f"avg_{c}": mean for c, mean in zip(means, averages)}
        )
        runs.append(Run.of(config.overridden(execution_date=day), name, metrics))
    RunLog(spark, config.run_log).record_all(runs)
    return loaded_days


def _get_date_partitioned_table(config: JobConfig, target: Layout) -> Table:
    table = config.table(target)
    if table.partition_column != DATE_COLUMN:
        raise SchemaError(f"{table} is not partitioned by {DATE_COLUMN}")
    return table


def _resolve_mean_columns(table: Table, means: Sequence[str] | None) -> Sequence[str]:
    float_columns = [
        field.name for field in table.schema if isinstance(field.dataType, FLOAT_TYPES)
    ]
    return float_columns if means is None else means


def _with_date_if_declared(
    batch: DataFrame, table: Table, execution_date: date
) -> DataFrame:
    return (
        with_execution_date(batch, execution_date)
        if DATE_COLUMN in table.schema.names
        else batch
    )


def _build_metrics(n_rows: int, means: Mapping[str, Any]) -> dict[str, float]:
    metrics = {"n_rows": float(n_rows)}
    for name, mean in means.items():
        if mean is None:
            logger.warning(
                "the batch has no value for %s; recording %s", name, FALLBACK_MEAN
            )
        metrics[name] = FALLBACK_MEAN if mean is None else float(mean)
    return metrics
