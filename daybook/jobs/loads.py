"""Date-partitioned load jobs: single runs, scheduled runs and backfills."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.concurrency import run_together
from daybook.config import ENVIRONMENTS, RETAIL_CONFIG, JobConfig
from daybook.errors import RejectedBatchError
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import EXECUTION_DATE, LATER_DATE, Workspace
from daybook.operators.conform import violates_not_null, with_execution_date
from daybook.operators.partitions import summarize
from daybook.plans.load import MEASURES, Task, launch, load_batch, preview_load
from daybook.plans.release import check_release
from daybook.retail.feed import FLAT_FEED, TRANSACTIONS, parse_valid_lines
from daybook.retail.sales import (
    SAMPLE_TASK,
    TOTAL_TYPE,
    backfill_sku_sales,
    load_firing,
    load_scheduled_runs,
)
from daybook.sources.catalog import register_table
from daybook.sources.tables import Layout, Table, read_location, read_table
from daybook.tracking.log import read_recorded_runs
from daybook.tracking.reports import get_dated_runs


def dated_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the execution date's partition with the labelled batch and return the table."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    workspace.output_holding(config)
    return read_table(spark, load_batch(workspace.labelled_batch(), config).table)


DATED_BATCH_LOAD_SQL = (
    f"SELECT * FROM {sql.partition_overwrite_sql('measure_history', sql.DATED_BATCH)}"
)


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading the labelled batch would add to or remove from the history."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config(output={"path": workspace.path_of("measure_history")})
    return preview_load(workspace.labelled_batch(), config)


LOAD_DRY_RUN_SQL = f"""
    SELECT bar + 0.0 AS bar, foo, dt, count(*) FILTER (old) AS n_before,
        count(*) FILTER (NOT old) AS n_after
    FROM (SELECT *, true AS old FROM measure_history
        UNION ALL SELECT *, false FROM {sql.partition_overwrite_sql("measure_history", sql.DATED_BATCH)})
    GROUP BY ALL HAVING n_before != n_after
"""


def single_pass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled batch with all measure columns and return the logged run metrics.

    Metrics are collected during the write, so the batch is scanned only once.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    schema = (
        StructType(list(MEASURES.schema)).add("weight", "double").add("units", "long")
    )
    target = replace(MEASURES, schema=schema)
    load_batch(
        workspace.labelled_batch(), config, target, means=["bar", "weight", "units"]
    )
    return read_recorded_runs(spark, config).select(
        F.explode("metrics").alias("metric", "value")
    )


SINGLE_PASS_METRICS_SQL = f"""
    UNPIVOT (
        SELECT count(*)::DOUBLE AS n_rows, {sql.MEAN_BAR} AS avg_bar,
            coalesce(avg(weight), 1.0) AS avg_weight, coalesce(avg(units), 1.0) AS avg_units
        FROM batch_rows WHERE foo IS NOT NULL)
    ON COLUMNS(*) INTO NAME metric VALUE value
"""


def rerun_corrected_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one partition three times and return the row count, mean and run count per date.

    The second load overwrites the first with corrected rows from `measure_rebuild`. The third
    is an empty batch, which logs a run but must leave the corrected partition unchanged.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    table = workspace.output_holding(config)
    correction = workspace.read("measure_rebuild").filter(
        f"dt = DATE '{config.execution_date}'"
    )
    for batch in (workspace.labelled_batch(), correction, correction.filter("false")):
        load_batch(batch, config)
    run_counts = (
        get_dated_runs(read_recorded_runs(spark, config))
        .groupBy("dt")
        .agg(F.count("*").alias("n_runs"))
    )
    partition_stats = summarize(read_table(spark, table), ["dt"], "bar")
    return partition_stats.join(run_counts, "dt", "left").fillna(0, "n_runs")


RERUN_CORRECTED_DATE_SQL = f"""
    WITH loaded AS {sql.partition_overwrite_sql("measure_history", sql.DATED_BATCH)},
    correction AS (SELECT * FROM measure_rebuild WHERE dt = DATE '2023-03-14')
    SELECT dt, count(*) AS n_rows, {sql.MEAN_BAR} AS avg_bar,
        if(dt = DATE '2023-03-14', 3, 0)::BIGINT AS n_runs
    FROM {sql.partition_overwrite_sql("loaded", "correction")} GROUP BY dt
"""


def rejected_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to load the batch including null labels; return the status, row counts and run count."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    table = workspace.output_holding(config)
    batch = workspace.read("batch_rows")
    try:
        load_batch(batch, config)
        status = "loaded"
    except RejectedBatchError:
        status = "rejected"
    bad_rows = with_execution_date(batch, config.execution_date).filter(
        violates_not_null(table.schema)
    )
    counts = read_table(spark, table).agg(
        F.count("*").alias("n_table_rows"),
        F.expr(f"count_if(dt = DATE '{config.execution_date}')").alias("n_date_rows"),
    )
    return counts.select(
        F.lit(status).alias("status"),
        bad_rows.agg(F.count("*")).scalar().alias("n_bad_rows"),
        "*",
        read_recorded_runs(spark, config).agg(F.count("*")).scalar().alias("n_runs"),
    )


REJECTED_BATCH_LOAD_SQL = f"""
    WITH bad AS (SELECT count(*) AS n FROM batch_rows WHERE foo IS NULL),
    accepted AS (SELECT * FROM {sql.DATED_BATCH} WHERE (SELECT n FROM bad) = 0)
    SELECT (SELECT if(n > 0, 'rejected', 'loaded') FROM bad) AS status,
        (SELECT n FROM bad) AS n_bad_rows, count(*) AS n_table_rows,
        count(*) FILTER (dt = DATE '2023-03-14') AS n_date_rows,
        (SELECT if(n > 0, 0, 1)::BIGINT FROM bad) AS n_runs
    FROM {sql.partition_overwrite_sql("measure_history", "accepted")}
"""


def environment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch the standard task from its configuration file in each environment.

    Returns the union of the three output tables. The environments are isolated, so they run
    concurrently. Each uses a database named after it; the job fails rather than replace a real
    table with a conflicting name.
    """
    workspace = Workspace(spark, data_dir)
    overrides = {
        "root": workspace.root,
        "input": {"path": workspace.path_of("store_transactions")},
    }

    def load_registered_input(spark: SparkSession, config: JobConfig) -> Table:
        register_table(spark, config.table(FLAT_FEED))
        workspace.take_over(config.table(MEASURES))
        return SAMPLE_TASK(spark, config).table

    def run_in_environment(env: str) -> DataFrame:
        table = launch(
            spark, load_registered_input, RETAIL_CONFIG, env, overrides, LATER_DATE
        )
        df = read_location(spark, table.path, table.schema)
        return df.select(F.lit(env).alias("env"), "*")

    outputs = run_together(
        spark, [partial(run_in_environment, env) for env in ENVIRONMENTS]
    )
    return reduce(DataFrame.union, outputs)


ENVIRONMENT_LOAD_SQL = f"""
    WITH batch AS (
        SELECT ({sql.AMOUNT})::DOUBLE AS bar, sku AS foo, store
        FROM store_transactions WHERE sku IS NOT NULL)
    SELECT 'dev' AS env, bar, foo, DATE '2023-03-14' AS dt FROM batch WHERE foo = '314'
    UNION ALL
    SELECT 'staging', bar, foo, DATE '2023-03-14' FROM batch WHERE foo = '314' AND store = 'S101'
    UNION ALL
    SELECT 'prod', bar, foo, DATE '2023-09-01' FROM batch
"""

_STORE_RETURNS = Layout(
    "store_returns",
    StructType()
    .add("store", "string", nullable=False)
    .add("n_lines", "long", nullable=False)
    .add("n_returns", "long", nullable=False)
    .add("refunded", TOTAL_TYPE, nullable=False)
    .add("return_share", "double", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)


def custom_task_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch a custom task that aggregates returns by store, using the standard entry point.

    The user supplies a transform and a layout. The library handles configuration, filtering, the
    execution date column, validation, the partition write and run logging.
    """

    def aggregate_store_returns(transactions: DataFrame, _: JobConfig) -> DataFrame:
        return (
            parse_valid_lines(transactions)
            .groupBy("store")
            .agg(
                F.expr("count(*) AS n_lines"),
                F.expr("count_if(units < 0) AS n_returns"),
                F.expr("sum(if(units < 0, -sales, 0)) AS refunded"),
                F.expr("avg(int(units < 0)) AS return_share"),
            )
        )

    task = Task(
        "StoreReturnsTask",
        TRANSACTIONS,
        _STORE_RETURNS,
        aggregate_store_returns,
        ("return_share",),
    )
    overrides = Workspace(spark, data_dir).overrides("prod")
    result = launch(spark, task, RETAIL_CONFIG, "prod", overrides, today=EXECUTION_DATE)
    return read_table(spark, result.table)


STORE_RETURNS_SQL = f"""
    SELECT store, count(*) AS n_lines, count(*) FILTER (units < 0) AS n_returns,
        sum(if(units < 0, -sales, 0))::DECIMAL(28, 2) AS refunded,
        avg((units < 0)::INT) AS return_share, DATE '2023-03-14' AS dt
    FROM {sql.VALID_LINES} GROUP BY store
"""


def weekly_scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every scheduled production run over the feed and return the output table."""
    config = Workspace(spark, data_dir).config()
    load_scheduled_runs(spark, config)
    return read_table(spark, config.table(MEASURES))


WEEKLY_SCHEDULED_LOAD_SQL = f"""
    WITH arrivals AS (
        SELECT *, timezone('America/Santiago', timezone('UTC', received_at)) AS local_time,
            date_trunc('week', local_time)::DATE + 1 AS tuesday
        FROM store_transactions WHERE sku IS NOT NULL)
    SELECT sum({sql.AMOUNT})::DOUBLE AS bar, sku AS foo,
        if(local_time <= tuesday + TIME '07:00:20', tuesday, tuesday + 7) AS dt
    FROM arrivals GROUP BY ALL
"""


def single_firing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load scheduled for 2023-04-04 against the history and return the table.

    DST ended in the schedule's time zone during the preceding week, so the interval is 169 hours.
    """
    workspace = Workspace(spark, data_dir)
    overrides = {**workspace.overrides("prod"), "execution_date": "2023-04-04"}
    table = workspace.output_holding(workspace.config())
    launch(spark, load_firing, RETAIL_CONFIG, "prod", overrides)
    return read_table(spark, table)


SINGLE_FIRING_LOAD_SQL = f"""
    WITH batch AS (
        SELECT sum({sql.AMOUNT})::DOUBLE AS bar, sku AS foo, DATE '2023-04-04' AS dt
        FROM store_transactions
        WHERE sku IS NOT NULL AND received_at > TIMESTAMP '2023-03-28 10:00:20'
            AND received_at <= TIMESTAMP '2023-04-04 11:00:20'
        GROUP BY sku)
    SELECT * FROM {sql.partition_overwrite_sql("measure_history", "batch")}
"""


def backfill_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history with year-to-date daily sales per SKU and return the table.

    The backfill is stopped after its first step and then resumed from the run log.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    table = workspace.output_holding(config)
    start_date = date(EXECUTION_DATE.year, 1, 1)
    end_date = EXECUTION_DATE
    backfill_sku_sales(spark, config, start_date, end_date, max_steps=1)
    backfill_sku_sales(spark, config, start_date, end_date)
    return read_table(spark, table)


BACKFILL_DATE_RANGE_SQL = f"""
    WITH batches AS (
        SELECT sum(sales)::DOUBLE AS bar, sku AS foo, sale_day AS dt FROM {sql.VALID_LINES}
        WHERE sale_day BETWEEN DATE '2023-01-01' AND DATE '2023-03-14' GROUP BY ALL)
    SELECT * FROM {sql.partition_overwrite_sql("measure_history", "batches")}
"""


def seed_run_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run release checks with `measure_rebuild` as seed and `measure_history` as expected rows."""
    workspace = Workspace(spark, data_dir)
    config = workspace.config_to_seed(execution_date=LATER_DATE)
    source = Layout("input", MEASURES.schema, MEASURES.partition_by)
    task = Task("ReleaseTask", source, MEASURES, lambda df, _: df, means=("bar",))
    seed = workspace.read("measure_rebuild")
    expected = workspace.read("measure_history")
    return check_release(task, config, seed, expected)


SEED_RUN_VERIFY_SQL = f"""
    WITH expected AS (SELECT bar, foo, DATE '2023-09-01' AS dt FROM measure_history),
    actual AS (SELECT bar, foo, DATE '2023-09-01' AS dt FROM measure_rebuild),
    checks(check_name, observed) AS (
        SELECT 'non_empty', count(*) FROM actual
        UNION ALL SELECT 'run_recorded', 1
        UNION ALL SELECT 'schema', 0
        UNION ALL SELECT 'row_count', count(*) - (SELECT count(*) FROM expected) FROM actual
        UNION ALL SELECT 'values', count(*) FROM {sql.unmatched_pairs_sql("expected", "actual")})
    SELECT *, if(check_name IN ('non_empty', 'run_recorded'), observed > 0, observed = 0) AS passed
    FROM checks
"""
