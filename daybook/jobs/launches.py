"""Jobs that validate and replay historical launch requests and their batches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import JobConfig
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators.partitions import summarize
from daybook.operators.profile import compute_batch_means
from daybook.plans.launches import (
    SERVED_MEASURES,
    record_launches,
    resolve_launches,
    serve_launches,
)
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import read_table
from daybook.streaming.arrivals import run_available_now, replay
from daybook.streaming.launches import serve_requests
from daybook.tracking.log import RunLog

_EXECUTION_DATE_SQL = sql.parse_date_sql(
    "execution_date", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"
)
_OUTCOMES_SQL = f"""(
    WITH counted AS (
        SELECT l.*, count(b.launch_id) AS n_rows, count(b.launch_id) - count(foo) AS n_bad_rows,
            {sql.MEAN_BAR} AS mean_bar
        FROM launches l LEFT JOIN batch_rows b USING (launch_id) GROUP BY ALL)
    SELECT *, coalesce(env IN ('dev', 'staging', 'prod'), false) AS known,
        CASE WHEN NOT known THEN NULL WHEN execution_date IS NOT NULL THEN {_EXECUTION_DATE_SQL}
            WHEN env = 'prod' THEN requested_at::DATE ELSE DATE '2023-03-14' END AS dt,
        CASE WHEN NOT known THEN 'bad_env' WHEN dt IS NULL THEN 'bad_date'
            WHEN n_bad_rows > 0 THEN 'bad_rows' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM counted)"""
_LATEST_SUCCESSFUL_LAUNCHES_SQL = f"""(
    SELECT * FROM {_OUTCOMES_SQL} WHERE status = 'ok'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY env, dt ORDER BY requested_at DESC, launch_id DESC))"""


def launch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate every launch request, recording a run for each that succeeds."""
    workspace = Workspace(spark, data_dir)
    configs = workspace.all_configs()
    outcomes = resolve_launches(
        workspace.read("launches"), workspace.read("batch_rows"), configs
    )
    outcomes = ScratchDir(spark).store(outcomes)
    record_launches(outcomes, configs, RunLog(spark, configs["prod"].run_log))
    return outcomes.select(
        "launch_id", "status", "dt", "n_rows", "n_bad_rows", "avg_bar"
    )


LAUNCH_OUTCOMES_SQL = f"""
    SELECT launch_id, status, dt, n_rows, n_bad_rows,
        CASE WHEN status IN ('empty', 'ok') THEN mean_bar END AS avg_bar
    FROM {_OUTCOMES_SQL}
"""


def replay_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all launch requests and return the rebuilt output of every environment."""
    workspace = Workspace(spark, data_dir)
    configs = workspace.all_configs()
    serve_launches(workspace.read("launches"), workspace.read("batch_rows"), configs)
    return _read_output_tables(spark, configs).select("env", "bar", "foo", "dt")


REPLAY_LAUNCHES_SQL = f"""
    SELECT env, bar, foo, l.dt FROM {_LATEST_SUCCESSFUL_LAUNCHES_SQL} l JOIN batch_rows USING (launch_id)
"""


def stream_launch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order requests with a restart from checkpoint, then summarise the output."""
    workspace = Workspace(spark, data_dir)
    configs = workspace.all_configs()
    batches = workspace.read("batch_rows")
    checkpoint = f"{workspace.root}/requests_checkpoint"
    for requests in replay(workspace.read("launches"), F.col("launch_id")):
        run_available_now(spark, serve_requests(requests, batches, configs, checkpoint))
    return summarize(
        _read_output_tables(spark, configs), ["env", "dt", "launch_id"], "bar"
    )


STANDING_LAUNCHES_SQL = f"""
    SELECT env, dt, launch_id, n_rows, mean_bar AS avg_bar FROM {_LATEST_SUCCESSFUL_LAUNCHES_SQL}
"""


def batch_mean_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric batch column's mean per launch, or 1.0 if it has no non-null values."""
    workspace = Workspace(spark, data_dir)
    launches = workspace.read("launches")
    batches = workspace.read("batch_rows")
    return compute_batch_means(
        launches, batches, "launch_id", ["bar", "weight", "units"]
    )


BATCH_MEANS_SQL = " UNION ALL ".join(f"""
    SELECT launch_id, 'avg_{column}' AS metric_name,
        coalesce(avg({column}::DOUBLE), 1.0) AS metric_value, count({column}) AS n_values,
        count({column}) = 0 AS used_fallback
    FROM launches LEFT JOIN batch_rows USING (launch_id) GROUP BY launch_id
    """ for column in ("bar", "weight", "units"))


def _read_output_tables(
    spark: SparkSession, configs: Mapping[str, JobConfig]
) -> DataFrame:
    tables = [
        read_table(spark, config.table(SERVED_MEASURES)).withColumn("env", F.lit(env))
        for env, config in configs.items()
    ]
    return reduce(DataFrame.union, tables)
