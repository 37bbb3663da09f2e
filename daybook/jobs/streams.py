"""Streaming jobs that run against a replay of the stored feed.

Each job replays the feed in three batches, with days arriving out of order. The query is stopped
and restarted before the last batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.config import JobConfig
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.sources.tables import Layout, read_table
from daybook.streaming import feed
from daybook.streaming.arrivals import run_available_now, replay


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed row exactly once, partitioned by arrival date."""
    return _run_stream(spark, data_dir, feed.LANDED_LINES, feed.land_lines)


LANDED_LINES_SQL = "SELECT *, received_at::DATE AS dt FROM store_transactions"


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily SKU totals and quarantine invalid rows."""
    return _run_stream(
        spark, data_dir, feed.DAILY_SKU_TOTALS, feed.keep_daily_totals
    ).drop("piece")


DAILY_SKU_TOTALS_SQL = f"""
    SELECT sale_day, sku, {sql.TOTALS}, max(received_at) AS last_received_at
    FROM {sql.VALID_LINES} GROUP BY ALL
"""


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream so that each version of a transaction line is emitted once."""
    return _run_stream(
        spark, data_dir, feed.LINE_VERSIONS, feed.pass_first_arrivals
    ).drop("piece")


LINE_VERSIONS_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM store_transactions"


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the feed's row count and invalid row rate over six-hour sliding windows."""
    windows_df = _run_stream(
        spark, data_dir, feed.ARRIVAL_WINDOWS, feed.monitor_arrivals
    )
    return windows_df.drop(*feed.ARRIVAL_WINDOWS.partition_by)


ARRIVAL_WINDOWS_SQL = f"""
    WITH arrivals AS (
        SELECT received_at, false AS valid FROM store_transactions
        UNION ALL SELECT received_at, true FROM {sql.VALID_LINES})
    SELECT date_trunc('hour', received_at) - to_hours(back) AS window_start,
        count(*) FILTER (NOT valid) AS n_rows, n_rows - count(*) FILTER (valid) AS n_invalid,
        n_invalid / n_rows AS invalid_share
    FROM (SELECT *, unnest(range(6)) AS back FROM arrivals) GROUP BY 1
"""


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    output_layout: Layout,
    build_writer: Callable[[DataFrame, JobConfig], DataStreamWriter],
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    for stream_df in replay(
        workspace.read("store_transactions"), F.to_date("received_at")
    ):
        run_available_now(spark, build_writer(stream_df, config))
    return read_table(spark, config.table(output_layout))
