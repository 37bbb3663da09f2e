"""Tests that no task buffers a whole input split, which is far larger in memory than on disk."""

import pytest

from daybook import read_table
from daybook.jobs import feed, maintenance, streams
from daybook.retail.feed import FEED
from daybook.streaming.arrivals import run_available_now, read_file_stream
from daybook.streaming.feed import LANDED_LINES, land_lines
from tests.support import assert_rows_equal, session_settings, task_metrics

N_LINES = 20_000


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a single-split feed, returning its result and the most rows a task buffered."""
    # Synthetic sales lines: twelve arrival dates across three months, with one line in 100 void.
    spark.range(N_LINES, numPartitions=1).selectExpr(
        "id AS line_id",
        "string(id % 5) AS sku",
        "'S101' AS store",
        "'2.50' AS sales",
        "string(id % 100) AS units",
        "string(20230101 + id % 12) AS date",
        "make_timestamp_ntz(2023, 2 + id % 3, 1 + id % 4, 10, 0, 0) AS received_at",
    ).write.parquet(str(tmp_path / "store_transactions.parquet"))

    def run_with_metrics(job):
        small_task_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
        with session_settings(spark, small_task_conf), task_metrics(
            spark, tmp_path / "log"
        ) as tasks:
            result = job(spark, str(tmp_path))
        buffered_counts = [
            count_rows_written(task) if task["Peak Execution Memory"] else 0
            for task in tasks
        ]
        return result, max(buffered_counts)

    return run_with_metrics


def count_rows_written(task):
    shuffle_records = task["Shuffle Write Metrics"]["Shuffle Records Written"]
    return shuffle_records + task["Output Metrics"]["Records Written"]


def test_erasure_writes_partitions_without_buffering_input_split(spark, run):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        retained_df, max_buffered_rows = run(maintenance.erase_listed_lines)
    assert retained_df.count() == N_LINES - N_LINES // 100
    assert max_buffered_rows < N_LINES / 2


def test_daily_totals_do_not_buffer_input_split(run):
    totals_df, max_buffered_rows = run(streams.stream_daily_totals)
    assert sum(row.n_rows for row in totals_df.collect()) == N_LINES
    assert max_buffered_rows < N_LINES / 100


def test_ingestion_buffers_only_a_few_days_per_task(run):
    landed_df, max_buffered_rows = run(streams.stream_ingest_transactions)
    assert landed_df.count() == landed_df.distinct().count() == N_LINES
    assert max_buffered_rows < N_LINES / 2


def create_interleaved_feed(spark, data_dir, n_days, n_lines=N_LINES):
    """Write a single-split feed with interleaved arrival dates; return the expected landed rows."""
    # Synthetic sales lines, each sent twice.
    lines_df = spark.range(n_lines, numPartitions=1).selectExpr(
        "id DIV 2 AS line_id",
        "'314' AS sku",
        "'S101' AS store",
        "'2.50' AS sales",
        "'1' AS units",
        "'20230101' AS date",
        f"timestamp_ntz'2023-01-02 10:00' + make_dt_interval(id DIV 2 % {n_days}) AS received_at",
    )
    lines_df.write.parquet(str(data_dir / "store_transactions.parquet"))
    return lines_df.selectExpr("*", "date(received_at)")


@pytest.mark.parametrize("n_days", [1, 12])
def test_ingestion_avoids_sort_even_when_one_day_fills_split(spark, tmp_path, n_days):
    expected_df = create_interleaved_feed(spark, tmp_path, n_days)
    with task_metrics(spark, tmp_path / "log") as tasks:
        landed_df = streams.stream_ingest_transactions(spark, str(tmp_path))
    assert_rows_equal(landed_df, expected_df)
    assert len(landed_df.inputFiles()) == n_days
    assert (
        sum(
            count_rows_written(task)
            for task in tasks
            if task["Peak On Heap Execution Memory"]
        )
        == 0
    )


def test_ingestion_of_large_partition_avoids_sort_and_small_files(
    spark, config, tmp_path
):
    create_interleaved_feed(spark, tmp_path, n_days=1, n_lines=510_000)
    stream_df = read_file_stream(
        spark, str(tmp_path / "store_transactions.parquet"), FEED.schema
    )
    single_task_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}
    with session_settings(spark, single_task_conf), task_metrics(
        spark, tmp_path / "log"
    ) as tasks:
        run_available_now(spark, land_lines(stream_df, config))
    landed_df = read_table(spark, config.table(LANDED_LINES))
    assert landed_df.count() == 510_000
    assert len(landed_df.inputFiles()) == 1
    assert (
        sum(
            count_rows_written(task)
            for task in tasks
            if task["Peak On Heap Execution Memory"]
        )
        == 0
    )


def test_task_writes_more_partitions_than_open_file_limit(spark, tmp_path):
    expected_df = create_interleaved_feed(spark, tmp_path, 90)
    single_task_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8m"}
    with session_settings(spark, single_task_conf):
        landed_df = streams.stream_ingest_transactions(spark, str(tmp_path))
    assert_rows_equal(landed_df, expected_df)
    assert len(landed_df.inputFiles()) == 90


def test_arrival_monitor_buffers_aggregates_instead_of_rows(run):
    windows_df, max_buffered_rows = run(streams.stream_arrival_windows)
    assert sum(row.n_rows for row in windows_df.collect()) == 6 * N_LINES
    assert max_buffered_rows < N_LINES / 100


def test_upsert_partitions_feed_by_month_without_sorting(run):
    latest_df, max_buffered_rows = run(feed.upsert_line_versions)
    assert latest_df.count() == N_LINES
    assert max_buffered_rows < N_LINES / 2
