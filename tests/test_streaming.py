"""Tests that streams write each micro-batch exactly once across replays and restarts."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from daybook import read_location, read_table
from daybook.plans.maintenance import compact
from daybook.retail.feed import FEED
from daybook.sources import files
from daybook.sources.local import create_literal_df
from daybook.sources.sinks import append_idempotent
from daybook.streaming import feed, launches
from daybook.streaming.arrivals import run_available_now, read_file_stream
from daybook.streaming.sinks import get_checkpoint_location
from tests.support import (
    assert_rows_equal,
    list_data_files,
    march,
    measures,
    get_query_plan,
)


def line(
    line_id, sale_date="20230301", sales="2.50", received=datetime(2023, 3, 2, 10)
):
    return line_id, "314", "S101", sales, "1", sale_date, received


@pytest.fixture
def deliver(spark, config, tmp_path):
    """Return a helper that lands lines as one micro-batch and runs a stream until it catches up."""

    def run_batch(lines, build_stream):
        landing_dir = str(tmp_path / "landing")
        create_literal_df(spark, lines, FEED.schema).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        run_available_now(
            spark,
            build_stream(read_file_stream(spark, landing_dir, FEED.schema), config),
        )

    return run_batch


def stored(spark, config, layout):
    return read_table(spark, config.table(layout))


def simulate_uncommitted_first_batch(config, layout):
    """Simulate a crash between writing the first micro-batch and committing its checkpoint."""
    for file in Path(get_checkpoint_location(config.table(layout)), "commits").glob(
        "*0*"
    ):
        file.unlink()


def test_landed_rows_are_preserved_across_batch_replay_and_compaction(
    spark, config, deliver
):
    table = config.table(feed.LANDED_LINES)
    late_line = line(2, "", received=datetime(2023, 3, 1))
    deliver([line(1), line(1)], feed.land_lines)
    assert stored(spark, config, feed.LANDED_LINES).count() == 2
    simulate_uncommitted_first_batch(config, feed.LANDED_LINES)
    deliver([late_line, line(1)], feed.land_lines)
    assert stored(spark, config, feed.LANDED_LINES).count() == 4
    assert_rows_equal(compact(spark, table), [(march(1), 1, 1), (march(2), 2, 1)])
    deliver([late_line], feed.land_lines)
    expected = [(*line(1), march(2))] * 3 + [(*late_line, march(1))] * 2
    assert_rows_equal(stored(spark, config, feed.LANDED_LINES), expected)
    assert_rows_equal(read_location(spark, table.path), expected)


def test_retrying_interrupted_append_is_idempotent(spark, table, tmp_path, monkeypatch):
    def fail_move(*_):
        raise ConnectionError

    rows = [(1.0, "a", march(1)), (2.0, "b", march(2))]
    commit_path = str(tmp_path / "receipt")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move_into", fail_move)
        append_idempotent(measures(spark, *rows).repartition(2), table, commit_path)
    assert_rows_equal(read_table(spark, table), [])
    for _ in range(2):
        append_idempotent(measures(spark, *rows), table, commit_path)
        assert_rows_equal(read_table(spark, table), rows)


def test_requested_batch_filter_is_pushed_down(spark, odd_data, monkeypatch):
    batches_df = spark.read.parquet(f"{odd_data}/batch_rows.parquet")
    requests_df = create_literal_df(spark, [(1,), (3,)], "launch_id bigint")
    in_list_df = launches.filter_requested_batches(requests_df, batches_df)
    monkeypatch.setattr(launches, "_MAX_LISTED_IDS", 1)
    joined_df = launches.filter_requested_batches(requests_df, batches_df)
    assert "In(launch_id, [1,3])" in get_query_plan(in_list_df)
    assert "LessThanOrEqual(launch_id,3)" in get_query_plan(joined_df)
    assert_rows_equal(joined_df, in_list_df)


def test_stream_resumes_with_new_catalog(spark, config, deliver):
    deliver([line(1)], feed.land_lines)
    spark.sql(f"DROP TABLE {config.table(feed.LANDED_LINES).sql_name}")
    deliver([line(2)], feed.land_lines)
    landed_df = stored(spark, config, feed.LANDED_LINES)
    assert_rows_equal(landed_df, [(*line(1), march(2)), (*line(2), march(2))])


def test_totals_include_late_rows_without_double_counting_replays(
    spark, config, deliver
):
    build_stream = feed.keep_daily_totals
    future_ts = datetime(2099, 12, 31)
    deliver(
        [line(1), line(2, "20991231", received=future_ts), line(3, sales="N/A")],
        build_stream,
    )
    untouched_partition = (
        f"{config.table(feed.DAILY_SKU_TOTALS).path}/sale_day=2099-12-31"
    )
    original_files = list_data_files(untouched_partition)
    simulate_uncommitted_first_batch(config, feed.DAILY_SKU_TOTALS)
    deliver([], build_stream)
    deliver([line(4, received=datetime(2023, 3, 1))], build_stream)
    assert_rows_equal(
        stored(spark, config, feed.DAILY_SKU_TOTALS).drop("piece"),
        [
            (march(1), "314", 2, Decimal("5.00"), 2, datetime(2023, 3, 2, 10)),
            (date(2099, 12, 31), "314", 1, Decimal("2.50"), 1, future_ts),
        ],
    )
    assert_rows_equal(
        stored(spark, config, feed.STREAM_QUARANTINE),
        [(*line(3, sales="N/A"), "sales")],
    )
    assert list_data_files(untouched_partition) == original_files


def test_drops_duplicates_but_keeps_corrections_after_restart(spark, config, deliver):
    deliver([line(1), line(1), line(2, None)], feed.pass_first_arrivals)
    simulate_uncommitted_first_batch(config, feed.LINE_VERSIONS)
    resent_line = line(1, received=datetime(2030, 1, 1))
    deliver([resent_line, line(2, None), line(2, "")], feed.pass_first_arrivals)
    expected = [(*line(1)[:-1], 0), (*line(2, None)[:-1], 0), (*line(2, "")[:-1], 1)]
    assert_rows_equal(stored(spark, config, feed.LINE_VERSIONS), expected)


def test_deduplicates_against_target_table_without_state_store(spark, config, deliver):
    table = config.table(feed.LINE_VERSIONS)
    lines = [line(1), line(2, None)]
    deliver(lines, feed.pass_first_arrivals)
    spark.sql(f"DROP TABLE {table.sql_name}")
    for batch in (lines, [], [line(1), line(1, sales="3")]):
        deliver(batch, feed.pass_first_arrivals)
    expected = [
        (*line(1)[:-1], 0),
        (*line(2, None)[:-1], 0),
        (*line(1, sales="3")[:-1], 3),
    ]
    assert_rows_equal(stored(spark, config, feed.LINE_VERSIONS), expected)
    assert not Path(get_checkpoint_location(table), "state").exists()


def test_window_metrics_are_published_after_each_batch(spark, config, deliver):
    def get_window_metrics():
        windows = stored(spark, config, feed.ARRIVAL_WINDOWS).collect()
        return {
            row.window_start.hour: (row.n_rows, row.invalid_share) for row in windows
        }

    deliver([line(1)], feed.monitor_arrivals)
    assert get_window_metrics() == dict.fromkeys(range(5, 11), (1, 0.0))
    deliver(
        [line(2, None, received=datetime(2023, 3, 2, 9, 59))], feed.monitor_arrivals
    )
    assert get_window_metrics() == {
        4: (1, 1.0),
        **dict.fromkeys(range(5, 10), (2, 0.5)),
        10: (1, 0.0),
    }
