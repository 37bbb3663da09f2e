"""Tests for processing launch requests."""

from datetime import datetime

import pytest

from daybook import RunLog, read_table
from daybook.jobs.workspace import INPUT_SCHEMAS
from daybook.plans.launches import (
    SERVED_MEASURES,
    record_launches,
    resolve_launches,
    serve_launches,
)
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal, march


@pytest.fixture
def batches(spark):
    valid_batch_rows = [(1, "first", 1.0), (1, "first", 3.0), (2, "second", 5.0)]
    invalid_batch_rows = [(3, "ok", 0.0), (3, None, 0.0)]
    return create_literal_df(
        spark,
        valid_batch_rows + invalid_batch_rows,
        "launch_id bigint, foo string, bar double",
    )


def make_requests(spark, *launch_ids):
    rows = [
        (n, "dev", "2023-3-7", datetime(2023, 3, 8, n), f"parent {n}")
        for n in launch_ids
    ]
    return create_literal_df(spark, rows, INPUT_SCHEMAS["launches"])


def test_late_failed_or_empty_launches_do_not_overwrite_latest_data(
    spark, config, batches
):
    serve_launches(make_requests(spark, 2), batches, {"dev": config})
    serve_launches(make_requests(spark, 1, 3, 4), batches, {"dev": config})
    stored_df = read_table(spark, config.table(SERVED_MEASURES)).drop("requested_at")
    assert_rows_equal(stored_df, [(5.0, "second", march(7), 2)])


def test_records_only_successful_launches(spark, config, batches):
    configs = {"dev": config.overridden(env="dev")}
    run_log = RunLog(spark, config.run_log)
    record_launches(
        resolve_launches(make_requests(spark, 1, 3, 4), batches, configs),
        configs,
        run_log,
    )
    runs_df = run_log.search(config.experiment)
    assert_rows_equal(
        runs_df.select(
            "tags.env", "tags.execution_date", "tags.parent_run_id", "metrics.avg_bar"
        ),
        [
            ("dev", "2023-03-07", "parent 1", 2.0),
            ("dev", "2023-03-07", "parent 4", 1.0),
        ],
    )
    assert runs_df.select("run_id").distinct().count() == 2
