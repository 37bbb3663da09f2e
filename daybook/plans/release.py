"""Release validation before scheduling: seed the input, run the task and compare its output."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.operators.compare import Tolerance, count_differences
from daybook.operators.conform import DATE_COLUMN, with_execution_date
from daybook.plans.load import Task
from daybook.plans.provision import ensure_databases, seed_table
from daybook.sources.local import create_literal_df
from daybook.sources.tables import read_location
from daybook.tracking.log import read_recorded_runs


def check_release(
    task: Task,
    config: JobConfig,
    seed_df: DataFrame,
    expected_df: DataFrame,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Run a task on seeded input and validate its output. Failed checks are reported, not raised.

    If the output has an execution date column, it is added to the expected rows too.
    Returns `check_name`, `observed` and `passed` for five checks:

        non_empty      output row count; passes above 0
        run_recorded   runs in the experiment; passes above 0
        schema         column positions that differ in name or type; passes at 0
        row_count      actual minus expected row count; passes at 0
        values         row pairs outside the tolerance plus unmatched rows; passes at 0
    """
    spark = seed_df.sparkSession
    ensure_databases(spark, config)
    seed_table(seed_df, config.table(task.source))
    table = task(spark, config).table
    actual_df = read_location(spark, table.path, table.schema)
    if DATE_COLUMN in table.schema.names:
        expected_df = with_execution_date(expected_df, config.execution_date)

    n_schema_diffs = sum(
        left != right
        for left, right in zip_longest(expected_df.dtypes, actual_df.dtypes)
    )
    n_actual, n_expected, n_runs, n_value_diffs = run_together(
        spark,
        [
            actual_df.count,
            expected_df.count,
            lambda: read_recorded_runs(spark, config).count(),
            lambda: (
                None
                if n_schema_diffs
                else count_differences(expected_df, actual_df, tolerance)
            ),
        ],
    )
    if n_value_diffs is None:
        # The schemas differ, so every row counts as unmatched.
        n_value_diffs = n_actual + n_expected
    check_results = [
        ("non_empty", n_actual, n_actual > 0),
        ("run_recorded", n_runs, n_runs > 0),
        ("schema", n_schema_diffs, n_schema_diffs == 0),
        ("row_count", n_actual - n_expected, n_actual == n_expected),
        ("values", n_value_diffs, n_value_diffs == 0),
    ]
    return create_literal_df(
        spark, check_results, "check_name string, observed bigint, passed boolean"
    )
