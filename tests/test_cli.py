"""Test the command-line interface."""

import uuid

import pytest

from daybook import MEASURES, Task
from daybook.cli import main
from daybook.retail.feed import TRANSACTIONS
from daybook.sources.sinks import write_folder
from tests.support import assert_rows_equal, march, measures, run_sql

COUNT_LINES = Task(
    "CountLines",
    TRANSACTIONS,
    MEASURES,
    lambda df, config: df.selectExpr(
        "double(count(*)) AS bar", f"'{config.get('label')}' AS foo"
    ),
)


@pytest.fixture
def suffix():
    return uuid.uuid4().hex


@pytest.fixture
def daybook(spark, tmp_path, suffix):
    isolation_args = [
        "--set",
        f"root={tmp_path}",
        "--set",
        f"database={{env}}_{suffix}",
    ]
    return lambda *arguments: main([*arguments, *isolation_args])


def test_seed_launch_and_list_runs(spark, daybook, suffix, odd_data, tmp_path, capsys):
    assert (
        daybook("seed", f"{odd_data}/store_transactions.parquet", "--env", "dev") == 0
    )
    assert daybook("launch", "--env", "dev") == 0
    custom_task_args = [
        "tests.test_cli:COUNT_LINES",
        "--set",
        "label=mine",
        "--execution-date",
        "2023-3-1",
    ]
    assert daybook("launch", *custom_task_args, "--env", "dev") == 0
    assert daybook("backfill", "2023-03-06", "2023-03-07", "--env", "dev") == 0
    assert daybook("runs", "--env", "dev") == 0

    seeded_rows_query = (
        "FROM store_transactions WHERE sku = '314' AND date IS DISTINCT FROM ''"
    )
    n_lines = run_sql(odd_data, seeded_rows_query).num_rows
    output_df = spark.table(f"dev_{suffix}.sample_data")
    assert_rows_equal(
        output_df.groupBy("dt").count(),
        [(march(1), 1), (march(7), 1), (march(14), n_lines)],
    )
    assert_rows_equal(
        output_df.filter("foo = 'mine'"), [(float(n_lines), "mine", march(1))]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"dev", "run_log"}
    stdout = capsys.readouterr().out
    assert list(map(stdout.count, ("SampleTask", "CountLines", "BackfillTask"))) == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ["--env", "qa"],
        ["--env", "dev", "--execution-date", "2023-02-30"],
        ["--env", "dev", "--set", "no_value"],
        ["no.such:task", "--env", "dev"],
    ],
)
def test_invalid_launch_arguments_fail_before_writing(
    daybook, tmp_path, capsys, arguments
):
    assert daybook("launch", *arguments) == 1
    assert "daybook: " in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_publish_compact_archive_and_compare(spark, daybook, suffix, tmp_path):
    staging_path = str(tmp_path / "staging" / "sample_data")
    write_folder(measures(spark, (1.0, "a", march(1))), staging_path, ["dt"])
    assert daybook("publish") == 0
    assert daybook("launch", "compact", "--env", "prod") == 0
    assert (
        daybook("launch", "archive", "--env", "prod", "--execution-date", "2023-9-1")
        == 0
    )
    assert spark.table(f"prod_{suffix}.sample_data").isEmpty()
    assert main(["compare", staging_path, str(tmp_path / "prod" / "archive")]) == 0


def test_comparing_different_tables_fails(spark, odd_data, capsys):
    table_paths = [
        f"{odd_data}/measure_{name}.parquet" for name in ("history", "rebuild")
    ]
    assert main(["compare", *table_paths]) == 1
    assert "row_count_mismatch" in capsys.readouterr().err


def test_builtin_job_writes_output(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(["job", "profiles.column_profile", odd_data, "--output", output_path]) == 0
    )
    assert spark.read.parquet(output_path).count() == 5
