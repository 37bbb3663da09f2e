"""Test that archiving never loses or duplicates rows, despite failures or late-arriving data."""

from dataclasses import replace
from pathlib import Path

import pytest

from daybook import (
    MEASURES,
    TableError,
    overwrite_partitions,
    read_location,
    read_table,
)
from daybook.plans import archive as archiving
from daybook.sources.sinks import append_rows
from tests.support import assert_rows_equal, list_data_files, march, measures

ROWS = [
    (1.0, "a", march(1)),
    (1.0, "a", march(1)),
    (2.0, "b", march(2)),
    (3.0, "c", march(3)),
]
LATE_ROW = (9.0, "late", march(1))


@pytest.fixture
def archived(spark, config, table):
    """Seed the live table (two files in its first partition) and return an uncreated archive."""
    append_rows(measures(spark, ROWS[0]), table)
    append_rows(measures(spark, *ROWS[1:]), table)
    return config.table(replace(MEASURES, role="archive"))


@pytest.fixture
def archive(spark, table, archived):
    return lambda *options: archiving.archive(
        spark, table, archived, march(3), *options
    )


@pytest.fixture
def stop_in(archive, monkeypatch):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    def run_with_failure(step, *options):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(archiving, step, raise_connection_error)
            archive(*options)

    return run_with_failure


def test_archiving_old_partitions_is_idempotent(spark, table, archived, archive):
    assert archive() == [march(1), march(2)]
    assert archive() == []
    assert_rows_equal(read_location(spark, table.path, table.schema), ROWS[3:])
    assert_rows_equal(read_table(spark, archived), ROWS[:3])


@pytest.mark.parametrize(
    "new_row, choice, expected",
    [(LATE_ROW, "merge", [*ROWS[:3], LATE_ROW]), (ROWS[0], "replace", ROWS[1:3])],
)
def test_late_rows_in_archived_partition_require_merge_or_replace(
    spark, table, archived, archive, new_row, choice, expected
):
    archive()
    append_rows(measures(spark, new_row), table)
    with pytest.raises(TableError, match="2023-03-01"):
        archive()
    assert_rows_equal(read_table(spark, table), [new_row, ROWS[3]])
    archive(choice)
    assert_rows_equal(read_table(spark, table), ROWS[3:])
    assert_rows_equal(read_table(spark, archived), expected)


def test_recovers_from_drop_and_merge_failures_without_loss_or_duplicates(
    spark, table, archived, archive, stop_in
):
    stop_in("drop_partitions")
    partition_dir = Path(table.path, "dt=2023-03-01")
    (partition_dir / list_data_files(partition_dir).pop()).unlink()
    append_rows(measures(spark, LATE_ROW), table)
    stop_in("overwrite_partitions", "merge")
    stop_in("drop_partitions", "merge")
    archive()
    assert_rows_equal(read_table(spark, table), ROWS[3:])
    assert_rows_equal(read_table(spark, archived), [*ROWS[:3], LATE_ROW])


def test_source_rows_are_not_deleted_unless_archived(
    spark, table, archived, monkeypatch
):
    def lossy_overwrite(df, target, **options):
        return overwrite_partitions(df.distinct(), target, **options)

    monkeypatch.setattr(archiving, "overwrite_partitions", lossy_overwrite)
    for target in (archived, replace(archived, path=table.path)):
        with pytest.raises(TableError):
            archiving.archive(spark, table, target, before=march(3))
    assert_rows_equal(read_table(spark, table), ROWS)
