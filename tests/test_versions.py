"""Tests for rollback and time travel on versioned tables."""

import pytest

from daybook import (
    RejectedBatchError,
    TableError,
    read_location,
    read_table,
    replace_table,
)
from daybook.plans import versions
from daybook.plans.versions import VersionedTable
from tests.support import assert_rows_equal, list_data_files, march, measures

INITIAL_ROWS = [(1.0, "a", march(1)), (1.0, "a", march(1)), (9.0, "z", march(9))]
GOOD_ROWS = [(2.0, "b", march(1))]
BAD_ROWS = [(3.0, "c", march(1)), (4.0, "d", march(2))]


@pytest.fixture
def versioned(spark, table):
    replace_table(measures(spark, *INITIAL_ROWS), table)
    return VersionedTable(spark, table)


def test_rollback_creates_new_version_and_preserves_history(spark, table, versioned):
    original_files = list_data_files(f"{table.path}/dt=2023-03-09")
    version_numbers = [
        versioned.load(measures(spark, *batch)) for batch in (GOOD_ROWS, [], BAD_ROWS)
    ]
    assert [*version_numbers, versioned.roll_back(1)] == [1, 2, 3, 4]
    assert_rows_equal(read_table(spark, table), [*GOOD_ROWS, INITIAL_ROWS[2]])
    assert_rows_equal(read_location(spark, table.path), [*GOOD_ROWS, INITIAL_ROWS[2]])

    versioned.roll_back(3)
    for version, rows in enumerate(
        [INITIAL_ROWS[:2], GOOD_ROWS, GOOD_ROWS, BAD_ROWS, GOOD_ROWS, BAD_ROWS]
    ):
        assert_rows_equal(versioned.read(version), [*rows, INITIAL_ROWS[2]])
    assert list_data_files(f"{table.path}/dt=2023-03-09") == original_files


def test_rejected_and_interrupted_loads_do_not_lose_data(spark, versioned, monkeypatch):
    def fail_after_partial_write(df, table, partitions):
        versions.overwrite_partitions(df.filter("dt = '2023-03-02'"), table)
        raise ConnectionError

    with pytest.raises(RejectedBatchError):
        versioned.load(measures(spark, (1.0, None, march(1))))
    with pytest.raises(TableError, match="versions 0 to 0"):
        versioned.read(1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(versions, "rewrite_partitions", fail_after_partial_write)
        versioned.load(measures(spark, *BAD_ROWS))
    assert_rows_equal(versioned.read(versioned.roll_back(0)), INITIAL_ROWS)
