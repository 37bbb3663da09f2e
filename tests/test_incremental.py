"""Tests for incremental recomputation, merges and deletes."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import Layout, read_location, read_table
from daybook.plans import incremental
from daybook.plans.incremental import (
    delete_by_keys,
    merge_latest,
    recompute_affected_partitions,
    upsert_rows,
)
from daybook.sources import sinks
from daybook.sources.local import create_literal_df
from tests.support import (
    assert_rows_equal,
    list_data_files,
    march,
    get_query_plan,
    list_scratch_dirs,
)

TOTALS = Layout(
    "totals", StructType().add("day", "date", False).add("total", "long"), ("day",)
)
FINAL_TOTALS = [(march(1), 1), (march(2), 6), (march(3), 8)]
VERSIONS = Layout(
    "versions",
    StructType()
    .add("id", "long", False)
    .add("version", "integer")
    .add("day", "date", False),
    ("day",),
)


def stop(*_):
    raise ConnectionError


@pytest.fixture
def update(spark, config):
    """Return a function that recomputes totals for three days; day 2 has a late-arriving row."""
    deliveries = [(1, 1, 1), (2, 2, 2), (2, 4, 5), (3, 8, 6)]
    rows = [
        (march(day), n, datetime(2023, 3, arrival_day))
        for day, n, arrival_day in deliveries
    ]
    lines_df = create_literal_df(
        spark, rows, "day date, n bigint, received_at timestamp_ntz"
    )

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("total"))

    return lambda until=None: sorted(
        recompute_affected_partitions(lines_df, config, TOTALS, sum_by_day, until=until)
    )


def test_recomputes_only_partitions_with_new_rows(spark, config, update):
    table = config.table(TOTALS)
    assert update(until=datetime(2023, 3, 5)) == [march(1), march(2)]
    assert_rows_equal(read_table(spark, table), [(march(1), 1), (march(2), 2)])
    unaffected_files = list_data_files(f"{table.path}/day=2023-03-01")
    assert update() == [march(2), march(3)]
    assert update() == update(until=datetime(2023, 3, 2)) == []
    assert list_data_files(f"{table.path}/day=2023-03-01") == unaffected_files
    assert_rows_equal(read_table(spark, table), FINAL_TOTALS)


def test_retry_after_failure_to_record_run_does_not_double_count(
    spark, config, update, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(incremental, "record_run", stop)
        update()
    update()
    assert_rows_equal(read_table(spark, config.table(TOTALS)), FINAL_TOTALS)


def merge(spark, table, *versions):
    rows = [(key, version, march(day)) for key, version, day in versions]
    return merge_latest(
        create_literal_df(spark, rows, VERSIONS.schema), table, "id", ["version"]
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merge_is_idempotent_and_order_independent(spark, config, order):
    table = config.table(VERSIONS)
    batches = [
        [(1, 1, 1), (2, 5, 2), (3, 1, 2)],
        [(1, 2, 3), (1, 2, 3), (2, 4, 4), (3, 1, 3)],
    ]
    for index in order:
        merge(spark, table, *batches[index])
    expected = [(1, 2, march(3)), (2, 5, march(2)), (3, 1, march(3))]
    assert_rows_equal(read_table(spark, table), expected)
    assert_rows_equal(read_location(spark, table.path, table.schema), expected)


@pytest.mark.parametrize(
    ("stored", "arriving", "winner"),
    [
        ((4, 2), (5, 1), (5, 1)),
        ((5, 2), (5, 1), (5, 2)),
        ((6, 2), (5, 1), (6, 2)),
        ((None, 2), (5, 1), (5, 1)),
        ((4, 2), (None, 1), (4, 2)),
    ],
)
def test_merge_keeps_latest_of_stored_and_incoming_versions(
    spark, config, stored, arriving, winner
):
    table = config.table(VERSIONS)
    merge(spark, table, (1, *stored))
    batch = [(1, *arriving), (1, *arriving), (2, 9, 1), (3, 9, 2)]
    assert merge(spark, table, *batch) == {march(1), march(2)}
    assert merge(spark, table) == set()
    expected = [(1, winner[0], march(winner[1])), (2, 9, march(1)), (3, 9, march(2))]
    assert_rows_equal(read_table(spark, table), expected)


def test_merge_rewrites_null_partition_only_if_it_contains_matching_key(spark, config):
    schema = (
        StructType()
        .add("id", "long", False)
        .add("version", "integer")
        .add("day", "date")
    )
    table = config.table(Layout("undated", schema, ("day",)))

    def merge_rows(*rows):
        return merge_latest(
            create_literal_df(spark, rows, schema), table, "id", ["version"]
        )

    merge_rows((1, 1, None), (2, 1, None), (3, 1, march(1)))
    assert merge_rows((3, 2, march(1))) == {march(1)}
    assert merge_rows((1, 2, march(1))) == {None, march(1)}
    assert_rows_equal(
        read_table(spark, table), [(1, 2, march(1)), (2, 1, None), (3, 2, march(1))]
    )


def test_partition_values_are_compared_in_their_declared_type(spark, config):
    schema = StructType().add("id", "long", False).add("shelf", "string", False)
    table = config.table(Layout("shelves", schema, ("shelf",)))
    int_partition_df = create_literal_df(spark, [(1, 7)], "id int, shelf int")
    assert merge_latest(int_partition_df, table, "id", []) == {"7"}
    assert upsert_rows(spark, int_partition_df, table, ["id"]) == {"7"}
    assert_rows_equal(read_table(spark, table), [(1, "7")])


def test_merge_skips_unaffected_partitions_and_recovers_on_retry(
    spark, config, monkeypatch
):
    table = config.table(VERSIONS)
    merge(spark, table, (1, 1, 1), (2, 1, 9))
    unaffected_files = list_data_files(f"{table.path}/day=2023-03-09")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sinks, "drop_partitions", stop)
        merge(spark, table, (1, 2, 2))
    assert merge(spark, table, (1, 2, 2)) == {march(1), march(2)}
    assert_rows_equal(read_table(spark, table), [(1, 2, march(2)), (2, 1, march(9))])
    assert list_data_files(f"{table.path}/day=2023-03-09") == unaffected_files


@pytest.mark.parametrize(
    ("few_rows", "n_words"), [(1000, 1 << 20), (0, 1 << 20), (0, 1)]
)
def test_unseen_rows_is_exact_despite_bitmap_collisions(
    spark, tmp_path, monkeypatch, few_rows, n_words
):
    monkeypatch.setattr(incremental, "_FEW_ROWS", few_rows)
    monkeypatch.setattr(incremental, "_MARK_WORDS", n_words)
    schema = "id bigint, note string"
    path = str(tmp_path / "seen")
    seen_rows = [
        (-500, "a"),
        (1, "a"),
        (2, None),
        (3, None),
        (4, "a"),
        (4, "b"),
        (299, "a"),
    ]
    incoming_rows = [
        (-7, "a"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, ""),
        (5, None),
        (5, None),
    ]
    incoming_rows += [(key, "a") for key in range(100, 300)]
    create_literal_df(spark, seen_rows, schema).write.parquet(path)
    incoming_df = create_literal_df(spark, incoming_rows, schema)
    seen_df = spark.read.parquet(path)
    unseen_df = incremental.unseen_rows(incoming_df, seen_df, "id")
    assert "GreaterThanOrEqual(id,-7)" in get_query_plan(unseen_df)
    assert_rows_equal(unseen_df, set(incoming_rows) - set(seen_rows))


def test_delete_by_keys_leaves_no_copies_and_recovers_on_retry(
    spark, config, monkeypatch
):
    table = config.table(VERSIONS)
    merge(spark, table, (1, 1, 1), (2, 1, 2), (3, 1, 2), (4, 1, 9))
    unaffected_files = list_data_files(f"{table.path}/day=2023-03-09")
    scratch_dirs = list_scratch_dirs(spark)
    keys_df = create_literal_df(spark, [(1,), (2,), (2,), (77,), (None,)], "id bigint")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(sinks, "drop_partitions", stop)
        delete_by_keys(keys_df, table, "id")
    assert delete_by_keys(keys_df, table, "id") == {march(1)}
    assert (
        delete_by_keys(keys_df, table, "id")
        == delete_by_keys(keys_df.limit(0), table, "id")
        == set()
    )

    for df in (read_table(spark, table), read_location(spark, table.path)):
        assert_rows_equal(df, [(3, 1, march(2)), (4, 1, march(9))])
    assert list_data_files(f"{table.path}/day=2023-03-09") == unaffected_files
    assert len(list(Path(config.location).rglob("*.parquet"))) == 2
    assert list_scratch_dirs(spark) == scratch_dirs
