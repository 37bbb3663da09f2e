"""Tests for table registration, partition overwrites, schema evolution and table replacement."""

import os
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import (
    MEASURES,
    ConfigError,
    Layout,
    RejectedBatchError,
    SchemaError,
    TableError,
    overwrite_partitions,
    read_location,
    read_table,
    replace_table,
)
from daybook.plans.maintenance import compact
from daybook.plans.provision import ensure_databases, seed_table
from daybook.sources.catalog import register_table
from daybook.sources.files import STAGING_PREFIX
from daybook.sources.folder_names import encode_partition_value
from daybook.sources.local import create_literal_df
from daybook.sources.sinks import (
    append_rows,
    drop_partitions,
    overwrite_partition,
    write_folder,
)
from tests.support import (
    assert_rows_equal,
    list_data_files,
    march,
    measures,
    get_query_plan,
    session_settings,
)

EXISTING_ROWS = [(1.0, "a", march(1)), (2.0, "b", march(1)), (3.0, "c", march(2))]
EXTENDED_SCHEMA = StructType(list(MEASURES.schema)).add("note", "string")
STRING_PARTITIONED_LAYOUT = Layout(
    "by_text", StructType().add("part", "string").add("n", "integer"), ("part",)
)


def assert_table_rows(spark, table, expected):
    """Assert that reading the table by name and by path both return exactly the expected rows."""
    assert_rows_equal(read_table(spark, table), expected)
    assert_rows_equal(read_location(spark, table.path, table.schema), expected)


def drop_from_catalog(spark, table):
    """Drop the table's catalog entry to simulate a new session without a persistent metastore."""
    spark.sql(f"DROP TABLE {table.sql_name}")


@pytest.fixture
def loaded(spark, table):
    overwrite_partitions(measures(spark, *EXISTING_ROWS), table)
    return table


def test_overwrite_replaces_only_partitions_in_batch(spark, loaded):
    assert_table_rows(spark, loaded, EXISTING_ROWS)
    batch = [(9.0, "z", march(1)), (8.0, "y", date(1582, 10, 10))]
    result = overwrite_partitions(
        measures(spark, *batch), loaded, metrics={"top": F.max("bar")}
    )
    assert (result.n_rows, result.metrics) == (2, {"top": 9.0})
    assert sorted(result.partitions) == [(date(1582, 10, 10),), (march(1),)]
    assert_table_rows(spark, loaded, [*batch, EXISTING_ROWS[2]])


@settings(max_examples=6)
@given(st.lists(st.lists(st.integers(1, 3), max_size=4), min_size=2, max_size=4))
def test_each_partition_contains_its_latest_non_empty_batch(spark, config, loads):
    table = config.table(replace(MEASURES, role=f"t{uuid.uuid4().hex}"))
    expected = {}
    for batch_id, days in enumerate(loads):
        batch = [(float(batch_id), "a", march(day)) for day in days]
        overwrite_partitions(measures(spark, *batch), table)
        expected.update(
            {day: [row for row in batch if row[2] == march(day)] for day in days}
        )
    assert_table_rows(spark, table, [row for rows in expected.values() for row in rows])


def test_rejected_batch_leaves_data_and_schema_unchanged(spark, loaded):
    original_files = list_data_files(loaded.path)
    batch_df = measures(spark, (9.0, "z", march(1)), (9.0, None, march(2)))
    batch_df = batch_df.withColumn("note", F.lit(""))
    with pytest.raises(RejectedBatchError, match="foo"):
        overwrite_partitions(
            batch_df, replace(loaded, schema=EXTENDED_SCHEMA), spread=False
        )
    assert list_data_files(loaded.path) == original_files
    assert_table_rows(spark, loaded, EXISTING_ROWS)


def test_failed_first_write_leaves_no_partial_data(spark, table):
    with pytest.raises(RejectedBatchError):
        overwrite_partitions(
            measures(spark, *EXISTING_ROWS, (0.0, None, march(3))), table, spread=False
        )
    assert_rows_equal(read_table(spark, table), [])
    overwrite_partition(measures(spark, EXISTING_ROWS[0]), table, (march(9),))
    assert_table_rows(spark, table, [(1.0, "a", march(9))])


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "double(id) AS bar",
        "md5(string(id)) AS foo",
        "DATE '2023-03-01' + int(id < 10) AS dt",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        overwrite_partitions(skewed_df, table)
    assert len(list_data_files(f"{table.path}/dt=2023-03-01")) >= 4
    assert len(list_data_files(f"{table.path}/dt=2023-03-02")) == 1


def test_append_preserves_existing_rows(spark, loaded):
    append_rows(measures(spark, *EXISTING_ROWS), loaded)
    assert_table_rows(spark, loaded, EXISTING_ROWS * 2)


def test_schema_evolution_adds_columns_and_never_drops_them(spark, loaded):
    original_files = list_data_files(loaded.path)
    extended_table = replace(loaded, schema=EXTENDED_SCHEMA)
    extended_df = measures(spark, (4.0, "d", march(3))).withColumn("note", F.lit("n"))
    overwrite_partitions(extended_df, extended_table)
    drop_from_catalog(spark, loaded)
    overwrite_partitions(measures(spark, (5.0, "e", march(4))), loaded)
    assert original_files <= list_data_files(loaded.path)
    expected = [
        *(row + (None,) for row in EXISTING_ROWS),
        (4.0, "d", march(3), "n"),
        (5.0, "e", march(4), None),
    ]
    assert_rows_equal(read_table(spark, loaded), expected)
    assert_table_rows(spark, extended_table, expected)


def test_incompatible_table_definitions_are_rejected_before_writing(spark, loaded):
    bar, foo, dt = MEASURES.schema
    retyped_table = replace(loaded, schema=StructType([foo, dt]).add("bar", "string"))
    batch_df = measures(spark, (9.0, "z", march(1))).withColumn("note", F.lit("n"))
    for incompatible_table in (
        retyped_table,
        replace(loaded, schema=StructType([bar, dt])),
        replace(loaded, schema=StructType([bar, dt]).add("foo", "string")),
        replace(
            loaded,
            schema=StructType([bar, foo, dt]).add("note", "string", nullable=False),
        ),
        replace(loaded, partition_by=("foo",)),
    ):
        with pytest.raises(SchemaError):
            overwrite_partitions(batch_df, incompatible_table)
    assert_table_rows(spark, loaded, EXISTING_ROWS)
    drop_from_catalog(spark, loaded)
    with pytest.raises(SchemaError, match="bar"):
        overwrite_partitions(batch_df, retyped_table)


def test_register_table_discovers_files_and_preserves_existing_table(
    spark, table, tmp_path
):
    relocated_table = replace(table, path=str(tmp_path / "elsewhere"))
    write_folder(measures(spark, *EXISTING_ROWS), table.path, ["dt"])
    original_files = list_data_files(table.path)
    register_table(spark, table)
    register_table(spark, relocated_table)
    for write in (overwrite_partitions, replace_table):
        with pytest.raises(TableError, match="is registered at"):
            write(measures(spark, EXISTING_ROWS[0]), relocated_table)
    assert list_data_files(table.path) == original_files
    assert_table_rows(spark, table, EXISTING_ROWS)


def test_partitioning_mismatch_allows_reads_but_rejects_writes(spark, table):
    write_folder(measures(spark, *EXISTING_ROWS), table.path, ["foo", "dt"])
    with pytest.raises(SchemaError, match="partitioned by"):
        overwrite_partitions(measures(spark, EXISTING_ROWS[0]), table)
    assert_table_rows(spark, table, EXISTING_ROWS)


def test_ensure_databases_creates_all_or_none(spark, config):
    nested_database = f"{config.database}_inner"
    config = config.overridden(output={"copy": {"database": nested_database}})
    with pytest.raises(ConfigError):
        ensure_databases(
            spark, config.overridden(input={"database": "x; DROP DATABASE y"})
        )
    assert not spark.catalog.databaseExists(nested_database)
    assert ensure_databases(spark, config) == [config.database, nested_database]
    assert spark.catalog.databaseExists(nested_database)


def test_table_path_supports_spaces_and_quotes(spark, table, tmp_path):
    table = replace(table, path=str(tmp_path / "it's 100% a path") + "/")
    for _ in range(2):
        overwrite_partitions(measures(spark, *EXISTING_ROWS), table)
    assert_table_rows(spark, table, EXISTING_ROWS)


def test_replace_table_can_read_from_target_and_removes_old_data(spark, loaded):
    schema = (
        StructType().add("foo", "string").add("day", "integer").add("bar", "string")
    )
    new_table = replace(loaded, schema=schema, partition_by=("day", "foo"))
    replace_table(read_table(spark, loaded).withColumn("day", F.day("dt")), new_table)
    assert_table_rows(
        spark, new_table, [("a", 1, "1.0"), ("b", 1, "2.0"), ("c", 2, "3.0")]
    )
    assert not list(Path(loaded.path).glob("dt=*"))


def test_replace_table_validates_before_deleting_data(spark, loaded):
    with pytest.raises(RejectedBatchError):
        replace_table(measures(spark, (1.0, None, march(9))), loaded)
    assert_table_rows(spark, loaded, EXISTING_ROWS)


def test_replace_table_does_not_clear_unrelated_directory(spark, table):
    Path(table.path).mkdir(parents=True)
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.write_text("keep me")
    with pytest.raises(TableError, match="not empty"):
        replace_table(measures(spark, *EXISTING_ROWS), table)
    assert unrelated_file.exists()


def test_dropped_partitions_are_removed_from_table_and_storage(spark, loaded):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        drop_partitions(spark, loaded, [(march(1),), (march(30),)])
    assert_table_rows(spark, loaded, EXISTING_ROWS[2:])
    assert [partition_dir.name for partition_dir in Path(loaded.path).glob("dt=*")] == [
        "dt=2023-03-02"
    ]


VALID_PARTITION_VALUES = [
    None,
    "007",
    "7",
    " 7",
    "a/b",
    "A/B",
    "%2F",
    "null",
    "２０",
    "x" * 250,
    "/" * 83,
]
INVALID_PARTITION_VALUES = [
    "__HIVE_DEFAULT_PARTITION__",
    "a._COPYING_",
    "a\0",
    "x" * 251,
    "/" * 84,
    "/" * 90,
]
INVALID_PARTITION_VALUES += [
    "é" * 126,
    "2" * 2000,
    encode_partition_value("part", "x" * 251),
]


def corrupt_data_files(directory):
    for file in list_data_files(directory):
        Path(directory, file).write_text("corrupted on purpose for the test")


def test_seed_table_preserves_partition_values_and_quarantines_only_empty_strings(
    spark, config
):
    expected = [
        (value, 1) for value in VALID_PARTITION_VALUES + INVALID_PARTITION_VALUES
    ]
    df = create_literal_df(
        spark, [*expected, ("", 1)], STRING_PARTITIONED_LAYOUT.schema
    )
    table = config.table(STRING_PARTITIONED_LAYOUT)
    seed_table(df.withColumn("part", F.lit("earlier")), table)
    drop_from_catalog(spark, table)
    quarantine_table = seed_table(df, table)
    assert_table_rows(spark, table, expected)
    assert_table_rows(spark, quarantine_table, [("", 1)])


def test_partition_operations_support_values_invalid_as_directory_names(spark, config):
    table, (first, second, *others) = config.table(STRING_PARTITIONED_LAYOUT), [
        *INVALID_PARTITION_VALUES,
        "",
        "plain",
    ]
    df = create_literal_df(
        spark,
        [(value, 1) for value in (first, second, *others)],
        STRING_PARTITIONED_LAYOUT.schema,
    )
    overwrite_partitions(df, table)
    overwrite_partition(create_literal_df(spark, [(2,)], "n int"), table, (first,))
    drop_partitions(spark, table, [(second,)])
    append_rows(df.filter("part = ''"), table)
    compact(spark, table)
    assert_table_rows(
        spark, table, [(first, 2), ("", 1), *((value, 1) for value in others)]
    )

    corrupt_data_files(f"{table.path}/part=plain")
    filtered_df = read_location(spark, table.path).filter("part BETWEEN '/' AND '3'")
    assert_rows_equal(filtered_df, [("/" * 84, 1), ("/" * 90, 1), ("2" * 2000, 1)])


def test_load_with_new_catalog_does_not_open_existing_data_files(spark, loaded):
    corrupt_data_files(loaded.path)
    drop_from_catalog(spark, loaded)
    overwrite_partition(measures(spark, EXISTING_ROWS[0]), loaded, (march(9),))
    assert_rows_equal(
        read_table(spark, loaded).filter("dt > '2023-03-02'"), [(1.0, "a", march(9))]
    )


def test_first_write_uses_staging_directory(spark, table):
    def list_table_dir():
        return " ".join(os.listdir(path))

    path = table.path
    df = spark.range(1).select(F.lit(1.0), F.udf(list_table_dir)()).toDF("bar", "foo")
    overwrite_partition(df, table, (march(1),))
    assert STAGING_PREFIX in read_table(spark, table).first().foo


def test_schema_evolution_adds_nested_fields_and_never_drops_them(spark, table):
    def load_partition(day, nested_expr):
        df = spark.sql(f"SELECT {nested_expr} AS nested, DATE '{march(day)}' AS dt")
        overwrite_partitions(df, replace(table, schema=df.schema.toNullable()))
        return replace(table, schema=df.schema.toNullable())

    original_table = load_partition(1, "array(struct(1 AS a))")
    original_files = list_data_files(table.path)
    extended_table = load_partition(2, "array(struct('x' AS b, 2 AS a))")
    append_rows(
        read_table(spark, extended_table).filter("dt = '2023-03-02'"), extended_table
    )
    drop_from_catalog(spark, table)
    load_partition(3, "array(struct(3 AS a))")
    compact(spark, original_table)
    with pytest.raises(SchemaError, match="nested.b"):
        load_partition(2, "array(struct(7 AS b))")

    nested_values = [(1, None), (2, "x"), (2, "x"), (3, None)]
    expected = [([Row(a=day, b=b)], march(day)) for day, b in nested_values]
    assert_rows_equal(read_table(spark, original_table), expected)
    assert_rows_equal(read_location(spark, table.path), expected)
    assert original_files <= list_data_files(table.path)


def test_range_filter_prunes_partitions(spark, loaded):
    corrupt_data_files(f"{loaded.path}/dt=2023-03-01")
    filtered_df = read_location(spark, loaded.path, loaded.schema).filter(
        "dt > '2023-03-01'"
    )
    assert "PartitionFilters: [isnotnull(dt" in get_query_plan(filtered_df)
    assert_rows_equal(filtered_df, EXISTING_ROWS[2:])


@pytest.mark.parametrize(
    "name", ["", "two words", "a`; DROP TABLE b", "a.b", "a\n", "x" * 129, None]
)
def test_invalid_database_names_are_rejected(table, name):
    with pytest.raises(ConfigError):
        replace(table, database=name)


@pytest.mark.parametrize("column", ["absent", "bar"])
def test_missing_or_floating_point_partition_column_is_rejected(table, column):
    with pytest.raises(SchemaError):
        replace(table, partition_by=(column,))
