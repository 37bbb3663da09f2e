"""Tests for publishing, repairing and compacting partitions."""

import math
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import (
    MEASURES,
    RejectedBatchError,
    overwrite_partitions,
    read_table,
    replace_table,
)
from daybook.plans.maintenance import compact, publish, repair_partitions
from daybook.sources.sinks import append_rows
from daybook.tracking.log import read_recorded_runs
from tests.support import assert_rows_equal, list_data_files, march, measures

ROWS = [
    (1.0, "a", march(1)),
    (1.0, "a", march(1)),
    (2.0, "b", march(2)),
    (3.0, "c", march(3)),
]


def test_publishes_only_partitions_that_pass_quality_checks(spark, config, table):
    staged_values_by_day = {
        1: [2.0] * 9 + [None],
        2: [2.0] * 8 + [None],
        3: [2.0] * 12,
        4: [2.0] * 13,
        5: [math.inf, None],
        7: [2.0],
    }
    staging_config = config.overridden(
        database=f"{config.database}_s", location=f"{config.location}_s"
    )
    staged_rows = [
        (bar, "new", march(day))
        for day, values in staged_values_by_day.items()
        for bar in values
    ]
    replace_table(measures(spark, *staged_rows), staging_config.table(MEASURES))
    replace_table(
        measures(spark, *[(1.0, "old", march(day)) for day in range(1, 7)] * 10), table
    )

    decisions = publish(spark, staging_config, config, MEASURES).orderBy("dt").collect()

    assert [row.decision for row in decisions] == [
        *("published", "too_many_nulls", "published", "size_change"),
        *("not_finite", "not_staged", "published"),
    ]
    expected_labels = [
        (march(day), "new" if day in (1, 3, 7) else "old") for day in range(1, 8)
    ]
    assert_rows_equal(
        read_table(spark, table).select("dt", "foo").distinct(), expected_labels
    )
    assert_rows_equal(read_table(spark, staging_config.table(MEASURES)), staged_rows)
    assert read_recorded_runs(spark, config).first().metrics == {"n_published": 3.0}


def test_repair_rewrites_only_changed_partitions(spark, table):
    replace_table(measures(spark, *ROWS), table)
    unaffected_files = {
        file
        for file in list_data_files(table.path)
        if "03-01" not in file.split("/")[0]
    }
    rebuilt = [ROWS[0], ROWS[2], (4.0, "d", march(4))]
    for actions in (
        ["replaced", "unchanged", "kept", "added"],
        ["unchanged", "unchanged", "kept", "unchanged"],
    ):
        assert_rows_equal(
            repair_partitions(table, measures(spark, *rebuilt)),
            zip(map(march, range(1, 5)), actions),
        )
    assert unaffected_files <= list_data_files(table.path)
    assert_rows_equal(read_table(spark, table), [*rebuilt, ROWS[3]])


def test_compaction_preserves_rows_and_columns_after_schema_evolution(spark, table):
    evolved_table = replace(
        table, schema=StructType(list(MEASURES.schema)).add("note", "string")
    )
    append_rows(measures(spark, *ROWS), table)
    append_rows(
        measures(spark, ROWS[0]).withColumn("note", F.lit("kept")), evolved_table
    )
    rows = read_table(spark, table).collect()
    unaffected_files = list_data_files(f"{table.path}/dt=2023-03-02")
    assert_rows_equal(
        compact(spark, table), [(march(1), 2, 1), (march(2), 1, 1), (march(3), 1, 1)]
    )
    assert_rows_equal(read_table(spark, table), rows)
    assert list_data_files(f"{table.path}/dt=2023-03-02") == unaffected_files


def test_compacts_large_partition_into_multiple_files(spark, table):
    df = spark.range(0, 2400, numPartitions=24).selectExpr(
        "1D AS bar", "'a' AS foo", "DATE '2023-03-01' AS dt"
    )
    append_rows(df, table, spread=False)
    n_bytes = sum(
        Path(table.path, file).stat().st_size for file in list_data_files(table.path)
    )
    (file_counts,) = compact(spark, table, target_file_bytes=n_bytes // 4 + 1).collect()
    assert file_counts.files_before == 24 and 2 <= file_counts.files_after <= 4
    assert read_table(spark, table).count() == 2400


def test_failed_compaction_preserves_all_rows(spark, table):
    rows = [*ROWS, (0.0, None, march(1))]
    unvalidated_writer = measures(spark, *rows).write.option("maxRecordsPerFile", 1)
    unvalidated_writer.partitionBy("dt").parquet(table.path)
    with pytest.raises(RejectedBatchError):
        compact(spark, table)
    assert_rows_equal(read_table(spark, table), rows)


def test_compaction_recovers_interrupted_overwrite_exactly_once(spark, table):
    replace_table(measures(spark, *ROWS), table)
    # Simulate a crash after Spark deletes the March 1 partition but before it moves the staged one in.
    staging_dir = Path(table.path, ".spark-staging-stopped")
    staging_dir.mkdir()
    Path(table.path, "dt=2023-03-01").rename(staging_dir / "dt=2023-03-01")
    (staging_dir / "_SUCCESS").touch()

    compact(spark, table)
    assert_rows_equal(read_table(spark, table), ROWS)
    overwrite_partitions(measures(spark, ROWS[0]), table)
    compact(spark, table)
    assert_rows_equal(read_table(spark, table), ROWS[1:])
