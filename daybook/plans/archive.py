"""Move old partitions to an archive table, with crash recovery.

A write-ahead journal in the archive directory records, for each date, the live files being moved
and the expected fingerprint of the archived partition. A retry uses it to determine exactly which
live rows have already been archived.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import ConfigError, TableError
from daybook.operators.conform import enforce_schema
from daybook.operators.filters import is_one_of
from daybook.operators.partitions import compute_fingerprints
from daybook.sources import catalog, files
from daybook.sources.sinks import drop_partitions, overwrite_partitions
from daybook.sources.tables import Table

_JOURNAL_FILE = "_daybook_moves.json"


def archive(
    spark: SparkSession,
    live_table: Table,
    archive_table: Table,
    before: date,
    on_conflict: str = "refuse",
) -> list[date]:
    """Move partitions older than `before` to the archive and return their dates.

    Live partitions are dropped only after the archived copy is verified. New live rows for an
    already archived date are a conflict: `merge` appends them as late-arriving data, `replace`
    treats them as a corrected load, and `refuse` raises without changing anything.
    """
    if on_conflict not in ("refuse", "merge", "replace"):
        raise ConfigError(
            f"on_conflict is refuse, merge or replace, not {on_conflict!r}"
        )
    if files.qualify_path(spark, live_table.path) == files.qualify_path(
        spark, archive_table.path
    ):
        raise TableError(f"{live_table} cannot be its own archive")
    live_table = catalog.with_stored_schema(spark, live_table)
    archive_table = replace(archive_table, schema=live_table.schema)
    catalog.with_stored_schema(spark, archive_table)
    partition_column = live_table.partition_column
    journal_path = f"{archive_table.path}/{_JOURNAL_FILE}"

    def read_partitions(table: Table, days: Collection[date]) -> DataFrame:
        df = spark.table(table.sql_name).selectExpr("*", "_metadata.file_path AS _file")
        return df.filter(is_one_of(partition_column, days))

    def conform_to_schema(df: DataFrame) -> DataFrame:
        return enforce_schema(df, live_table.schema.toNullable())

    def collect_fingerprints(df: DataFrame) -> dict[date, str]:
        return dict(
            compute_fingerprints(conform_to_schema(df), partition_column)
            .select(partition_column, "fingerprint")
            .collect()
        )

    days_to_archive = {
        day for day in catalog.list_partition_dates(spark, live_table) if day < before
    }
    archived_fingerprints = collect_fingerprints(
        read_partitions(archive_table, days_to_archive)
    )
    journal = files.read_json(spark, journal_path) or []
    journal = [
        entry
        for entry in journal
        if archived_fingerprints.get(date.fromisoformat(entry["day"]))
        == entry["fingerprint"]
    ]
    archived_files = [file for entry in journal for file in entry["files"]]
    unarchived_df = read_partitions(live_table, days_to_archive).filter(
        ~is_one_of("_file", archived_files)
    )
    files_by_day = dict(
        unarchived_df.groupBy(partition_column).agg(F.collect_set("_file")).collect()
    )
    conflicts = sorted(files_by_day.keys() & archived_fingerprints.keys())
    if conflicts and on_conflict == "refuse":
        days = ", ".join(map(str, conflicts))
        raise TableError(
            f"{live_table} has new rows for the archived {days}; choose merge or replace"
        )

    if files_by_day:
        retained_df = read_partitions(
            archive_table, conflicts if on_conflict == "merge" else []
        )
        output_df = conform_to_schema(unarchived_df).union(
            conform_to_schema(retained_df)
        )
        expected_fingerprints = collect_fingerprints(output_df)
        for day, paths in files_by_day.items():
            paths += [
                file
                for entry in journal
                if entry["day"] == str(day)
                for file in entry["files"]
            ]
            journal.append(
                {
                    "day": str(day),
                    "fingerprint": expected_fingerprints[day],
                    "files": paths,
                }
            )
        files.write_json(spark, journal_path, journal)
        overwrite_partitions(output_df, archive_table, spread=False)
        if (
            collect_fingerprints(read_partitions(archive_table, files_by_day))
            != expected_fingerprints
        ):
            raise TableError(
                f"{archive_table} does not hold what was copied; {live_table} is unchanged"
            )
    drop_partitions(spark, live_table, [(day,) for day in sorted(days_to_archive)])
    return sorted(days_to_archive)
