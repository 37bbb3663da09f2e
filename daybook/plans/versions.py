"""Versioned loads with rollback and time travel.

The table itself holds only the latest version, so versioning is transparent to ordinary readers.
Before a load, the date partitions it overwrites are copied to a history table under the load's
version number. An earlier version is reconstructed by reading, for each date, the snapshot taken
by the first subsequent load that modified it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from daybook.errors import SchemaError, TableError
from daybook.operators.conform import enforce_schema, reporting_rejections
from daybook.operators.filters import is_one_of
from daybook.sources import catalog, files
from daybook.sources.scratch import ScratchDir
from daybook.sources.sinks import overwrite_partitions, rewrite_partitions
from daybook.sources.tables import Table, read_table


class VersionedTable:
    """A versioned, date-partitioned table. Version 0 is its state before the first `load`.

    All later writes must go through this class. A load interrupted mid-write still counts
    as a version, so it can be rolled back or simply retried.
    """

    def __init__(self, spark: SparkSession, table: Table):
        self._spark = spark
        self._table = table
        self._day = table.partition_column
        self._folder = f"{table.path.rstrip('/')}_replaced"
        if (
            table.schema[self._day].dataType != DateType()
            or table.schema[self._day].nullable
        ):
            raise SchemaError(
                f"{table} is not partitioned by a date that is never null"
            )

    @property
    def latest(self) -> int:
        """The table's current version number."""
        return len(
            files.glob_paths(self._spark, self._folder, "_daybook_version_*.json")
        )

    def load(self, batch_df: DataFrame) -> int:
        """Overwrite the date partitions present in the batch and return the new version number.

        An empty batch still creates a version; a rejected one does not.
        """
        with ScratchDir(self._spark) as scratch, reporting_rejections():
            validated_df = scratch.store(enforce_schema(batch_df, self._table.schema))
            days = [
                day for (day,) in validated_df.select(self._day).distinct().collect()
            ]
            return self._commit(validated_df, self._table, days)

    def roll_back(self, version: int) -> int:
        """Restore an earlier version as a new version, rewriting only the dates changed since."""
        snapshot_df, days = self._replaced_since(version)
        return self._commit(
            snapshot_df, catalog.with_stored_schema(self._spark, self._table), days
        )

    def read(self, version: int) -> DataFrame:
        """Read the table as of `version`. Evaluate the result before the next load."""
        snapshot_df, days = self._replaced_since(version)
        unchanged_df = read_table(self._spark, self._table).filter(
            ~is_one_of(self._day, days)
        )
        return unchanged_df.unionByName(snapshot_df)

    def _commit(
        self, df: DataFrame, target_table: Table, days: Collection[date]
    ) -> int:
        new_version = self.latest + 1
        history_table = self._side_table()
        existing_df = read_table(self._spark, self._table).filter(
            is_one_of(self._day, days)
        )
        overwrite_partitions(
            existing_df.withColumn("replaced_by", F.lit(new_version)),
            history_table,
            spread=False,
        )
        files.write_json(self._spark, self._record(new_version), sorted(map(str, days)))
        rewrite_partitions(df, target_table, days)
        return new_version

    def _replaced_since(self, version: int) -> tuple[DataFrame, set[date]]:
        """Return the rows as of `version` for the dates modified since, along with those dates."""
        latest = self.latest
        if not 0 <= version <= latest:
            raise TableError(
                f"{self._table} has the versions 0 to {latest}, not {version}"
            )
        modified_days = set()
        snapshot_filter = F.lit(False)
        for later_version in range(version + 1, latest + 1):
            recorded_days = (
                files.read_json(self._spark, self._record(later_version)) or []
            )
            if days := set(map(date.fromisoformat, recorded_days)) - modified_days:
                snapshot_filter |= (F.col("replaced_by") == later_version) & is_one_of(
                    self._day, days
                )
                modified_days |= days
        history_df = read_table(self._spark, self._side_table())
        return history_df.filter(snapshot_filter).drop("replaced_by"), modified_days

    def _side_table(self) -> Table:
        table = catalog.with_stored_schema(self._spark, self._table)
        history_table = replace(
            table,
            name=f"{table.name}_replaced",
            path=self._folder,
            schema=StructType(list(table.schema.toNullable())).add(
                "replaced_by", "long"
            ),
            partition_by=("replaced_by", self._day),
        )
        return catalog.with_stored_schema(self._spark, history_table)

    def _record(self, version: int) -> str:
        return f"{self._folder}/_daybook_version_{version}.json"
