"""Recover partition overwrites that were interrupted during commit.

Spark writes new partitions to a staging directory inside the table, marks it as complete, and
then deletes and replaces the old partitions one at a time. A crash during this step can leave a
partition missing or incomplete. If its rows were derived from the table itself, as in a merge or
compaction, the staging directory holds the only remaining copy.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from daybook.sources import files
from daybook.sources.tables import Table

logger = logging.getLogger(__name__)

_FINISHED = "_FINISHED"


def recover_interrupted_swaps(spark: SparkSession, table: Table) -> bool:
    """Write any remaining staged partitions and return whether an interrupted swap was found.

    Only the table's single writer may call this. Staging directories are marked, not deleted.
    """
    success_markers = files.glob_paths(
        spark, table.path, f"{files.STAGING_PREFIX}*/_SUCCESS"
    )
    staging_dirs = map(posixpath.dirname, success_markers)
    pending_dirs = [
        path for path in staging_dirs if not files.exists(spark, f"{path}/{_FINISHED}")
    ]
    for path in pending_dirs:
        logger.warning(
            "finishing a write to %s that stopped; its rows are in %s", table, path
        )
        if files.partition_columns(spark, path) == tuple(table.partition_by):
            _restore_partitions(spark, path, table)
        files.touch(spark, f"{path}/{_FINISHED}")
    return bool(pending_dirs)


def _restore_partitions(spark: SparkSession, staging_dir: str, table: Table) -> None:
    # The interrupted write may include columns that are not in the declared schema.
    data_fields = [
        f
        for f in spark.read.parquet(staging_dir).schema
        if f.name not in table.partition_by
    ]
    schema = StructType(
        data_fields + [table.schema[name] for name in table.partition_by]
    )
    writer = (
        spark.read.schema(schema)
        .parquet(staging_dir)
        .write.partitionBy(*table.partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table.path
    )
