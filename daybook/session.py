"""Spark session defaults tuned for the library's jobs. None of them affects query results.

Operators, plans and jobs run in whatever session their DataFrames belong to and leave its
configuration unchanged. Only code that creates a session calls `apply_defaults`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_STREAM_DEFAULTS = {
    # Streaming state grows with the feed, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
    # Tracking the state store's row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_DIRECT_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

# Cap the file size: each open file is buffered in memory and is later read by a single task.
_SMALL_FILE_DEFAULTS = {"spark.sql.files.maxRecordsPerFile": "500000"}

# A hash table takes over ten times as much space as its keys do in a file or a shuffle.
_SMALL_TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Spark's defaults assume remote storage and high task overhead. On one machine they leave most
# cores idle for inputs of a few megabytes and start a job just to list local directories.
_SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default manager starts several processes for each rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in Spark's local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for the lifetime of a new session, without overriding explicit settings."""
    _set_missing_defaults(spark, _DEFAULTS)
    if is_local_mode(spark):
        n_cores = str(spark.sparkContext.defaultParallelism)
        _set_missing_defaults(
            spark, {**_SINGLE_MACHINE_DEFAULTS, "spark.sql.shuffle.partitions": n_cores}
        )
    return spark


def stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset streaming settings. A query copies them at startup."""
    return _temporary_defaults(spark, _STREAM_DEFAULTS)


def direct_write_defaults(
    spark: SparkSession, *, small_files: bool = True
) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output file writers for tasks that write to a few partitions.

    Otherwise a task first sorts all its rows by partition, using many times their on-disk size.
    Disable `small_files` when a shuffle has already sized the tasks, and therefore the files.
    No other thread may write in the session meanwhile, as its plan would also skip the sort.
    """
    file_size_defaults = _SMALL_FILE_DEFAULTS if small_files else {}
    return _temporary_defaults(spark, {**_DIRECT_WRITE_DEFAULTS, **file_size_defaults})


def small_task_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use smaller tasks for a high-cardinality aggregation (about one group per row)."""
    return _temporary_defaults(spark, _SMALL_TASK_DEFAULTS)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    applied_keys = _set_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
