"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.errors import ConfigError
from daybook.session import is_local_mode
from daybook.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ConfigError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-"))
    return context.getCheckpointDir()


def force_evaluation(df: DataFrame) -> None:
    """Run a no-op write to populate the DataFrame's cache or observed metrics."""
    df.write.format("noop").mode("append").save()


class ScratchDir:
    """A uniquely named scratch directory under the checkpoint directory.

    Use it as a context manager to delete it on exit. Otherwise it remains until the application
    ends, which is required when a function returns a DataFrame that still reads from it.
    """

    def __init__(self, spark: SparkSession, *, outlives_application: bool = False):
        self._spark = spark
        self._root = f"{get_checkpoint_dir(spark)}/daybook-{uuid.uuid4().hex}"
        if not outlives_application:
            file_system, root = files.resolve(spark, self._root)
            file_system.mkdirs(root)
            file_system.deleteOnExit(root)

    @property
    def root(self) -> str:
        """The path of the scratch directory."""
        return self._root

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back to truncate its lineage.

        A cache is recomputed after executor loss, which can change nondeterministic results.
        Materialized rows are stable, and the planner can use their actual size when deciding
        whether to broadcast them.
        """
        path = f"{self._root}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(df.schema).parquet(path)

    def move(self, source: str, target: str) -> None:
        """Rename a subdirectory within this directory, atomically if the file system allows."""
        file_system, source_path = files.resolve(self._spark, f"{self._root}/{source}")
        _, target_path = files.resolve(self._spark, f"{self._root}/{target}")
        if not file_system.rename(source_path, target_path):
            raise OSError(f"cannot move {source} to {target} in {self._root}")

    def discard(self) -> None:
        """Delete the directory, invalidating any DataFrames that read from it."""
        file_system, root = files.resolve(self._spark, self._root)
        file_system.delete(root, True)
        file_system.cancelDeleteOnExit(root)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
