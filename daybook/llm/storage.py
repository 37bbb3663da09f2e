"""Persist fitted models and checkpoints of long pipelines across Spark applications."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from daybook.errors import ConfigError
from daybook.sources import files


def save_arrays(spark: SparkSession, path: str, **arrays: Any) -> None:
    """Write named arrays and scalars to a new `.npz` file."""
    if files.exists(spark, path):
        raise ConfigError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    files.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load values written by `save_arrays`. Pickle is disabled to prevent code execution."""
    if not files.exists(spark, path):
        raise ConfigError(f"nothing has been saved as {path}")
    with np.load(
        io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }


def read_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the checkpoint under `folder`, first writing it from `compute` if none is complete.

    Each attempt uses its own subfolder, so partial output from an interrupted run is never read.
    """
    if success_markers := files.glob_paths(spark, folder, "*/_SUCCESS"):
        return spark.read.parquet(posixpath.dirname(min(success_markers)))
    attempt_dir = f"{folder}/{uuid.uuid4().hex}"
    compute().write.parquet(attempt_dir)
    files.touch(spark, f"{attempt_dir}/_SUCCESS")
    return spark.read.parquet(attempt_dir)
