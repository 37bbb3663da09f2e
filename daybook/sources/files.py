"""File utilities backed by the Hadoop file system that Spark uses for each path."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

STAGING_PREFIX = ".spark-staging-"
SCHEMA_FILE = "_daybook_schema.json"

_WRITE_ARTIFACT_PREFIXES = ("_SUCCESS", "_temporary", STAGING_PREFIX, "_daybook_")


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if the path does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if the path does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a small JSON file."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if missing or invalid, as after an interrupted write."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except ValueError:
        return None


def move_into(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Move data files `depth` levels below `source` to the same relative paths in `target`."""
    file_system, _ = resolve(spark, target)
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def move(
        source_dir: JavaObject, target_dir: JavaObject, remaining_depth: int
    ) -> None:
        for entry in file_system.listStatus(source_dir):
            path = entry.getPath()
            name = path.getName()
            if name.startswith(("_", ".")) and "=" not in name:
                continue
            destination = to_path(target_dir, name)
            if remaining_depth and file_system.exists(destination):
                move(path, destination, remaining_depth - 1)
            elif not file_system.rename(path, destination):
                raise OSError(f"cannot move {path} to {destination}")

    move(to_path(source), to_path(target), depth)


def count(spark: SparkSession, folder: str) -> int:
    """Return the number of entries in a directory, or 0 if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    return (
        len(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else 0
    )


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or empty, ignoring staging and metadata files."""
    file_system, hadoop_path = resolve(spark, path)
    return not file_system.exists(hadoop_path) or all(
        entry.getPath().getName().startswith(_WRITE_ARTIFACT_PREFIXES)
        for entry in file_system.listStatus(hadoop_path)
    )


def partition_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Infer partition columns by following one branch of `column=value` subdirectories."""
    file_system, folder = resolve(spark, path)
    for entry in file_system.listStatus(folder) if file_system.exists(folder) else ():
        column, separator, _ = entry.getPath().getName().partition("=")
        if separator and entry.isDirectory():
            return unquote(column), *partition_columns(
                spark, entry.getPath().toString()
            )
        if not column.startswith(("_", ".")):
            break
    return ()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, f"{folder}/{pattern}")
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or ()
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that paths can be compared."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
