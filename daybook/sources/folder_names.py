"""Encode string partition values that are unsafe as directory names.

A value that is too long, or that would not round-trip through Spark, is replaced with a hash-based
placeholder. The original is stored in a data column of the partition's files and restored by
`read_table` and `read_location`. Every distinct string therefore gets its own partition.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.functions.quoting import identifier
from daybook.sources import files

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
PLACEHOLDER_PREFIX = "__DAYBOOK_TEXT_"
ORIGINAL_VALUE_PREFIX = "__daybook_real_"

# Characters that Spark escapes as %XX in directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_READ_AS_NULL = ("", NULL_FOLDER)
_UNLISTED_SUFFIX = "._COPYING_"
_MAX_NAME_BYTES = 255


def encode_partition_value(column: str, value: object) -> object:
    """Return the partition value used in storage and the catalog: `value` or its placeholder."""
    if not isinstance(value, str):
        return value
    is_safe = not (
        len(value.encode()) + 2 * len(re.findall(_ESCAPED_CHARS_PATTERN, value))
        > _max_value_bytes(column)
        or value in _READ_AS_NULL
        or value.startswith(PLACEHOLDER_PREFIX)
        or value.endswith(_UNLISTED_SUFFIX)
        or "\0" in value
    )
    return (
        value
        if is_safe
        else PLACEHOLDER_PREFIX + hashlib.sha256(value.encode()).hexdigest()
    )


def encode_partition_columns(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Encode partition columns like `encode_partition_value`, adding columns for the originals."""
    for column in _get_string_partition_columns(df, partition_by):
        value = F.col(identifier(column))
        original = F.col(identifier(ORIGINAL_VALUE_PREFIX + column))
        placeholder = F.concat(F.lit(PLACEHOLDER_PREFIX), F.sha2(original, 256))
        df = df.withColumn(
            ORIGINAL_VALUE_PREFIX + column, F.when(_needs_placeholder(column), value)
        )
        df = df.withColumn(column, F.coalesce(placeholder, value))
    return df


def decode_partition_columns(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Restore the original partition values in a DataFrame read from `path`.

    Placeholder partitions are read separately so that partition pruning still applies to the rest.
    """
    spark = df.sparkSession
    columns = _get_string_partition_columns(df, partition_by)
    patterns = [
        "*/" * partition_by.index(column) + f"*={PLACEHOLDER_PREFIX}*"
        for column in columns
    ]
    if not any(files.glob_paths(spark, path, pattern) for pattern in patterns):
        return df
    conditions = [
        F.col(identifier(column)).startswith(PLACEHOLDER_PREFIX) for column in columns
    ]
    has_placeholder = reduce(or_, conditions).eqNullSafe(True)
    original_fields = [
        StructField(ORIGINAL_VALUE_PREFIX + column, StringType()) for column in columns
    ]
    decoded_columns = {
        c: F.coalesce(identifier(ORIGINAL_VALUE_PREFIX + c), identifier(c))
        for c in columns
    }
    encoded_df = spark.read.schema(StructType([*df.schema, *original_fields])).parquet(
        path
    )
    decoded_df = (
        encoded_df.filter(has_placeholder)
        .withColumns(decoded_columns)
        .select(*map(identifier, df.columns))
    )
    return df.filter(~has_placeholder).union(decoded_df)


def _needs_placeholder(column: str) -> Column:
    value = F.col(identifier(column))
    max_bytes = _max_value_bytes(column)
    n_bytes = F.octet_length(value)
    return (
        (n_bytes > max_bytes // 3)
        & (
            n_bytes + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
            > max_bytes
        )
        | value.isin(*_READ_AS_NULL)
        | value.startswith(PLACEHOLDER_PREFIX)
        | value.endswith(_UNLISTED_SUFFIX)
        | value.contains("\0")
    )


def _max_value_bytes(column: str) -> int:
    return _MAX_NAME_BYTES - len(f"{column}=".encode())


def _get_string_partition_columns(
    df: DataFrame, partition_by: Sequence[str]
) -> list[str]:
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [column for column in partition_by if column in string_columns]
