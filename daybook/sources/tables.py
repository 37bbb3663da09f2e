"""Table declarations and readers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from daybook.errors import ConfigError, SchemaError
from daybook.functions.quoting import identifier
from daybook.sources import files
from daybook.sources.evolution import read_schema_file
from daybook.sources.folder_names import decode_partition_columns

# The database and table names that every Spark catalog accepts.
VALID_NAME_PATTERN = "[A-Za-z0-9_]{1,128}"

_PARTITION_TYPES = (DateType, StringType, IntegralType, BooleanType)


def validate_identifier(name: object) -> str:
    """Return `name` if it is a valid database or table name, otherwise raise `ConfigError`."""
    if not isinstance(name, str) or not re.fullmatch(VALID_NAME_PATTERN, name):
        raise ConfigError(f"{name!r} cannot name a database or table")
    return name


@dataclass(frozen=True)
class Layout:
    """A table's environment-independent schema and partitioning.

    `role` is the job configuration section that may set the table's name and path.
    """

    role: str
    schema: StructType
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """An external Parquet table with a catalog name and a storage location."""

    database: str
    name: str
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        validate_identifier(self.database)
        validate_identifier(self.name)
        if not self.path:
            raise ConfigError(f"table {self} has no path")
        for column in self.partition_by:
            if column not in self.schema.names:
                raise SchemaError(
                    f"partition column {column} of {self} is not declared"
                )
            if not isinstance(self.schema[column].dataType, _PARTITION_TYPES):
                raise SchemaError(
                    f"values of {column} cannot name the partitions of {self}"
                )

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def sql_name(self) -> str:
        """The qualified table name, quoted for use in SQL."""
        return f"{identifier(self.database)}.{identifier(self.name)}"

    @property
    def partition_column(self) -> str:
        """The partition column, for operations that require exactly one."""
        if len(self.partition_by) != 1:
            raise SchemaError(f"{self} must be partitioned by exactly one column")
        return self.partition_by[0]


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a catalog table, with the declared columns in order followed by any extra columns."""
    df = decode_partition_columns(
        spark.table(table.sql_name), table.path, table.partition_by
    )
    declared_columns = {name.lower() for name in table.schema.names}
    extra_columns = [
        name for name in df.columns if name.lower() not in declared_columns
    ]
    return df.selectExpr(*map(identifier, table.schema.names + extra_columns))


def read_location(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files using `schema` or the table's schema file, bypassing the catalog.

    Without an explicit schema, Spark would infer a numeric type for a partition such as
    `date=20230301` and move the column to the end. Partition pruning still applies.
    """
    schema = schema or read_schema_file(spark, path)
    if schema is None:
        raise SchemaError(
            f"{path} holds no table of this library, so declare its schema"
        )
    df = spark.read.schema(schema).parquet(path)
    df = decode_partition_columns(df, path, files.partition_columns(spark, path))
    return df.selectExpr(*map(identifier, schema.names))
