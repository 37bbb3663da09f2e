"""Keep the Spark catalog in sync with table directories."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from daybook.errors import SchemaError, TableError
from daybook.functions.quoting import identifier, literal
from daybook.sources import files
from daybook.sources.evolution import merge_schemas, read_schema_file
from daybook.sources.folder_names import (
    NULL_FOLDER,
    ORIGINAL_VALUE_PREFIX,
    encode_partition_value,
)
from daybook.sources.recovery import recover_interrupted_swaps
from daybook.sources.tables import Table, validate_identifier

# Parquet tables do not preserve NOT NULL, so non-nullable columns are listed in a table property.
_NOT_NULL_PROPERTY = "daybook.not_null"
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a stored table, which may differ from a load's declaration."""

    schema: StructType
    partition_by: tuple[str, ...]
    location: str


def ensure_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    statement = f"CREATE DATABASE IF NOT EXISTS {identifier(validate_identifier(name))}"
    spark.sql(f"{statement} LOCATION {literal(location)}" if location else statement)


def register_table(spark: SparkSession, table: Table) -> TableDefinition:
    """Register the table in the catalog if needed and return its current definition.

    Existing files at the table location are registered as is, keeping their partitioning and
    any undeclared columns.
    """
    if spark.catalog.tableExists(table.sql_name):
        return _describe_table(spark, table)
    file_schema = _infer_schema_from_files(spark, table)
    if file_schema is None:
        return _create_table(spark, table)
    partition_by = files.partition_columns(spark, table.path)
    # Partition column types may be inferred from directory names, so prefer the declared types.
    declared_partition_cols = set(partition_by) & set(table.schema.names)
    schema = merge_schemas(
        table.schema,
        StructType([f for f in file_schema if f.name not in declared_partition_cols]),
    )
    resolved_table = replace(table, schema=schema, partition_by=partition_by)
    definition = _create_table(spark, resolved_table)
    recover_partitions(spark, resolved_table)
    return definition


def prepare_table(
    spark: SparkSession, table: Table
) -> tuple[TableDefinition, StructType]:
    """Register the table, validate its declaration and recover any interrupted overwrite.

    Returns the stored definition and the evolved schema, including newly declared fields.
    """
    definition = register_table(spark, table)
    schema = resolve_evolved_schema(spark, table, definition)
    if recover_interrupted_swaps(spark, table):
        recover_partitions(spark, table)
    return definition, schema


def with_stored_schema(spark: SparkSession, table: Table) -> Table:
    """Prepare the table and return it with all stored columns and nested fields in its schema.

    Operations that rewrite stored rows must use the result, or undeclared fields become null.
    """
    definition, schema = prepare_table(spark, table)
    apply_schema_evolution(spark, table, definition, schema)
    return replace(table, schema=merge_schemas(table.schema, schema))


def is_registered(spark: SparkSession, table: Table) -> bool:
    """Return whether the table is registered. Raise `TableError` if its location differs."""
    if not spark.catalog.tableExists(table.sql_name):
        return False
    _validate_location(spark, table, _describe_table(spark, table))
    return True


def redefine_table(spark: SparkSession, table: Table) -> None:
    """Recreate the catalog entry as declared, discarding the old schema and partition metadata."""
    if spark.catalog.tableExists(table.sql_name):
        spark.sql(f"DROP TABLE {table.sql_name}")
    _create_table(spark, table)


def resolve_evolved_schema(
    spark: SparkSession, table: Table, definition: TableDefinition
) -> StructType:
    """Validate the declaration against the stored definition and return the merged schema.

    A load may add or omit nullable columns and struct fields. It may not change a data type,
    the partitioning or the location.
    """
    _validate_location(spark, table, definition)
    if [c.lower() for c in definition.partition_by] != [
        c.lower() for c in table.partition_by
    ]:
        raise SchemaError(f"{table} is partitioned by {list(definition.partition_by)}")
    not_null = {field.name.lower() for field in table.schema if not field.nullable}
    for field in definition.schema:
        if not field.nullable and field.name.lower() not in not_null:
            raise SchemaError(
                f"column {field.name} of {table} must be declared as not null"
            )
    return merge_schemas(definition.schema, table.schema)


def apply_schema_evolution(
    spark: SparkSession, table: Table, definition: TableDefinition, schema: StructType
) -> None:
    """Add new fields to the catalog schema. Existing files are unchanged and read them as null."""
    existing_columns = schema[: len(definition.schema)]
    new_columns = schema[len(definition.schema) :]
    if existing_columns != definition.schema:
        # Struct columns of a Parquet table cannot be altered. Dropping an external table keeps its files.
        redefine_table(spark, replace(table, schema=schema))
        recover_partitions(spark, table)
    elif new_columns:
        spark.sql(
            f"ALTER TABLE {table.sql_name} ADD COLUMNS ({new_columns.toNullable().toDDL()})"
        )


def add_partitions(
    spark: SparkSession, table: Table, partitions: Sequence[tuple]
) -> None:
    """Register newly written partitions in the catalog without listing the rest of the table."""
    for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
        chunk = partitions[start : start + _PARTITIONS_PER_STATEMENT]
        clauses = " ".join(build_partition_clause(table, values) for values in chunk)
        spark.sql(f"ALTER TABLE {table.sql_name} ADD IF NOT EXISTS {clauses}")
    spark.catalog.refreshTable(table.sql_name)


def recover_partitions(spark: SparkSession, table: Table) -> None:
    """Register all partitions found at the table location and refresh the table."""
    if _get_table_details(spark, table).get("partition_columns"):
        spark.catalog.recoverPartitions(table.sql_name)
    spark.catalog.refreshTable(table.sql_name)


def get_table_location(spark: SparkSession, table: Table) -> str | None:
    """Return the table's catalog location, or None if it is not registered."""
    return (
        _describe_table(spark, table).location
        if spark.catalog.tableExists(table.sql_name)
        else None
    )


def list_partition_dates(spark: SparkSession, table: Table) -> set[date]:
    """Return the partition dates of a table partitioned by a single date column."""
    if table.schema[table.partition_column].dataType != DateType():
        raise SchemaError(f"{table} is not partitioned by a date")
    return {
        date.fromisoformat(value)
        for (value,) in _list_partition_values(spark, table)
        if value
    }


def find_existing_partitions(
    spark: SparkSession, table: Table, partitions: Iterable[tuple]
) -> list[tuple]:
    """Return the given partitions that exist in the table, using a single catalog listing."""

    def to_catalog_value(column: str, value: object) -> str | None:
        if isinstance(value, bool):
            return str(value).lower()
        return None if value is None else str(encode_partition_value(column, value))

    existing = _list_partition_values(spark, table)
    return [
        p
        for p in partitions
        if tuple(map(to_catalog_value, table.partition_by, p)) in existing
    ]


def build_partition_clause(table: Table, values: Iterable) -> str:
    """Build the `PARTITION (column = value, ...)` clause for one partition."""
    pairs = zip(table.partition_by, values, strict=True)
    terms = [
        f"{identifier(c)} = {literal(encode_partition_value(c, v))}" for c, v in pairs
    ]
    return f"PARTITION ({', '.join(terms)})"


def _list_partition_values(
    spark: SparkSession, table: Table
) -> set[tuple[str | None, ...]]:
    def parse_value(segment: str) -> str | None:
        value = unquote(segment.partition("=")[2])
        return None if value == NULL_FOLDER else value

    partition_rows = spark.sql(f"SHOW PARTITIONS {table.sql_name}").collect()
    return {tuple(map(parse_value, name.split("/"))) for (name,) in partition_rows}


def _create_table(spark: SparkSession, table: Table) -> TableDefinition:
    """Create the table, and its database if needed, without reading any files."""
    ensure_database(spark, table.database)
    files.ensure_folder(spark, table.path)
    schema = table.schema
    location = files.qualify_path(spark, table.path)
    not_null = json.dumps([field.name for field in schema if not field.nullable])
    partitioning = ", ".join(map(identifier, table.partition_by))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table.sql_name} ({schema.toNullable().toDDL()}) USING parquet"
        + (f" PARTITIONED BY ({partitioning})" if partitioning else "")
        + f" LOCATION {literal(location)}"
        + f" TBLPROPERTIES ({literal(_NOT_NULL_PROPERTY)} = {literal(not_null)})"
    )
    return TableDefinition(schema, tuple(table.partition_by), location)


def _get_table_details(spark: SparkSession, table: Table) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table.sql_name} AS JSON").collect()[0][0]
    )


def _describe_table(spark: SparkSession, table: Table) -> TableDefinition:
    details = _get_table_details(spark, table)
    if (details.get("type"), details.get("provider", "").lower()) != (
        "EXTERNAL",
        "parquet",
    ):
        raise TableError(f"{table} exists, but is not an external Parquet table")
    not_null = json.loads(
        details.get("table_properties", {}).get(_NOT_NULL_PROPERTY, "[]")
    )
    fields = [
        StructField(field.name, field.dataType, field.name not in not_null)
        for field in spark.table(table.sql_name).schema
    ]
    location = files.qualify_path(spark, details["location"])
    # Spark records no partition columns for a table created over existing streaming output.
    partition_by = details.get("partition_columns") or files.partition_columns(
        spark, location
    )
    return TableDefinition(StructType(fields), tuple(partition_by), location)


def _infer_schema_from_files(spark: SparkSession, table: Table) -> StructType | None:
    """Return the merged schema of the files at the table location, or None if there are none."""
    if files.is_missing_or_empty(spark, table.path):
        return None
    if saved_schema := read_schema_file(spark, table.path):
        return saved_schema
    try:
        file_schema = spark.read.option("mergeSchema", True).parquet(table.path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
    return StructType(
        [
            field
            for field in file_schema
            if not field.name.startswith(ORIGINAL_VALUE_PREFIX)
        ]
    )


def _validate_location(
    spark: SparkSession, table: Table, definition: TableDefinition
) -> None:
    if definition.location != files.qualify_path(spark, table.path):
        raise TableError(
            f"{table} is registered at {definition.location}, not at {table.path}"
        )
