"""Schema evolution rules and the schema file stored in each table directory.

The file lets a session with a fresh catalog load the schema without opening any data files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from daybook.errors import SchemaError
from daybook.sources import files


def merge_schemas(base: DataType, other: DataType, prefix: str = "") -> DataType:
    """Recursively merge two schemas, appending fields found only in `other` to `base`.

    Fields are matched by name, ignoring case. Raises `SchemaError` if their types differ or an
    appended field is not nullable.
    """
    if isinstance(base, StructType) and isinstance(other, StructType):
        other_fields = {field.name.lower(): field for field in other}
        fields = []
        for field in base:
            other_field = other_fields.pop(field.name.lower(), field)
            merged_type = merge_schemas(
                field.dataType, other_field.dataType, f"{prefix}{field.name}."
            )
            fields.append(
                StructField(field.name, merged_type, field.nullable, field.metadata)
            )
        for field in other_fields.values():
            if not field.nullable:
                raise SchemaError(
                    f"column {prefix}{field.name} must be nullable: some rows lack it"
                )
        return StructType([*fields, *other_fields.values()])
    if isinstance(base, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(
            merge_schemas(base.elementType, other.elementType, prefix),
            base.containsNull,
        )
    if isinstance(base, MapType) and isinstance(other, MapType):
        if base.keyType.simpleString() == other.keyType.simpleString():
            value_type = merge_schemas(base.valueType, other.valueType, prefix)
            return MapType(base.keyType, value_type, base.valueContainsNull)
    if base.simpleString() != other.simpleString():
        type_names = f"{base.simpleString()} and {other.simpleString()}"
        raise SchemaError(f"column {prefix.rstrip('.')} cannot be both {type_names}")
    return base


def write_schema_file(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Save the merged schema of a directory's data files, if it has changed."""
    if read_schema_file(spark, folder) != schema.toNullable():
        files.write_json(
            spark, f"{folder}/{files.SCHEMA_FILE}", schema.toNullable().jsonValue()
        )


def read_schema_file(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema saved by `write_schema_file`, or None for externally written data."""
    schema_json = files.read_json(spark, f"{folder}/{files.SCHEMA_FILE}")
    return schema_json and StructType.fromJson(schema_json)
