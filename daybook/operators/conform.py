"""Enforce a declared schema on a batch.

Column names and types are validated from the query plan, before any job starts. Not-null
constraints become expressions that fail the job evaluating them, so validation needs no extra pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from daybook.errors import RejectedBatchError, SchemaError
from daybook.functions.dates import resolve_day
from daybook.functions.equality import NESTED_TYPES
from daybook.functions.quoting import identifier, literal

DATE_COLUMN = "dt"

# Within each chain, a type can be widened losslessly to any later type.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)
_REJECTION_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] batch rejected: column <(.*?)> (.*?);"
)


def with_execution_date(
    df: DataFrame, execution_date: date | str | None = None, column: str = DATE_COLUMN
) -> DataFrame:
    """Set the date column of every row to the execution date, defaulting to today."""
    return df.withColumn(column, F.expr(f"DATE {literal(resolve_day(execution_date))}"))


def project_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order. Raise `SchemaError` if any are missing."""
    source_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in source_cols]
    if missing_cols:
        raise SchemaError(f"the batch lacks the declared columns {missing_cols}")
    return df.selectExpr(
        *(f"{name} AS {name}" for name in map(identifier, schema.names))
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project a batch to the schema, apply the allowed casts and enforce not-null constraints.

    The same rules apply inside structs, arrays and maps. A type that fails `is_compatible_type`
    raises `SchemaError` immediately. A not-null violation fails the action that evaluates it;
    no rows are dropped.
    """
    projected_df = project_to_schema(df, schema)
    select_exprs = []
    for source_field, target_field in zip(projected_df.schema, schema, strict=True):
        name = identifier(target_field.name)
        select_exprs.append(
            f"{_build_conform_sql(name, source_field.dataType, target_field)} AS {name}"
        )
    return projected_df.selectExpr(*select_exprs)


def is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    """Return whether values of the source type can be stored as a non-nested target type.

    Allows identical types, integer widening, float to double, and any type except a struct,
    array or map to string. Integer to double is rejected because it could lose precision.
    """
    if source_type == target_type or isinstance(source_type, NullType):
        return True
    if isinstance(target_type, StringType):
        return not isinstance(source_type, NESTED_TYPES)
    return any(
        source_type in chain and target_type in chain[chain.index(source_type) :]
        for chain in _TYPE_WIDENING_CHAINS
    )


def violates_not_null(schema: StructType) -> Column:
    """Return a predicate for rows whose not-null violations would get the batch rejected."""
    violations = [
        _has_null_violation(
            F.col(identifier(field.name)), field.dataType, field.nullable
        )
        for field in schema
    ]
    return reduce(or_, violations)


def build_compatibility_report(
    df: DataFrame, candidate_types: Sequence[DataType]
) -> DataFrame:
    """Report the `enforce_schema` outcome for each column, candidate type and nullability.

    The verdict is `type_refused`, `null_refused` or `accepted`. Nulls are counted in a single pass.
    """
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count_if(F.isnull(identifier(field.name))).alias("n_null"),
            F.lit(
                [
                    is_compatible_type(field.dataType, candidate)
                    for candidate in candidate_types
                ]
            ).alias("fits"),
        )
        for field in df.schema
    ]
    type_names = F.lit([candidate.simpleString() for candidate in candidate_types])
    verdict = (
        F.when(~F.col("fits"), "type_refused")
        .when(~F.col("declared_nullable") & (F.col("n_null") > 0), "null_refused")
        .otherwise("accepted")
    )
    return (
        df.agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
        .select(
            "column_name",
            "n_null",
            F.explode(F.map_from_arrays(type_names, "fits")).alias(
                "declared_type", "fits"
            ),
        )
        .withColumn("declared_nullable", F.explode(F.lit([True, False])))
        .withColumn("verdict", verdict)
        .select(
            "column_name", "declared_type", "declared_nullable", "verdict", "n_null"
        )
    )


def build_rejection_sql(column: str, reason: str) -> str:
    """Build a SQL expression that fails the job with an error `reporting_rejections` can parse."""
    message = f"batch rejected: column <{column}> {reason};"
    return f"raise_error({literal(message)})"


@contextmanager
def reporting_rejections() -> Iterator[None]:
    """Re-raise a job failure caused by an invalid row as `RejectedBatchError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = _REJECTION_PATTERN.search(str(error))
        if match is None:
            raise
        raise RejectedBatchError(*match.groups()) from error


def _has_null_violation(value: Column, data_type: DataType, nullable: bool) -> Column:
    nested_violation = F.lit(False)
    if isinstance(data_type, MapType):
        value = F.map_values(value)
        data_type = ArrayType(data_type.valueType, data_type.valueContainsNull)
    if isinstance(data_type, ArrayType):
        element_spec = data_type.elementType, data_type.containsNull
        nested_violation = F.exists(
            value, lambda element: _has_null_violation(element, *element_spec)
        )
    elif isinstance(data_type, StructType):
        field_violations = [
            _has_null_violation(value[f.name], f.dataType, f.nullable)
            for f in data_type
        ]
        nested_violation = reduce(or_, field_violations, nested_violation)
    return F.nvl2(value, nested_violation, F.lit(not nullable))


def _build_conform_sql(
    expr: str, source_type: DataType, target_field: StructField
) -> str:
    """Build SQL that conforms `expr` to `target_field`, whose name is its full dotted path."""
    target_type = target_field.dataType
    same_type = source_type.simpleString() == target_type.simpleString()
    if isinstance(target_type, NESTED_TYPES) and type(source_type) is type(target_type):
        if not same_type or target_type != target_type.toNullable():
            expr = _build_nested_conform_sql(
                expr, source_type, target_type, target_field.name
            )
    elif not is_compatible_type(source_type, target_type):
        raise SchemaError(
            f"column {target_field.name} is {source_type.simpleString()}, not {target_type.simpleString()}"
        )
    elif not same_type:
        expr = f"CAST({expr} AS {target_type.simpleString()})"
    if target_field.nullable:
        return expr
    return f"coalesce({expr}, {build_rejection_sql(target_field.name, 'holds a null')})"


def _build_nested_conform_sql(
    expr: str, source_type: DataType, target_type: DataType, path: str
) -> str:
    if isinstance(target_type, ArrayType):
        element_field = StructField(
            f"{path}.element", target_type.elementType, target_type.containsNull
        )
        return f"transform({expr}, e -> {_build_conform_sql('e', source_type.elementType, element_field)})"
    if isinstance(target_type, MapType):
        key_field = StructField(f"{path}.key", target_type.keyType)
        value_field = StructField(
            f"{path}.value", target_type.valueType, target_type.valueContainsNull
        )
        map_sql = f"transform_keys({expr}, (k, v) -> {_build_conform_sql('k', source_type.keyType, key_field)})"
        return f"transform_values({map_sql}, (k, v) -> {_build_conform_sql('v', source_type.valueType, value_field)})"
    source_field_types = {field.name.lower(): field.dataType for field in source_type}
    field_exprs = []
    for field in target_type:
        nested_field = StructField(
            f"{path}.{field.name}", field.dataType, field.nullable
        )
        if field.name.lower() not in source_field_types:
            raise SchemaError(f"the batch lacks the declared field {nested_field.name}")
        name = identifier(field.name)
        field_expr = _build_conform_sql(
            f"{expr}.{name}", source_field_types[field.name.lower()], nested_field
        )
        field_exprs.append(f"{field_expr} AS {name}")
    return f"if({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"
