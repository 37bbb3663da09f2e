"""Create typed DataFrames from in-memory Python data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.errors import SchemaError

Records = Iterable[Sequence | Mapping] | pd.DataFrame


def from_local(spark: SparkSession, data: Records, schema: StructType) -> DataFrame:
    """Create a DataFrame, validating every value against the declared schema.

    Tuples are matched by position. Mappings and pandas DataFrames are matched by name, and extra
    fields are dropped. Missing values in a pandas DataFrame, including NaN, become null.
    """
    if isinstance(data, pd.DataFrame):
        data = _to_records(data)
    try:
        rows = [_to_schema_ordered_tuple(record, schema) for record in data]
        return spark.createDataFrame(rows, schema, verifySchema=True)
    except KeyError as error:
        raise SchemaError(f"a record lacks the declared column {error}") from error
    except (TypeError, ValueError) as error:
        raise SchemaError(
            f"a record does not fit the declared schema: {error}"
        ) from error


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few correctly typed tuples, without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _to_schema_ordered_tuple(record: Sequence | Mapping, schema: StructType) -> tuple:
    if isinstance(record, Mapping):
        return tuple(record[name] for name in schema.names)
    return tuple(record)


def _to_records(pandas_df: pd.DataFrame) -> list[dict]:
    def to_python(value: object) -> object:
        return value.to_pydatetime() if isinstance(value, pd.Timestamp) else value

    records = pandas_df.astype(object).where(pandas_df.notna(), None).to_dict("records")
    return [
        {name: to_python(value) for name, value in record.items()} for record in records
    ]
