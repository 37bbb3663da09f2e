"""Test local data conversion, execution date stamping, projection and schema enforcement."""

import math
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from daybook import MEASURES, RejectedBatchError, SchemaError, from_local
from daybook.operators.conform import (
    violates_not_null,
    enforce_schema,
    project_to_schema,
    reporting_rejections,
    with_execution_date,
)
from daybook.retail.feed import TRANSACTIONS
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal, march, measures, get_query_plan


def test_local_records_map_to_schema_by_position_or_name(spark):
    records = [
        (1.0, "a", march(1)),
        {"dt": march(2), "extra": 0, "foo": "b", "bar": None},
    ]
    df = from_local(spark, records, MEASURES.schema)
    assert df.schema == MEASURES.schema
    assert_rows_equal(df, [(1.0, "a", march(1)), (None, "b", march(2))])


def test_pandas_columns_are_reordered_and_numbers_cast_to_string(spark):
    pandas_df = pd.DataFrame(
        {
            "date": "20230301",
            "units": [3, 4],
            "sales": [27, 32],
            "store": ["S7", None],
            "sku": "9",
        }
    )
    assert_rows_equal(
        from_local(spark, pandas_df, TRANSACTIONS.schema),
        [("9", "S7", "27", "3", "20230301"), ("9", None, "32", "4", "20230301")],
    )


@pytest.mark.parametrize(
    "record",
    [(1.0, None, march(1)), (1, "a", march(1)), (1.0, "a"), {"bar": 1.0, "foo": "a"}],
)
def test_rejects_local_record_that_violates_schema(spark, record):
    with pytest.raises(SchemaError):
        from_local(spark, [record], MEASURES.schema)


def test_with_execution_date_overwrites_or_adds_date_column(spark):
    batch_df = measures(spark, (1.0, "a", date(2020, 1, 1)), (2.0, "b", None))
    for df in (batch_df, batch_df.drop("dt")):
        assert_rows_equal(
            with_execution_date(df, "2023-3-7"),
            [(1.0, "a", march(7)), (2.0, "b", march(7))],
        )


def test_projection_reorders_columns_drops_extras_and_rejects_missing(spark):
    batch_df = measures(spark).selectExpr("dt", "0 AS extra", "foo AS FOO", "bar")
    assert project_to_schema(batch_df, MEASURES.schema).columns == ["bar", "foo", "dt"]
    with pytest.raises(SchemaError, match="bar"):
        project_to_schema(batch_df.drop("bar"), MEASURES.schema)


@pytest.mark.parametrize(
    ("value", "declared", "stored"),
    [
        ("7", "bigint", 7),
        ("7Y", "int", 7),
        ("0.1F", "double", 0.10000000149011612),
        ("4611686018427387904L", "string", "4611686018427387904"),
        ("true", "string", "true"),
        ("DATE '2023-03-01'", "string", "2023-03-01"),
        ("NULL", "date", None),
        ("1.50BD", "decimal(3,2)", Decimal("1.50")),
        ("array(array(1, NULL), NULL)", "array<array<string>>", [["1", None], None]),
        ("map(1, 2)", "map<string, bigint>", {"1": 2}),
        (
            "named_struct('b', 1, 'x', 0, 'a', 2)",
            "struct<a: bigint, b: string>",
            (2, "1"),
        ),
    ],
)
def test_casts_compatible_types(spark, value, declared, stored):
    schema = StructType.fromDDL(f"`odd.name` {declared}")
    result = enforce_schema(spark.sql(f"SELECT {value} AS `odd.name`"), schema)
    assert result.schema.simpleString() == schema.simpleString()
    assert result.first()[0] == stored


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        ("7L", "double"),
        ("7L", "int"),
        ("1D", "float"),
        ("'7'", "int"),
        ("'2023-03-01'", "date"),
        ("array(1)", "string"),
        ("array(1L)", "array<int>"),
        ("1", "array<int>"),
        ("named_struct('a', 1)", "struct<a: int, b: int>"),
    ],
)
def test_rejects_incompatible_types_before_execution(spark, value, declared):
    with pytest.raises(SchemaError):
        enforce_schema(
            spark.sql(f"SELECT {value} AS v"), StructType.fromDDL(f"v {declared}")
        )


_REQUIRED_A = StructType().add("a", "integer", nullable=False)


@pytest.mark.parametrize(
    ("declared", "good", "bad", "path"),
    [
        (StructField("v", DoubleType(), False), math.nan, None, "v"),
        (StructField("v", _REQUIRED_A), None, {"a": None}, "v.a"),
        (StructField("v", ArrayType(IntegerType(), False)), [], [1, None], "v.element"),
        (
            StructField("v", ArrayType(_REQUIRED_A)),
            [None],
            [{"a": None}],
            "v.element.a",
        ),
        (
            StructField("v", MapType(StringType(), IntegerType(), False)),
            {"k": 1},
            {"k": None},
            "v.value",
        ),
    ],
)
def test_not_null_violation_fails_job_and_reports_column_path(
    spark, declared, good, bad, path
):
    schema = StructType([declared])
    valid_df = create_literal_df(spark, [(good,)], schema.toNullable())
    invalid_df = create_literal_df(spark, [(good,), (bad,)], schema.toNullable())
    assert_rows_equal(enforce_schema(valid_df, schema), valid_df)
    assert invalid_df.where(violates_not_null(schema)).count() == 1
    with pytest.raises(RejectedBatchError) as exc_info, reporting_rejections():
        enforce_schema(invalid_df, schema).collect()
    assert exc_info.value.column == path


def test_validation_avoids_python_udfs_and_shuffles(spark, odd_data):
    batch_df = spark.read.parquet(f"{odd_data}/batch_rows.parquet")
    plan = get_query_plan(
        enforce_schema(with_execution_date(batch_df, march(1)), MEASURES.schema)
    )
    assert "ReadSchema: struct<foo:string,bar:double>" in plan
    assert "Python" not in plan and "Exchange" not in plan and "RDD" not in plan
