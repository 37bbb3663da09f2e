"""Jobs for schema enforcement, compatibility checks, nested schemas and schema evolution."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from daybook.errors import SchemaError
from daybook.jobs.workspace import LATER_DATE, Workspace
from daybook.operators.conform import violates_not_null, build_compatibility_report
from daybook.operators.records import parse_json_records
from daybook.plans.load import MEASURES, Load, load_batch
from daybook.sources.tables import read_table

logger = logging.getLogger(__name__)

_DETAIL_SCHEMA = (
    StructType()
    .add("channel", "string", nullable=False)
    .add("codes", ArrayType(StringType()))
)
_NESTED_SCHEMA = (
    StructType()
    .add("foo", "string", nullable=False)
    .add("weight", "double")
    .add("units", "string")
    .add("detail", _DETAIL_SCHEMA)
    .add("dt", "date", nullable=False)
)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON records with the standard schema, giving a reason for each rejection."""
    return parse_json_records(
        Workspace(spark, data_dir).read("raw_records"), "payload", MEASURES.schema
    )


def schema_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data types and nullability constraints each batch column is compatible with."""
    candidate_types = [
        IntegerType,
        LongType,
        FloatType,
        DoubleType,
        StringType,
        DateType,
    ]
    batch_df = Workspace(spark, data_dir).read_as_found("batch_rows")
    return build_compatibility_report(
        batch_df, [type_cls() for type_cls in candidate_types]
    )


SCHEMA_COMPATIBILITY_SQL = """
    WITH columns_found(column_name, accepted, n_null) AS (
        SELECT 'launch_id', ['bigint', 'string'], count(*) - count(launch_id) FROM batch_rows
        UNION ALL SELECT 'foo', ['string'], count(*) - count(foo) FROM batch_rows
        UNION ALL SELECT 'dt', ['date', 'string'], count(*) - count(dt) FROM batch_rows
        UNION ALL SELECT 'bar', ['double', 'string'], count(*) - count(bar) FROM batch_rows
        UNION ALL
        SELECT 'weight', ['float', 'double', 'string'], count(*) - count(weight) FROM batch_rows
        UNION ALL SELECT 'units', ['bigint', 'string'], count(*) - count(units) FROM batch_rows
        UNION ALL SELECT 'note', ['string'], count(*) - count(note) FROM batch_rows
        UNION ALL SELECT 'detail', [], count(*) - count(detail) FROM batch_rows),
    with_types AS (
        SELECT *, unnest(['int', 'bigint', 'float', 'double', 'string', 'date']) AS declared_type
        FROM columns_found)
    SELECT column_name, declared_type, declared_nullable,
        CASE WHEN NOT list_contains(accepted, declared_type) THEN 'type_refused'
            WHEN NOT declared_nullable AND n_null > 0 THEN 'null_refused'
            ELSE 'accepted' END AS verdict,
        n_null
    FROM (SELECT *, unnest([true, false]) AS declared_nullable FROM with_types)
"""


def nested_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch rows that satisfy a nested schema and return the flattened table."""
    workspace = Workspace(spark, data_dir)
    valid_df = workspace.read("batch_rows").filter(
        ~violates_not_null(_NESTED_SCHEMA[:-1])
    )
    target_layout = replace(MEASURES, schema=_NESTED_SCHEMA)
    load_result = load_batch(
        valid_df, workspace.config(), target_layout, means=["weight"]
    )
    return read_table(spark, load_result.table).selectExpr(
        "foo", "weight", "units", "detail IS NOT NULL AS has_detail", "detail.*", "dt"
    )


NESTED_SCHEMA_LOAD_SQL = """
    SELECT foo, weight::DOUBLE AS weight, units::VARCHAR AS units, detail IS NOT NULL AS has_detail,
        detail.channel AS channel, detail.codes AS codes, DATE '2023-03-14' AS dt
    FROM batch_rows WHERE foo IS NOT NULL AND (detail IS NULL OR detail.channel IS NOT NULL)
"""


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches into the history table with extended, original and incompatible schemas.

    The first load adds two columns, the second leaves them null, and the third is rejected
    because it changes a column's type.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    batch_df = workspace.labelled_batch()
    later_config = config.overridden(execution_date=LATER_DATE)
    table = workspace.output_holding(config)
    extended_schema = (
        StructType(list(MEASURES.schema)).add("units", "long").add("note", "string")
    )
    incompatible_schema = StructType(
        [StructField("bar", StringType()), *MEASURES.schema[1:]]
    )

    load_batch(batch_df, config, replace(MEASURES, schema=extended_schema))
    load_batch(batch_df, later_config)
    try:
        load_batch(
            batch_df,
            later_config,
            replace(MEASURES, schema=incompatible_schema),
            means=[],
        )
    except SchemaError as exc:
        logger.info("the load was refused: %s", exc)
    return read_table(spark, table)


SCHEMA_EVOLUTION_LOAD_SQL = """
    WITH batch AS (SELECT * FROM batch_rows WHERE foo IS NOT NULL)
    SELECT bar, foo, DATE '2023-03-14' AS dt, units, note FROM batch
    UNION ALL SELECT bar, foo, DATE '2023-09-01', NULL, NULL FROM batch
    UNION ALL SELECT bar, foo, dt, NULL, NULL FROM measure_history
    WHERE dt NOT IN (DATE '2023-03-14', DATE '2023-09-01') OR NOT EXISTS (FROM batch)
"""


def nested_field_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve a struct column across several loads and return the flattened table.

    The first load has one nested field, the second adds another, and the third omits it again.
    A final load that changes the new field's type is rejected.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config()
    batch_df = workspace.labelled_batch()

    def load_with_fields(execution_date: str, fields_sql: str) -> Load:
        df = batch_df.withColumn(
            "detail", F.expr(f"if(detail IS NULL, NULL, struct({fields_sql}))")
        )
        bar, foo, dt = MEASURES.schema
        target_layout = replace(
            MEASURES, schema=StructType([bar, foo, df.schema["detail"], dt])
        )
        return load_batch(
            df, config.overridden(execution_date=execution_date), target_layout
        )

    load_with_fields("2023-03-14", "detail.channel")
    load_with_fields("2023-09-01", "detail.codes, detail.channel")
    table = load_with_fields("2023-09-02", "detail.channel").table
    try:
        load_with_fields("2023-09-01", "string(detail.codes) AS codes")
    except SchemaError as exc:
        logger.info("the load was refused: %s", exc)
    return read_table(spark, table).selectExpr(
        "bar",
        "foo",
        "detail IS NOT NULL AS has_detail",
        "detail.channel",
        "detail.codes",
        "dt",
    )


NESTED_FIELD_EVOLUTION_SQL = """
    SELECT bar, foo, detail IS NOT NULL AS has_detail, detail.channel AS channel,
        CASE WHEN dt = DATE '2023-09-01' THEN detail.codes END AS codes, dt
    FROM (
        SELECT * EXCLUDE (dt), unnest(['2023-03-14', '2023-09-01', '2023-09-02'])::DATE AS dt
        FROM batch_rows WHERE foo IS NOT NULL)
"""
