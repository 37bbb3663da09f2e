"""Provisioning of an environment's databases and input tables."""

from __future__ import annotations

import string
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daybook.config import JobConfig
from daybook.functions.quoting import identifier
from daybook.operators.records import extract_json_strings
from daybook.sources import files
from daybook.sources.catalog import ensure_database, register_table
from daybook.sources.partitioning import consolidate_partitions
from daybook.sources.scratch import ScratchDir
from daybook.sources.sinks import replace_table
from daybook.sources.tables import VALID_NAME_PATTERN, Table, validate_identifier


def ensure_databases(spark: SparkSession, config: JobConfig) -> list[str]:
    """Create every database named in the config. If any name is invalid, none are created."""
    names = [validate_identifier(name) for name in config.databases()]
    for name in names:
        ensure_database(spark, name)
    return names


def ensure_databases_from_json(
    configs_df: DataFrame, key: str, json_col: str
) -> DataFrame:
    """Create every database referenced in a DataFrame of JSON configs, at any nesting depth.

    Names are lowercased to match the catalog. Invalid or reserved names are reported but never
    used in a SQL statement. Returns, per `database_name`, `n_mentions`, `n_configs` and whether
    it is `present` in the catalog afterwards.
    """
    spark = configs_df.sparkSession
    name_col = F.translate("value", string.ascii_uppercase, string.ascii_lowercase)
    mentions_df = ScratchDir(spark).store(
        extract_json_strings(configs_df, key, json_col, "database")
        .groupBy(name_col.alias("database_name"))
        .agg(F.count("*").alias("n_mentions"), F.count_distinct(key).alias("n_configs"))
    )
    name_col = F.col("database_name")
    reserved_name = spark.conf.get("spark.sql.globalTempDatabase")
    valid_df = mentions_df.filter(
        name_col.rlike(rf"\A{VALID_NAME_PATTERN}\z") & (name_col != reserved_name)
    )
    # Safe to collect: there is one row per database, and each needs its own statement anyway.
    for row in valid_df.select(name_col).collect():
        ensure_database(spark, row.database_name)
    existing_df = spark.sql("SHOW DATABASES").toDF("name")
    existing_df = existing_df.selectExpr(
        "trim('`' FROM name) AS database_name", "true AS present"
    )
    return mentions_df.join(existing_df, "database_name", "left").fillna(
        {"present": False}
    )


def seed_table(df: DataFrame, table: Table) -> Table | None:
    """Overwrite the entire table with `df`.

    Rows with an empty string in a partition column go to an unpartitioned quarantine table named
    `<table>_set_aside`. Returns that table, or None if there are no string partition columns.
    """
    string_partition_cols = [
        c
        for c in table.partition_by
        if isinstance(table.schema[c].dataType, StringType)
    ]
    if not string_partition_cols:
        _replace_table_contents(df, table)
        return None
    has_valid_partition = reduce(
        and_,
        (~F.col(identifier(column)).eqNullSafe("") for column in string_partition_cols),
    )
    quarantine_table = replace(
        table,
        name=f"{table.name}_set_aside",
        path=f"{table.path.rstrip('/')}_set_aside",
        partition_by=(),
    )
    _replace_table_contents(
        consolidate_partitions(df.filter(~has_valid_partition)), quarantine_table
    )
    _replace_table_contents(df.filter(has_valid_partition), table)
    return quarantine_table


def _replace_table_contents(df: DataFrame, table: Table) -> None:
    """Overwrite a table, first registering any existing data in case its catalog entry was lost."""
    if not files.is_missing_or_empty(df.sparkSession, table.path):
        register_table(df.sparkSession, table)
    replace_table(df, table)
