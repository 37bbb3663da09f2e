"""Jobs that create, register, overwrite, replace and scan partitioned tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.concurrency import run_together
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators.partitions import summarize
from daybook.plans.load import MEASURES
from daybook.plans.provision import seed_table
from daybook.retail.feed import (
    TEXT_COLUMNS,
    TRANSACTIONS,
    TYPED_LINES,
    parse_valid_lines,
)
from daybook.sources.catalog import register_table
from daybook.sources.sinks import overwrite_partitions, replace_table, write_folder
from daybook.sources.tables import Layout, read_location, read_table

_MONTHLY_LINES = Layout(
    TRANSACTIONS.role,
    StructType(
        [f for f in TYPED_LINES.schema if f.name not in ("line_id", "received_at")]
    )
    .add("sale_year", "integer", nullable=False)
    .add("sale_month", "integer", nullable=False),
    partition_by=("sale_year", "sale_month"),
)


def seed_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the input table from the feed, partitioned by the raw date string, and read it back."""
    workspace = Workspace(spark, data_dir)
    table = workspace.config_to_seed().table(TRANSACTIONS)
    seed_table(workspace.read("store_transactions"), table)
    return read_table(spark, table)


SEED_INPUT_TABLE_SQL = """
    SELECT sku, store, sales, units, date FROM store_transactions WHERE date IS DISTINCT FROM ''
"""


def partition_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transaction lines partitioned by date, then read a two-week range by path."""
    workspace = Workspace(spark, data_dir)
    path = f"{workspace.root}/transactions"
    write_folder(_read_dated_lines(workspace), path, TRANSACTIONS.partition_by)
    column_order = ("date", "sku", "store", "sales", "units")
    schema = StructType([TRANSACTIONS.schema[name] for name in column_order])
    return read_location(spark, path, schema).filter(
        "date BETWEEN '20230301' AND '20230314'"
    )


PARTITION_RANGE_SCAN_SQL = """
    SELECT date, sku, store, sales, units FROM store_transactions
    WHERE date BETWEEN '20230301' AND '20230314'
"""


def register_existing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table over the `measure_history` files and summarize each date partition.

    Registering the same name again over the `measure_rebuild` files must be a no-op.
    """
    workspace = Workspace(spark, data_dir)
    table = workspace.config().table(MEASURES)
    paths = {
        name: f"{workspace.root}/{name}"
        for name in ("measure_history", "measure_rebuild")
    }
    write_tasks = [
        partial(write_folder, workspace.read(name), path, table.partition_by)
        for name, path in paths.items()
    ]
    run_together(spark, write_tasks)
    for path in paths.values():
        register_table(spark, replace(table, path=path))
    return summarize(read_table(spark, table), ["dt"], "bar", label="foo")


REGISTER_EXISTING_FILES_SQL = f"""
    SELECT dt, count(*) AS n_rows, count(DISTINCT foo) AS n_labels, {sql.MEAN_BAR} AS avg_bar
    FROM measure_history GROUP BY dt
"""


def overwrite_many_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history partitions for the dates in the batch and read the table back."""
    workspace = Workspace(spark, data_dir)
    table = workspace.output_holding(workspace.config())
    overwrite_partitions(workspace.labelled_batch().filter("dt IS NOT NULL"), table)
    return read_table(spark, table)


OVERWRITE_MANY_PARTITIONS_SQL = f"""
    WITH batch AS (SELECT * FROM batch_rows WHERE foo IS NOT NULL AND dt IS NOT NULL)
    SELECT * FROM {sql.partition_overwrite_sql("measure_history", "batch")}
"""


def replace_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the input table with one that has a different schema and partitioning.

    The all-string table partitioned by day becomes a typed table partitioned by year and month.
    """
    workspace = Workspace(spark, data_dir)
    config = workspace.config_to_seed()
    replace_table(_read_dated_lines(workspace), config.table(TRANSACTIONS))
    typed_df = parse_valid_lines(workspace.read("store_transactions")).withColumns(
        {"sale_year": F.year("sale_day"), "sale_month": F.month("sale_day")}
    )
    table = config.table(_MONTHLY_LINES)
    replace_table(typed_df, table)
    return read_table(spark, table)


REPLACE_TABLE_LAYOUT_SQL = f"""
    SELECT sku, store, sales, units, sale_day, year(sale_day)::INT AS sale_year,
        month(sale_day)::INT AS sale_month
    FROM {sql.VALID_LINES}
"""


def _read_dated_lines(workspace: Workspace) -> DataFrame:
    lines_df = workspace.read("store_transactions").select(*TEXT_COLUMNS)
    return lines_df.filter("date != ''")
