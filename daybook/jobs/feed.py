"""Jobs that load the raw point-of-sale feed into typed line items and sales aggregates."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators.filters import is_one_of
from daybook.plans.load import read_source
from daybook.retail.feed import (
    FEED,
    QUARANTINE,
    load_typed_lines,
    merge_line_versions,
    quarantine,
)
from daybook.retail.sales import (
    DAILY_STORE_TOTALS,
    WEEKLY_SALES_TASK,
    restate_daily_totals,
)
from daybook.sources.scratch import ScratchDir
from daybook.sources.tables import read_table


def typed_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and load valid feed lines, quarantine invalid ones, and return the typed table."""
    return read_table(
        spark, load_typed_lines(spark, Workspace(spark, data_dir).config())
    )


TYPED_LINES_SQL = f"SELECT * FROM {sql.VALID_LINES}"


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return them, listing the columns that failed validation."""
    config = Workspace(spark, data_dir).config()
    quarantine(read_source(spark, config, FEED), config)
    return read_table(spark, config.table(QUARANTINE))


QUARANTINED_LINES_SQL = f"""
    SELECT *, concat_ws(',', if(sku != '', NULL, 'sku'), if(store != '', NULL, 'store'),
            if(({sql.AMOUNT}) IS NULL, 'sales', NULL), if(({sql.UNITS}) IS NULL, 'units', NULL),
            if(({sql.SALE_DAY}) IS NULL, 'date', NULL)) AS bad_columns,
        DATE '2023-03-14' AS dt
    FROM store_transactions WHERE bad_columns != ''
"""


def weekly_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales totals by week, SKU and store, and return the output table."""
    return read_table(
        spark, WEEKLY_SALES_TASK(spark, Workspace(spark, data_dir).config()).table
    )


WEEKLY_SALES_SQL = f"""
    SELECT date_trunc('week', sale_day)::DATE AS week_start, sku, store, count(*) AS n_rows,
        count(DISTINCT sale_day) AS n_days, sum(sales)::DECIMAL(28, 2) AS sales,
        sum(units)::BIGINT AS units, sum(if(units < 0, -units, 0))::BIGINT AS returned_units,
        CASE WHEN sum(units) > 0 THEN sum(sales)::DOUBLE / sum(units) END AS avg_price
    FROM {sql.VALID_LINES} GROUP BY ALL
"""


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily store totals as of the execution date, then restate them with later arrivals.

    Returns the final totals joined with the initial load's sales. `restated` flags the days
    written by both loads.
    """
    config = Workspace(spark, data_dir).config()
    table = config.table(DAILY_STORE_TOTALS)
    cutoff = datetime.combine(config.execution_date, time())
    initial_dates = restate_daily_totals(spark, config, until=cutoff)
    initial_df = read_table(spark, table).selectExpr(
        "sale_day", "store", "sales AS sales_before"
    )
    initial_df = ScratchDir(spark).store(initial_df)
    updated_dates = restate_daily_totals(spark, config)
    return (
        read_table(spark, table)
        .join(initial_df, ["sale_day", "store"], "left")
        .withColumn(
            "restated", is_one_of("sale_day", set(initial_dates) & set(updated_dates))
        )
    )


RESTATED_TOTALS_SQL = f"""
    WITH lines AS (SELECT *, received_at < TIMESTAMP '2023-03-14' AS early FROM {sql.VALID_LINES})
    SELECT sale_day, store, {sql.TOTALS},
        (sum(sales) FILTER (early))::DECIMAL(28, 2) AS sales_before,
        sale_day IN (SELECT sale_day FROM lines GROUP BY 1 HAVING count(DISTINCT early) = 2)
            AS restated
    FROM lines GROUP BY sale_day, store
"""


def upsert_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in monthly batches and return the latest version of each line."""
    return read_table(
        spark, merge_line_versions(spark, Workspace(spark, data_dir).config())
    )


LATEST_LINE_VERSIONS_SQL = f"""
    SELECT * FROM {sql.VALID_LINES}
    QUALIFY 1 = row_number() OVER (PARTITION BY line_id
        ORDER BY received_at DESC, sale_day DESC, store DESC, sku DESC, sales DESC, units DESC)
"""
