"""Pre-load data profiling jobs: exact statistics and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.operators import profile
from daybook.retail.feed import TEXT_COLUMNS
from daybook.retail.quality import (
    SERIES_SKETCH_TASK,
    build_delivery_report,
    find_feed_gaps,
)
from daybook.sources.tables import read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column in the feed to help choose its data type."""
    return profile.profile_columns(_read_feed(spark, data_dir), TEXT_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        count(*) FILTER ({column} = '') AS n_empty, count(DISTINCT {column}) AS n_distinct,
        max(length({column}))::INT AS max_length,
        first({column} ORDER BY n DESC, {column}) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (
        SELECT {column}, count({column}) OVER (PARTITION BY {column}) AS n FROM store_transactions)
    """ for column in TEXT_COLUMNS)


def store_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's missing date ranges, which may need a backfill."""
    return find_feed_gaps(_read_feed(spark, data_dir))


STORE_FEED_GAPS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT store, {sql.SALE_DAY} AS day FROM store_transactions
        WHERE store != '' AND day IS NOT NULL)
    SELECT store, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INT AS n_days
    FROM (SELECT *, lead(day) OVER (PARTITION BY store ORDER BY day) AS next_day FROM days)
    WHERE n_days > 0
"""


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and redeliveries per store, to size the lookback window for reruns."""
    return build_delivery_report(_read_feed(spark, data_dir))


DELIVERY_QUALITY_SQL = f"""
    WITH lines AS (
        SELECT store, count(*) AS n, count(DISTINCT [sku, sales, units, date]) AS n_versions
        FROM store_transactions GROUP BY store, line_id),
    repeats AS (
        SELECT store, sum(n)::BIGINT AS n_rows, count(*) AS n_lines,
            count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (n_versions > 1) AS n_corrected
        FROM lines GROUP BY store),
    delays AS (
        SELECT *, cume_dist() OVER (PARTITION BY store, delay IS NULL ORDER BY delay) AS share
        FROM (SELECT store, (received_at::DATE - {sql.SALE_DAY})::INT AS delay
            FROM store_transactions))
    SELECT * FROM repeats JOIN (
        SELECT store, count(*) FILTER (delay > 1) AS n_late,
            min(delay) FILTER (share >= 0.99) AS p99_delay, max(delay) AS max_delay
        FROM delays GROUP BY store) USING (store)
"""


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of (SKU, store) pairs and estimate weekly distinct counts from them."""
    result = SERIES_SKETCH_TASK(spark, Workspace(spark, data_dir).config())
    estimates = profile.estimate_weekly_distinct_counts(
        read_table(spark, result.table), "sale_day"
    )
    return estimates.withColumnRenamed("n_distinct", "n_series")


def approx_bar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of `bar` in `measure_history`, per date and overall."""
    history = Workspace(spark, data_dir).read("measure_history")
    return profile.estimate_quantiles(
        history, "dt", "bar", percents=(5, 25, 50, 75, 95, 99)
    )


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for at least 1% of feed rows and can cause data skew."""
    return profile.find_frequent_values(
        _read_feed(spark, data_dir), "sku", share=0.01, slack=0.002
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("store_transactions")
