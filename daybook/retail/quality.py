"""Data quality reports for the feed: completeness, timeliness and allow-list coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.parsing import parse_compact_date
from daybook.operators.profile import build_daily_distinct_sketches
from daybook.plans.load import Task
from daybook.retail.feed import SERIES_KEYS, TRANSACTIONS, parse_valid_lines
from daybook.sources.tables import Layout

SERIES_SKETCHES = Layout(
    "series_sketches",
    StructType()
    .add("sale_day", "date", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("sketch", "binary", nullable=False),
    partition_by=("sale_day",),
)
SERIES_SKETCH_TASK = Task(
    "SeriesSketchTask",
    TRANSACTIONS,
    SERIES_SKETCHES,
    lambda df, _: build_daily_distinct_sketches(
        parse_valid_lines(df), "sale_day", SERIES_KEYS
    ),
)


def find_feed_gaps(feed_df: DataFrame) -> DataFrame:
    """Return the date ranges with no data between each store's first and last sale dates.

    The window runs over each store's distinct dates rather than its lines, which bounds its size.
    """
    store_days_df = (
        feed_df.filter("store != ''")
        .select("store", "date")
        .distinct()
        .select("store", parse_compact_date("date").alias("day"))
    )
    # Invalid dates parse to null and sort first, so they never start a gap.
    return (
        store_days_df.withColumn(
            "previous", F.lag("day").over(Window.partitionBy("store").orderBy("day"))
        )
        .selectExpr(
            "store",
            "date_add(previous, 1) AS gap_start",
            "date_sub(day, 1) AS gap_end",
            "datediff(day, previous) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def build_delivery_report(feed_df: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Report resent and corrected line counts and arrival delays in days for each store."""
    filtered_df = feed_df.filter("store IS NOT NULL")
    return (
        _repeats(filtered_df)
        .join(_compute_delay_stats(filtered_df, late_after_days), "store", "left")
        .fillna(0, "n_late")
    )


def compute_allow_list_coverage(configs_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Count the rows, SKUs and stores that pass each config's SKU and store allow-lists.

    The feed is read once and aggregated by series. Each series is then joined to the configs
    that list its SKU or store, which avoids a cross join with all configs.
    """
    series_df = (
        feed_df.groupBy("sku", "store")
        .agg(F.count("*").alias("n"))
        .join(_build_allow_list_index(configs_df, "sku", "store"), "sku", "left")
        .join(_build_allow_list_index(configs_df, "store", "sku"), "store", "left")
    )
    # The trailing null is a sentinel for all configs that have neither allow-list.
    matching_configs_expr = (
        "flatten(array_compact(array(sku_alone, store_alone,"
        " array_intersect(sku_and_other, store_and_other), array(NULL))))"
    )
    coverage_df = (
        series_df.selectExpr(
            "sku", "store", "n", f"explode({matching_configs_expr}) AS passed_by"
        )
        .groupBy("passed_by")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("sku").alias("n_skus"),
            F.count_distinct("store").alias("n_stores"),
        )
    )
    join_condition = F.expr(
        "passed_by <=> nvl2(coalesce(sku_filter, store_filter), config_id, NULL)"
    )
    return (
        configs_df.join(coverage_df, join_condition, "left")
        .select("config_id", "n_rows", "n_skus", "n_stores")
        .fillna(0)
    )


def _build_allow_list_index(
    configs_df: DataFrame, key_col: str, other_col: str
) -> DataFrame:
    """Map each allowed value to its config IDs, split by whether they also filter `other_col`."""
    return (
        configs_df.withColumn(key_col, F.explode(f"{key_col}_filter"))
        .groupBy(key_col)
        .agg(
            F.expr(
                f"collect_set(nvl2({other_col}_filter, NULL, config_id)) AS {key_col}_alone"
            ),
            F.expr(
                f"collect_set(nvl2({other_col}_filter, config_id, NULL)) AS {key_col}_and_other"
            ),
        )
    )


def _repeats(feed_df: DataFrame) -> DataFrame:
    # Unlike the string columns, their 64-bit hash can be aggregated without sorting the feed.
    string_cols = ("sku", "sales", "units", "date")
    row_hash = F.xxhash64(*string_cols, *map(F.isnull, string_cols))
    return (
        feed_df.groupBy("line_id", "store")
        .agg(
            F.count("*").alias("n"),
            (F.min(row_hash) != F.max(row_hash)).alias("corrected"),
        )
        .groupBy("store")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_lines"),
            F.count_if(F.col("n") > 1).alias("n_repeated"),
            F.count_if("corrected").alias("n_corrected"),
        )
    )


def _compute_delay_stats(feed_df: DataFrame, late_after_days: int) -> DataFrame:
    """Compute each store's late row count and its p99 and maximum arrival delay.

    The percentile is exact and is computed from a histogram of whole-day delays, not the raw rows.
    """
    delay_days = F.datediff(F.to_date("received_at"), parse_compact_date("date"))
    store_window = Window.partitionBy("store")
    return (
        feed_df.groupBy("store", delay_days.alias("delay"))
        .agg(F.count("*").alias("n"))
        .withColumn("n", F.nvl2("delay", "n", F.lit(0)))
        .withColumn("n_so_far", F.sum("n").over(store_window.orderBy("delay")))
        .withColumn("n_all", F.sum("n").over(store_window))
        .groupBy("store")
        .agg(
            F.sum(F.when(F.col("delay") > late_after_days, F.col("n"))).alias("n_late"),
            F.expr("min(delay) FILTER (WHERE n_so_far * 100 >= n_all * 99)").alias(
                "p99_delay"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
