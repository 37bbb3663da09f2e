"""Feature engineering and training data for the demand models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.config import JobConfig
from daybook.plans.load import Task, read_source
from daybook.retail.feed import (
    FEED,
    SERIES_KEYS,
    TRANSACTIONS,
    filter_by_sale_range,
    parse_valid_lines,
)
from daybook.sources.tables import Layout

DEMAND_FEATURES = Layout(
    "demand_features",
    StructType()
    .add("sku", "string", nullable=False)
    .add("store", "string", nullable=False)
    .add("sale_day", "date", nullable=False)
    .add("units", "long", nullable=False)
    .add("weekday", "integer", nullable=False)
    .add("units_lag_7", "long", nullable=False)
    .add("units_prev_7", "long", nullable=False)
    .add("units_prev_28", "long", nullable=False)
    .add("days_since_last", "integer"),
    partition_by=("sale_day",),
)


def extract_purchases(feed_df: DataFrame) -> DataFrame:
    """Return valid line items with their unit `price`, excluding returns, free items and voids."""
    purchases_df = parse_valid_lines(feed_df).filter("sales > 0 AND units > 0")
    return purchases_df.withColumn("price", F.expr("double(sales) / units"))


def read_purchases(
    spark: SparkSession,
    config: JobConfig,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Read purchases from the environment's input, optionally limited to [`start`, `stop`)."""
    return extract_purchases(
        filter_by_sale_range(read_source(spark, config, FEED), start, stop)
    )


def build_daily_features(lines_df: DataFrame) -> DataFrame:
    """Aggregate units per series and sale day, adding lag and rolling features from prior days only.

    Range frames over calendar days treat missing days as zero, so no gap filling is needed.
    Aggregating first limits each window partition to one row per day, regardless of sales volume.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("day_number")

    def sum_units_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("units").over(window.rangeBetween(start_offset, end_offset))
        )

    return (
        lines_df.groupBy(*SERIES_KEYS, "sale_day")
        .agg(F.sum("units").alias("units"))
        .withColumn("day_number", F.unix_date("sale_day"))
        .select(
            *SERIES_KEYS,
            "sale_day",
            "units",
            (F.weekday("sale_day") + 1).alias("weekday"),
            sum_units_between(-7, -7).alias("units_lag_7"),
            sum_units_between(-7, -1).alias("units_prev_7"),
            sum_units_between(-28, -1).alias("units_prev_28"),
            (F.col("day_number") - F.lag("day_number").over(window)).alias(
                "days_since_last"
            ),
        )
    )


def build_weekly_series(
    feed_df: DataFrame, keys: tuple[str, ...], start: date | None, stop: date
) -> DataFrame:
    """Build a `weeks` array of valid weekly units per key, from its first week with data to `stop`.

    Weeks are counted back from `stop`, and missing weeks are zero-filled. If `start` is None, all
    history is used. Rows are aggregated by week first, so row size is bounded by the week count.
    """
    weeks_back_expr = (
        f"int((datediff(DATE '{stop}', sale_day) - 1) DIV 7) AS weeks_back"
    )
    zero_fill_expr = "transform(sequence(oldest, 0), back -> coalesce(try_element_at(sold, back), 0D))"
    return (
        parse_valid_lines(filter_by_sale_range(feed_df, start, stop))
        .groupBy(*keys, F.expr(weeks_back_expr))
        .agg(F.sum("units").cast("double").alias("units"))
        .groupBy(*keys)
        .agg(
            F.max("weeks_back").alias("oldest"),
            F.map_from_entries(F.collect_list(F.struct("weeks_back", "units"))).alias(
                "sold"
            ),
        )
        .select(*keys, F.expr(zero_fill_expr).alias("weeks"))
    )


FEATURES_TASK = Task(
    "FeaturesTask",
    TRANSACTIONS,
    DEMAND_FEATURES,
    lambda df, _: build_daily_features(parse_valid_lines(df)),
    means=("units",),
)
