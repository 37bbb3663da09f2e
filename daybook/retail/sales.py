"""Sales aggregations at each reporting grain, and the tasks that load them.

Amounts are summed as decimals, so totals are exact and do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.config import JobConfig
from daybook.errors import ConfigError
from daybook.functions.dates import WeeklySchedule, timestamp_ntz_literal, week_start
from daybook.functions.parsing import parse_amount
from daybook.operators.ordered import with_rank
from daybook.plans.backfill import backfill
from daybook.plans.incremental import recompute_affected_partitions
from daybook.plans.load import DEFAULT_RUN_NAME, MEASURES, Task, load_dates, read_source
from daybook.retail.feed import (
    FEED,
    TRANSACTIONS,
    TYPED_LINES,
    filter_by_sale_days,
    parse_valid_lines,
)
from daybook.sources.tables import Layout

# When the production job is triggered.
PRODUCTION_SCHEDULE = WeeklySchedule("Tuesday", time(7, 0, 20), "America/Santiago")

TOTAL_TYPE = "decimal(28,2)"

DAILY_STORE_TOTALS = Layout(
    "daily_store_totals",
    StructType()
    .add("sale_day", "date", nullable=False)
    .add("store", "string", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("sales", TOTAL_TYPE, nullable=False)
    .add("units", "long", nullable=False),
    partition_by=("sale_day",),
)
WEEKLY_SALES = Layout(
    "weekly_sales",
    StructType()
    .add("week_start", "date", nullable=False)
    .add("sku", "string", nullable=False)
    .add("store", "string", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("n_days", "long", nullable=False)
    .add("sales", TOTAL_TYPE, nullable=False)
    .add("units", "long", nullable=False)
    .add("returned_units", "long", nullable=False)
    .add("avg_price", "double"),
    partition_by=("week_start",),
)
MONTHLY_REPORT = Layout(
    "monthly_report",
    StructType()
    .add("month_start", "date", nullable=False)
    .add("store", "string", nullable=False)
    .add("sales", TOTAL_TYPE, nullable=False)
    .add("units", "long", nullable=False)
    .add("n_days", "long", nullable=False)
    .add("best_day", "date", nullable=False)
    .add("sales_rank", "long", nullable=False),
    partition_by=("month_start",),
)


def totals() -> list[Column]:
    """Return the aggregate expressions shared by every grain: `n_rows`, `sales` and `units`."""
    return [
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in ("sales", "units")),
    ]


def extract_line_amounts(transactions_df: DataFrame) -> DataFrame:
    """Return raw lines that have a SKU, adding it as `foo` and the amount (or null) as `bar`."""
    return transactions_df.filter("sku IS NOT NULL").withColumns(
        {"foo": F.col("sku"), "bar": parse_amount(F.col("sales")).cast("double")}
    )


def daily_store_totals(lines_df: DataFrame) -> DataFrame:
    """Aggregate typed lines by day and store."""
    return lines_df.groupBy("sale_day", "store").agg(*totals())


def weekly_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate typed lines by week, SKU and store."""
    return (
        lines_df.groupBy(week_start("sale_day").alias("week_start"), "sku", "store")
        .agg(
            *totals(),
            # Count days with a weekday bitmask to avoid the second shuffle of a distinct count.
            F.expr("bit_count(bit_or(shiftleft(1, weekday(sale_day))))").alias(
                "n_days"
            ),
            F.expr("sum(greatest(-units, 0))").alias("returned_units"),
        )
        .withColumn(
            "avg_price", F.expr("CASE WHEN units > 0 THEN double(sales) / units END")
        )
    )


def monthly_report(daily_df: DataFrame) -> DataFrame:
    """Roll up daily store totals by month, adding each store's best day and sales rank."""
    monthly_df = daily_df.groupBy(
        F.trunc("sale_day", "month").alias("month_start"), "store"
    ).agg(
        F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
        F.sum("units").alias("units"),
        F.count("*").alias("n_days"),
        F.expr("min_by(sale_day, (-sales, sale_day))").alias("best_day"),
    )
    scored_df = monthly_df.withColumn("score", F.negative("sales"))
    return with_rank(scored_df, ["month_start"], "score", "sales_rank").drop("score")


def load_scheduled_runs(
    spark: SparkSession,
    config: JobConfig,
    run_dates: Sequence[date] | None = None,
    schedule: WeeklySchedule = PRODUCTION_SCHEDULE,
) -> list[date]:
    """For each scheduled run, load the sales per SKU received since the previous run.

    `run_dates` selects the runs to load. If omitted, all are loaded in one pass over the input.
    """
    feed_df = read_source(spark, config, FEED).filter("sku IS NOT NULL")
    if run_dates:
        # Pad the range to cover any time zone. Literal bounds let the scan skip other weeks.
        start = datetime.combine(min(run_dates), time()) - timedelta(days=8)
        stop = datetime.combine(max(run_dates), time()) + timedelta(days=2)
        feed_df = feed_df.filter(
            F.col("received_at").between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(stop)
            )
        )
    batches_df = feed_df.groupBy(
        schedule.firing_day(F.col("received_at")).alias("dt"), F.col("sku").alias("foo")
    ).agg(F.sum(parse_amount(F.col("sales"))).cast("double").alias("bar"))
    return load_dates(batches_df, config, run_dates)


def load_firing(spark: SparkSession, config: JobConfig) -> list[date]:
    """Load the scheduled production run for the execution date. Entry point for the scheduler."""
    if not PRODUCTION_SCHEDULE.fires_on(config.execution_date):
        raise ConfigError(
            f"{config.execution_date} is not a {PRODUCTION_SCHEDULE.weekday}"
        )
    return load_scheduled_runs(spark, config, [config.execution_date])


def backfill_sku_sales(
    spark: SparkSession,
    config: JobConfig,
    start_date: date | str,
    end_date: date | str,
    max_steps: int | None = None,
) -> list[date]:
    """Backfill the output with daily sales per SKU and return the dates still pending."""

    def compute_daily_sku_sales(days: Sequence[date]) -> DataFrame:
        return (
            parse_valid_lines(
                filter_by_sale_days(read_source(spark, config, TRANSACTIONS), days)
            )
            .groupBy(F.col("sale_day").alias("dt"), F.col("sku").alias("foo"))
            .agg(F.sum("sales").cast("double").alias("bar"))
        )

    return backfill(
        spark,
        config,
        compute_daily_sku_sales,
        start_date,
        end_date,
        max_steps=max_steps,
    )


def restate_daily_totals(
    spark: SparkSession, config: JobConfig, until: datetime | None = None
) -> list[date]:
    """Incrementally refresh the daily store totals and return the dates that were rewritten."""
    feed_df = read_source(spark, config, FEED)
    return recompute_affected_partitions(
        parse_valid_lines(feed_df),
        config,
        DAILY_STORE_TOTALS,
        daily_store_totals,
        until=until,
        rows_of=lambda days: parse_valid_lines(filter_by_sale_days(feed_df, days)),
    )


SAMPLE_TASK = Task(
    DEFAULT_RUN_NAME,
    TRANSACTIONS,
    MEASURES,
    lambda df, _: extract_line_amounts(df),
    means=("bar",),
)
WEEKLY_SALES_TASK = Task(
    "WeeklySalesTask",
    TRANSACTIONS,
    WEEKLY_SALES,
    lambda df, _: weekly_sales(parse_valid_lines(df)),
    means=("sales",),
)
REPORT_WORKFLOW = (
    Task("TypeLinesTask", FEED, TYPED_LINES, lambda df, _: parse_valid_lines(df)),
    Task(
        "TotalsTask",
        TYPED_LINES,
        DAILY_STORE_TOTALS,
        lambda df, _: daily_store_totals(df),
    ),
    Task(
        "ReportTask",
        DAILY_STORE_TOTALS,
        MONTHLY_REPORT,
        lambda df, _: monthly_report(df),
    ),
)
