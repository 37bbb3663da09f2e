"""Streaming jobs for the point-of-sale feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.plans.incremental import add_once, unseen_rows
from daybook.retail.feed import (
    FEED,
    QUARANTINE,
    TEXT_COLUMNS,
    get_invalid_lines,
    is_valid,
    parse_valid_lines,
)
from daybook.retail.sales import TOTAL_TYPE, totals
from daybook.sources.partitioning import consolidate_partitions
from daybook.sources.scratch import force_evaluation
from daybook.sources.tables import Layout
from daybook.streaming.sinks import (
    append_piece,
    build_append_writer,
    get_checkpoint_location,
    build_foreach_batch_writer,
    build_batch_partitioned_writer,
    build_upsert_writer,
)

LANDED_LINES = Layout(
    "landed_lines",
    StructType(list(FEED.schema)).add("dt", "date", nullable=False),
    partition_by=("dt",),
)
_VERSION_COLUMNS = ("line_id", *TEXT_COLUMNS)
LINE_VERSIONS = Layout(
    "line_versions",
    StructType([FEED.schema[name] for name in _VERSION_COLUMNS]).add(
        "piece", "long", nullable=False
    ),
    partition_by=("piece",),
)
DAILY_SKU_TOTALS = Layout(
    "daily_sku_totals",
    StructType()
    .add("sale_day", "date", nullable=False)
    .add("sku", "string", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("sales", TOTAL_TYPE, nullable=False)
    .add("units", "long", nullable=False)
    .add("last_received_at", "timestamp_ntz", nullable=False)
    .add("piece", "long", nullable=False),
    partition_by=("sale_day",),
)
# A stream has no execution date, and too few invalid rows to justify daily partitions.
STREAM_QUARANTINE = Layout("stream_quarantine", QUARANTINE.schema[:-1])
ARRIVAL_WINDOWS = Layout(
    "arrival_windows",
    StructType()
    .add("window_start", "timestamp_ntz", nullable=False)
    .add("n_rows", "long", nullable=False)
    .add("n_invalid", "long", nullable=False)
    .add("invalid_share", "double", nullable=False)
    .add("month_start", "date", nullable=False),
    partition_by=("month_start",),
)


def land_lines(feed_df: DataFrame, config: JobConfig) -> DataStreamWriter:
    """Append every raw row exactly once, partitioned by arrival date."""
    return build_append_writer(
        feed_df.withColumn("dt", F.to_date("received_at")), config.table(LANDED_LINES)
    )


def pass_first_arrivals(feed_df: DataFrame, config: JobConfig) -> DataStreamWriter:
    """Write the first occurrence of each line version, dropping duplicates however late they are.

    The query is stateless: the table holds every version seen so far, and each micro-batch is
    deduplicated against the stored versions of its lines. A version deleted from the table is
    treated as new if it arrives again.
    """
    deduplicate = partial(unseen_rows, key="line_id")
    return build_batch_partitioned_writer(
        feed_df.select(*_VERSION_COLUMNS), config.table(LINE_VERSIONS), keep=deduplicate
    )


def keep_daily_totals(feed_df: DataFrame, config: JobConfig) -> DataStreamWriter:
    """Add each micro-batch's valid rows to the daily SKU totals and quarantine invalid rows.

    The feed is read once. The query is stateless, so the table is the only copy of the totals.
    """
    totals_table = config.table(DAILY_SKU_TOTALS)
    quarantine_table = config.table(STREAM_QUARANTINE)
    merge_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.sum("sales").cast(TOTAL_TYPE).alias("sales"),
        F.sum("units").alias("units"),
        F.max("last_received_at").alias("last_received_at"),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_received_at = F.max("received_at").alias("last_received_at")
        totals_df = (
            parse_valid_lines(batch_df.persist())
            .groupBy("sale_day", "sku")
            .agg(*totals(), last_received_at)
        )
        invalid_df = consolidate_partitions(get_invalid_lines(batch_df))
        writes = [
            partial(add_once, totals_df, batch_id, totals_table, ["sku"], merge_aggs),
            partial(
                append_piece,
                invalid_df,
                batch_id,
                quarantine_table,
                get_checkpoint_location(totals_table),
            ),
        ]
        try:
            # Materialize the cache first, or each concurrent write would read the batch to fill it.
            force_evaluation(batch_df.select())
            run_together(batch_df.sparkSession, writes)
        finally:
            batch_df.unpersist()

    return build_foreach_batch_writer(
        feed_df, write_batch, totals_table, quarantine_table
    )


def monitor_arrivals(
    feed_df: DataFrame, config: JobConfig, hours: int = 6
) -> DataStreamWriter:
    """Upsert the row count and invalid row ratio for sliding windows that start on every hour."""
    windows_df = (
        feed_df.select("received_at", (~is_valid()).alias("invalid"))
        .groupBy(F.window("received_at", f"{hours} hours", "1 hour"))
        .agg(F.count("*").alias("n_rows"), F.count_if("invalid").alias("n_invalid"))
        .selectExpr(
            "window.start AS window_start",
            "n_rows",
            "n_invalid",
            "n_invalid / n_rows AS invalid_share",
            "trunc(date(window.start), 'month') AS month_start",
        )
    )
    return build_upsert_writer(
        windows_df, config.table(ARRIVAL_WINDOWS), ["window_start"]
    )
