"""Point-of-sale feed ingestion: parse valid rows from raw strings and quarantine invalid ones.

A line is valid if it has a non-empty `sku` and `store`, an amount in `sales`, an integer in
`units` and a valid calendar date in `date`. Strings are never trimmed or case-folded, so a padded
code is a distinct code and a padded number is invalid.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.errors import ConfigError
from daybook.functions import parsing
from daybook.operators.filters import is_one_of, sample_groups
from daybook.plans.incremental import compute_increment_stats, merge_latest
from daybook.plans.load import read_source, write_batch
from daybook.plans.provision import seed_table
from daybook.session import direct_write_defaults
from daybook.sources import files
from daybook.sources.catalog import register_table
from daybook.sources.partitioning import consolidate_partitions
from daybook.sources.scratch import ScratchDir
from daybook.sources.sinks import WriteResult, drop_partitions, overwrite_partitions
from daybook.sources.tables import Layout, Table
from daybook.tracking.log import record_run

TEXT_COLUMNS = ("sku", "store", "sales", "units", "date")
SERIES_KEYS = ("sku", "store")

# The raw input: the business columns, the line ID and the arrival timestamp.
FEED = Layout(
    "input",
    StructType()
    .add("line_id", "long", nullable=False)
    .add("sku", "string")
    .add("store", "string")
    .add("sales", "string")
    .add("units", "string")
    .add("date", "string")
    .add("received_at", "timestamp_ntz", nullable=False),
    partition_by=("date",),
)
# The same input, for tasks that need only the business columns.
TRANSACTIONS = Layout(
    "input",
    StructType([FEED.schema[name] for name in TEXT_COLUMNS]),
    partition_by=("date",),
)
TYPED_LINES = Layout(
    "typed_lines",
    StructType()
    .add("line_id", "long", nullable=False)
    .add("sku", "string", nullable=False)
    .add("store", "string", nullable=False)
    .add("sales", parsing.AMOUNT_TYPE, nullable=False)
    .add("units", "long", nullable=False)
    .add("sale_day", "date", nullable=False)
    .add("received_at", "timestamp_ntz", nullable=False),
    partition_by=("sale_day",),
)
# The unpartitioned input, for small copies and for files that were delivered unpartitioned.
FLAT_FEED = Layout(FEED.role, FEED.schema)
LATEST_LINES = Layout("latest_lines", TYPED_LINES.schema, TYPED_LINES.partition_by)
QUARANTINE = Layout(
    "quarantine",
    StructType(list(FEED.schema))
    .add("bad_columns", "string", nullable=False)
    .add("dt", "date", nullable=False),
    partition_by=("dt",),
)

# Keep the latest version of a line by `received_at`. The rest are deterministic tie-breakers.
_VERSION_PRECEDENCE = ("received_at", "sale_day", "store", "sku", "sales", "units")


def is_valid() -> Column:
    """Return a predicate for whether a feed row passes all validation rules. Never null."""
    return reduce(and_, _validation_rules().values()).eqNullSafe(True)


def format_feed_date(day: date) -> str:
    """Format a date in the feed's `yyyyMMdd` format."""
    return day.isoformat().replace("-", "")


def filter_by_sale_days(feed_df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter the feed to `days`, comparing the raw date strings to allow partition pruning."""
    return feed_df.filter(is_one_of("date", [format_feed_date(day) for day in days]))


def filter_by_sale_range(
    feed_df: DataFrame, start: date | None = None, stop: date | None = None
) -> DataFrame:
    """Filter the feed from `start` (inclusive) to `stop` (exclusive). Invalid rows may also pass.

    Valid date strings sort chronologically, and filtering on them allows partition pruning.
    """
    if start is not None:
        feed_df = feed_df.filter(f"date >= '{format_feed_date(start)}'")
    return (
        feed_df
        if stop is None
        else feed_df.filter(f"date < '{format_feed_date(stop)}'")
    )


def parse_valid_lines(feed_df: DataFrame) -> DataFrame:
    """Return valid rows, casting `sales` and `units` to numbers and parsing `date` as `sale_day`."""
    parsed_cols = {
        "sales": F.expr(f"try_cast(sales AS {parsing.AMOUNT_TYPE}) AS sales"),
        "units": F.expr("try_cast(units AS bigint) AS units"),
        "date": parsing.parse_validated_compact_date("date").alias("sale_day"),
    }
    valid_df = feed_df.filter(reduce(and_, _validation_rules().values()))
    return valid_df.select(*(parsed_cols.get(name, name) for name in feed_df.columns))


def get_invalid_lines(feed_df: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, listing the columns that fail validation in `bad_columns`."""
    failed_cols = [
        F.when(rule, None).otherwise(name) for name, rule in _validation_rules().items()
    ]
    return feed_df.filter(~is_valid()).withColumn(
        "bad_columns", F.concat_ws(",", *failed_cols)
    )


def quarantine(feed_df: DataFrame, config: JobConfig) -> WriteResult:
    """Overwrite the execution date's quarantine partition with the feed's invalid rows.

    The partition is dropped if there are none.
    """
    table = config.table(QUARANTINE)
    write_result = write_batch(
        consolidate_partitions(get_invalid_lines(feed_df)), table, config.execution_date
    )
    if not write_result.n_rows:
        drop_partitions(feed_df.sparkSession, table, [(config.execution_date,)])
    return write_result


def load_typed_lines(spark: SparkSession, config: JobConfig) -> Table:
    """Load valid rows into the typed table, quarantine the rest, and record both row counts."""
    feed_df = read_source(spark, config, FEED)
    table = config.table(TYPED_LINES)
    load_valid_lines = partial(overwrite_partitions, parse_valid_lines(feed_df), table)
    load_result, quarantine_result = run_together(
        spark, [load_valid_lines, partial(quarantine, feed_df, config)]
    )
    metrics = {
        "n_loaded": load_result.n_rows,
        "n_quarantined": quarantine_result.n_rows,
    }
    record_run(spark, config, "TypeFeedTask", metrics)
    return table


def merge_line_versions(spark: SparkSession, config: JobConfig) -> Table:
    """Upsert valid input rows into the table of latest versions, one arrival month at a time.

    The input is parsed and partitioned by month once, so each merge reads only its own month.
    """
    lines_df = parse_valid_lines(read_source(spark, config, FEED))
    table = config.table(LATEST_LINES)
    register_table(spark, table)
    with ScratchDir(spark) as scratch:
        arrival_month = F.expr("trunc(date(received_at), 'month')")
        with direct_write_defaults(spark):
            staged_df = scratch.store(
                lines_df.withColumn("month", arrival_month), partition_by=["month"]
            )
        stats_by_month = compute_increment_stats(
            staged_df, table, "line_id", _VERSION_PRECEDENCE, by=["month"]
        )
        for (month_start,), stats in sorted(stats_by_month.items()):
            increment_df = staged_df.filter(is_one_of("month", [month_start]))
            merge_latest(
                increment_df, table, "line_id", _VERSION_PRECEDENCE, extent=stats
            )
    return table


def copy_sample(
    spark: SparkSession,
    source_config: JobConfig,
    target_config: JobConfig,
    fraction: float,
    seed: int = 0,
) -> Table:
    """Overwrite the target environment's input with a sample of complete series from the source."""
    table = target_config.table(FLAT_FEED)
    if files.qualify_path(spark, table.path) == files.qualify_path(
        spark, source_config.table(FEED).path
    ):
        raise ConfigError(
            f"the sample would replace the input it is drawn from, {table.path}"
        )
    seed_table(
        sample_groups(
            read_source(spark, source_config, FEED), SERIES_KEYS, fraction, seed
        ),
        table,
    )
    return table


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each column. Null values evaluate to false or null."""
    return {
        "sku": F.expr("sku != ''"),
        "store": F.expr("store != ''"),
        "sales": F.regexp_like("sales", F.lit(parsing.AMOUNT_PATTERN)),
        "units": F.regexp_like("units", F.lit(parsing.INTEGER_PATTERN)),
        "date": F.regexp_like("date", F.lit(parsing.COMPACT_DATE_PATTERN)),
    }
