"""Build an SCD Type 2 history of label values from dated snapshots."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.sources import catalog
from daybook.sources.local import create_literal_df
from daybook.sources.sinks import overwrite_partitions
from daybook.sources.tables import Layout, Table, read_table

# Closed intervals are immutable, so an update reads only the partition of open intervals. Their
# `last_seen` is the date of the last applied snapshot and is updated in the same write.
LABEL_HISTORY = Layout(
    "label_history",
    StructType()
    .add("foo", "string", nullable=False)
    .add("bar", "double")
    .add("valid_from", "date", nullable=False)
    .add("last_seen", "date", nullable=False)
    .add("valid_to", "date"),
    partition_by=("valid_to",),
)


def apply_snapshots(snapshots_df: DataFrame, table: Table) -> list[date]:
    """Update the history with snapshots newer than the last one applied and return their dates.

    Each `dt` is a full snapshot, in which a label's value is its maximum `bar`. A validity interval
    closes at the first snapshot where the label is missing or has a different value.
    """
    spark = snapshots_df.sparkSession
    table = catalog.with_stored_schema(spark, table)
    open_intervals_df = (
        read_table(spark, table).filter("valid_to IS NULL").drop("valid_to")
    )
    last_applied = [day for (day,) in open_intervals_df.select("last_seen").take(1)]
    new_snapshots_df = (
        snapshots_df.filter(f"dt > DATE '{last_applied[0]}'")
        if last_applied
        else snapshots_df
    )
    days = sorted(day for (day,) in new_snapshots_df.select("dt").distinct().collect())
    if not days:
        return []

    # Add zero to normalize -0.0 to 0.0.
    values_df = new_snapshots_df.groupBy("foo", "dt").agg(
        (F.max("bar") + 0.0).alias("bar")
    )
    values_df = values_df.selectExpr(
        "foo", "bar", "dt AS valid_from", "dt AS last_seen"
    )
    # Both this list and the row count per label are bounded by the number of dates.
    day_pairs = pairwise([*last_applied, *days, None])
    next_dates_df = create_literal_df(spark, day_pairs, "last_seen date, valid_to date")
    intervals_df = open_intervals_df.unionByName(values_df).join(
        F.broadcast(next_dates_df), "last_seen"
    )
    overwrite_partitions(_merge_adjacent_intervals(intervals_df), table)
    return days


def _merge_adjacent_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge adjacent intervals that have the same label and value."""
    label_window = Window.partitionBy("foo").orderBy("last_seen")
    start, end = (
        F.struct(F.col(column).alias("day"), "bar")
        for column in ("valid_from", "valid_to")
    )
    starts_interval = ~F.lag(end).over(label_window).eqNullSafe(start)
    ends_interval = ~F.lead(start).over(label_window).eqNullSafe(end)
    return (
        intervals_df.withColumns(
            {
                "opened": F.when(starts_interval, F.col("valid_from")),
                "closes": ends_interval,
            }
        )
        .withColumn("valid_from", F.max("opened").over(label_window))
        .filter("closes")
    )
