"""Skew-aware window operations for groups of any size.

A window sends each group to one task. That is the fastest plan for small groups, but fails when
one group holds much of the table. These functions first measure skew across shuffle partitions.
Rows in skewed partitions are then range-partitioned into ordered slices of roughly equal size.
Each slice is processed separately, with only the minimal state carried over from earlier slices.
All other rows use a plain window.

Both strategies give the same result. `split=True` forces slicing for all rows, and `split=False`
forces a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.sources.scratch import ScratchDir

# Up to this many rows, sorting in a single task is faster than splitting into slices.
MIN_HOT_ROWS = 50_000

_SLICES_PER_TASK = 4
_SLICE = "_slice"

_Transform = Callable[[DataFrame], DataFrame]


def detect_hot_groups(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for the groups in skewed shuffle partitions, or None if there are none.

    A partition is skewed if its row count exceeds both `MIN_HOT_ROWS` and twice the average.
    Reads only the key columns and collects one count per partition.
    """
    n_partitions = _get_shuffle_partitions(df)
    partition_id = F.pmod(F.hash(*keys), F.lit(n_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = max(MIN_HOT_ROWS, 2 * sum(partition_sizes.values()) / n_partitions)
    skewed_partitions = [
        index for index, n_rows in partition_sizes.items() if n_rows > skew_threshold
    ]
    return partition_id.isin(skewed_partitions) if skewed_partitions else None


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    n_preceding: int,
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add `preceding`: the `columns` of up to `n_preceding` prior group rows, oldest first."""

    def apply_window(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*extra_keys, *keys)
            .orderBy(*order_by)
            .rowsBetween(-n_preceding, -1)
        )
        return subset_df.withColumn(
            "preceding", F.collect_list(F.struct(*columns)).over(window)
        )

    def apply_sliced(subset_df: DataFrame) -> DataFrame:
        sliced_df = _assign_range_slices(subset_df, [*keys, *order_by])
        reverse_window = Window.partitionBy(_SLICE).orderBy(
            *map(F.desc, [*keys, *order_by])
        )
        # A slice may have only one row, so copy trailing rows to the next `n_preceding` slices.
        overlap_df = (
            sliced_df.withColumn("_from_end", F.row_number().over(reverse_window))
            .filter(F.col("_from_end") <= n_preceding)
            .withColumn(
                _SLICE,
                F.explode(F.sequence(F.col(_SLICE) + 1, F.col(_SLICE) + n_preceding)),
            )
        )
        windowed_df = apply_window(
            sliced_df.unionByName(overlap_df, allowMissingColumns=True), _SLICE
        )
        return windowed_df.filter(F.isnull("_from_end")).drop(_SLICE, "_from_end")

    return _route_by_skew(df, keys, split, apply_window, apply_sliced)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    *,
    split: bool | None = None,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Add `<name>_before` for each of `count_cols`: its sum over the group's preceding rows.

    `order_by` must be unique within a group, and the counts must not be null. If `df` is an
    aggregate, pass its input as `measured_on` to detect skew without computing `df` twice.
    """

    def apply_window(subset_df: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*extra_keys, *keys).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return subset_df.withColumns(
            {f"{c}_before": F.sum(c).over(window) - F.col(c) for c in count_cols}
        )

    def apply_sliced(subset_df: DataFrame) -> DataFrame:
        sliced_df = _assign_range_slices(subset_df, [*keys, *order_by]).withColumn(
            "_group", F.struct(*keys)
        )
        total_exprs = [
            f"{c}_before + zeroifnull(_offsets.{c}) AS {c}_before" for c in count_cols
        ]
        return (
            apply_window(sliced_df, _SLICE)
            .join(
                F.broadcast(_offsets(sliced_df, count_cols)), [_SLICE, "_group"], "left"
            )
            .select(*subset_df.columns, *map(F.expr, total_exprs))
        )

    return _route_by_skew(df, keys, split, apply_window, apply_sliced, measured_on)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    rank_col: str,
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add `rank_col`: one plus the number of rows in the group with a smaller `score_col`."""

    def apply_window(subset_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(score_col))
        return subset_df.withColumn(rank_col, rank.cast("bigint"))

    def apply_sliced(subset_df: DataFrame) -> DataFrame:
        join_key = F.struct(*keys, score_col).alias("_place")
        tie_counts = subset_df.groupBy(*keys, score_col).agg(
            F.count("*").alias("_ties")
        )
        running_counts = with_running_totals(
            tie_counts, keys, [score_col], ["_ties"], split=True
        )
        ranks_df = running_counts.select(
            join_key, (F.col("_ties_before") + 1).alias(rank_col)
        )
        return subset_df.select("*", join_key).join(ranks_df, "_place").drop("_place")

    return _route_by_skew(df, keys, split, apply_window, apply_sliced)


def with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    split: bool | None = None,
) -> DataFrame:
    """Add `slice`, an ID that is non-decreasing in a group's sort order and 0 for unskewed groups.

    Aggregating by group and slice first, then merging the slices in order, spreads the rows of
    a hot group across tasks.
    """
    sliced_df = _route_by_skew(
        df,
        keys,
        split,
        lambda subset_df: subset_df.withColumn(_SLICE, F.lit(0)),
        lambda subset_df: _assign_range_slices(subset_df, [*keys, *order_by]),
    )
    return sliced_df.withColumnRenamed(_SLICE, "slice")


def _route_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    split: bool | None,
    apply_window: _Transform,
    apply_sliced: _Transform,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    if split is not None:
        return apply_sliced(df) if split else apply_window(df)
    is_hot = detect_hot_groups(df if measured_on is None else measured_on, keys)
    if is_hot is None:
        return apply_window(df)
    return apply_window(df.filter(~is_hot)).unionByName(apply_sliced(df.filter(is_hot)))


def _assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign slice IDs to consecutive, non-empty ranges of the sorted rows.

    Spark derives the range bounds from a sample that differs between evaluations, so the
    result is materialized before it is reused.
    """
    n_slices = _SLICES_PER_TASK * _get_shuffle_partitions(df)
    sliced_df = df.repartitionByRange(n_slices, *order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    return ScratchDir(df.sparkSession).store(sliced_df)


def _offsets(sliced_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Return one row per slice with the running totals carried over from earlier slices.

    Only the last group in a slice can continue into the next one.
    """
    last_groups = sliced_df.groupBy(_SLICE).agg(F.max("_group").alias("_group"))
    window = Window.partitionBy("_group").orderBy(_SLICE)
    return (
        sliced_df.join(F.broadcast(last_groups), [_SLICE, "_group"])
        .groupBy(_SLICE, "_group")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "_offsets", F.struct(*(F.sum(c).over(window).alias(c) for c in count_cols))
        )
        .select((F.col(_SLICE) + 1).alias(_SLICE), "_group", "_offsets")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
