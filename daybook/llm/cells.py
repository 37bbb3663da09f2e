"""Skew-aware co-grouping of two tables by join key into groups of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.scratch import ScratchDir


def assign_cells(
    left_df: DataFrame,
    right_df: DataFrame,
    n_cells: int,
    rows_per_slice: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Add `cell` to both sides so each left/right pair with equal `key` shares exactly one cell.

    Non-skewed keys are hash-partitioned into `n_cells` cells. A key with more than
    `rows_per_slice` rows on either side is salted: each side is split into slices by a hash of
    `member` and replicated across the other side's slices. Each pair of slices gets its own
    cell, so hot keys do not inflate cell size and no matching pair is lost.
    """
    keys_df = left_df.select("key", F.lit(True).alias("is_left")).union(
        right_df.select("key", F.lit(False))
    )
    slice_counts_df = keys_df.groupBy("key").agg(
        F.ceil(F.count_if("is_left") / rows_per_slice).alias("left_slices"),
        F.ceil(F.count_if(~F.col("is_left")) / rows_per_slice).alias("right_slices"),
    )
    hot_keys_df = scratch.store(
        slice_counts_df.filter("left_slices > 1 OR right_slices > 1")
    )
    salted_key = F.xxhash64("key", "left_slice", "right_slice")
    cell = F.when(
        F.isnull("left_slices"), F.pmod(F.xxhash64("key"), n_cells)
    ).otherwise(salted_key)

    def add_cell_column(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_replicas = F.coalesce(f"{other_side}_slices", F.lit(1))
        return (
            df.join(hot_keys_df, "key", "left")
            .filter(n_replicas > 0)
            .withColumn(f"{side}_slice", F.pmod(F.xxhash64("member"), f"{side}_slices"))
            .withColumn(
                f"{other_side}_slice", F.explode(F.sequence(F.lit(0), n_replicas - 1))
            )
            .select(*df.columns, cell)
            .toDF(*df.columns, "cell")
        )

    return add_cell_column(left_df, "left", "right"), add_cell_column(
        right_df, "right", "left"
    )
