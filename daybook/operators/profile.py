"""Column profiling: exact statistics and means, and sketch-based approximations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import week_start
from daybook.functions.metrics import FALLBACK_MEAN, is_finite
from daybook.sources.scratch import ScratchDir

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# About 100 KB per sketch, with a rank error below 0.08% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
# Number of tasks in the first stage of merging the per-partition frequent-value sketches.
_SKETCH_MERGE_PARALLELISM = 64


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null, empty and distinct counts, max length and mode for each string column.

    All columns are profiled in a single pass. Ties for the mode resolve to the smallest value.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "n", F.lit(1)
    )
    # A zero-count placeholder row keeps each column in the output when the input is empty.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    return (
        unpivoted_df.union(placeholder_df)
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("sum(if(value IS NULL, n, 0))").alias("n_null"),
            F.expr("sum(if(value = '', n, 0))").alias("n_empty"),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
            F.expr(
                "min_by(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, n))").alias("top_count"),
        )
    )


def compute_batch_means(
    batches_df: DataFrame, records_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute an `avg_<measure>` metric per batch and measure, including empty batches.

    If there are no values to average, the metric is `FALLBACK_MEAN` and `used_fallback` is true.
    """
    agg_exprs = []
    for measure in measures:
        agg_exprs.append(F.avg(measure).cast("double").alias(f"avg_{measure}"))
        agg_exprs.append(F.count(measure).alias(f"n_{measure}"))
    metrics = [
        F.struct(
            F.lit(f"avg_{measure}").alias("metric_name"),
            F.coalesce(f"avg_{measure}", F.lit(FALLBACK_MEAN)).alias("metric_value"),
            F.zeroifnull(f"n_{measure}").alias("n_values"),
        )
        for measure in measures
    ]
    return (
        batches_df.select(key)
        .join(records_df.groupBy(key).agg(*agg_exprs), key, "left")
        .select(key, F.inline(F.array(*metrics)))
        .withColumn("used_fallback", F.col("n_values") == 0)
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, measure: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of a measure's finite values per `group_col` and overall (scope `all`).

    Each estimate is an input value whose rank is within about 0.1% of the requested rank.
    Each row is added to one KLL sketch. Sketches are merged per group in two stages, and the
    group sketches are then merged to produce `all`.
    """
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    merge_bucket = F.spark_partition_id() % _SKETCH_MERGE_PARALLELISM
    group_sketches_df = (
        df.filter(is_finite(F.col(measure)))
        .select(
            F.col(group_col).cast("string"), F.col(measure).cast("double"), merge_bucket
        )
        .toDF("scope", "value", "merger")
        .groupBy("scope", "merger")
        .agg(F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("scope")
        .agg(merged_sketch)
    )
    group_sketches_df = ScratchDir(df.sparkSession).store(group_sketches_df)
    overall_df = group_sketches_df.groupBy(F.lit("all").alias("scope")).agg(
        merged_sketch
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percents])
    )
    exploded_estimates = F.explode(F.map_from_arrays(F.lit(list(percents)), estimates))
    return (
        group_sketches_df.union(overall_df)
        .select("*", exploded_estimates.alias("pct", "estimate"))
        .select(
            "scope",
            "pct",
            F.kll_sketch_get_n_double("sketch").alias("n_values"),
            "estimate",
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, share: float, slack: float
) -> DataFrame:
    """Return values with a relative frequency of at least `share`, with estimated counts.

    Values with a frequency below `share - slack` are never returned, and the count error is at
    most `slack / 2` times the total. Each task emits one fixed-size sketch, regardless of the
    column's cardinality.
    """
    if not 0 < slack < share <= 1:
        raise ValueError("slack and share must satisfy 0 < slack < share <= 1")
    max_error = slack / 2
    # The sketch overestimates by at most 3.5 times the total divided by its capacity.
    capacity = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (share - slack))
    sketches_df = (
        df.dropna(subset=column)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_PARALLELISM)))
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {capacity})").alias("sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_total")
        .filter(F.col("count") >= F.col("n_total") * (share - max_error))
        .selectExpr(f"item AS {column}", "count AS n_estimate", "n_total")
    )


def build_daily_distinct_sketches(
    df: DataFrame, date_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return `n_rows` and a mergeable HyperLogLog `sketch` of `keys` combinations for each day."""
    sketch = F.hll_sketch_agg(F.xxhash64(*keys), _DISTINCT_SKETCH_BITS)
    return df.groupBy(date_col).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def estimate_weekly_distinct_counts(sketches_df: DataFrame, date_col: str) -> DataFrame:
    """Roll up daily sketches into `n_rows` and `n_distinct` per week and overall (scope `all`)."""
    agg_exprs = (
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    weekly_df = sketches_df.groupBy(
        week_start(date_col).cast("string").alias("scope")
    ).agg(*agg_exprs)
    overall_df = weekly_df.agg(*agg_exprs).withColumn("scope", F.lit("all"))
    return weekly_df.unionByName(overall_df).select(
        "scope", "n_rows", F.hll_sketch_estimate("sketch").alias("n_distinct")
    )
