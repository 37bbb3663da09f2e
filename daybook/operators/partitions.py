"""Summarize, fingerprint and diff the loads of a date-partitioned table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.equality import multiset_digest
from daybook.functions.metrics import mean_or_fallback
from daybook.operators.filters import is_one_of


def summarize(
    df: DataFrame, by: Sequence[str], measure: str, label: str | None = None
) -> DataFrame:
    """Compute `n_rows`, `n_labels` (if `label` is given) and `avg_<measure>` for each group."""
    agg_exprs = [F.count("*").alias("n_rows")]
    if label:
        agg_exprs.append(F.count_distinct(label).alias("n_labels"))
    return df.groupBy(*by).agg(
        *agg_exprs, mean_or_fallback(measure).alias(f"avg_{measure}")
    )


def compute_fingerprints(df: DataFrame, by: str) -> DataFrame:
    """Compute `n_rows` and a `fingerprint` of the non-partition columns for each partition.

    Each task emits only a few numbers per partition, so replicas of a table in different
    locations can be compared without moving or shuffling their rows.
    """
    digest = multiset_digest(field for field in df.schema if field.name != by)
    return df.groupBy(by).agg(F.count("*").alias("n_rows"), digest.alias("fingerprint"))


def compare_fingerprints(tables: Mapping[str, DataFrame], by: str) -> DataFrame:
    """Return each named table's partition fingerprints, with `same` true where all tables match."""
    fingerprint_dfs = [
        compute_fingerprints(df, by).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    n_matching = F.count("*").over(Window.partitionBy(by, "fingerprint"))
    return reduce(DataFrame.union, fingerprint_dfs).withColumn(
        "same", n_matching == len(tables)
    )


def build_partition_diff_filter(left: DataFrame, right: DataFrame, by: str) -> Column:
    """Build a predicate for the partitions whose fingerprints differ between two tables.

    Apply it before a row-level comparison to avoid shuffling identical partitions.
    """
    fingerprints_df = compute_fingerprints(left, by).union(
        compute_fingerprints(right, by)
    )
    fingerprint_counts = Counter(map(tuple, fingerprints_df.collect()))
    return is_one_of(
        by,
        {value for (value, *_), n_sides in fingerprint_counts.items() if n_sides == 1},
    )


def diff_consecutive_loads(
    df: DataFrame, day: str, label: str, measure: str
) -> DataFrame:
    """Return the labels whose values differ between each load date and the previous load date.

    `kind` is `added`, `removed` or `changed`; `n_before` and `n_after` are the label's row counts.
    """
    previous_day_col = f"previous_{day}"
    # One row per load date, so this stays small enough to broadcast.
    adjacent_days_df = df.agg(
        F.sort_array(F.collect_set(day)).alias("days")
    ).selectExpr(
        f"inline(transform(days, (d, i) -> (d AS {day}, get(days, i - 1) AS earlier,"
        " get(days, i + 1) AS later)))"
    )
    # Emit each row twice, to compare it with both the previous load and the next load.
    comparisons_sql = (
        f"inline(array(({day}, earlier AS {previous_day_col}, 0 AS n_before, 1 AS n_after),"
        f" (later AS {day}, {day} AS {previous_day_col}, 1 AS n_before, 0 AS n_after)))"
    )
    totals = F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    kind_sql = "CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'changed' END"
    return (
        df.join(F.broadcast(adjacent_days_df), day)
        .selectExpr(label, measure, comparisons_sql)
        .dropna(subset=[day, previous_day_col])
        .groupBy(day, previous_day_col, label, measure)
        .agg(*totals)
        .withColumn("differs", F.expr("n_before != n_after"))
        .groupBy(day, previous_day_col, label)
        .agg(*totals, F.bool_or("differs").alias("differs"))
        .filter("differs")
        .selectExpr(
            day, previous_day_col, label, f"{kind_sql} AS kind", "n_before", "n_after"
        )
    )


def get_values_as_of(
    requests_df: DataFrame, history_df: DataFrame, day: str, label: str, measure: str
) -> DataFrame:
    """Look up the latest history as of each distinct label and day in `requests_df`.

    Returns the label, `as_of`, `found_<day>`, and the count and mean of the matched rows. Both
    inputs are aggregated to one row per label and day and merged in a single sort, so each group
    is bounded by the number of days and no range join against all earlier days is needed.
    """
    found_day_col = f"found_{day}"
    lookup_keys_df = requests_df.select(label, day, F.lit(True).alias("asked")).dropna()
    daily_df = (
        history_df.select(label, day, measure, F.lit(False).alias("asked"))
        .dropna(subset=day)
        .unionByName(lookup_keys_df, allowMissingColumns=True)
        .groupBy(label, day)
        .agg(
            F.count_if(~F.col("asked")).alias("n_rows"),
            F.avg(measure).alias(measure),
            F.bool_or("asked").alias("wanted"),
        )
    )
    history_record = F.when(
        F.col("n_rows") > 0,
        F.struct(F.col(day).alias(found_day_col), "n_rows", measure),
    )
    latest_record = F.last(history_record, ignorenulls=True).over(
        Window.partitionBy(label).orderBy(day)
    )
    return (
        daily_df.withColumn("latest", latest_record)
        .filter("wanted")
        .select(label, F.col(day).alias("as_of"), "latest.*")
        .fillna({"n_rows": 0})
    )
