"""Tests that approximate and sampling jobs stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import product

from daybook.jobs import shared_sql as sql
from daybook.jobs.comparisons import EXACT_DIFFERENCES_SQL, partition_fingerprints
from daybook.jobs.environments import sampled_test_input
from daybook.jobs.profiles import (
    approx_bar_quantiles,
    approx_distinct_series,
    approx_frequent_skus,
)
from daybook.operators.filters import sample_groups
from daybook.operators.profile import (
    build_daily_distinct_sketches,
    find_frequent_values,
    estimate_weekly_distinct_counts,
)
from tests.support import assert_rows_equal, run_sql, to_sorted_tuples


def test_approx_distinct_series_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT coalesce(week, 'all'), count(*), count(DISTINCT (sku, store))
        FROM (SELECT *, date_trunc('week', sale_day)::DATE::TEXT AS week FROM {sql.VALID_LINES})
        GROUP BY ROLLUP (week)""",
    )
    estimates = to_sorted_tuples(approx_distinct_series(spark, data_dir))
    for (*scope, estimate), (*exact_scope, n_series) in zip(
        estimates, to_sorted_tuples(exact), strict=True
    ):
        assert scope == exact_scope
        assert abs(estimate - n_series) <= max(2, n_series * 0.05)


def test_sketches_have_bounded_size_and_count_distinct_pairs(spark):
    # Every day has the same 50,000 pairs, many of which would collide if concatenated.
    df = spark.range(200_000).selectExpr(
        "DATE '2023-03-04' + int(id DIV 50000) AS day",
        "string(id % 500) AS a",
        "string(id % 50000 DIV 500) AS b",
    )
    sketches_df = build_daily_distinct_sketches(df, "day", ["a", "b"])
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    estimates = estimate_weekly_distinct_counts(sketches_df, "day").collect()
    assert len(estimates) == 3 and all(
        abs(row.n_distinct - 50_000) < 2_500 for row in estimates
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    query = """SELECT coalesce(dt::TEXT, 'all'), list(bar ORDER BY bar) FROM measure_history
        WHERE isfinite(bar) GROUP BY ROLLUP (dt) HAVING count(*) > 0"""
    values_by_scope = dict(to_sorted_tuples(run_sql(data_dir, query)))
    estimates = approx_bar_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in estimates],
        product(values_by_scope, (5, 25, 50, 75, 95, 99)),
    )
    for scope, pct, n_values, estimate in estimates:
        left = bisect_left(values_by_scope[scope], estimate)
        right = bisect_right(values_by_scope[scope], estimate)
        assert n_values == len(values_by_scope[scope]) and left < right
        assert (
            100 * right >= (pct - 0.5) * n_values
            and 100 * left <= (pct + 0.5) * n_values
        )


def assert_frequent(estimates, exact_counts):
    total = sum(exact_counts.values())
    frequent_values = {value for value, n in exact_counts.items() if n >= total * 0.01}
    assert frequent_values <= {row[0] for row in estimates}
    for value, estimate, n_total in estimates:
        assert n_total == total and exact_counts[value] >= total * 0.008
        assert abs(estimate - exact_counts[value]) <= total * 0.002


def test_approx_frequent_skus_is_within_error_bounds(spark, data_dir):
    query = "SELECT sku, count(*) FROM store_transactions WHERE sku IS NOT NULL GROUP BY sku"
    exact_counts = dict(to_sorted_tuples(run_sql(data_dir, query)))
    assert_frequent(approx_frequent_skus(spark, data_dir).collect(), exact_counts)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 2100 THEN 'early'"
        " WHEN id > 198500 THEN 'too rare' ELSE string(id) END AS value"
    )
    exact_counts = dict(df.groupBy("value").count().collect())
    assert_frequent(
        find_frequent_values(df, "value", 0.01, 0.002).collect(), exact_counts
    )


def test_sample_keeps_all_rows_for_ten_percent_of_series(spark, data_dir):
    query = """SELECT sku, store, count(*) FROM store_transactions
        WHERE sku IS NOT NULL AND store IS NOT NULL GROUP BY ALL"""
    all_series = to_sorted_tuples(run_sql(data_dir, query))
    sampled_series = to_sorted_tuples(sampled_test_input(spark, data_dir))
    assert set(sampled_series) <= set(all_series)
    assert abs(len(sampled_series) - len(all_series) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_series)
    )


def test_group_sampling_depends_only_on_key_and_seed(spark):
    def sample_ids(df, seed):
        return {row.id for row in sample_groups(df, ["id"], 0.1, seed).collect()}

    small_df = spark.range(2_000)
    large_df = spark.range(9_000).union(spark.range(500)).repartition(3)
    assert (
        sample_ids(small_df, 0)
        == {key for key in sample_ids(large_df, 0) if key < 2_000}
        != sample_ids(small_df, 1)
    )
    assert 150 < len(sample_ids(small_df, 0)) < 250


def test_partition_fingerprints_agree_with_exact_diff(spark, data_dir):
    query = f"""
        SELECT name, dt, count(*), dt NOT IN (SELECT dt FROM ({EXACT_DIFFERENCES_SQL}))
        FROM (SELECT 'measure_history' AS name, dt FROM measure_history
            UNION ALL SELECT 'measure_rebuild', dt FROM measure_rebuild)
        GROUP BY name, dt"""
    result_df = partition_fingerprints(spark, data_dir).drop("fingerprint")
    assert_rows_equal(result_df, run_sql(data_dir, query))
