"""Tests that incremental jobs avoid redundant scans of the feed and their tables."""

import pytest

from daybook import read_table
from daybook.concurrency import run_together
from daybook.jobs import feed
from daybook.plans import incremental
from daybook.retail.feed import FEED
from daybook.streaming import feed as streams
from daybook.streaming.arrivals import run_available_now, read_file_stream
from tests.support import assert_rows_equal, list_scratch_dirs, task_metrics

N_LINES = 10_000


def build_sales_lines(spark, received_at="2023-03-02", ids="id"):
    # Synthetic sales lines, all valid and spread over two sale dates.
    return spark.range(N_LINES, numPartitions=1).selectExpr(
        f"{ids} AS line_id",
        "string(id % 5) AS sku",
        "'S101' AS store",
        "'2.50' AS sales",
        "'1' AS units",
        "string(20230301 + id % 2) AS date",
        f"timestamp_ntz'{received_at}' AS received_at",
    )


def count_rows_read(tasks):
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends lines to a landing directory and returns a stream over it."""

    def append_lines(lines_df):
        lines_df.write.mode("append").parquet(str(tmp_path / "landing"))
        return read_file_stream(spark, str(tmp_path / "landing"), FEED.schema)

    return append_lines


def test_upsert_avoids_extra_scans_for_months_and_stale_versions(spark, tmp_path):
    # April's IDs interleave with March's, except for ten resent lines.
    march_df = build_sales_lines(spark, ids="2 * id")
    april_df = build_sales_lines(spark, "2023-04-02", ids="2 * id + int(id % 1000 > 0)")
    lines_df = march_df.union(april_df)
    lines_df.write.parquet(str(tmp_path / "store_transactions.parquet"))
    with task_metrics(spark, tmp_path / "log") as tasks:
        latest_df = feed.upsert_line_versions(spark, str(tmp_path))
    expected_df = lines_df.groupBy("line_id").agg({"received_at": "max"})
    assert_rows_equal(latest_df.select("line_id", "received_at"), expected_df)
    # Each month is read to partition, profile, look up keys and merge. March is also rewritten.
    assert count_rows_read(tasks) == pytest.approx((2 * 4 + 1) * N_LINES, rel=0.01)


def test_concurrent_totals_and_quarantine_writes_do_not_rescan_batch(
    spark, config, land, tmp_path, monkeypatch
):
    def run_with_metrics(session, writes):
        with task_metrics(spark, tmp_path / "log") as tasks:
            run_together(session, writes)
        read_counts.append(count_rows_read(tasks))

    read_counts = []
    lines_df = build_sales_lines(spark)
    monkeypatch.setattr(streams, "run_together", run_with_metrics)
    # Every line is sent twice, and two in five have a null or empty SKU the second time.
    resent_df = lines_df.replace({"0": None, "1": ""}, subset="sku")
    run_available_now(
        spark, streams.keep_daily_totals(land(lines_df.union(resent_df)), config)
    )
    totals_df = read_table(spark, config.table(streams.DAILY_SKU_TOTALS))
    assert sum(row.n_rows for row in totals_df.collect()) == N_LINES * 8 // 5
    assert (
        read_table(spark, config.table(streams.STREAM_QUARANTINE)).count()
        == N_LINES * 2 // 5
    )
    assert max(read_counts) < N_LINES / 100


@pytest.mark.parametrize(("few_rows", "n_passes"), [(0, 3), (N_LINES, 2)])
def test_deduplication_scans_line_ids_once_per_batch(
    spark, config, land, tmp_path, monkeypatch, few_rows, n_passes
):
    monkeypatch.setattr(incremental, "_FEW_ROWS", few_rows)
    # Each ID appears 100 times across five versions, two of which have a null or empty SKU.
    lines_df = build_sales_lines(spark, ids="id DIV 100").replace(
        {"0": None, "1": ""}, subset="sku"
    )
    scratch_dirs = list_scratch_dirs(spark)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    stream = streams.pass_first_arrivals(land(lines_df), config)
    with task_metrics(spark, tmp_path / "log") as tasks:
        run_available_now(spark, stream)
    for noop_df in (lines_df.limit(0), lines_df):
        run_available_now(spark, streams.pass_first_arrivals(land(noop_df), config))
    versions_df = read_table(spark, config.table(streams.LINE_VERSIONS))
    assert_rows_equal(
        versions_df.drop("piece"), lines_df.drop("received_at").distinct()
    )
    assert count_rows_read(tasks) == pytest.approx(n_passes * N_LINES, rel=0.02)
    assert list_scratch_dirs(spark) == scratch_dirs
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
