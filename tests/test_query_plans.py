"""Tests that report query plans prune unused columns and avoid operators that do not scale."""

import re

import pytest

from daybook.jobs import comparisons, environments, launches, profiles, runs, schemas
from tests.support import get_query_plan

# Input columns that each report must prune from its scans.
PRUNED_COLUMNS_BY_JOB = {
    comparisons.row_count_check: {"foo", "bar"},
    comparisons.table_diff_exact: set(),
    comparisons.table_diff_tolerance: set(),
    comparisons.partition_changes: set(),
    comparisons.latest_values_as_of: {"launch_id", "note", "detail"},
    environments.allow_list_filters: {"settings", "sales", "date", "received_at"},
    launches.batch_mean_fallback: {"foo", "note", "detail", "env"},
    profiles.column_profile: {"line_id", "received_at"},
    profiles.store_feed_gaps: {"sku", "sales", "received_at"},
    profiles.delivery_quality_report: set(),
    profiles.approx_bar_quantiles: {"foo"},
    profiles.approx_frequent_skus: {"store", "sales", "date"},
    runs.partition_run_audit: {"foo", "bar", "params", "metrics"},
    runs.latest_run_per_date: {"params"},
    runs.run_metric_drift: {"params", "tags"},
    runs.compare_parameter_sets: {"tags", "recorded_at"},
    runs.run_config_changes: {"metrics"},
    runs.workflow_run_summary: {"params"},
    schemas.typed_records: set(),
}


@pytest.mark.parametrize("job", PRUNED_COLUMNS_BY_JOB, ids=lambda job: job.__name__)
def test_report_prunes_columns_and_avoids_cross_joins_and_python_udfs(
    spark, odd_data, job
):
    plan = get_query_plan(job(spark, odd_data))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert scanned_columns and not scanned_columns & PRUNED_COLUMNS_BY_JOB[job]
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
