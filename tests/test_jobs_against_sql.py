"""Tests that each built-in job with a SQL equivalent matches DuckDB's result for that query."""

import pytest

from daybook.jobs import (
    comparisons,
    environments,
    feed,
    launches,
    loads,
    maintenance,
    models,
    profiles,
    runs,
    schemas,
    streams,
    tables,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    loads.dated_batch_load: loads.DATED_BATCH_LOAD_SQL,
    loads.load_dry_run: loads.LOAD_DRY_RUN_SQL,
    loads.single_pass_metrics: loads.SINGLE_PASS_METRICS_SQL,
    loads.environment_load: loads.ENVIRONMENT_LOAD_SQL,
    loads.weekly_scheduled_load: loads.WEEKLY_SCHEDULED_LOAD_SQL,
    loads.single_firing_load: loads.SINGLE_FIRING_LOAD_SQL,
    loads.rerun_corrected_date: loads.RERUN_CORRECTED_DATE_SQL,
    loads.rejected_batch_load: loads.REJECTED_BATCH_LOAD_SQL,
    loads.custom_task_launch: loads.STORE_RETURNS_SQL,
    loads.backfill_date_range: loads.BACKFILL_DATE_RANGE_SQL,
    loads.seed_run_verify: loads.SEED_RUN_VERIFY_SQL,
    launches.replay_launches: launches.REPLAY_LAUNCHES_SQL,
    launches.launch_outcomes: launches.LAUNCH_OUTCOMES_SQL,
    launches.batch_mean_fallback: launches.BATCH_MEANS_SQL,
    launches.stream_launch_loads: launches.STANDING_LAUNCHES_SQL,
    tables.seed_input_table: tables.SEED_INPUT_TABLE_SQL,
    tables.partition_range_scan: tables.PARTITION_RANGE_SCAN_SQL,
    tables.register_existing_files: tables.REGISTER_EXISTING_FILES_SQL,
    tables.overwrite_many_partitions: tables.OVERWRITE_MANY_PARTITIONS_SQL,
    tables.replace_table_layout: tables.REPLACE_TABLE_LAYOUT_SQL,
    schemas.schema_compatibility_check: schemas.SCHEMA_COMPATIBILITY_SQL,
    schemas.nested_schema_load: schemas.NESTED_SCHEMA_LOAD_SQL,
    schemas.nested_field_evolution: schemas.NESTED_FIELD_EVOLUTION_SQL,
    schemas.schema_evolution_load: schemas.SCHEMA_EVOLUTION_LOAD_SQL,
    environments.allow_list_filters: environments.ALLOW_LIST_REACH_SQL,
    comparisons.row_count_check: comparisons.ROW_COUNT_CHECK_SQL,
    comparisons.table_diff_exact: comparisons.EXACT_DIFFERENCES_SQL,
    comparisons.table_diff_tolerance: comparisons.TOLERANT_DIFFERENCES_SQL,
    comparisons.partition_changes: comparisons.PARTITION_CHANGES_SQL,
    comparisons.latest_values_as_of: comparisons.LATEST_VALUES_AS_OF_SQL,
    runs.record_run: runs.RECORDED_RUN_SQL,
    runs.search_runs: runs.SEARCH_RUNS_SQL,
    runs.search_runs_all_keys: runs.RUN_ENTRIES_SQL,
    runs.partition_run_audit: runs.PARTITION_RUN_AUDIT_SQL,
    runs.latest_run_per_date: runs.LATEST_RUN_PER_DATE_SQL,
    runs.run_metric_drift: runs.RUN_METRIC_DRIFT_SQL,
    runs.compare_parameter_sets: runs.PARAMETER_SET_RANKS_SQL,
    runs.run_config_changes: runs.RUN_CONFIG_CHANGES_SQL,
    runs.workflow_run_summary: runs.WORKFLOW_RUN_SUMMARY_SQL,
    runs.scrub_run_secrets: runs.SCRUBBED_TAGS_SQL,
    feed.typed_transactions_load: feed.TYPED_LINES_SQL,
    feed.quarantine_invalid_rows: feed.QUARANTINED_LINES_SQL,
    feed.weekly_sales_load: feed.WEEKLY_SALES_SQL,
    feed.late_rows_restatement: feed.RESTATED_TOTALS_SQL,
    feed.upsert_line_versions: feed.LATEST_LINE_VERSIONS_SQL,
    profiles.column_profile: profiles.COLUMN_PROFILE_SQL,
    profiles.store_feed_gaps: profiles.STORE_FEED_GAPS_SQL,
    profiles.delivery_quality_report: profiles.DELIVERY_QUALITY_SQL,
    maintenance.audited_publish: maintenance.PUBLISH_DECISIONS_SQL,
    maintenance.repair_differing_partitions: maintenance.REPAIR_ACTIONS_SQL,
    maintenance.label_history_load: maintenance.LABEL_PERIODS_SQL,
    maintenance.rollback_bad_load: maintenance.VERSION_SUMMARIES_SQL,
    maintenance.erase_listed_lines: maintenance.UNERASED_LINES_SQL,
    maintenance.archive_old_partitions: maintenance.ARCHIVED_DATES_SQL,
    maintenance.archive_late_rows: maintenance.ARCHIVED_DATES_WITH_LATE_ROWS_SQL,
    streams.stream_ingest_transactions: streams.LANDED_LINES_SQL,
    streams.stream_daily_totals: streams.DAILY_SKU_TOTALS_SQL,
    streams.stream_first_arrivals: streams.LINE_VERSIONS_SQL,
    streams.stream_arrival_windows: streams.ARRIVAL_WINDOWS_SQL,
    models.demand_features_load: models.DEMAND_FEATURES_SQL,
    models.price_elasticity_per_sku: models.PRICE_ELASTICITIES_SQL,
    models.forecast_backtest: models.FORECAST_BACKTEST_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_output_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
