"""Tests for the run log."""

from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from daybook import Run, RunLog
from daybook.concurrency import run_together
from daybook.sources.local import create_literal_df
from daybook.tracking import reports
from daybook.tracking.log import EXPERIMENTS_SCHEMA, RUNS_SCHEMA
from tests.support import assert_rows_equal, get_query_plan


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, str(tmp_path))


def test_search_matches_exact_experiment_name(log):
    assert log.search("a").isEmpty() and log.experiments().isEmpty()
    training_run = Run("a", "Task", params={"tol": 0.0001}, metrics={"loss": 2})
    run_id, _ = log.record_all([training_run, Run("A", "Task")])
    (run,) = reports.flatten(log.search("a"), ["tol"], ["absent"], ["loss"]).collect()
    assert (run.run_id, run.tol, run.absent, run.loss) == (run_id, "0.0001", None, 2.0)
    assert abs(datetime.now(UTC) - run.recorded_at.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )
    assert log.search("a ").isEmpty()
    assert "EqualTo(experiment_id" in get_query_plan(log.search("a"))


def test_runs_can_be_recorded_concurrently(spark, log):
    run_ids = run_together(spark, [partial(log.record, Run("shared", "Task"))] * 6)
    assert_rows_equal(
        log.search("shared").select("run_id"), [(run_id,) for run_id in set(run_ids)]
    )
    assert (len(set(run_ids)), log.experiments().count()) == (6, 1)


def test_imported_experiment_keeps_id_and_runs(spark, log):
    imported_run = ("earlier", 7, None, datetime(2023, 3, 1), None, {}, {"loss": None})
    experiments_df = create_literal_df(spark, [(7, "a", None)], EXPERIMENTS_SCHEMA)
    log.adopt(experiments_df, create_literal_df(spark, [imported_run], RUNS_SCHEMA))
    log.record(Run("a", "Task"))
    assert_rows_equal(log.runs().groupBy("experiment_id").count(), [(7, 2)])
    assert_rows_equal(log.search("a").filter("run_name IS NULL"), [imported_run])


def test_config_secrets_are_redacted_in_log(spark, log, config):
    # Dummy credentials for testing.
    sink = {"password": "made-up", "urls": ["db://me:made-up@host"]}
    config = config.overridden(sink=sink, model_kwargs={"api_token": "made-up"})
    log.record(Run.of(config, "Task", {}))
    tags = log.runs().first().tags
    assert (tags["sink.password"], tags["sink.urls"]) == ("***", '["db://me:***@host"]')

    secrets = F.expr("map('api_token', 'made-up')")
    log.record_frame(log.runs().withColumns({"params": secrets, "tags": secrets}))
    runs = log.runs().collect()
    assert [run.params["api_token"] for run in runs] == [
        "***"
    ] * 2 and "made-up" not in str(runs)


def test_search_prunes_files_and_compaction_preserves_runs(log):
    for experiment in "aaade":
        log.record(Run(experiment, "Task"))
    runs = log.runs().collect()
    assert len(log.search("a").inputFiles()) == 3
    log.compact()
    assert_rows_equal(log.runs(), runs)
    assert len(log.search("a").inputFiles()) == 1
    log.record(Run("a", "Task"))
    assert log.search(["d", "a", "a", "unknown"]).count() == 5


def test_explode_run_entries_returns_all_params_tags_and_metrics(log):
    log.record_all(
        [Run("a", "Full", {"k": 1}, {"k": "x", "K": ""}, {"k": 0.5}), Run("a", "Bare")]
    )
    assert_rows_equal(
        reports.explode_run_entries(log.search("a")).drop(
            "run_id", "experiment_id", "recorded_at"
        ),
        [
            ("Bare", None, None, None, None),
            ("Full", "param", "k", "1", None),
            ("Full", "tag", "k", "x", None),
            ("Full", "tag", "K", "", None),
            ("Full", "metric", "k", None, 0.5),
        ],
    )


def test_workflow_summary_matches_with_and_without_split(spark, odd_data):
    runs_df = spark.read.parquet(f"{odd_data}/run_records.parquet")
    split_summary_df = reports.summarize_workflows(runs_df, split=True)
    assert_rows_equal(
        split_summary_df, reports.summarize_workflows(runs_df, split=False)
    )


def test_tag_is_flagged_as_masked_only_if_redaction_changes_it(spark):
    # Dummy credentials for testing.
    changed_tags = {
        "token": "abc",
        "url": "db://me:pw@host",
        "both": "*** db://me:pw@host",
    }
    unchanged_tags = {
        "secret": "***",
        "safe_url": "db://me:***@host",
        "password": None,
        "env": "dev",
    }
    runs_df = spark.createDataFrame(
        [("a", changed_tags | unchanged_tags), ("b", {"token": "***"}), ("c", None)],
        "run_id string, tags map<string, string>",
    )
    audit_df = reports.audit_redacted_tags(runs_df, reports.redact_secrets(runs_df))
    assert "hashpartitioning" not in get_query_plan(audit_df)
    actual = {(tag.run_id, tag.tag_name): tag.masked for tag in audit_df.collect()}
    assert actual == {
        ("b", "token"): False,
        **{("a", key): key in changed_tags for key in changed_tags | unchanged_tags},
    }
