"""Tests for side effects and other behavior of the built-in jobs beyond their output rows."""

from datetime import datetime, timedelta
from statistics import fmean

import pytest

from daybook import (
    MEASURES,
    RunLog,
    TableError,
    read_location,
    read_table,
    replace_table,
)
from daybook.config import RETAIL_CONFIG, read_config
from daybook.jobs import feed, loads, models, runs, streams
from daybook.jobs.workspace import Workspace
from daybook.models.forecast import load_forecast
from daybook.plans import incremental
from daybook.retail.feed import FEED, FLAT_FEED, QUARANTINE, quarantine
from daybook.retail.sales import restate_daily_totals
from daybook.sources import sinks
from daybook.sources.catalog import register_table
from daybook.sources.local import create_literal_df
from tests.support import assert_rows_equal, march, get_query_plan

# Expected (run name, required metrics) pairs for each job, in execution order.
EXPECTED_RUNS_BY_JOB = {
    loads.single_firing_load: [("SampleTask", {"avg_bar"})],
    feed.typed_transactions_load: [("TypeFeedTask", {"n_loaded", "n_quarantined"})],
    feed.weekly_sales_load: [("WeeklySalesTask", {"avg_sales"})],
    models.demand_curve_descent: [("DemandCurveTask", {"n_rows", "converged"})],
    models.sku_store_effects: [("EffectsTask", {"n_rounds"})],
    models.price_elasticity_per_sku: [("ElasticityTask", {"avg_elasticity"})],
    models.demand_forecast: [("ForecastTask", {"avg_forecast_units"})],
    models.forecast_backtest: [("BacktestTask", {"avg_mae", "avg_naive_mae"})],
    models.train_and_score_units: [
        ("TrainTask", {"n_rows"}),
        ("ScoreTask", {"avg_log_error"}),
    ],
}


@pytest.fixture
def lake(monkeypatch, tmp_path):
    """Point the job workspace at a per-test directory and return its path."""
    monkeypatch.setattr(Workspace, "root", str(tmp_path / "workspace"))
    return Workspace.root


def line(line_id, day, units="1", received=datetime(2023, 3, 2)):
    return line_id, "314", "S101", "2.50", units, f"{day:%Y%m%d}", received


@pytest.mark.parametrize("job", EXPECTED_RUNS_BY_JOB, ids=lambda job: job.__name__)
def test_job_records_expected_runs_and_metrics(spark, sample_data, lake, job):
    result_pdf = job(spark, sample_data).toPandas()
    recorded_runs = RunLog(spark, f"{lake}/run_log").search("/jobs/retail/prod_retail")
    recorded_runs = recorded_runs.orderBy("recorded_at").collect()
    assert [run.run_name for run in recorded_runs] == [
        name for name, _ in EXPECTED_RUNS_BY_JOB[job]
    ], recorded_runs
    for run, (_, required_metrics) in zip(recorded_runs, EXPECTED_RUNS_BY_JOB[job]):
        assert (
            required_metrics <= run.metrics.keys() and run.params["max_iter"] == "100"
        )
    if "dt" in result_pdf:
        result_pdf = result_pdf[
            result_pdf.dt.astype(str) == recorded_runs[-1].tags["execution_date"]
        ]
    for name, value in recorded_runs[-1].metrics.items():
        if name in ("n_rows", "n_loaded"):
            is_curve_fit = job is models.demand_curve_descent
            assert value == (result_pdf.n_rows[0] if is_curve_fit else len(result_pdf))
        elif name.startswith("avg_") and name[4:] in result_pdf:
            assert value == pytest.approx(
                fmean(result_pdf[name[4:]].dropna()), rel=1e-6
            )


def test_each_environment_has_its_own_database_and_one_run(spark, odd_data):
    for _ in range(2):
        output_file = loads.environment_load(spark, odd_data).inputFiles()[0]
    run_log = RunLog(spark, f"{output_file.rsplit('/', 4)[0]}/run_log")
    for env, day in {
        "dev": "2023-03-14",
        "staging": "2023-03-14",
        "prod": "2023-09-01",
    }.items():
        (run,) = run_log.search(f"/jobs/retail/{env}_retail").collect()
        assert (run.tags["database"], run.tags["execution_date"]) == (env, day)
        assert spark.catalog.tableExists(f"{env}.sample_data")


def test_environment_load_does_not_replace_table_registered_elsewhere(
    spark, odd_data, tmp_path
):
    existing_table = read_config(RETAIL_CONFIG, "dev", {"root": str(tmp_path)}).table(
        MEASURES
    )
    spark.sql(f"DROP TABLE IF EXISTS {existing_table.sql_name}")
    register_table(spark, existing_table)
    with pytest.raises(TableError, match="is registered at"):
        loads.environment_load(spark, odd_data)
    spark.sql(f"DROP TABLE {existing_table.sql_name}")


def test_rerun_overwrites_quarantine_partition_even_without_invalid_rows(spark, config):
    def quarantine_and_read(day, *lines):
        quarantine(
            create_literal_df(spark, lines, FEED.schema),
            config.overridden(execution_date=day),
        )
        return read_table(spark, config.table(QUARANTINE)).select("line_id", "dt")

    quarantine_and_read(march(1), line(1, march(1), "N/A"))
    quarantine_and_read(march(2), line(2, march(1), "N/A"))
    assert_rows_equal(
        quarantine_and_read(march(2), line(3, march(1), "")),
        [(1, march(1)), (3, march(2))],
    )
    assert_rows_equal(quarantine_and_read(march(2), line(4, march(1))), [(1, march(1))])


def test_scrub_run_secrets_preserves_all_runs_and_changes_only_tags(
    spark, odd_data, lake, tmp_path
):
    runs.scrub_run_secrets(spark, odd_data)
    (output_dir,) = tmp_path.glob("workspace/prod/*")
    original_df = spark.read.parquet(f"{odd_data}/run_records.parquet")
    assert repr(
        sorted(read_location(spark, str(output_dir)).drop("tags").collect())
    ) == repr(sorted(original_df.drop("tags").collect()))


def test_job_leaves_session_config_unchanged(spark, odd_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    streams.stream_first_arrivals(session, odd_data)
    assert session.conf.getAll == original_conf


def test_forecast_uses_full_history_unless_first_training_day_is_set(spark, config):
    old_sale_day = march(14) - timedelta(weeks=20)
    lines_df = create_literal_df(spark, [line(1, old_sale_day, "500")], FEED.schema)
    replace_table(lines_df, config.table(FLAT_FEED))
    assert load_forecast(spark, config).metrics["n_rows"] == 4
    recent_history_config = config.overridden(
        first_training_day=str(old_sale_day + timedelta(1))
    )
    assert load_forecast(spark, recent_history_config).metrics["n_rows"] == 0


def test_incremental_updates_use_predicate_pushdown(spark, config, monkeypatch):
    def capture_plan_and_overwrite(df, table):
        plans.append(get_query_plan(df))
        return original_overwrite(df, table)

    plans = []
    original_overwrite = incremental.overwrite_partitions
    for module in (incremental, sinks):
        monkeypatch.setattr(module, "overwrite_partitions", capture_plan_and_overwrite)
    late_received_at = datetime(2023, 4, 9)
    lines = [
        line(1, march(1)),
        line(7, march(1)),
        line(7, march(2), received=late_received_at),
    ]
    replace_table(create_literal_df(spark, lines, FEED.schema), config.table(FLAT_FEED))

    restate_daily_totals(spark, config, until=datetime(2023, 3, 5))
    restate_daily_totals(spark, config)
    assert "EqualTo(date,20230302)" in plans[-1]
    feed.merge_line_versions(spark, config)
    assert "GreaterThanOrEqual(line_id,7)" in plans[-1]
