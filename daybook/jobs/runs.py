"""Jobs that record runs in the run history and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import ENVIRONMENTS, RETAIL_CONFIG, read_config
from daybook.functions.metrics import mean_or_fallback
from daybook.jobs import shared_sql as sql
from daybook.jobs.workspace import Workspace
from daybook.plans.load import DEFAULT_RUN_NAME
from daybook.retail.sales import PRODUCTION_SCHEDULE
from daybook.sources.sinks import replace_table
from daybook.sources.tables import Layout, read_table
from daybook.tracking import reports
from daybook.tracking.log import RUNS_SCHEMA, Run, RunLog, filter_runs_by_experiment

_PARAMETERS = ("max_iter", "tol", "learning_rate")

_RUN_DATE_SQL = sql.parse_date_sql(
    "tags['execution_date']", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"
)
_PRODUCTION_RUNS_SQL = """(
    SELECT * FROM run_records WHERE experiment_id IN (
        SELECT experiment_id FROM experiments WHERE name = '/jobs/retail/prod_retail'))"""
_PARAMETER_COLUMNS = ", ".join(f"params['{name}'] AS {name}" for name in _PARAMETERS)
_TASK_WINDOW_SPEC = "PARTITION BY experiment_id, run_name ORDER BY recorded_at, run_id"


def record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a dev run with the labelled batch's mean as a metric and return the stored run."""
    workspace = Workspace(spark, data_dir)
    config = read_config(RETAIL_CONFIG, "dev", {"root": workspace.root})
    run_log = RunLog(spark, config.run_log)
    run_log.adopt(workspace.read("experiments"), workspace.read("run_records"))
    avg_bar = workspace.labelled_batch().agg(mean_or_fallback("bar")).first()[0]
    run_id = run_log.record(Run.of(config, DEFAULT_RUN_NAME, {"avg_bar": avg_bar}))

    runs_df = run_log.search(config.experiment)
    tag_keys = ("env", "database", "execution_date")
    return runs_df.filter(F.col("run_id") == run_id).select(
        F.lit(config.experiment).alias("experiment"),
        "run_name",
        *(f"params.{name}" for name in _PARAMETERS),
        *(F.col(f"tags.{name}").alias(f"tag_{name}") for name in tag_keys),
        "metrics.avg_bar",
        runs_df.agg(F.count("*")).scalar().alias("n_runs"),
    )


RECORDED_RUN_SQL = f"""
    SELECT '/jobs/retail/dev_retail' AS experiment, 'SampleTask' AS run_name, '100' AS max_iter,
        '0.0001' AS tol, '0.1' AS learning_rate, 'dev' AS tag_env, 'dev' AS tag_database,
        '2023-03-14' AS tag_execution_date, {sql.MEAN_BAR} AS avg_bar,
        (SELECT count(*) + 1 FROM run_records JOIN experiments USING (experiment_id)
            WHERE name = '/jobs/retail/dev_retail') AS n_runs
    FROM {sql.DATED_BATCH}
"""


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production runs with the standard params, tags and metrics flattened to columns."""
    runs_df = _read_production_runs(Workspace(spark, data_dir))
    tag_keys = ("env", "execution_date", "parent_run_id")
    return reports.flatten(runs_df, _PARAMETERS, tag_keys, metrics=("avg_bar", "loss"))


SEARCH_RUNS_SQL = f"""
    SELECT run_id, run_name, recorded_at, {_PARAMETER_COLUMNS}, tags['env'] AS env,
        tags['execution_date'] AS execution_date, tags['parent_run_id'] AS parent_run_id,
        metrics['avg_bar'] AS avg_bar, metrics['loss'] AS loss
    FROM {_PRODUCTION_RUNS_SQL}
"""


def search_runs_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parameter, tag and metric for the runs in all three environments."""
    workspace = Workspace(spark, data_dir)
    names = [read_config(RETAIL_CONFIG, env).experiment for env in ENVIRONMENTS]
    runs_df = filter_runs_by_experiment(
        workspace.read("run_records"), workspace.read("experiments"), *names
    )
    return reports.explode_run_entries(runs_df).drop("experiment_id")


RUN_ENTRIES_SQL = """
    WITH found AS (
        SELECT * FROM run_records JOIN experiments USING (experiment_id)
        WHERE regexp_full_match(name, '/jobs/retail/(dev|staging|prod)_retail')),
    entries(run_id, kind, entry_name, text_value, metric_value) AS (
        SELECT run_id, 'param', unnest(map_keys(params)), unnest(map_values(params)), NULL
        FROM found
        UNION ALL
        SELECT run_id, 'tag', unnest(map_keys(tags)), unnest(map_values(tags)), NULL FROM found
        UNION ALL
        SELECT run_id, 'metric', unnest(map_keys(metrics)), NULL, unnest(map_values(metrics))
        FROM found)
    SELECT name AS experiment, run_id, run_name, recorded_at, entries.* EXCLUDE (run_id)
    FROM found LEFT JOIN entries USING (run_id)
"""


def partition_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history table's partitions with production runs and the weekly schedule."""
    workspace = Workspace(spark, data_dir)
    history_df = workspace.read("measure_history")
    runs_df = _read_production_runs(workspace)
    return reports.audit_partitions(history_df, runs_df, PRODUCTION_SCHEDULE)


PARTITION_RUN_AUDIT_SQL = f"""
    WITH runs AS (
        SELECT {_RUN_DATE_SQL} AS dt, count(*) AS n, max(recorded_at) AS last_recorded_at
        FROM {_PRODUCTION_RUNS_SQL} WHERE dt IS NOT NULL GROUP BY ALL),
    stored AS (SELECT dt, count(*) AS n FROM measure_history GROUP BY dt),
    seen AS (SELECT dt FROM runs UNION SELECT dt FROM stored),
    span AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM seen)
    SELECT dt, coalesce(stored.n, 0) AS n_rows, coalesce(runs.n, 0) AS n_runs, last_recorded_at,
        if(n_rows > 0, if(n_runs > 0, 'ok', 'no_run'), if(n_runs > 0, 'no_rows', 'missed'))
            AS status
    FROM (FROM seen UNION FROM span WHERE isodow(dt) = 2)
    LEFT JOIN stored USING (dt) LEFT JOIN runs USING (dt)
"""


def latest_run_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per task and date, flagging whether reruns changed the mean."""
    return reports.get_latest_runs_per_date(
        Workspace(spark, data_dir).read("run_records"), "avg_bar"
    )


LATEST_RUN_PER_DATE_SQL = f"""
    SELECT experiment_id, run_name, {_RUN_DATE_SQL} AS dt,
        last(run_id ORDER BY recorded_at, run_id) AS run_id,
        last(metrics['avg_bar'] ORDER BY recorded_at, run_id) AS avg_bar, count(*) AS n_runs,
        count(DISTINCT metrics['avg_bar']) > 1 AS metric_changed
    FROM run_records WHERE run_name IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
"""


def run_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's batch mean with the median of the task's previous five runs."""
    return reports.detect_metric_drift(
        Workspace(spark, data_dir).read("run_records"), "avg_bar"
    )


RUN_METRIC_DRIFT_SQL = f"""
    SELECT *, n_prior >= 3 AND abs(avg_bar - baseline) > abs(baseline) / 2 AS drifted
    FROM (
        SELECT run_id, experiment_id, avg_bar, (count(*) OVER earlier)::INT AS n_prior,
            median(avg_bar) OVER earlier AS baseline
        FROM (SELECT *, metrics['avg_bar'] AS avg_bar FROM run_records) WHERE isfinite(avg_bar)
        WINDOW earlier AS ({_TASK_WINDOW_SPEC} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
"""


def compare_parameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's parameter sets by their lowest loss."""
    workspace = Workspace(spark, data_dir)
    runs_df = workspace.read("run_records")
    experiments_df = workspace.read("experiments")
    return reports.rank_parameter_sets(runs_df, experiments_df, _PARAMETERS)


PARAMETER_SET_RANKS_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY experiment ORDER BY best_loss) AS loss_rank
    FROM (
        SELECT name AS experiment, {_PARAMETER_COLUMNS}, count(*) AS n_runs, avg(loss) AS mean_loss,
            min(loss) AS best_loss, first(run_id ORDER BY loss, run_id) AS best_run_id
        FROM (SELECT *, metrics['loss'] AS loss FROM run_records)
        JOIN experiments USING (experiment_id)
        WHERE isfinite(loss) GROUP BY ALL)
"""


def run_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and tags that changed between consecutive runs of each task."""
    return reports.detect_config_changes(Workspace(spark, data_dir).read("run_records"))


RUN_CONFIG_CHANGES_SQL = f"""
    WITH steps AS (
        SELECT run_id, lag(run_id) OVER ({_TASK_WINDOW_SPEC}) AS previous_run_id
        FROM run_records QUALIFY previous_run_id IS NOT NULL),
    settings AS (
        SELECT owner, kind, entry.key AS setting, entry.value AS value FROM (
            SELECT run_id AS owner, 'param' AS kind, unnest(map_entries(params)) AS entry
            FROM run_records
            UNION ALL SELECT run_id, 'tag', unnest(map_entries(tags)) FROM run_records)
        WHERE value IS NOT NULL
            AND NOT (kind = 'tag' AND setting IN ('execution_date', 'parent_run_id')))
    SELECT run_id, previous_run_id, kind, setting,
        CASE WHEN b.value IS NULL THEN 'added' WHEN a.value IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
    FROM (FROM steps JOIN settings ON owner = previous_run_id) b
    FULL JOIN (FROM steps JOIN settings ON owner = run_id) a
        USING (run_id, previous_run_id, kind, setting)
    WHERE b.value IS DISTINCT FROM a.value
"""


def workflow_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each workflow run, listing its task runs in chronological order."""
    return reports.summarize_workflows(Workspace(spark, data_dir).read("run_records"))


WORKFLOW_RUN_SUMMARY_SQL = """
    SELECT tags['parent_run_id'] AS parent_run_id, count(*) AS n_runs,
        count(DISTINCT experiment_id) AS n_experiments, min(recorded_at) AS first_at,
        max(recorded_at) AS last_at,
        coalesce(list(run_name ORDER BY recorded_at, run_id) FILTER (run_name IS NOT NULL), [])
            AS tasks,
        count(run_name) - count(DISTINCT run_name) AS n_repeats,
        count(*) FILTER (metrics IS NULL OR cardinality(metrics) = 0) AS n_without_metrics
    FROM run_records WHERE parent_run_id IS NOT NULL GROUP BY ALL
"""


def scrub_run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the run history with secrets redacted and return all of its tags."""
    workspace = Workspace(spark, data_dir)
    runs_df = workspace.read("run_records")
    table = workspace.config().table(Layout("scrubbed_runs", RUNS_SCHEMA))
    replace_table(reports.redact_secrets(runs_df), table)
    return reports.audit_redacted_tags(runs_df, read_table(spark, table))


SCRUBBED_TAGS_SQL = r"""
    SELECT run_id, entry.key AS tag_name,
        CASE WHEN entry.value IS NOT NULL AND regexp_matches(
                regexp_replace(entry.key, '[^ -~]', ' ', 'g'), '(?i)token|password|secret')
            THEN '***'
            ELSE regexp_replace(entry.value, '(://[^/@ :]+:)[^/@ ]+@', '\1***@', 'g')
        END AS tag_value,
        tag_value IS DISTINCT FROM entry.value AS masked
    FROM (SELECT run_id, unnest(map_entries(tags)) AS entry FROM run_records)
"""


def _read_production_runs(workspace: Workspace) -> DataFrame:
    experiment = read_config(RETAIL_CONFIG, "prod").experiment
    return filter_runs_by_experiment(
        workspace.read("run_records"), workspace.read("experiments"), experiment
    )
