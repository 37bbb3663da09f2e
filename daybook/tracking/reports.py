"""Scalable reports on run history.

A *task* is identified by an experiment and a run name. The history can be heavily skewed towards
one task, so all ordered processing of a task's runs uses `daybook.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import WeeklySchedule
from daybook.functions.masking import MASK, mask_settings
from daybook.functions.metrics import is_finite, array_median
from daybook.functions.parsing import parse_iso_date
from daybook.functions.quoting import identifier, literal
from daybook.operators.ordered import with_preceding, with_rank, with_slices
from daybook.sources.scratch import ScratchDir

_TASK_KEYS = ("experiment_id", "run_name")
_RUN_ORDER = ("recorded_at", "run_id")
# These tags differ on every launch, so they do not indicate a configuration change.
_PER_LAUNCH_TAGS = ("execution_date", "parent_run_id")


def flatten(
    runs_df: DataFrame,
    params: Sequence[str] = (),
    tags: Sequence[str] = (),
    metrics: Sequence[str] = (),
) -> DataFrame:
    """Return each run's id, name and timestamp, plus one column per requested map key."""
    entry_exprs = [
        f"try_element_at({column}, {literal(name)}) AS {identifier(name)}"
        for column, names in (("params", params), ("tags", tags), ("metrics", metrics))
        for name in names
    ]
    return runs_df.selectExpr("run_id", "run_name", "recorded_at", *entry_exprs)


def explode_run_entries(runs_df: DataFrame) -> DataFrame:
    """Explode runs into one row per parameter, tag and metric, without requiring known keys.

    The three maps are replaced by `kind`, `entry_name` and either `text_value` or `metric_value`.
    A run with no entries produces one row with nulls in those columns.
    """
    sources = {
        "param": ("params", "entry.value", "double(NULL)"),
        "tag": ("tags", "entry.value", "double(NULL)"),
        "metric": ("metrics", "string(NULL)", "entry.value"),
    }
    entry_arrays_sql = ", ".join(
        f"transform(map_entries(coalesce({column}, map())), entry -> ('{kind}' AS kind,"
        f" entry.key AS entry_name, {text_sql} AS text_value, {metric_sql} AS metric_value))"
        for kind, (column, text_sql, metric_sql) in sources.items()
    )
    return runs_df.selectExpr(
        "* EXCEPT (params, tags, metrics)", f"inline_outer(concat({entry_arrays_sql}))"
    )


def get_dated_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs whose `execution_date` tag is a valid date, parsed into `dt`."""
    return runs_df.withColumn(
        "dt", parse_iso_date(F.col("tags.execution_date"))
    ).filter("dt IS NOT NULL")


def get_latest_runs_per_date(runs_df: DataFrame, metric: str) -> DataFrame:
    """Return the latest run per task and date, flagging whether the metric varied across reruns."""
    return (
        get_dated_runs(runs_df)
        .filter("run_name IS NOT NULL")
        .withColumn("value", F.col("metrics")[metric])
        .groupBy(*_TASK_KEYS, "dt")
        .agg(
            F.max(F.struct(*_RUN_ORDER, "value")).alias("latest"),
            F.count("*").alias("n_runs"),
            F.expr("NOT (min(value) <=> max(value))").alias("metric_changed"),
        )
        .select(
            *_TASK_KEYS,
            "dt",
            "latest.run_id",
            F.col("latest.value").alias(metric),
            "n_runs",
            "metric_changed",
        )
    )


def detect_metric_drift(
    runs_df: DataFrame,
    metric: str,
    lookback: int = 5,
    min_prior: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Compare each finite metric value with the rolling median of the task's previous values.

    A run is flagged as `drifted` if it has at least `min_prior` prior runs and deviates from their
    median (`baseline`) by more than `threshold` times the baseline's absolute value.
    """
    value = F.col("value")
    baseline = F.col("baseline")
    metric_df = runs_df.select(
        *_TASK_KEYS, *_RUN_ORDER, F.col("metrics")[metric].alias("value")
    )
    exceeds_threshold = F.abs(value - baseline) > F.abs(baseline) * threshold
    return (
        with_preceding(
            metric_df.filter(is_finite(value)),
            _TASK_KEYS,
            _RUN_ORDER,
            ["value"],
            lookback,
        )
        .withColumn("n_prior", F.size("preceding"))
        .withColumn("baseline", array_median(F.col("preceding.value")))
        .withColumn(
            "drifted", (F.col("n_prior") >= max(min_prior, 1)) & exceeds_threshold
        )
        .select(
            "run_id",
            "experiment_id",
            value.alias(metric),
            "n_prior",
            "baseline",
            "drifted",
        )
    )


def rank_parameter_sets(
    runs_df: DataFrame, experiments_df: DataFrame, params: Sequence[str]
) -> DataFrame:
    """Rank each experiment's parameter combinations by their minimum finite `loss`.

    Parameters are compared as strings, and a missing parameter counts as a distinct value.
    """
    names_df = experiments_df.selectExpr("experiment_id", "name AS experiment")
    param_columns = [F.col("params")[name].alias(name) for name in params]
    # Pre-aggregate so that an experiment with many runs contributes few rows to the join.
    param_sets_df = (
        runs_df.select("experiment_id", "run_id", "metrics.loss", *param_columns)
        .filter(is_finite(F.col("loss")))
        .groupBy("experiment_id", *params)
        .agg(
            F.count("*").alias("n"),
            F.sum("loss").alias("total"),
            F.min(F.struct("loss", "run_id")).alias("best"),
        )
        .join(names_df, "experiment_id")
        .groupBy("experiment", *params)
        .agg(
            F.sum("n").alias("n_runs"),
            F.expr("sum(total) / sum(n)").alias("mean_loss"),
            F.expr("min(best).loss").alias("best_loss"),
            F.expr("min(best).run_id").alias("best_run_id"),
        )
    )
    # Ranking reads its input more than once, so materialize it to avoid rescanning the history.
    param_sets_df = ScratchDir(runs_df.sparkSession).store(param_sets_df)
    return with_rank(param_sets_df, ["experiment"], "best_loss", "loss_rank")


def detect_config_changes(runs_df: DataFrame) -> DataFrame:
    """Return the parameters and tags `added`, `removed` or `changed` since the task's previous run.

    Values are omitted because tags may contain secrets.
    """
    ignored_tags_sql = ", ".join(map(literal, _PER_LAUNCH_TAGS))
    settings_df = runs_df.selectExpr(
        *_TASK_KEYS,
        *_RUN_ORDER,
        "coalesce(params, map()) AS param",
        f"coalesce(map_filter(tags, (name, _) -> name NOT IN ({ignored_tags_sql})), map()) AS tag",
    )
    change_type_sql = (
        "CASE WHEN old <=> new THEN NULL WHEN old IS NULL THEN 'added'"
        " WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    changes_by_kind_sql = ", ".join(
        f"'{kind}', map_zip_with(previous.{kind}, {kind}, (_, old, new) -> {change_type_sql})"
        for kind in ("param", "tag")
    )
    return (
        with_preceding(
            settings_df, _TASK_KEYS, _RUN_ORDER, ["run_id", "param", "tag"], 1
        )
        .withColumn("previous", F.explode("preceding"))
        .selectExpr(
            "run_id",
            "previous.run_id AS previous_run_id",
            f"explode(map({changes_by_kind_sql})) AS (kind, changes)",
        )
        .selectExpr("* EXCEPT (changes)", "explode(changes) AS (setting, change_type)")
        .filter("change_type IS NOT NULL")
    )


def summarize_workflows(runs_df: DataFrame, *, split: bool | None = None) -> DataFrame:
    """Summarize each workflow run: ordered tasks, rerun count, and first and last timestamps.

    The runs of a very large workflow are sorted in slices, and only their names are merged.
    All other statistics use partial aggregation before the shuffle.
    """
    child_runs_df = runs_df.selectExpr(
        "tags.parent_run_id",
        *_TASK_KEYS,
        *_RUN_ORDER,
        "coalesce(cardinality(metrics) <= 0, true) AS bare",
    ).filter("parent_run_id IS NOT NULL")
    step_struct = F.when(F.isnotnull("run_name"), F.struct(*_RUN_ORDER, "run_name"))
    steps_df = child_runs_df.drop("experiment_id", "bare")
    tasks_df = (
        with_slices(steps_df, ["parent_run_id"], _RUN_ORDER, split=split)
        .groupBy("parent_run_id", "slice")
        .agg(F.sort_array(F.collect_list(step_struct))["run_name"].alias("tasks"))
        .groupBy("parent_run_id")
        .agg(
            F.expr("flatten(sort_array(collect_list((slice, tasks))).tasks)").alias(
                "tasks"
            )
        )
    )
    stats_df = child_runs_df.groupBy("parent_run_id").agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("experiment_id").alias("n_experiments"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        (F.count("run_name") - F.count_distinct("run_name")).alias("n_repeats"),
        F.count_if("bare").alias("n_without_metrics"),
    )
    output_columns = *stats_df.columns[:-2], "tasks", *stats_df.columns[-2:]
    return stats_df.join(tasks_df, "parent_run_id").select(*output_columns)


def audit_partitions(
    table_df: DataFrame, runs_df: DataFrame, schedule: WeeklySchedule
) -> DataFrame:
    """Reconcile a table's date partitions with its recorded runs and scheduled dates.

    The status is `ok`, `no_run` (job interrupted after the write), `no_rows` or `missed`.
    """
    aggs = (
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_runs").alias("n_runs"),
        F.max("last_recorded_at").alias("last_recorded_at"),
    )
    observed_df = ScratchDir(table_df.sparkSession).store(
        get_dated_runs(runs_df)
        .selectExpr(
            "dt", "0 AS n_rows", "1 AS n_runs", "recorded_at AS last_recorded_at"
        )
        .union(table_df.selectExpr("dt", "1", "0", "NULL"))
        .groupBy("dt")
        .agg(*aggs)
    )
    scheduled_df = (
        observed_df.agg(
            schedule.day_on_or_after(F.min("dt")).alias("start"),
            F.max("dt").alias("stop"),
        )
        .filter("start <= stop")
        .selectExpr("explode(sequence(start, stop, INTERVAL 7 DAYS))", "0", "0", "NULL")
    )
    status = F.expr(
        "CASE WHEN n_rows > 0 AND n_runs > 0 THEN 'ok' WHEN n_rows > 0 THEN 'no_run'"
        " WHEN n_runs > 0 THEN 'no_rows' ELSE 'missed' END"
    )
    return (
        observed_df.union(scheduled_df)
        .groupBy("dt")
        .agg(*aggs)
        .withColumn("status", status)
    )


def redact_secrets(runs_df: DataFrame) -> DataFrame:
    """Mask secrets in each run's tags. This operation is idempotent."""
    return runs_df.withColumn("tags", mask_settings("tags"))


def audit_redacted_tags(original_df: DataFrame, redacted_df: DataFrame) -> DataFrame:
    """Return every tag of the redacted runs, flagging whether it differs from the original.

    A changed value always contains the mask, so the join only needs the few original values that
    already contained it.
    """
    original_tags_df, redacted_tags_df = (
        runs_df.selectExpr("run_id", "explode(tags) AS (tag_name, tag_value)")
        for runs_df in (original_df, redacted_df)
    )
    contains_mask = F.col("tag_value").contains(MASK).eqNullSafe(True)
    already_masked_df = original_tags_df.filter(contains_mask).withColumn(
        "unchanged", F.lit(True)
    )
    return (
        redacted_tags_df.join(
            ScratchDir(original_df.sparkSession).store(already_masked_df),
            redacted_tags_df.columns,
            "left",
        )
        .withColumn("masked", contains_mask & F.isnull("unchanged"))
        .drop("unchanged")
    )
