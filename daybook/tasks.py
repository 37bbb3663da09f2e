"""Registry of named CLI tasks. Any function that takes `(spark, config)` can be a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daybook.config import JobConfig
from daybook.models import curve, effects, elasticity, features, forecast, units
from daybook.plans.archive import archive
from daybook.plans.history import LABEL_HISTORY, apply_snapshots
from daybook.plans.load import MEASURES, read_source
from daybook.plans.maintenance import compact
from daybook.plans.workflow import run_workflow
from daybook.retail import feed, quality, sales
from daybook.sources.tables import Layout
from daybook.streaming import feed as streams
from daybook.streaming.arrivals import run_available_now, read_file_stream
from daybook.tracking.log import RunLog

ARCHIVE = Layout("archive", MEASURES.schema, MEASURES.partition_by)


def compact_output(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Compact the fragmented date partitions of the output table."""
    return compact(spark, config.table(MEASURES))


def archive_output(spark: SparkSession, config: JobConfig) -> list[date]:
    """Move output partitions older than `retention_days` to the archive table."""
    cutoff_date = config.execution_date - timedelta(config.require("retention_days"))
    tables = config.table(MEASURES), config.table(ARCHIVE)
    return archive(
        spark, *tables, cutoff_date, config.get("on_archive_conflict", "refuse")
    )


def update_label_history(spark: SparkSession, config: JobConfig) -> list[date]:
    """Merge the output table's new snapshots into each label's value history."""
    return apply_snapshots(
        read_source(spark, config, MEASURES), config.table(LABEL_HISTORY)
    )


def compact_run_log(spark: SparkSession, config: JobConfig) -> None:
    """Compact the run log's small files."""
    RunLog(spark, config.run_log).compact()


def catch_up(
    spark: SparkSession,
    config: JobConfig,
    jobs: Sequence[Callable[[DataFrame, JobConfig], DataStreamWriter]],
) -> None:
    """Run streaming jobs over the feed files available in the `landing` directory."""
    feed_df = read_file_stream(spark, config.require("landing"), feed.FEED.schema)
    run_available_now(spark, *(job(feed_df, config) for job in jobs))


TASKS: dict[str, Callable[[SparkSession, JobConfig], object]] = {
    "sample": sales.SAMPLE_TASK,
    "weekly-firing": sales.load_firing,
    "weekly-sales": sales.WEEKLY_SALES_TASK,
    "restate-totals": sales.restate_daily_totals,
    "monthly-report": partial(run_workflow, tasks=sales.REPORT_WORKFLOW),
    "type-feed": feed.load_typed_lines,
    "merge-versions": feed.merge_line_versions,
    "sketch-series": quality.SERIES_SKETCH_TASK,
    "label-history": update_label_history,
    "compact": compact_output,
    "compact-runs": compact_run_log,
    "archive": archive_output,
    "stream-lines": partial(catch_up, jobs=[streams.land_lines]),
    "stream-versions": partial(catch_up, jobs=[streams.pass_first_arrivals]),
    "stream-totals": partial(catch_up, jobs=[streams.keep_daily_totals]),
    "stream-monitor": partial(catch_up, jobs=[streams.monitor_arrivals]),
    "features": features.FEATURES_TASK,
    "demand-curve": curve.fit_demand_curve,
    "sweep": curve.sweep_learning_rates,
    "effects": effects.load_effects,
    "elasticity": elasticity.ELASTICITY_TASK,
    "forecast": forecast.load_forecast,
    "train": units.train,
    "score": units.score,
}
