"""Run resumable backfills over a range of past execution dates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.config import JobConfig
from daybook.errors import ConfigError
from daybook.functions.dates import resolve_day
from daybook.plans.load import MEASURES, load_dates
from daybook.sources.tables import Layout
from daybook.tracking.log import read_recorded_runs
from daybook.tracking.reports import get_dated_runs

logger = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    config: JobConfig,
    compute: Callable[[Sequence[date]], DataFrame],
    start_date: date | str,
    end_date: date | str,
    target: Layout = MEASURES,
    *,
    means: Sequence[str] = ("bar",),
    days_per_step: int = 42,
    max_steps: int | None = None,
) -> list[date]:
    """Load each execution date from `start_date` through `end_date` and return those still pending.

    `compute` returns the batches for the given dates, with `dt` set on every row. Each step loads
    `days_per_step` dates in one pass, then records one run per date. After a failure or reaching
    `max_steps`, call this again to resume with the dates that have no recorded run.
    To rerun a completed range, set a different `parent_run_id` in the config.
    """
    start_date, end_date = resolve_day(start_date), resolve_day(end_date)
    if start_date > end_date or days_per_step < 1:
        raise ConfigError(
            f"cannot backfill from {start_date} to {end_date} in steps of {days_per_step}"
        )
    backfill_tag = f"{config.table(target)} from {start_date} to {end_date}"
    config = config.overridden(backfill=backfill_tag)
    previous_runs_df = get_dated_runs(read_recorded_runs(spark, config)).filter(
        (F.col("tags.backfill") == backfill_tag)
        & F.col("tags.parent_run_id").eqNullSafe(config.tags().get("parent_run_id"))
    )
    completed_days = {
        row.dt for row in previous_runs_df.select("dt").distinct().collect()
    }
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    pending_days = [day for day in days if day not in completed_days]

    n_steps = 0
    while pending_days and n_steps != max_steps:
        step_days = pending_days[:days_per_step]
        pending_days = pending_days[days_per_step:]
        load_dates(
            compute(step_days),
            config,
            step_days,
            target,
            name="BackfillTask",
            means=means,
        )
        logger.info(
            "backfilled %s to %s; %d dates to go",
            step_days[0],
            step_days[-1],
            len(pending_days),
        )
        n_steps += 1
    return pending_days
