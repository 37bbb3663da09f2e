"""Workflows that run dependent tasks under one parent run and resume after a failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daybook.config import JobConfig
from daybook.errors import ConfigError
from daybook.operators.filters import is_one_of
from daybook.plans.load import Task
from daybook.tracking.log import read_recorded_runs

logger = logging.getLogger(__name__)


def run_workflow(
    spark: SparkSession, config: JobConfig, tasks: Sequence[Task]
) -> list[str]:
    """Run tasks in order, skipping those already recorded under the same `parent_run_id`.

    Tasks pass results downstream through their tables, so the run log is the only workflow state
    that must persist between attempts. Returns the names of the tasks that ran.
    """
    task_names = [task.name for task in tasks]
    if config.get("parent_run_id") is None:
        raise ConfigError(
            "a workflow needs a parent_run_id by which to find its finished tasks"
        )
    if len(set(task_names)) < len(task_names):
        raise ConfigError(
            f"the tasks of a workflow need different names, not {task_names}"
        )
    is_child_run = F.col("tags.parent_run_id") == str(config.get("parent_run_id"))
    runs_df = read_recorded_runs(spark, config).filter(
        is_child_run & is_one_of("run_name", task_names)
    )
    completed_names = {
        row.run_name for row in runs_df.select("run_name").distinct().collect()
    }
    for task in tasks:
        if task.name in completed_names:
            logger.info("skipping %s, which has finished before", task.name)
        else:
            task(spark, config)
    return [name for name in task_names if name not in completed_names]
