"""Command-line interface for running jobs from a scheduler."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.config import ENVIRONMENTS, RETAIL_CONFIG, JobConfig, read_config
from daybook.errors import ConfigError, DaybookError, TableError
from daybook.operators.compare import Tolerance, check_table_equality
from daybook.plans.load import MEASURES
from daybook.plans.maintenance import publish
from daybook.plans.provision import ensure_databases, seed_table
from daybook.retail import feed, sales
from daybook.session import apply_defaults
from daybook.sources.tables import read_location
from daybook.tasks import TASKS
from daybook.tracking.log import read_recorded_runs

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid config or data."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except DaybookError as error:
        print(f"daybook: {error}", file=sys.stderr)
        return 1
    return 0


def _run_launch_command(arguments: argparse.Namespace) -> None:
    task = TASKS.get(arguments.task) or _import_callable(arguments.task)
    config = _load_config(arguments)
    logger.info(
        "launching %s in %s for %s",
        arguments.task,
        config.database,
        config.execution_date,
    )
    result = task(_get_spark_session(), config)
    if isinstance(result, DataFrame):
        result.show(truncate=False)


def _run_backfill_command(arguments: argparse.Namespace) -> None:
    config = _load_config(arguments)
    spark = _get_spark_session()
    sales.backfill_sku_sales(
        spark, config, arguments.first, arguments.last, arguments.max_steps
    )


def _run_seed_command(arguments: argparse.Namespace) -> None:
    config = _load_config(arguments)
    spark = _get_spark_session()
    ensure_databases(spark, config)
    table = config.table(feed.FEED)
    quarantine = seed_table(read_location(spark, arguments.source, table.schema), table)
    logger.info("seeded %s; rows without a usable date are in %s", table, quarantine)


def _run_publish_command(arguments: argparse.Namespace) -> None:
    staging, prod = (_load_config(arguments, env) for env in ("staging", "prod"))
    publish(_get_spark_session(), staging, prod, MEASURES).groupBy(
        "decision"
    ).count().show()


def _run_compare_command(arguments: argparse.Namespace) -> None:
    expected, actual = map(
        _get_spark_session().read.parquet, (arguments.expected, arguments.actual)
    )
    tolerance = Tolerance(arguments.rtol, arguments.atol)
    verdict = (
        check_table_equality(expected, {"actual": actual}, tolerance).first().verdict
    )
    if verdict != "equal":
        raise TableError(
            f"{arguments.actual} differs from {arguments.expected}: {verdict}"
        )


def _run_runs_command(arguments: argparse.Namespace) -> None:
    config = _load_config(arguments)
    runs = read_recorded_runs(_get_spark_session(), config).orderBy(
        "recorded_at", ascending=False
    )
    latest_runs = runs.select(
        "run_id", "run_name", "recorded_at", "tags.execution_date", "metrics"
    )
    latest_runs.show(arguments.last, truncate=False)


def _run_job_command(arguments: argparse.Namespace) -> None:
    result = _import_callable(f"daybook.jobs.{arguments.job}")(
        _get_spark_session(), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _get_spark_session() -> SparkSession:
    return apply_defaults(SparkSession.builder.getOrCreate())


def _import_callable(name: str) -> Callable:
    try:
        target = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(f"cannot find {name}: {error}") from error
    if not callable(target):
        raise ConfigError(f"{name} is not something that can be run")
    return target


def _load_config(arguments: argparse.Namespace, env: str | None = None) -> JobConfig:
    overrides = {
        name: getattr(arguments, name) for name in ("execution_date", "parent_run_id")
    }
    for assignment in arguments.set:
        name, separator, raw_value = assignment.partition("=")
        if not separator:
            raise ConfigError(f"--set takes NAME=VALUE, not {assignment!r}")
        *parent_keys, leaf_key = name.split(".")
        section = overrides
        for key in parent_keys:
            section = section.setdefault(key, {})
        try:
            section[leaf_key] = json.loads(raw_value)
        except ValueError:
            section[leaf_key] = raw_value
    return read_config(arguments.conf_file, env or arguments.env, overrides)


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--conf-file", default=RETAIL_CONFIG, help="a TOML, JSON or YAML file"
    )
    config_parser.add_argument("--env", help=f"one of {', '.join(ENVIRONMENTS)}")
    config_parser.add_argument(
        "--execution-date", help="year-month-day; overrides the file"
    )
    config_parser.add_argument(
        "--parent-run-id", help="the workflow run that makes this launch"
    )
    config_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a setting with JSON or text, as in model_kwargs.max_iter=500",
    )
    parser = argparse.ArgumentParser(
        prog="daybook", description="Date-partitioned batch loads."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: Any
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    launch = add_command(
        "launch", _run_launch_command, "run a task in one environment", config_parser
    )
    task_help = f"your own as module:name, or one of {', '.join(TASKS)}"
    launch.add_argument("task", nargs="?", default="sample", help=task_help)
    backfill = add_command(
        "backfill",
        _run_backfill_command,
        "load daily SKU sales for past dates",
        config_parser,
    )
    backfill.add_argument("first")
    backfill.add_argument("last")
    backfill.add_argument(
        "--max-steps", type=int, help="stop early; the next call resumes"
    )
    seed = add_command(
        "seed",
        _run_seed_command,
        "replace the input table with delivered lines",
        config_parser,
    )
    seed.add_argument("source", help="a Parquet file or folder")
    add_command(
        "publish",
        _run_publish_command,
        "copy staging's sound dates to prod",
        config_parser,
    )
    compare = add_command(
        "compare",
        _run_compare_command,
        "fail unless two Parquet tables hold the same rows",
    )
    compare.add_argument("expected")
    compare.add_argument("actual")
    compare.add_argument("--rtol", type=float, default=Tolerance.rtol)
    compare.add_argument("--atol", type=float, default=Tolerance.atol)
    runs = add_command(
        "runs", _run_runs_command, "show the experiment's latest runs", config_parser
    )
    runs.add_argument("--last", type=int, default=20)
    job = add_command(
        "job", _run_job_command, "run a ready-made job over a folder of tables"
    )
    job.add_argument("job", help="its module and name, as in loads.dated_batch_load")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="a new folder for the whole result; else its start is shown"
    )
    return parser
