"""Process a table of launch requests in bulk instead of running one job per request.

Each request has a `launch_id`, an `env`, an unparsed `execution_date`, a `requested_at` and a
`parent_run_id`. Its batch consists of the rows in the batch table with the same `launch_id`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.functions.metrics import FALLBACK_MEAN
from daybook.functions.parsing import parse_lenient_date
from daybook.operators.filters import is_one_of
from daybook.plans.load import DEFAULT_RUN_NAME, MEASURES
from daybook.sources import catalog, files
from daybook.sources.local import create_literal_df
from daybook.sources.sinks import overwrite_partitions
from daybook.sources.tables import Layout, Table, read_location
from daybook.tracking.log import RunLog

# Every row records the launch that wrote it. The overhead is negligible in Parquet, and it ensures
# that a partition's data and lineage are always replaced together.
SERVED_MEASURES = Layout(
    MEASURES.role,
    StructType(list(MEASURES.schema))
    .add("requested_at", TimestampNTZType())
    .add("launch_id", LongType()),
    MEASURES.partition_by,
)
_LATEST_LAUNCH_SCHEMA = SERVED_MEASURES.schema[2:]


def resolve_launches(
    launches: DataFrame, batches: DataFrame, configs: Mapping[str, JobConfig]
) -> DataFrame:
    """Add `status`, the resolved date `dt`, `n_rows`, `n_bad_rows` and `avg_bar` to each request.

    The status is the first match among `bad_env`, `bad_date`, `bad_rows`, `empty` and `ok`.
    A missing date defaults to the environment's configured date, then to the date of `requested_at`.
    """
    batch_stats_df = batches.groupBy("launch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("foo")).alias("n_bad_rows"),
        F.avg("bar").alias("avg_bar"),
    )
    is_known_env = is_one_of("env", list(configs))
    status = (
        F.when(~F.coalesce(is_known_env, F.lit(False)), "bad_env")
        .when(F.isnull("dt"), "bad_date")
        .when(F.col("n_bad_rows") > 0, "bad_rows")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    mean = F.coalesce("avg_bar", F.lit(FALLBACK_MEAN))
    return (
        launches.join(batch_stats_df, "launch_id", "left")
        .fillna(0, ["n_rows", "n_bad_rows"])
        .withColumn("dt", F.when(is_known_env, _execution_date(configs)))
        .withColumn("status", status)
        .withColumn("avg_bar", F.when(_is_successful(), mean))
    )


def record_launches(
    resolved_df: DataFrame, configs: Mapping[str, JobConfig], log: RunLog
) -> None:
    """Record a run for each successful request in its environment's experiment."""
    experiment_ids = log.ensure_experiments(
        {config.experiment for config in configs.values()}
    )
    launch_tag_names = ("execution_date", "parent_run_id", "launch_id")
    environments_df = create_literal_df(
        resolved_df.sparkSession,
        [
            (
                env,
                experiment_ids[config.experiment],
                {name: str(value) for name, value in config.model_kwargs.items()},
                {
                    name: value
                    for name, value in config.tags().items()
                    if name not in launch_tag_names
                },
            )
            for env, config in configs.items()
        ],
        "env string, experiment_id bigint, params map<string, string>, tags map<string, string>",
    )
    launch_tag_values = F.array(
        F.col("dt").cast("string"), "parent_run_id", F.col("launch_id").cast("string")
    )
    launch_tags = F.map_filter(
        F.map_from_arrays(F.lit(list(launch_tag_names)), launch_tag_values),
        lambda _, value: value.isNotNull(),
    )
    log.record_frame(
        resolved_df.filter(_is_successful())
        .join(F.broadcast(environments_df), "env")
        .select(
            "experiment_id",
            F.lit(DEFAULT_RUN_NAME).alias("run_name"),
            "params",
            F.map_concat("tags", launch_tags).alias("tags"),
            F.expr("map('n_rows', double(n_rows), 'avg_bar', avg_bar)").alias(
                "metrics"
            ),
        )
    )


def serve_launches(
    launches: DataFrame, batches: DataFrame, configs: Mapping[str, JobConfig]
) -> None:
    """Update each environment's table as if its `ok` requests had run in submission order.

    Only the latest `ok` request per environment and date is written, and only if no newer request
    has already written that partition. Requests can therefore be replayed or arrive out of order.
    """
    # Safe to collect: one row per output partition, bounded by the number of dates.
    latest_launches = (
        resolve_launches(launches, batches, configs)
        .filter("status = 'ok'")
        .groupBy("env", "dt")
        .agg(F.max(F.struct("requested_at", "launch_id")).alias("launch"))
        .collect()
    )
    writes = [
        partial(
            _write_latest_batches,
            [row for row in latest_launches if row.env == env],
            batches,
            config.table(SERVED_MEASURES),
        )
        for env, config in configs.items()
    ]
    run_together(batches.sparkSession, writes)


def _write_latest_batches(
    latest_launches: Sequence[Row], batches: DataFrame, table: Table
) -> None:
    spark = batches.sparkSession
    catalog.with_stored_schema(spark, table)
    pending_launches = {row.dt: tuple(row.launch) for row in latest_launches}
    if pending_launches and not files.is_missing_or_empty(spark, table.path):
        existing_df = read_location(spark, table.path, _LATEST_LAUNCH_SCHEMA).filter(
            is_one_of("dt", list(pending_launches))
        )
        for day, *launch in existing_df.dropna().distinct().collect():
            if day in pending_launches and tuple(launch) > pending_launches[day]:
                del pending_launches[day]
    if not pending_launches:
        return
    pending_df = create_literal_df(
        spark,
        [(day, *launch) for day, launch in pending_launches.items()],
        _LATEST_LAUNCH_SCHEMA,
    )
    is_pending = is_one_of(
        "launch_id", [launch_id for _, launch_id in pending_launches.values()]
    )
    output_df = (
        batches.drop("dt").filter(is_pending).join(F.broadcast(pending_df), "launch_id")
    )
    overwrite_partitions(output_df, table)


def _execution_date(configs: Mapping[str, JobConfig]) -> Column:
    date_expr = F.when(
        F.isnotnull("execution_date"), parse_lenient_date(F.col("execution_date"))
    )
    for env, config in configs.items():
        if config.get("execution_date") is not None:
            date_expr = date_expr.when(
                F.col("env") == env, F.to_date(F.lit(str(config.execution_date)))
            )
    return date_expr.otherwise(F.to_date("requested_at"))


def _is_successful() -> Column:
    return is_one_of("status", ["empty", "ok"])
