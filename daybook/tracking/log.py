"""An append-only log of experiments and runs, stored as Parquet."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from daybook.concurrency import run_together
from daybook.config import JobConfig
from daybook.functions.dates import timestamp_ntz_literal
from daybook.functions.masking import mask_settings
from daybook.operators.filters import is_one_of
from daybook.sources import files
from daybook.sources.local import create_literal_df
from daybook.sources.partitioning import rebalance_by_partition
from daybook.sources.recovery import recover_interrupted_swaps
from daybook.sources.tables import Table

EXPERIMENTS_SCHEMA = (
    StructType()
    .add("experiment_id", LongType(), nullable=False)
    .add("name", StringType(), nullable=False)
    .add("created_at", TimestampNTZType())
)
RUNS_SCHEMA = (
    StructType()
    .add("run_id", StringType(), nullable=False)
    .add("experiment_id", LongType(), nullable=False)
    .add("run_name", StringType())
    .add("recorded_at", TimestampNTZType(), nullable=False)
    .add("params", MapType(StringType(), StringType()))
    .add("tags", MapType(StringType(), StringType()))
    .add("metrics", MapType(StringType(), DoubleType()))
)

_N_BUCKETS = 32


@dataclass(frozen=True)
class Run:
    """A completed task run to record. Parameters and tags are stored as strings."""

    experiment: str
    name: str
    params: Mapping[str, Any] = field(default_factory=dict)
    tags: Mapping[str, Any] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)

    @classmethod
    def of(
        cls, config: JobConfig, name: str, metrics: Mapping[str, float | None]
    ) -> Run:
        """Create a run from the config's experiment and parameters, with its settings as tags."""
        return cls(config.experiment, name, config.model_kwargs, config.tags(), metrics)


class RunLog:
    """A store of experiments and runs under one root directory.

    Runs are bucketed by experiment, so a search lists only a small part of the log. Each append
    writes to its own subdirectories, so any number of jobs can record concurrently. Secrets in
    parameters and tags are masked before they are stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def experiments(self) -> DataFrame:
        """Return all experiments, deduplicated. Jobs that create one concurrently share its id."""
        experiments_df = self._read(["experiments"], EXPERIMENTS_SCHEMA)
        return experiments_df.groupBy("experiment_id", "name").agg(
            F.min("created_at").alias("created_at")
        )

    def runs(self) -> DataFrame:
        """Return all runs."""
        return self._read(["runs"], RUNS_SCHEMA)

    def search(self, experiments: str | Collection[str]) -> DataFrame:
        """Return the runs of experiments matched by exact name. Unknown names are ignored."""
        names = [experiments] if isinstance(experiments, str) else experiments
        ids = [experiment_id for _, experiment_id in self._find(names)]
        bucket_dirs = {
            f"runs/bucket={experiment_id % _N_BUCKETS}" for experiment_id in ids
        }
        return self._read(bucket_dirs, RUNS_SCHEMA).filter(
            is_one_of("experiment_id", ids)
        )

    def ensure_experiments(self, names: Collection[str]) -> dict[str, int]:
        """Return experiment ids by name, creating any missing experiments."""
        existing_ids = dict(self._find(names))
        new_ids = {
            name: _hash_name_to_id(name) for name in names if name not in existing_ids
        }
        if new_ids:
            rows = [
                (experiment_id, name, _utc_now())
                for name, experiment_id in new_ids.items()
            ]
            self._append_experiments(
                create_literal_df(self.spark, rows, EXPERIMENTS_SCHEMA).coalesce(1)
            )
        return existing_ids | new_ids

    def record(self, run: Run) -> str:
        """Append a run with a new id and the current UTC timestamp, and return the id."""
        return self.record_all([run])[0]

    def record_all(self, runs: Sequence[Run]) -> list[str]:
        """Append multiple runs and return their ids. The write is atomic per experiment."""
        if not runs:
            return []
        experiment_ids = self.ensure_experiments({run.experiment for run in runs})
        rows = [
            (
                uuid.uuid4().hex,
                experiment_ids[run.experiment],
                run.name,
                _utc_now(),
                {name: str(value) for name, value in run.params.items()},
                {name: str(value) for name, value in run.tags.items()},
                {
                    name: float(value)
                    for name, value in run.metrics.items()
                    if value is not None
                },
            )
            for run in runs
        ]
        self._append_runs(create_literal_df(self.spark, rows, RUNS_SCHEMA).coalesce(1))
        return [row[0] for row in rows]

    def record_frame(self, runs_df: DataFrame) -> None:
        """Append a DataFrame with every `RUNS_SCHEMA` column except `run_id` and `recorded_at`."""
        generated_columns = {
            "run_id": F.expr("replace(uuid(), '-')"),
            "recorded_at": timestamp_ntz_literal(_utc_now()),
        }
        self._append_runs(runs_df.withColumns(generated_columns))

    def adopt(self, experiments: DataFrame, runs_df: DataFrame) -> None:
        """Import existing experiments and runs unchanged."""
        run_together(
            self.spark,
            [
                lambda: self._append_experiments(
                    experiments.select(*EXPERIMENTS_SCHEMA.names)
                ),
                lambda: self._append_buckets(_cluster_by_bucket(runs_df)),
            ],
        )

    def compact(self) -> None:
        """Compact each bucket's small files into a few sorted files.

        No job may record runs during compaction. If interrupted, rerun it before using the log.
        """
        schema = StructType(list(RUNS_SCHEMA)).add("bucket", LongType())
        runs_table = Table("run_log", "runs", f"{self.root}/runs", schema, ("bucket",))
        recover_interrupted_swaps(self.spark, runs_table)
        self._write_runs(_cluster_by_bucket(self.runs()), ["bucket"])

    def _find(self, names: Collection[str]) -> list[tuple[str, int]]:
        if not files.exists(self.spark, f"{self.root}/experiments"):
            return []
        return find_experiments(self._read(["experiments"], EXPERIMENTS_SCHEMA), names)

    def _read(self, subdirs: Collection[str], schema: StructType) -> DataFrame:
        paths = [f"{self.root}/{subdir}" for subdir in subdirs]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _append_experiments(self, experiments: DataFrame) -> None:
        experiments.write.parquet(f"{self.root}/experiments/{uuid.uuid4().hex}")

    def _append_runs(self, runs_df: DataFrame) -> None:
        masked_df = runs_df.withColumns(
            {column: mask_settings(column) for column in ("params", "tags")}
        )
        self._append_buckets(_with_bucket(masked_df))

    def _append_buckets(self, runs_df: DataFrame) -> None:
        self._write_runs(
            runs_df.withColumn("append", F.lit(uuid.uuid4().hex)), ["bucket", "append"]
        )

    def _write_runs(self, runs_df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write with dynamic partition overwrite, which unlike append isolates each job's staging."""
        writer = runs_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(f"{self.root}/runs")


def record_run(
    spark: SparkSession,
    config: JobConfig,
    name: str,
    metrics: Mapping[str, float | None],
) -> str:
    """Record a completed task in the configured run log and return the run id."""
    return RunLog(spark, config.run_log).record(Run.of(config, name, metrics))


def read_recorded_runs(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Return the runs of the configured experiment."""
    return RunLog(spark, config.run_log).search(config.experiment)


def find_experiments(
    experiments: DataFrame, names: Collection[str]
) -> list[tuple[str, int]]:
    """Return sorted, distinct `(name, id)` pairs for experiments matched by exact name."""
    matched_df = experiments.filter(is_one_of("name", names)).selectExpr(
        "name", "experiment_id"
    )
    return sorted({tuple(row) for row in matched_df.collect()})


def filter_runs_by_experiment(
    runs_df: DataFrame, experiments: DataFrame, *names: str
) -> DataFrame:
    """Return the runs of the named experiments, with the name in an `experiment` column.

    The ids are collected first to allow predicate pushdown and avoid a join.
    """
    name_by_id = {
        experiment_id: name
        for name, experiment_id in find_experiments(experiments, names)
    }
    name_map = F.map_from_arrays(
        F.lit(list(name_by_id)), F.lit(list(name_by_id.values()))
    )
    experiment_name = name_map.cast("map<bigint, string>")[F.col("experiment_id")]
    return runs_df.filter(is_one_of("experiment_id", name_by_id)).select(
        experiment_name.alias("experiment"), "*"
    )


def _with_bucket(runs_df: DataFrame) -> DataFrame:
    return runs_df.selectExpr(
        *RUNS_SCHEMA.names, f"pmod(experiment_id, {_N_BUCKETS}) AS bucket"
    )


def _cluster_by_bucket(runs_df: DataFrame) -> DataFrame:
    """Cluster runs by bucket and sort by experiment so searches can skip most of a bucket."""
    return rebalance_by_partition(
        _with_bucket(runs_df), ["bucket"]
    ).sortWithinPartitions("bucket", "experiment_id")


def _hash_name_to_id(name: str) -> int:
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) >> 1


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
