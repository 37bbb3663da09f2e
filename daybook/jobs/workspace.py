"""Input tables for the built-in jobs and an isolated workspace for each job's output."""

from __future__ import annotations

import uuid
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.config import ENVIRONMENTS, RETAIL_CONFIG, JobConfig, read_config
from daybook.plans.load import MEASURES
from daybook.retail.feed import FEED
from daybook.sources import files
from daybook.sources.catalog import ensure_database, get_table_location
from daybook.sources.scratch import ScratchDir, get_checkpoint_dir
from daybook.sources.sinks import replace_table
from daybook.sources.tables import Table
from daybook.tracking.log import EXPERIMENTS_SCHEMA, RUNS_SCHEMA

# Default execution date for jobs: a Tuesday within the input data's date range.
EXECUTION_DATE = date(2023, 3, 14)
# A date after all input data, for loads that must not overlap an existing partition.
LATER_DATE = date(2023, 9, 1)

INPUT_SCHEMAS = {
    "store_transactions": FEED.schema,
    "measure_history": MEASURES.schema,
    "measure_rebuild": MEASURES.schema,
    "experiments": EXPERIMENTS_SCHEMA,
    "run_records": RUNS_SCHEMA,
    "raw_records": "record_id bigint, payload string",
    "launches": (
        "launch_id bigint, env string, execution_date string, requested_at timestamp_ntz,"
        " parent_run_id string"
    ),
    "batch_rows": (
        "launch_id bigint, foo string, dt date, bar double, weight float, units bigint,"
        " note string, detail struct<channel: string, codes: array<string>>"
    ),
    "job_configs": (
        "config_id bigint, env string, sku_filter array<string>, store_filter array<string>,"
        " settings string"
    ),
}


class Workspace:
    """Input access and an isolated data lake and databases for a single job.

    The lake is a new directory on the cluster's shared storage. Database names get a random
    suffix, as in `prod_3f2a9c1e07b4`, so a trial run can never affect a real environment. Both
    are kept until the application exits because the job's result still reads from them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._suffix = uuid.uuid4().hex[:12]

    @cached_property
    def root(self) -> str:
        """The root directory for all job output."""
        return ScratchDir(self.spark).root

    def path_of(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path_of(name))

    def read_as_found(self, name: str) -> DataFrame:
        """Read an input table with its inferred schema, for jobs that inspect the actual columns."""
        return self.spark.read.parquet(self.path_of(name))

    def labelled_batch(self) -> DataFrame:
        """Return the batch rows with a non-null label, as the standard output schema requires."""
        return self.read("batch_rows").filter("foo IS NOT NULL")

    def overrides(self, env: str) -> dict[str, Any]:
        """Return config overrides that point an environment at this workspace.

        Uses `store_transactions` as the input and creates the database if it does not exist.
        """
        database = f"{env}_{self._suffix}"
        ensure_database(self.spark, database, f"{self.root}/{database}.db")
        input_table = {"path": self.path_of("store_transactions")}
        return {"root": self.root, "database": database, "input": input_table}

    def take_over(self, table: Table) -> None:
        """Drop the table's catalog entry if an earlier workspace left it behind, keeping its files.

        A table registered at any other location is not dropped, and loads into it are rejected.
        """
        workspace_prefix = files.qualify_path(
            self.spark, f"{get_checkpoint_dir(self.spark)}/daybook-"
        )
        if (get_table_location(self.spark, table) or "").startswith(workspace_prefix):
            self.spark.sql(f"DROP TABLE {table.sql_name}")

    def config(self, env: str = "prod", **overrides: Any) -> JobConfig:
        """Return the retail config for an environment, scoped to this workspace."""
        config = read_config(
            RETAIL_CONFIG, env, self.overrides(env), today=EXECUTION_DATE
        )
        return config.overridden(**overrides)

    def config_to_seed(self, env: str = "prod", **overrides: Any) -> JobConfig:
        """Like `config`, but with a writable input table inside the workspace."""
        return self.config(env, input={"path": f"{self.root}/{env}/input"}, **overrides)

    def all_configs(self) -> dict[str, JobConfig]:
        """Return the config for every environment."""
        return {env: self.config(env) for env in ENVIRONMENTS}

    def output_holding(self, config: JobConfig, name: str = "measure_history") -> Table:
        """Seed an environment's output table from the named input table and return it."""
        table = config.table(MEASURES)
        replace_table(self.read(name), table)
        return table
