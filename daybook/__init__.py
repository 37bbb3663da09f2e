"""Idempotent, date-partitioned batch loads for PySpark."""

from daybook.config import JobConfig, read_config
from daybook.errors import (
    ConfigError,
    DaybookError,
    RejectedBatchError,
    SchemaError,
    TableError,
)
from daybook.operators.compare import assert_tables_equal
from daybook.plans.load import MEASURES, Load, Task, launch, load_batch
from daybook.sources.local import from_local
from daybook.sources.sinks import overwrite_partitions, replace_table
from daybook.sources.tables import Layout, Table, read_location, read_table
from daybook.tracking.log import Run, RunLog

__all__ = [
    "MEASURES",
    "ConfigError",
    "DaybookError",
    "JobConfig",
    "Layout",
    "Load",
    "RejectedBatchError",
    "Run",
    "RunLog",
    "SchemaError",
    "Table",
    "TableError",
    "Task",
    "assert_tables_equal",
    "from_local",
    "launch",
    "load_batch",
    "overwrite_partitions",
    "read_config",
    "read_location",
    "read_table",
    "replace_table",
]
