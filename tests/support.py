"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.sources.local import create_literal_df
from daybook.sources.scratch import get_checkpoint_dir

MEASURE_SCHEMA = "bar double, foo string, dt date"


def march(day: int) -> date:
    return date(2023, 3, day)


def measures(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, MEASURE_SCHEMA)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, using float values only to break ties."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [
            (math.isnan(v), 0 if math.isnan(v) else v)
            for v in row
            if isinstance(v, float)
        ]
        return non_floats, floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected, rel: float = 1e-9) -> None:
    """Assert that rows match regardless of order, comparing floats within a tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(a, b, rel) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)


def list_data_files(directory: str) -> set[str]:
    """Return the relative paths of non-hidden Parquet files. File names change on rewrite."""
    files = (file.relative_to(directory) for file in Path(directory).rglob("*.parquet"))
    return {
        str(file) for file in files if not any(part[0] in "._" for part in file.parts)
    }


def list_scratch_dirs(spark: SparkSession) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).glob("daybook-*"))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextlib.contextmanager
def task_metrics(spark: SparkSession, log_dir: Path) -> Iterator[list[dict]]:
    """Log Spark events to a new directory and yield a list populated with task metrics on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_dir.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def _normalize_type_name(dtype: pa.DataType) -> str:
    return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)


def _values_match(left, right, rel: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=1e-11)
    return left == right
