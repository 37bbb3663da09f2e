"""Shared fixtures for the test suite."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from daybook import MEASURES, JobConfig, Table
from daybook.session import apply_defaults
from daybook.sources.scratch import CHECKPOINT_DIR_SETTING
from tests.odd_tables import write_edge_case_tables

# Test jobs are too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="odd",
        help="data sets for the ready-made jobs: any of odd,empty,sf0.001,sf0.01,sf0.1",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


def _generated_data_path(dataset_name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield apply_defaults(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the smallest generated dataset."""
    return _generated_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write a dataset with a few hundred rows per table, mostly edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, odd_data) -> str:
    """Write empty tables with the same schemas as `odd_data`."""
    output_dir = tmp_path_factory.mktemp("empty")
    for file in Path(odd_data).iterdir():
        pq.write_table(pq.read_table(file).slice(0, 0), output_dir / file.name)
    return str(output_dir)


@pytest.fixture
def data_dir(request) -> str:
    """Return the path to each dataset selected with `--data`."""
    if request.param in ("odd", "empty"):
        return request.getfixturevalue(f"{request.param}_data")
    return _generated_data_path(request.param)


@pytest.fixture
def config(tmp_path) -> JobConfig:
    """Return the config for an isolated environment with no tables or runs."""
    return JobConfig(
        {
            "database": f"test_{uuid.uuid4().hex}",
            "experiment": "/tests/load",
            "location": str(tmp_path / "lake"),
            "execution_date": "2023-03-14",
            "model_kwargs": {"max_iter": 100, "tol": 0.0001, "learning_rate": 0.1},
        }
    )


@pytest.fixture
def table(config) -> Table:
    """Return the output table definition without creating the table."""
    return config.table(MEASURES)
