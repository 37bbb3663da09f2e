"""Test loading of per-environment configuration."""

import json
from datetime import date

import pytest

from daybook import MEASURES, ConfigError, JobConfig, Layout, read_config
from daybook.config import RETAIL_CONFIG

TODAY = date(2023, 9, 1)


@pytest.mark.parametrize(
    ("env", "day", "allow_lists"),
    [
        ("dev", date(2023, 3, 14), {"sku": ["314"]}),
        ("staging", date(2023, 3, 14), {"sku": ["314"], "store": ["S101"]}),
        ("prod", TODAY, {}),
    ],
)
def test_resolves_tables_date_and_filters_per_environment(env, day, allow_lists):
    config = read_config(RETAIL_CONFIG, env, {"root": "/lake"}, TODAY)
    assert (config.execution_date, config.allow_lists(["sku", "store"])) == (
        day,
        allow_lists,
    )
    assert config.experiment == f"/jobs/retail/{env}_retail"
    table = config.table(MEASURES)
    assert (str(table), table.path) == (
        f"{env}.sample_data",
        f"/lake/{env}/sample_data",
    )


@pytest.mark.parametrize("env", ["qa", "PROD", " dev", "", None])
def test_rejects_unknown_environment(env):
    with pytest.raises(ConfigError):
        read_config(RETAIL_CONFIG, env)


def test_overrides_apply_unless_they_are_none():
    overrides = {"execution_date": None, "sku_filter": [], "model_kwargs": {"tol": 0.5}}
    config = read_config(RETAIL_CONFIG, "dev", overrides)
    assert config.execution_date == date(2023, 3, 14)
    assert config.allow_lists(["sku", "store"]) == {"sku": []}
    assert config.model_kwargs == {"max_iter": 100, "tol": 0.5, "learning_rate": 0.1}


@pytest.mark.parametrize("suffix", [".json", ".yml"])
def test_reads_file_with_explicit_environment_sections(tmp_path, suffix):
    if suffix == ".yml":
        pytest.importorskip("yaml")
    section = {
        "database": "d",
        "experiment": "e",
        "output": {"table": "t", "path": "/lake/d/t"},
    }
    config_path = tmp_path / f"job{suffix}"
    config_path.write_text(json.dumps({"env": {"dev": section}}))
    config = read_config(config_path, "dev")
    assert (config.env, config.run_log) == ("dev", "/lake/d/run_log")
    assert config.table(Layout("other", MEASURES.schema)).path == "/lake/d/other"


@pytest.mark.parametrize(
    ("name", "text"), [("a.toml", "= 1"), ("a.json", "[]"), ("a.ini", "")]
)
def test_rejects_invalid_config_file(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(ConfigError):
        read_config(tmp_path / name)


def test_settings_are_defensively_copied():
    settings = {"database": "d", "experiment": "e", "model_kwargs": {"tol": 1}}
    config = JobConfig(settings, TODAY)
    config.model_kwargs["tol"] = 2
    settings["model_kwargs"]["tol"] = 3
    assert config.overridden(other=1).execution_date == TODAY
    assert config.model_kwargs == {"tol": 1} and "execution_date" not in settings


def test_error_identifies_missing_or_invalid_setting():
    with pytest.raises(ConfigError, match="database"):
        JobConfig({"experiment": "e"})
    config = JobConfig({"database": "d", "experiment": "e", "sku_filter": "314"})
    with pytest.raises(ConfigError, match="location"):
        config.table(MEASURES)
    with pytest.raises(ConfigError, match="tol"):
        config.parameter("tol")
    with pytest.raises(ConfigError, match="sku_filter"):
        config.allow_lists(["sku"])


def test_extracts_flattened_tags_and_databases_from_nested_settings():
    settings = {
        "database": "a",
        "experiment": "e",
        "input": {"copy": {"database": "b"}, "path": None},
        "sku_filter": ["1", "2"],
        "mirrors": [{"database": "in_a_list"}],
    }
    config = JobConfig(settings, TODAY)
    assert config.databases() == ["a", "b"]
    assert config.tags() == {
        "database": "a",
        "experiment": "e",
        "input.copy.database": "b",
        "sku_filter": '["1", "2"]',
        "mirrors.0.database": "in_a_list",
        "execution_date": "2023-09-01",
    }
