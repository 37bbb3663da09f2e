"""Per-environment configuration for a job run."""

from __future__ import annotations

import copy
import json
import posixpath
import tomllib
from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from pathlib import Path
from typing import Any

from daybook.errors import ConfigError
from daybook.functions.dates import resolve_day
from daybook.sources.tables import Layout, Table, validate_identifier

try:
    import yaml
except ImportError:
    yaml = None

ENVIRONMENTS = ("dev", "staging", "prod")
RETAIL_CONFIG = Path(__file__).parent / "conf" / "retail.toml"


class JobConfig:
    """A read-only view of a job's settings, with the execution date resolved at construction.

    `database` and `experiment` are required. Optional settings:

        execution_date   year-month-day; defaults to `today`
        location         base directory for tables; defaults to the parent of the output path
        run_log          run log directory; defaults to `<location>/run_log`
        <role>           `table`, `path` and `database` of a table, such as `input` or `output`
        <column>_filter  allow-list for an input column, such as `sku_filter`
        model_kwargs     model parameters, logged with every run
        parent_run_id    id of the workflow run that triggered this run
    """

    def __init__(self, settings: Mapping[str, Any], today: date | None = None):
        self._settings = copy.deepcopy(dict(settings))
        self.env = _validate_environment(self.get("env"))
        self.database = validate_identifier(self.require("database"))
        self.experiment = str(self.require("experiment"))
        self.execution_date = resolve_day(self.get("execution_date"), today)

    def get(self, name: str, default: Any = None) -> Any:
        """Return a copy of a built-in or custom setting, or `default` if it is unset."""
        value = self._settings.get(name)
        return default if value is None else copy.deepcopy(value)

    def require(self, name: str) -> Any:
        """Return a required setting, raising `ConfigError` if it is unset."""
        if self.get(name) is None:
            raise ConfigError(f"the configuration has no {name}")
        return self.get(name)

    def overridden(self, **overrides: Any) -> JobConfig:
        """Return a copy of this config with the overrides applied. None values are ignored."""
        return JobConfig(_deep_merge(self._settings, overrides), self.execution_date)

    @property
    def model_kwargs(self) -> dict[str, Any]:
        """The model's parameters."""
        return self.get("model_kwargs", {})

    def parameter(self, name: str) -> float:
        """Return a required model parameter as a float."""
        try:
            return float(self.model_kwargs[name])
        except (KeyError, TypeError, ValueError):
            raise ConfigError(f"model_kwargs.{name} must be set to a number") from None

    def allow_lists(self, columns: Iterable[str]) -> dict[str, list[str]]:
        """Return the allowed values for each of `columns` that has a filter configured."""
        allowed_values = {}
        for column in columns:
            values = self.get(f"{column}_filter")
            if isinstance(values, list | tuple):
                allowed_values[column] = [
                    str(value) for value in values if value is not None
                ]
            elif values is not None:
                raise ConfigError(f"{column}_filter must be a list")
        return allowed_values

    @property
    def location(self) -> str:
        """The base directory for tables without an explicit path."""
        output_path = self.get("output", {}).get("path")
        if self.get("location") is None and output_path:
            return posixpath.dirname(output_path.rstrip("/")) or "."
        return self.require("location").rstrip("/")

    @property
    def run_log(self) -> str:
        """The run log directory."""
        return self.get("run_log") or f"{self.location}/run_log"

    def table(self, layout: Layout) -> Table:
        """Resolve a layout to its table in this environment."""
        section = self.get(layout.role, {})
        name = section.get("table") or layout.role
        path = section.get("path") or f"{self.location}/{name}"
        database = section.get("database") or self.database
        return Table(database, name, path, layout.schema, layout.partition_by)

    def databases(self) -> list[str]:
        """Return all database names in the config, including those in nested sections."""
        database_names = {
            value
            for path, value in _iter_leaves(self._settings)
            if path[-1] == "database"
            and isinstance(value, str)
            and int not in map(type, path)
        }
        return sorted(database_names)

    def tags(self) -> dict[str, str]:
        """Flatten the settings to dotted keys and string values, with the resolved execution date."""
        settings = {**self._settings, "execution_date": self.execution_date}
        return {
            ".".join(map(str, path)): _stringify(value)
            for path, value in _iter_leaves(settings)
            if value is not None
        }


def read_config(
    conf_file: str | Path,
    env: str | None = None,
    overrides: Mapping[str, Any] | None = None,
    today: date | None = None,
) -> JobConfig:
    """Read one environment's configuration from a TOML, JSON or YAML file.

    Settings are merged in increasing order of precedence: the file's shared settings, the
    environment's section under `env`, then non-None overrides. The `{env}` and `{root}`
    placeholders are then substituted in all values.
    """
    _validate_environment(env)
    settings = _parse_config_file(Path(conf_file))
    if isinstance(settings.get("env"), Mapping):
        sections = settings.pop("env")
        if env not in sections:
            raise ConfigError(
                f"choose one of the environments {sorted(sections)} of {conf_file}"
            )
        settings = _deep_merge(settings, sections[env] or {})
    settings = _deep_merge(settings, {**(overrides or {}), "env": env})
    for name in ("root", "env"):
        if settings.get(name) is not None:
            settings = _replace_placeholder(
                settings, f"{{{name}}}", str(settings[name])
            )
    return JobConfig(settings, today)


def _validate_environment(env: str | None) -> str | None:
    if env is not None and env not in ENVIRONMENTS:
        raise ConfigError(
            f"unknown environment {env!r}; use one of {', '.join(ENVIRONMENTS)}"
        )
    return env


def _parse_config_file(path: Path) -> dict[str, Any]:
    parsers = {".toml": tomllib.loads, ".json": json.loads}
    read_errors = (OSError, ValueError)
    if yaml is not None:
        parsers.update({".yml": yaml.safe_load, ".yaml": yaml.safe_load})
        read_errors += (yaml.YAMLError,)
    if path.suffix not in parsers:
        raise ConfigError(f"{path} is not one of {sorted(parsers)}; YAML needs PyYAML")
    try:
        settings = parsers[path.suffix](path.read_text(encoding="utf-8"))
    except read_errors as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    if not isinstance(settings, dict):
        raise ConfigError(f"{path} does not hold named settings")
    return settings


def _deep_merge(
    base: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(base)
    for key, value in overrides.items():
        if isinstance(value, Mapping) and isinstance(merged.get(key), Mapping):
            merged[key] = _deep_merge(merged[key], value)
        elif value is not None:
            merged[key] = value
    return merged


def _replace_placeholder(value: Any, placeholder: str, replacement: str) -> Any:
    if isinstance(value, Mapping):
        return {
            key: _replace_placeholder(item, placeholder, replacement)
            for key, item in value.items()
        }
    if isinstance(value, list):
        return [_replace_placeholder(item, placeholder, replacement) for item in value]
    return value.replace(placeholder, replacement) if isinstance(value, str) else value


def _iter_leaves(value: Any, path: tuple = ()) -> Iterator[tuple[tuple, Any]]:
    """Yield `(path, value)` for each scalar or flat list. Paths are tuples of keys and indexes."""
    container_types = (Mapping, list, tuple)
    if isinstance(value, Mapping):
        children = value.items()
    elif isinstance(value, list | tuple) and any(
        isinstance(v, container_types) for v in value
    ):
        children = enumerate(value)
    else:
        yield path, value
        return
    for key, child in children:
        yield from _iter_leaves(child, (*path, key))


def _stringify(value: Any) -> str:
    return (
        json.dumps(value, default=str)
        if isinstance(value, list | tuple)
        else str(value)
    )
