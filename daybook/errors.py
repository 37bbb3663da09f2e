"""Exceptions raised by daybook."""


class DaybookError(Exception):
    """Base class for all daybook exceptions."""


class ConfigError(DaybookError):
    """A setting is missing or invalid. Nothing has been written."""


class SchemaError(DaybookError):
    """Columns or types do not match the declared schema. Nothing has been written."""


class TableError(DaybookError):
    """A stored table is not in the state required by an operation."""


class RejectedBatchError(DaybookError):
    """A row violated a schema constraint, so the entire batch was rejected."""

    def __init__(self, column: str, reason: str):
        super().__init__(column, reason)
        self.column = column
        self.reason = reason

    def __str__(self) -> str:
        return f"batch rejected: column {self.column} {self.reason}"
