"""Quoting and escaping for Spark SQL identifiers and literals."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column, table or database name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or as NULL if it is None."""
    if value is None:
        return "NULL"
    text = str(value).lower() if isinstance(value, bool) else str(value)
    # Spark substitutes ${name} variables before parsing a statement, even inside quotes.
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
