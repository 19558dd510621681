"""Schema DDL and text serialization for the typed rows of a target table."""

from __future__ import annotations

from collections.abc import Sequence

from sparedock.catalog import Table
from sparedock.functions.sql import quoted
from sparedock.functions.text import TAB, escaped, to_tsv_line
from sparedock.functions.values import as_text


def build_schema_ddl(table: Table) -> str:
    return ", ".join(
        f"{quoted(column.name)} {column.spark_type}" for column in table.columns
    )


def columns_as_text(table: Table, columns: Sequence[str]) -> list[str]:
    return [as_text(quoted(name), table.column(name)) for name in columns]


def row_text(table: Table) -> str:
    """Serialize a row as one line of bulk-load text, excluding search vectors."""
    return to_tsv_line(columns_as_text(table, table.loaded_names))


def key_text(table: Table) -> str:
    """Serialize a row's primary key as one line of bulk-load text."""
    return to_tsv_line(columns_as_text(table, table.key))


def row_key_expr(value_exprs: Sequence[str]) -> str:
    """Build a string key that matches exactly when all values match, and is null if any value is null.

    Multiple values are escaped and tab-separated, as in ``key_text``. A single value is returned unchanged.
    """
    if len(value_exprs) == 1:
        return value_exprs[0]
    return f"concat({f', {TAB}, '.join(map(escaped, value_exprs))})"
