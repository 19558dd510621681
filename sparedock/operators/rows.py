"""Parse, deduplicate and validate delivered lines into table rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.names import RECENCY_ORDER
from sparedock.functions.rows import columns_as_text, row_key_expr
from sparedock.functions.sql import literal, quoted
from sparedock.functions.suppliers import owner
from sparedock.functions.text import escaped
from sparedock.operators.fixed_width import parse_fixed_width
from sparedock.operators.joins import union_all
from sparedock.operators.ordering import first_per_key, last_per_key
from sparedock.operators.slots import (
    case_by_table,
    slot_for_column,
    text_columns,
    typed_columns,
)
from sparedock.operators.validation import validate
from sparedock.sources.records import filter_records

FILE_KEY = ("delivery", "file_path")
LINE_KEY = (*FILE_KEY, "line_no")


def repeat_key(catalog: Catalog) -> str:
    """Build the key expression for deduplicating parsed rows within a file; null for tables that keep all rows."""
    return row_key(catalog, {table.name: table.repeat_key for table in catalog})


def row_key(
    catalog: Catalog, columns_by_table: Mapping[str, Sequence[str]] | None = None
) -> str:
    """Build an expression that encodes a validated row's primary key, or its table's given columns, as one string."""

    def build_key_expr(table: Table) -> str | None:
        key_cols = (columns_by_table or {}).get(table.name, table.key)
        return (
            row_key_expr([slot_for_column(table, name) for name in key_cols])
            if key_cols
            else None
        )

    return case_by_table(catalog, build_key_expr)


def key_as_text(catalog: Catalog, key: str) -> str:
    """Build an expression that formats a ``row_key`` as bulk-load text."""
    return case_by_table(
        catalog,
        lambda table: escaped(key) if len(table.key) == 1 else None,
        default=key,
    )


def row_owner_expr(catalog: Catalog) -> str:
    """Build an expression for a validated row's owner; null for tables without a supplier column."""
    return case_by_table(
        catalog,
        lambda t: (
            owner(slot_for_column(t, t.supplier_column.name), t.supplier_column)
            if t.supplier_column
            else None
        ),
    )


def select_stored_keys(
    table: Table, stored: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``table_name``, ``row_key`` and ``owner`` from typed rows, in the same format as for validated rows."""
    supplier_col = table.supplier_column
    return stored.selectExpr(
        f"{literal(table.name)} AS table_name",
        f"{row_key_expr(columns_as_text(table, columns or table.key))} AS row_key",
        f"{owner(quoted(supplier_col.name), supplier_col) if supplier_col else 'CAST(NULL AS string)'} AS owner",
    )


def parse_accepted_records(
    lines: DataFrame, catalog: Catalog, *, empty_as_null: bool = True
) -> DataFrame:
    """Parse the fixed-width records of the catalog's tables into slots and drop rejected records."""
    parsed = parse_fixed_width(
        filter_records(lines, catalog.names), catalog, empty_as_null=empty_as_null
    )
    return parsed.where("reject IS NULL")


def deduplicate_within_file(rows: DataFrame) -> DataFrame:
    """Keep the first row per ``repeat_key`` in each file and count the dropped duplicates in ``repeats``."""
    return first_per_key(
        rows,
        [*FILE_KEY, "table_name", "repeat_key"],
        ["line_no"],
        "count(*) - 1 AS repeats",
    )


def transform_rows(
    lines: DataFrame,
    catalog: Catalog,
    transform: Callable[[DataFrame, Catalog], DataFrame],
    *,
    empty_as_null: bool = True,
) -> DataFrame:
    """Apply a row-wise transform to parsed fixed-width rows, valid or not, after dropping rejects and duplicates.

    Only tables that are deduplicated need a shuffle, so the transform runs separately on those and on
    the rest, each with its own subset of the catalog, and the results are unioned.
    """
    results = []
    for needs_dedup in (False, True):
        tables = Catalog(
            table for table in catalog if bool(table.repeat_key) == needs_dedup
        )
        if tables:
            rows = parse_accepted_records(lines, tables, empty_as_null=empty_as_null)
            if needs_dedup:
                rows = deduplicate_within_file(
                    rows.selectExpr("*", f"{repeat_key(tables)} AS repeat_key")
                )
            results.append(transform(rows, tables))
    return union_all(results)


def select_valid(
    lines: DataFrame, catalog: Catalog, build_exprs: Callable[[Catalog], Sequence[str]]
) -> DataFrame:
    """Select expressions from the valid rows of fixed-width lines. The rows' slots hold converted values."""

    def validate_and_select(rows: DataFrame, tables: Catalog) -> DataFrame:
        return (
            validate(rows, tables)
            .where("violation IS NULL")
            .selectExpr(*build_exprs(tables))
        )

    return transform_rows(lines, catalog, validate_and_select)


def to_text_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Return one table's rows, valid or not, as the input columns followed by named columns of cleaned text."""
    metadata_cols = ["form", "repeats"] if table.repeat_key else ["form"]
    select_exprs = [*lines.columns, *metadata_cols, *text_columns(table)]
    return transform_rows(
        lines, Catalog([table]), lambda rows, _: rows.selectExpr(*select_exprs)
    )


def to_typed_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Return one table's valid rows as the input columns followed by the table's columns in their target types."""
    return select_valid(
        lines, Catalog([table]), lambda _: [*lines.columns, *typed_columns(table)]
    )


def newest(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the values of the latest row per key by ``received_at``, breaking ties by the last in load order."""
    projected = rows.selectExpr(
        *dict.fromkeys([*keys, *value_cols, "received_at", *LINE_KEY])
    )
    return last_per_key(projected, keys, RECENCY_ORDER).selectExpr(*keys, *value_cols)
