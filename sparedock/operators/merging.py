"""Change detection and upserts between delivered and stored rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.names import LOAD_ORDER
from sparedock.functions.rows import columns_as_text, row_key_expr
from sparedock.functions.sql import array_literal, literal, quoted
from sparedock.operators.joins import size_aware_join, skew_safe_join, union_all
from sparedock.operators.ordering import aggregate, first_per_key
from sparedock.operators.rows import (
    FILE_KEY,
    LINE_KEY,
    key_as_text,
    newest,
    row_key,
    select_valid,
)
from sparedock.operators.slots import case_by_table, slot_for_column

_KEY_COLUMNS = ["row_key", "table_name"]


def select_new_rows(rows: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """Return the first row in load order for each key that is not already stored."""
    return _exclude_stored_keys(
        first_per_key(rows, _KEY_COLUMNS, LOAD_ORDER), stored_keys
    )


def find_duplicate_new_keys(
    rows: DataFrame, stored_keys: DataFrame | None
) -> DataFrame:
    """Return new keys that are duplicated within a file, with their count (``copies``) and first line number in it."""
    counts = aggregate(
        rows,
        [*_KEY_COLUMNS, *FILE_KEY],
        "count(*) AS copies",
        "min(line_no) AS line_no",
    )
    return _exclude_stored_keys(counts.where("copies > 1"), stored_keys)


def _exclude_stored_keys(rows: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    return (
        rows
        if stored_keys is None
        else size_aware_join(rows, stored_keys, _KEY_COLUMNS, "anti")
    )


def drop_known_rows(lines: DataFrame, first_files: DataFrame) -> DataFrame:
    """Drop valid rows from the numbered lines unless ``first_file_per_key`` lists their file for their key.

    Duplicates within that file are all kept. Rows with a null key are also kept, since null matches no other key.
    """
    flagged = skew_safe_join(
        lines,
        first_files.selectExpr("*", "true AS is_new"),
        [*_KEY_COLUMNS, "file_no"],
        "left",
    )
    return flagged.where("is_new OR row_key IS NULL OR status <> 'valid'").drop(
        "is_new", "row_key", "file_no"
    )


def upsert_rows(stored: DataFrame, delivered: DataFrame, table: Table) -> DataFrame:
    """Upsert the delivered rows (one per key) into the stored rows and record the result in ``action``.

    The action is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a row that exists only in ``stored``.
    Columns not populated from the delivered lines keep their stored values. Extra columns present in both
    DataFrames, such as lineage columns, are taken from the delivered row but not compared.
    """
    delivered_cols = {column.name for column in table.delivered} | set(table.copies)
    preserved_cols = [
        column.name for column in table.columns if column.name not in delivered_cols
    ]
    compared_cols = [
        name
        for name in table.loaded_names
        if name in delivered_cols and name not in table.key
    ]
    value_cols = [name for name in stored.columns if name not in table.key]

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        return rows.selectExpr(
            *map(quoted, table.key),
            f"struct({', '.join(map(quoted, value_cols))}) AS {alias}",
        )

    def merge_column(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        return f"{old if name in preserved_cols else f'IF(new IS NULL, {old}, {new})'} AS {quoted(name)}"

    is_unchanged = (
        " AND ".join(
            f"new.{quoted(name)} <=> old.{quoted(name)}" for name in compared_cols
        )
        or "true"
    )
    joined = pack_values(stored, "old").join(
        pack_values(delivered, "new"), list(table.key), "full"
    )
    return joined.selectExpr(
        *map(quoted, table.key),
        *map(merge_column, value_cols),
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept' "
        f"WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action",
    )


def diff_releases(
    lines: DataFrame, stored: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between the stored tables and the latest delivered rows.

    Normalised numbers are populated after a load and are not compared. All tables share one scan of
    the lines and one join.
    """
    catalog = catalog.only(*stored)

    def get_compared_cols(table: Table) -> list[str]:
        ignored_cols = {*table.key, table.search and table.search.normal}
        return [name for name in table.loaded_names if name not in ignored_cols]

    def build_select_exprs(tables: Catalog) -> list[str]:
        values = case_by_table(
            tables,
            lambda t: f"array({', '.join(slot_for_column(t, name) for name in get_compared_cols(t))})",
            "NULL",
        )
        return [
            *LINE_KEY,
            "received_at",
            "table_name",
            f"{row_key(tables)} AS row_key",
            f"{values} AS new",
        ]

    new_rows = newest(
        select_valid(lines, catalog, build_select_exprs), _KEY_COLUMNS, ["new"]
    )
    old_rows = union_all(
        stored[table.name].selectExpr(
            f"{row_key_expr(columns_as_text(table, table.key))} AS row_key",
            f"{literal(table.name)} AS table_name",
            f"array({', '.join(columns_as_text(table, get_compared_cols(table)))}) AS old",
        )
        for table in catalog
    )
    column_names = case_by_table(
        catalog, lambda table: array_literal(get_compared_cols(table)), "NULL"
    )
    changed_cols_expr = (
        f"array_join(filter({column_names}, (name, i) -> NOT new[i] <=> old[i]), ',')"
    )
    changes = new_rows.join(old_rows, _KEY_COLUMNS, "full").where("NOT new <=> old")
    return changes.selectExpr(
        "table_name",
        f"{key_as_text(catalog, 'row_key')} AS key_text",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(change = 'changed', {changed_cols_expr}, NULL) AS changed_columns",
    )
