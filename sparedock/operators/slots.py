"""Represent rows from multiple tables in a single DataFrame.

Parsed values are stored as strings in positional columns called *slots*: ``_v0`` holds the first loaded
column of the row's table (``table_name``), ``_v1`` the second, and so on. All tables can then be processed
in one pass, and the generated code grows with the widest table instead of with the number of tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence, Sized

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Column, Table
from sparedock.functions.sql import array_literal, literal, quoted, case_by_value
from sparedock.functions.text import to_tsv_line


def slot(index: int) -> str:
    return f"_v{index}"


def slot_names(catalog: Catalog) -> list[str]:
    return [slot(index) for index in range(catalog.widest)]


def slot_for_column(table: Table, column: str) -> str:
    return slot(table.loaded_names.index(column))


def with_codegen_barrier(df: DataFrame, tables: Sized) -> DataFrame:
    """Return the rows unchanged, forcing codegen to put downstream operators in a separate Java method.

    With multiple tables, the generated parsing code exceeds the JVM's 8,000-byte JIT limit and runs
    interpreted, at half the speed. Spark starts a new method at a generator that consumes every column.
    The barrier is skipped for a single table, where it is not needed and would prevent column pruning.
    """
    return df if len(tables) == 1 else df.selectExpr("inline(array(struct(*)))")


def case_by_table(
    catalog: Catalog,
    expr_fn: Callable[[Table], str | None],
    default: str = "CAST(NULL AS string)",
) -> str:
    """Build an expression that branches on the row's table, which must be in the catalog."""
    return case_by_value(
        "table_name", {table.name: expr_fn(table) for table in catalog}, default
    )


def case_by_column(
    catalog: Catalog,
    index: int,
    expr_fn: Callable[[Table, Column], str | None],
    default: str = "CAST(NULL AS string)",
) -> str:
    """Build an expression that branches on which column the row's table stores in the given slot."""
    return case_by_table(
        catalog,
        lambda t: expr_fn(t, t.loaded[index]) if index < len(t.loaded) else None,
        default,
    )


def column_value_expr(catalog: Catalog, column: str) -> str:
    """Build an expression that reads a column's string value from its slot, or null for tables without the column."""
    return case_by_table(
        catalog,
        lambda table: (
            slot_for_column(table, column) if column in table.loaded_names else None
        ),
    )


def slot_label(
    labels: Mapping[str, Sequence[str | int]],
    label_type: str = "string",
    index: str = "slot",
) -> str:
    """Build an expression that looks up a slot's label by table name and slot index."""
    map_entries = ", ".join(
        f"{literal(table)}, {array_literal(names)}" for table, names in labels.items()
    )
    return f"CAST({f'map({map_entries})[table_name][{index}]' if labels else 'NULL'} AS {label_type})"


def used_slots_array(column_counts: Mapping[str, int]) -> str:
    """Build an array expression of the slots, truncated to the column count of the row's table."""
    slot_list = ", ".join(map(slot, range(max(column_counts.values(), default=0))))
    count = case_by_value(
        "table_name", {table: str(count) for table, count in column_counts.items()}, "0"
    )
    return f"slice(CAST(array({slot_list}) AS array<string>), 1, {count})"


def slots_as_text(catalog: Catalog) -> str:
    """Build an expression that serialises the row as a TSV line for bulk loading."""
    return to_tsv_line(
        slot_names(catalog),
        count=case_by_table(catalog, lambda table: str(len(table.loaded)), "0"),
    )


def text_columns(table: Table) -> list[str]:
    """Return select expressions that alias the slots to a table's column names."""
    return [
        f"{slot_for_column(table, name)} AS {quoted(name)}"
        for name in table.loaded_names
    ]


def typed_columns(table: Table) -> list[str]:
    """Return select expressions that cast the slots of valid rows to a table's full target schema."""
    return [
        f"CAST({slot_for_column(table, c.name) if c in table.loaded else 'NULL'} AS {c.spark_type}) AS {quoted(c.name)}"
        for c in table.columns
    ]


def unpivot_slots(
    df: DataFrame,
    columns_by_table: Mapping[str, Sequence[str]],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return one row per used slot, with ``keep_cols``, ``table_name``, ``slot``, ``column_name`` and ``value``."""
    values = used_slots_array(
        {table: len(columns) for table, columns in columns_by_table.items()}
    )
    return df.selectExpr(
        *keep_cols, "table_name", f"posexplode({values}) AS (slot, value)"
    ).selectExpr(
        *keep_cols,
        "table_name",
        "slot",
        f"{slot_label(columns_by_table)} AS column_name",
        "value",
    )


def slots_as_map(catalog: Catalog) -> str:
    """Build a map expression from column name to value. Unlike slots, the map stays valid if columns are reordered."""
    names = case_by_table(
        catalog,
        lambda table: array_literal(table.loaded_names),
        "CAST(array() AS array<string>)",
    )
    return f"map_from_arrays({names}, {used_slots_array({table.name: len(table.loaded) for table in catalog})})"


def slots_from_map(catalog: Catalog, map_expr: str) -> list[str]:
    """Return select expressions that populate the slots from a map built by ``slots_as_map``."""
    return [
        f"{map_expr}[{case_by_column(catalog, index, lambda _, column: literal(column.name))}] AS {slot(index)}"
        for index in range(catalog.widest)
    ]
