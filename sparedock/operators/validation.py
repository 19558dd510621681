"""Validate parsed values against column types, length limits and not-null constraints."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from sparedock.catalog import Blank, Catalog, Column, Table
from sparedock.functions.sql import array_literal, pushdown_barrier, case_when, is_in
from sparedock.functions.values import as_text, try_cast_value, cast_failure_reason
from sparedock.operators.slots import (
    slot_names,
    case_by_column,
    with_codegen_barrier,
    slot,
    slot_label,
)


def validate(parsed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert each row's values and add ``violation``, its first failed check or null if the row is valid.

    Converted values remain strings in canonical form, so downstream steps can compare rows by value.
    """
    slots = slot_names(catalog)
    violation_cols = _violation_columns(catalog)
    converted_exprs = [
        f"IF({is_in('table_name', _tables_needing_cast(catalog, index))}, _typed{index}, {name}) AS {name}"
        for index, name in enumerate(slots)
    ]
    violation = "CAST(NULL AS string) AS violation"
    if violation_cols:
        first_invalid_slot = case_when(
            (
                (f"{name} IS NOT NULL", str(index))
                for index, name in violation_cols.items()
            ),
            "NULL",
        )
        kind = f"coalesce({', '.join(violation_cols.values())})"
        message = (
            f"concat({kind}, ' in ', {_column_name_expr(catalog, first_invalid_slot)})"
        )
        violation = pushdown_barrier(violation=f"IF({kind} IS NULL, NULL, {message})")
    other_cols = (column for column in parsed_df.columns if column not in slots)
    return with_codegen_barrier(
        _apply_checks(parsed_df, catalog).selectExpr(
            *other_cols, *converted_exprs, violation
        ),
        catalog,
    )


def list_violations(
    parsed_df: DataFrame, catalog: Catalog, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per invalid value, with ``keep_cols``, ``table_name``, ``column_name``, ``violation`` and ``value``.

    A violation is ``null_key``, ``null_value``, ``too_long``, ``out_of_range``, ``not_a_number``,
    or the equivalent cast failure for a date, timestamp or boolean.
    """
    violation_cols = _violation_columns(catalog) or {0: "CAST(NULL AS string)"}
    structs = ", ".join(
        f"struct({i} AS slot, {name} AS violation, {slot(i)} AS value)"
        for i, name in violation_cols.items()
    )
    inline_expr = f"inline(IF(coalesce({', '.join(violation_cols.values())}) IS NULL, NULL, array({structs})))"
    violations_df = (
        _apply_checks(parsed_df, catalog)
        .selectExpr(*keep_cols, "table_name", inline_expr)
        .where("violation IS NOT NULL")
    )
    name = f"{_column_name_expr(catalog, 'slot')} AS column_name"
    return violations_df.selectExpr(
        *keep_cols, "table_name", name, "violation", "value"
    )


def prune_catalog(
    catalog: Catalog, columns: Collection[str] = (), *, key: bool = False
) -> Catalog:
    """Prune the catalog to ``columns``, the key if ``key`` is set, and the columns needed to validate and deduplicate.

    Parsing with the pruned catalog yields the same rows with the same validity, but extracts fewer fields.
    Spark cannot do this column pruning itself for multiple tables, since they share their slots.
    """

    def prune_table(table: Table) -> Table:
        required_cols = {*columns, *table.repeat_key, *(table.key if key else ())}
        required_cols |= {
            table.loaded_names[index] for index in _violation_exprs(Catalog([table]))
        }
        if table.derived_key and table.derived_key.column in required_cols:
            required_cols |= set(table.derived_key.parts)
        return replace(
            table,
            columns=tuple(
                column for column in table.columns if column.name in required_cols
            ),
        )

    return Catalog(map(prune_table, catalog))


def can_be_invalid(table: Table) -> bool:
    """Return False if the table's record layouts make violations impossible."""
    return bool(_violation_exprs(Catalog([table])))


def _column_name_expr(catalog: Catalog, index: str) -> str:
    return slot_label(
        {table.name: table.loaded_names for table in catalog}, index=index
    )


def _columns_at_slot(catalog: Catalog, index: int) -> list[tuple[Table, Column]]:
    return [
        (table, table.loaded[index]) for table in catalog if index < len(table.loaded)
    ]


def _tables_needing_cast(catalog: Catalog, index: int) -> list[str]:
    return [
        table.name
        for table, column in _columns_at_slot(catalog, index)
        if not column.is_text
    ]


def _violation_columns(catalog: Catalog) -> dict[int, str]:
    return {index: f"_broken{index}" for index in _violation_exprs(catalog)}


def _apply_checks(parsed_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each slot's converted value as ``_typed<i>`` and, if the slot has checks, its violation as ``_broken<i>``."""

    def build_typed_expr(index: int) -> str:
        def build_cast_expr(table: Table, column: Column) -> str | None:
            return (
                None
                if column.is_text
                else as_text(try_cast_value(slot(index), column), column)
            )

        return f"{case_by_column(catalog, index, build_cast_expr)} AS _typed{index}"

    table_index = f"CAST(array_position({array_literal(catalog.names)}, table_name) AS int) - 1 AS _table"
    violations = (
        f"{check} AS _broken{index}"
        for index, check in _violation_exprs(catalog).items()
    )
    typed_df = parsed_df.selectExpr(
        "*", table_index, *map(build_typed_expr, range(catalog.widest))
    )
    if all(table.forms for table in catalog):
        return typed_df.selectExpr("*", *violations)
    # Without record layouts no check can be skipped, and the checks are large enough to need their own generated method.
    return with_codegen_barrier(
        with_codegen_barrier(typed_df, catalog).selectExpr("*", *violations), catalog
    )


def _violation_exprs(catalog: Catalog) -> dict[int, str]:
    """Return each slot's violation expression. Slots that cannot fail in any layout are omitted and need not be parsed."""
    checks = {
        index: _violation_branches(catalog, index) for index in range(catalog.widest)
    }
    return {
        index: case_when(branches) for index, branches in checks.items() if branches
    }


def _violation_branches(catalog: Catalog, index: int) -> list[tuple[str, str]]:
    value = slot(index)
    tables_by_rule = defaultdict(list)
    max_lengths = {}
    for table, column in _columns_at_slot(catalog, index):
        if (column.required or column.name in table.key) and _may_be_null(
            table, column
        ):
            violation = "'null_key'" if column.name in table.key else "'null_value'"
            tables_by_rule[f"{value} IS NULL", violation].append(table.name)
        if not column.is_text:
            violation = cast_failure_reason(value, column)
            tables_by_rule[
                f"{value} IS NOT NULL AND _typed{index} IS NULL", violation
            ].append(table.name)
        elif column.size is not None and _may_be_too_long(table, column):
            max_lengths[table.name] = column.size

    branches = [
        (f"{condition} AND {is_in('table_name', names)}", kind)
        for (condition, kind), names in tables_by_rule.items()
    ]
    if max_lengths:
        branches.append(
            (
                f"get({array_literal(map(max_lengths.get, catalog.names))}, _table) < length({value})",
                "'too_long'",
            )
        )
    return branches


def _may_be_null(table: Table, column: Column) -> bool:
    if not table.forms:
        return True
    source_cols = (
        table.derived_key.parts if table.is_derived(column.name) else [column.name]
    )
    fields = [
        table.field_for(name, layout) for layout in table.forms for name in source_cols
    ]
    return any(field is None or field.blank is Blank.NULL for field in fields)


def _may_be_too_long(table: Table, column: Column) -> bool:
    if not table.forms:
        return True
    if table.is_derived(column.name):
        return any(
            table.derived_key.width(layout) > column.size
            for layout in table.forms
            if table.accepts(layout)
        )
    fields = [table.field_for(column.name, layout) for layout in table.forms]
    return any(
        field.width is None or field.width > column.size for field in fields if field
    )
