"""Parse fixed-width records for any number of tables in a single pass without a shuffle.

Each record is matched to one line form, and its slot offsets are looked up in constant arrays by the
form's index. With a single form, the offsets are plain literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from sparedock.catalog import Blank, Catalog, Field, LineForm, Table
from sparedock.functions.sql import (
    array_literal,
    pushdown_barrier,
    case_when,
    literal,
    matches,
    is_in,
    case_by_value,
)
from sparedock.functions.text import trimmed, trim_leading_whitespace
from sparedock.operators.slots import (
    slot_names,
    with_codegen_barrier,
    unpivot_slots,
    slot,
)

_BLANK_VALUE_SQL = {Blank.NULL: "NULL", Blank.EMPTY: "''"}

# Maximum number of slots extracted in one generated method; see ``with_codegen_barrier``.
_SLOTS_PER_METHOD = 13


class _Layout(NamedTuple):
    """A table's line form and the source field for each slot."""

    table_name: str
    form: LineForm
    slots: Sequence[Field | None]

    def field_at(self, index: int) -> Field | None:
        return self.slots[index] if index < len(self.slots) else None


def match_forms(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Add ``line_length`` and ``reject`` without extracting any fields.

    ``reject`` is null for a record that produces a row. Otherwise it is ``too_short`` (the table has a
    minimum length), ``wrong_length`` (the table allows only exact lengths) or ``key_layout`` (the form
    is too narrow or too wide for the derived key).
    """
    matched = _match_layouts(records, _build_layouts(catalog))
    return matched.selectExpr(
        *records.columns, "line_length", f"{_reject_reason_expr(catalog)} AS reject"
    )


def parse_fixed_width(
    records: DataFrame, catalog: Catalog, *, empty_as_null: bool = True
) -> DataFrame:
    """Parse records into cleaned slot columns and add the ``form`` name and ``reject`` (see ``match_forms``).

    If ``empty_as_null`` is false, null slot values are replaced with empty strings.
    """
    slot_exprs = []
    for index, name in enumerate(slot_names(catalog)):
        key_exprs = {
            form_id: _derived_key_expr(table, form, index)
            for form_id, (table, form) in enumerate(_list_forms(catalog))
        }
        slot_exprs.append(
            f"{case_by_value('_form', key_exprs, default=f'_clean{index}')} AS {name}"
        )
    form_name = f"CAST({_lookup_by_form([form.name for _, form in _list_forms(catalog)])} AS string)"
    parsed = _extract_slots(
        records, _build_layouts(catalog), catalog.widest
    ).selectExpr(
        *records.columns,
        f"{form_name} AS form",
        f"{_reject_reason_expr(catalog)} AS reject",
        *slot_exprs,
    )
    parsed, slot_columns = with_codegen_barrier(parsed, catalog), slot_names(catalog)
    if empty_as_null:
        return parsed
    return parsed.selectExpr(
        *(
            f"coalesce({c}, '') AS {c}" if c in slot_columns else c
            for c in parsed.columns
        )
    )


def explode_field_values(
    records: DataFrame,
    forms: Mapping[str, LineForm],
    id_columns: Sequence[str],
    rules: Catalog = Catalog([]),
) -> DataFrame:
    """Return one row per field of every record that matches its table's form; see ``unpivot_slots``.

    Layouts are applied as given, so the tables need not be in a catalog. Tables in ``rules`` keep their
    never-null columns.
    """
    layouts = [
        _Layout(
            name,
            form,
            [
                _apply_never_null(field, rules[name]) if name in rules else field
                for field in form.fields
            ],
        )
        for name, form in forms.items()
    ]
    num_slots = max((len(form.fields) for form in forms.values()), default=0)
    df = _extract_slots(records, layouts, num_slots).where("_form IS NOT NULL")
    df = df.selectExpr(
        *id_columns,
        "table_name",
        *(f"_clean{index} AS {slot(index)}" for index in range(num_slots)),
    )
    field_names = {
        name: [field.name for field in form.fields] for name, form in forms.items()
    }
    return unpivot_slots(df, field_names, id_columns)


def _list_forms(catalog: Catalog) -> list[tuple[Table, LineForm]]:
    return [(table, form) for table in catalog for form in table.forms]


def _build_layouts(catalog: Catalog) -> list[_Layout]:
    def resolve_field(table: Table, form: LineForm, column: str) -> Field | None:
        return (
            None
            if table.is_derived(column)
            else _apply_never_null(table.field_for(column, form), table)
        )

    return [
        _Layout(t.name, form, [resolve_field(t, form, name) for name in t.loaded_names])
        for t, form in _list_forms(catalog)
    ]


def _apply_never_null(field: Field | None, table: Table) -> Field | None:
    return (
        replace(field, blank=Blank.EMPTY)
        if field and field.name in table.never_null
        else field
    )


def _reject_reason_expr(catalog: Catalog) -> str:
    forms = _list_forms(catalog)
    has_min_length = is_in(
        "table_name", sorted({table.name for table, form in forms if not form.exact})
    )
    has_invalid_key_layout = is_in(
        "_form",
        (
            form_id
            for form_id, (table, form) in enumerate(forms)
            if not table.accepts(form)
        ),
    )
    unmatched_reason = f"IF({has_min_length}, 'too_short', 'wrong_length')"
    return case_when(
        [("_form IS NULL", unmatched_reason), (has_invalid_key_layout, "'key_layout'")]
    )


def _derived_key_expr(table: Table, form: LineForm, index: int) -> str | None:
    """Build SQL for the table's derived key, or return ``None`` if this slot does not hold it in this form."""
    key_spec = table.derived_key
    if (
        key_spec is None
        or not key_spec.fits(form)
        or key_spec.column not in table.loaded_names[index : index + 1]
    ):
        return None
    parts = []
    for name in key_spec.parts:
        part = f"{'_clean' if key_spec.trimmed else '_raw'}{table.loaded_names.index(name)}"
        parts.append(
            f"substring({part}, 1, {key_spec.prefixes[name]})"
            if name in key_spec.prefixes
            else part
        )
    key_expr = f"concat({', '.join(parts)})"
    return (
        f"rpad({key_expr}, {key_spec.padded_to}, ' ')"
        if key_spec.padded_to
        else key_expr
    )


def _match_layouts(
    records: DataFrame, layouts: Sequence[_Layout], **extra_columns: str
) -> DataFrame:
    """Add ``line_length``, ``_form`` (the index of the first matching layout) and any ``extra_columns``."""
    branches = []
    for form_id, (table_name, form, _) in enumerate(layouts):
        length = (
            f"length({trim_leading_whitespace('line')})"
            if form.indented
            else "line_length"
        )
        condition = f"table_name = {literal(table_name)} AND {length} {'=' if form.exact else '>='} {form.length}"
        branches.append((condition, str(form_id)))
    with_length = records.selectExpr("*", "length(line) AS line_length")
    return with_length.selectExpr(
        "*",
        pushdown_barrier(
            _form=case_when(branches, "CAST(NULL AS int)"), **extra_columns
        ),
    )


def _extract_slots(
    records: DataFrame, layouts: Sequence[_Layout], num_slots: int
) -> DataFrame:
    """Add ``_form``, plus a ``_raw`` and a ``_clean`` column for each slot."""
    table_names = {layout.table_name for layout in layouts}
    is_indented = is_in(
        "_form",
        (form_id for form_id, layout in enumerate(layouts) if layout.form.indented),
    )
    # Fast path: nearly all lines are printable ASCII, so they can be sliced by byte and only need spaces trimmed.
    df = _match_layouts(records, layouts, _plain=matches("line", "[ -~]*")).selectExpr(
        *records.columns,
        "_form",
        "_plain",
        f"{case_when([(is_indented, trim_leading_whitespace('line'))], 'line')} AS _text",
        "CAST(_text AS binary) AS _bytes",
    )
    raw_exprs = [
        f"{_slot_substring_expr(layouts, index)} AS _raw{index}"
        for index in range(num_slots)
    ]
    for start in range(0, num_slots, _SLOTS_PER_METHOD):
        df = with_codegen_barrier(df, table_names).selectExpr(
            "*", *raw_exprs[start : start + _SLOTS_PER_METHOD]
        )
    clean_exprs = [
        expr for index in range(num_slots) for expr in _cleaning_exprs(layouts, index)
    ]
    return with_codegen_barrier(
        df.selectExpr("* EXCEPT (_text, _bytes)"), table_names
    ).selectExpr("*", *clean_exprs)


def _slot_substring_expr(layouts: Sequence[_Layout], index: int) -> str:
    """Build SQL that extracts one slot from the line, or null for forms that have no field for it."""
    fields = [layout.field_at(index) for layout in layouts]
    if not any(fields):
        return "CAST(NULL AS string)"
    start = _lookup_by_form(
        [
            field and (field.start + 1 if field.start >= 0 else field.start)
            for field in fields
        ]
    )
    variable_widths = {
        form_id: (
            f"length(_text) - {layout.form.length}"
            if field and field.width is None
            else None
        )
        for form_id, (layout, field) in enumerate(zip(layouts, fields))
    }
    width = case_by_value(
        "_form",
        variable_widths,
        default=_lookup_by_form([field and field.width for field in fields]),
    )
    return f"IF(_plain, CAST(substring(_bytes, {start}, {width}) AS string), substring(_text, {start}, {width}))"


def _cleaning_exprs(layouts: Sequence[_Layout], index: int) -> list[str]:
    raw_column = f"_raw{index}"
    trimmed_column = f"_bare{index}"
    fields = {form_id: layout.field_at(index) for form_id, layout in enumerate(layouts)}
    blank_value = case_by_value(
        "_form",
        {form_id: _BLANK_VALUE_SQL.get(f.blank) for form_id, f in fields.items() if f},
        default=raw_column,
    )
    return [
        f"IF(_plain, trim({raw_column}), {trimmed(raw_column)}) AS {trimmed_column}",
        f"IF({trimmed_column} = '', {blank_value}, {trimmed_column}) AS _clean{index}",
    ]


def _lookup_by_form(values: Sequence[str | int | None]) -> str:
    return (
        literal(values[0])
        if len(set(values)) == 1
        else f"get({array_literal(values)}, _form)"
    )
