"""Build a catalog from user-supplied column definitions and a layout sheet."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sparedock.catalog.definition import SPARES
from sparedock.catalog.layout_sheet import LayoutSheet
from sparedock.catalog.model import Catalog, LineForm, Table
from sparedock.catalog.schemas import NumberWidths, catalog_from_columns, schema_forms

# The descriptions table has two layouts: a fixed-length long one and a variable-length short one.
DESCRIPTIONS_TABLE = "t030"


def catalog_from_definitions(
    columns: DataFrame,
    sheet: LayoutSheet | None = None,
    *,
    use_sheet: bool = True,
    descriptions_keep_sheet: bool = True,
    short_descriptions_only: bool = False,
    widths: NumberWidths = NumberWidths(),
    rules: Catalog = SPARES,
) -> Catalog:
    """Build a catalog of the tables defined in ``columns``, each with its highest-precedence layout.

    The order of precedence is the sheet's offsets, the layout inferred from the sheet's types, the table's
    variant layouts in ``rules``, and finally the widths of its column types. If widths cannot be derived
    from a table's types, it loads no fixed-width files and its ``layout_problem`` gives the reason.

    See ``select_sheet_layouts`` and ``with_short_descriptions`` for the three boolean flags.
    """
    catalog = catalog_from_columns(
        columns, with_short_descriptions(rules) if short_descriptions_only else rules
    )
    schema_layouts, layout_errors = schema_forms(catalog, widths)
    sheet_layouts = select_sheet_layouts(
        sheet,
        widths,
        use_sheet=use_sheet,
        descriptions_keep_sheet=descriptions_keep_sheet,
    )
    return Catalog(
        (
            replace(table, forms=(), layout_problem=layout_errors[table.name])
            if table.name in layout_errors
            else _apply_layouts(
                table, sheet_layouts.get(table.name), schema_layouts[table.name]
            )
        )
        for table in catalog
    )


def select_sheet_layouts(
    sheet: LayoutSheet | None,
    widths: NumberWidths,
    *,
    use_sheet: bool = True,
    descriptions_keep_sheet: bool = True,
) -> dict[str, LineForm]:
    """Return the enabled sheet layouts by table name.

    When ``use_sheet`` is false, ``descriptions_keep_sheet`` controls whether the descriptions layout stays enabled.
    """
    layouts = sheet.forms(widths) if sheet else {}
    enabled_tables = (
        layouts if use_sheet else [DESCRIPTIONS_TABLE] * descriptions_keep_sheet
    )
    return {name: layout for name, layout in layouts.items() if name in enabled_tables}


def with_short_descriptions(catalog: Catalog) -> Catalog:
    """Return a catalog that parses all descriptions with the short layout, even those of the long layout's length."""
    return Catalog(
        (
            replace(t, forms=tuple(layout for layout in t.forms if not layout.exact))
            if t.name == DESCRIPTIONS_TABLE
            else t
        )
        for t in catalog
    )


def _apply_layouts(
    table: Table, sheet_layout: LineForm | None, schema_layout: LineForm
) -> Table:
    layouts = (
        [sheet_layout]
        if sheet_layout
        else [layout for layout in table.forms if layout.variant]
    )
    if all(layout.exact for layout in layouts):
        layouts.append(schema_layout)
    # Drop fields that do not map to a loaded column, so they cannot be used in a key either.
    pruned_layouts = (
        replace(
            layout,
            fields=tuple(f for f in layout.fields if f.name in table.loaded_names),
        )
        for layout in layouts
    )
    dedup_key = (
        table.repeat_key if set(table.repeat_key) <= set(table.loaded_names) else ()
    )
    return replace(table, forms=tuple(pruned_layouts), repeat_key=dedup_key)
