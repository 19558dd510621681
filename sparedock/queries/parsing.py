"""Queries that parse delivered records into values, using each supported kind of layout definition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import (
    SPARES,
    Catalog,
    LayoutSheet,
    LineForm,
    NumberWidths,
    catalog_from_columns,
    schema_forms,
)
from sparedock.functions.part_numbers import normalize_part_number
from sparedock.functions.sql import literal
from sparedock.functions.suppliers import supplier_code
from sparedock.operators.delimited import parse_delimited
from sparedock.operators.fixed_width import explode_field_values
from sparedock.operators.rows import (
    FILE_KEY,
    LINE_KEY,
    row_key,
    to_text_rows,
    transform_rows,
)
from sparedock.operators.slots import unpivot_slots, slot_label, slots_as_text
from sparedock.operators.validation import prune_catalog
from sparedock.plans.merges import quarantine_rejects
from sparedock.queries.common import DEFAULT_SUPPLIER, create_empty_target
from sparedock.sources.dataset import Dataset
from sparedock.sources.records import decode_files, filter_records

# Tables whose fixed-width layout matches their schema exactly.
SCHEMA_WIDTH_TABLES = ("t001", "t040", "t110", "t200", "t211")


def parse_schema_widths(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = SCHEMA_WIDTH_TABLES,
    widths: NumberWidths = NumberWidths(),
) -> DataFrame:
    """Parse lines into one row per value, using only the types and lengths in the column definitions."""
    dataset = Dataset(spark, folder)
    catalog = Catalog(
        table
        for table in catalog_from_columns(dataset.table("catalog_columns"))
        if table.name in tables
    )
    forms, _ = schema_forms(catalog, widths)
    ordinal = slot_label(
        {
            name: [column.ordinal for column in catalog[name].in_schema_line]
            for name in forms
        },
        "int",
    )
    values = explode_field_values(
        filter_records(dataset.lines(), list(forms)), forms, LINE_KEY
    )
    return values.selectExpr(
        *LINE_KEY, "table_name", f"{ordinal} AS ordinal", "column_name", "value"
    )


def parse_position_map(spark: SparkSession, folder: str) -> DataFrame:
    """Parse lines into one row per value, using the offsets in the layout sheet."""
    dataset = Dataset(spark, folder)
    return _parse_sheet_values(
        dataset.lines(spread=True),
        LayoutSheet(dataset.table("position_map")).offset_forms(),
    )


def parse_fitted_layout(
    spark: SparkSession, folder: str, widths: NumberWidths = NumberWidths()
) -> DataFrame:
    """Parse lines into one row per value for tables whose layout sheet gives only types and a record length."""
    dataset = Dataset(spark, folder)
    return _parse_sheet_values(
        dataset.lines(), LayoutSheet(dataset.table("position_map")).fitted_forms(widths)
    )


def _parse_sheet_values(lines: DataFrame, forms: Mapping[str, LineForm]) -> DataFrame:
    return explode_field_values(
        filter_records(lines, list(forms)), forms, LINE_KEY, rules=SPARES
    ).drop("slot")


def parse_variable_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse descriptions using only the short form: a fixed-width prefix, variable-length text and a trailing flag."""
    short_form = next(form for form in SPARES["t030"].forms if form.name == "short")
    rows = to_text_rows(
        Dataset(spark, folder).lines(), SPARES.with_forms({"t030": short_form})["t030"]
    )
    return rows.selectExpr(*LINE_KEY, *(field.name for field in short_form.fields))


def parse_mixed_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse description files that mix the long and short forms, detecting the form per line."""
    return to_text_rows(Dataset(spark, folder).lines(), SPARES["t030"]).drop("line")


def parse_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse barcode lines, with or without the filler field, and derive their padded key."""
    return _parse_rows_with_key(Dataset(spark, folder), "t209")


def parse_cross_references(spark: SparkSession, folder: str) -> DataFrame:
    """Parse cross-references to manufacturer numbers in column order, and derive their trimmed key."""
    return _parse_rows_with_key(Dataset(spark, folder), "t203")


def parse_supersessions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse supersession lines in the short or long form, and derive their padded key."""
    return _parse_rows_with_key(Dataset(spark, folder), "t204")


def _parse_rows_with_key(dataset: Dataset, table_name: str) -> DataFrame:
    table = SPARES[table_name]
    value_columns = (
        name for name in table.loaded_names if name not in (*table.key, *table.absent)
    )
    return to_text_rows(dataset.lines(), table).selectExpr(
        *LINE_KEY, f"{table.key[0]} AS row_key", *value_columns
    )


def parse_delimited_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delimited records into one row per field, quarantining records with the wrong field count."""
    dataset = Dataset(spark, folder)
    records = filter_records(
        decode_files(dataset.table("delimited_files"), tables=SPARES.names)
    )
    accepted = quarantine_rejects(
        create_empty_target(dataset), parse_delimited(records, SPARES)
    )
    values = unpivot_slots(
        accepted, {table.name: table.loaded_names for table in SPARES}, LINE_KEY
    )
    return values.selectExpr(
        *FILE_KEY, "line_no AS record_no", "table_name", "column_name", "value"
    )


def derive_composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Derive primary keys for criteria, product groups, documents and linkages, whose lines have no key field."""

    def select_keys(rows: DataFrame, tables: Catalog) -> DataFrame:
        return rows.selectExpr(*LINE_KEY, "table_name", f"{row_key(tables)} AS row_key")

    catalog = prune_catalog(SPARES.only("t210", "t211", "t232", "t400"), key=True)
    return transform_rows(
        Dataset(spark, folder).lines(spread=True), catalog, select_keys
    )


def align_to_target(
    spark: SparkSession, folder: str, empty_as_null: bool = False
) -> DataFrame:
    """Format each row as uncast bulk-load text in target column order, with empty strings for nulls by default."""

    def format_rows(rows: DataFrame, tables: Catalog) -> DataFrame:
        return rows.selectExpr(
            *LINE_KEY, "table_name", f"{slots_as_text(tables)} AS staged"
        )

    return transform_rows(
        Dataset(spark, folder).lines(spread=True),
        SPARES,
        format_rows,
        empty_as_null=empty_as_null,
    )


def preview_article_numbers(
    spark: SparkSession, folder: str, supplier_id: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Return one supplier's delivered article numbers and their normalised values, without updating any table."""
    rows = to_text_rows(Dataset(spark, folder).lines(), SPARES["t200"])
    supplier_rows = rows.where(f"dlnr = {literal(supplier_code(supplier_id))}")
    return supplier_rows.selectExpr(
        *LINE_KEY, "artnr", f"{normalize_part_number('artnr')} AS artnr_raw"
    )
