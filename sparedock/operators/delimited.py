"""Parse delimited records for any number of tables in a single pass without a shuffle.

A field that starts with a quote is quoted up to the next unescaped quote or the end of the line.
Within it, a doubled quote is an escaped quote, and text after the closing quote is appended. All other
quotes are literal. Spark's CSV reader is not used because it handles malformed quotes differently
and cannot vary the field count by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog
from sparedock.functions.sql import pushdown_barrier, literal
from sparedock.operators.slots import (
    slot_names,
    case_by_column,
    case_by_table,
    with_codegen_barrier,
)

DEFAULT_DELIMITER = ";"

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields(line: str, delimiter: str = DEFAULT_DELIMITER) -> str:
    """Build SQL that splits a line into an array of fields."""
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"The delimiter must be one character other than a quote or line end, not {delimiter!r}."
        )
    delimiter_pattern = rf"\x{{{ord(delimiter):x}}}"
    field_pattern = literal(
        f'((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^{delimiter_pattern}]*+)'
    )
    raw_fields = f"regexp_extract_all(concat({literal(delimiter)}, {line}), concat({literal(delimiter_pattern)}, {field_pattern}), 1)"
    quoted_pattern = literal(f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)')
    unquoted = f"""concat(replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"'), regexp_extract(f, {quoted_pattern}, 2))"""
    quote_aware_split = (
        f"""transform({raw_fields}, f -> IF(startswith(f, '"'), {unquoted}, f))"""
    )
    simple_split = f"split({line}, {literal(delimiter if delimiter.isalnum() else chr(92) + delimiter)})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, {simple_split})"""


def parse_delimited(
    records: DataFrame,
    catalog: Catalog,
    *,
    delimiter: str = DEFAULT_DELIMITER,
    empty_as_null: bool = True,
) -> DataFrame:
    """Parse records into untrimmed slot columns and add ``line_length`` and ``reject``.

    ``reject`` is ``field_count`` if the record does not have one field per loaded column, otherwise null.
    With ``empty_as_null``, empty fields become null except in never-null columns.
    """
    slot_exprs = []
    for index, name in enumerate(slot_names(catalog)):
        value = f"get(_fields, {index})"
        if empty_as_null:
            empty_value = case_by_column(
                catalog,
                index,
                lambda t, column: "''" if column.name in t.never_null else None,
            )
            value = f"IF({value} = '', {empty_value}, {value})"
        slot_exprs.append(f"{value} AS {name}")
    expected_count = case_by_table(catalog, lambda table: str(len(table.loaded)), "0")
    parsed = records.selectExpr(
        "*", pushdown_barrier(_fields=split_fields("line", delimiter))
    ).selectExpr(
        *records.columns,
        "length(line) AS line_length",
        f"IF(size(_fields) = {expected_count}, NULL, 'field_count') AS reject",
        *slot_exprs,
    )
    return with_codegen_barrier(parsed, catalog)
