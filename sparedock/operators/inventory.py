"""Inventory of delivered files, tables and records, before any field parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from sparedock.functions.names import (
    FILE_ORDER,
    file_name,
    is_data_file,
    table_name_from_path,
)
from sparedock.functions.sql import literal, is_in
from sparedock.functions.text import is_blank
from sparedock.operators.joins import skew_safe_join, union_all
from sparedock.operators.ordering import aggregate, number_lines
from sparedock.operators.rows import FILE_KEY, LINE_KEY
from sparedock.runtime.sizing import inline_table
from sparedock.sources.records import filter_data_files, filter_records


class UnknownTableError(LookupError):
    """Raised when strict routing finds a table that is not in the catalog."""


def list_data_files(lines: DataFrame) -> DataFrame:
    """Return one row per data file with its table name, file number, line count and record count."""
    files = aggregate(
        lines,
        FILE_KEY,
        "count(line) AS line_count",
        f"count_if(NOT {is_blank('line')}) AS record_count",
    )
    file_no_expr = "CAST(right(file_path, 4) AS int) AS file_no"
    return filter_data_files(files).selectExpr(
        *FILE_KEY, "table_name", file_no_expr, "line_count", "record_count"
    )


def count_data_files(lines: DataFrame) -> DataFrame:
    """Count tables and data files per ``delivery`` and in ``total``, without reading the line text."""
    files = lines.selectExpr(*FILE_KEY).distinct()
    table_name_expr = f"IF({is_data_file('file_path')}, {table_name_from_path('file_path')}, NULL) AS table_name"
    scoped = files.selectExpr(
        "stack(2, 'delivery', delivery, 'total', '') AS (scope, delivery)",
        table_name_expr,
    )
    default_total = inline_table(
        lines.sparkSession,
        [("total", "", None)],
        "scope string, delivery string, table_name string",
    )
    count_exprs = (
        "count(DISTINCT table_name) AS table_count",
        "count(table_name) AS file_count",
    )
    return aggregate(
        scoped.unionByName(default_total), ["scope", "delivery"], *count_exprs
    )


def route_tables(
    lines: DataFrame, known_tables: Sequence[str], *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the records of known tables and a report on every delivered table, listing skipped files.

    In strict mode, an unknown table raises ``UnknownTableError`` instead.
    """
    is_known = is_in("table_name", known_tables)
    # The collected set is bounded: a table has at most 10,000 distinct file names.
    skipped_names = f"array_join(array_sort(collect_set(IF({is_known}, NULL, {file_name('file_path')}))), ',')"
    report = aggregate(
        list_data_files(lines),
        ["table_name"],
        f"{is_known} AS known",
        "count(*) AS file_count",
        "sum(record_count) AS record_count",
        f"nullif({skipped_names}, '') AS skipped_names",
    )
    if strict and (
        unknown_table := report.where("NOT known")
        .selectExpr("min(table_name)")
        .first()[0]
    ):
        raise UnknownTableError(f"The catalog has no table {unknown_table}.")
    return filter_records(lines, known_tables), report


def first_records_per_file(records: DataFrame, limit: int) -> DataFrame:
    """Return each file's first ``limit`` records, numbered in ``record_no``. Each task applies the limit before the shuffle."""
    numbered = records.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY delivery, file_path ORDER BY line_no) AS n",
    )
    return numbered.where(f"n <= {limit}").selectExpr(
        *records.columns, "CAST(n AS bigint) AS record_no"
    )


def with_record_numbers(selected: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``record_no``, the position among all records in the file, to a few selected records per file.

    To avoid sorting every file, line numbers are packed into 64-bit bitmap words before the
    shuffle, and the set bits up to each selected line are counted.
    """
    bitmaps = aggregate(
        records,
        [*FILE_KEY, "shiftright(line_no, 6) AS word"],
        "bit_or(shiftleft(1L, CAST(line_no & 63 AS int))) AS bits",
    )
    prefix_bits = (
        "CASE WHEN word < shiftright(line_no, 6) THEN bits "
        "WHEN word = shiftright(line_no, 6) THEN shiftleft(bits, CAST(63 - (line_no & 63) AS int)) ELSE 0L END"
    )
    return aggregate(
        skew_safe_join(bitmaps, selected, FILE_KEY),
        selected.columns,
        f"sum(bit_count({prefix_bits})) AS record_no",
    )


def union_in_load_order(
    sources: Mapping[str, DataFrame], table_names: Sequence[str]
) -> DataFrame:
    """Union the records of several sources, tagged with ``origin`` and numbered per table in ``load_no``."""
    records = union_all(
        filter_records(lines, table_names).selectExpr(
            "table_name", f"{literal(origin)} AS origin", *LINE_KEY, "line"
        )
        for origin, lines in sources.items()
    )
    numbered = number_lines(
        records, ["table_name"], [*FILE_KEY, "origin"], [*FILE_ORDER, "origin"]
    )
    return numbered.selectExpr(
        "table_name", "position AS load_no", "origin", *FILE_KEY, "line"
    )
