"""Export tables as tab-separated text for database bulk loading."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import Catalog, Table
from sparedock.functions.rows import columns_as_text
from sparedock.functions.sql import literal
from sparedock.functions.text import to_tsv_line
from sparedock.operators.joins import union_all
from sparedock.runtime.parallel import run_concurrently


def bulk_line_expr(table: Table, *, empty_as_null: bool = True) -> str:
    """Build a SQL expression that serializes a typed row as one TSV line.

    With ``empty_as_null``, empty strings are written as null, except in the table's ``never_null`` columns.
    """
    text_exprs = zip(table.loaded_names, columns_as_text(table, table.loaded_names))
    return to_tsv_line(
        (
            f"nullif({expr}, '')"
            if empty_as_null and name not in table.never_null
            else expr
        )
        for name, expr in text_exprs
    )


def write_bulk_text(
    tables: Mapping[str, DataFrame],
    catalog: Catalog,
    folder: str,
    *,
    empty_as_null: bool = True,
) -> None:
    """Write each table to a new subdirectory named after it, as headerless UTF-8 files with LF line endings."""

    def write_table(name: str) -> None:
        lines_df = tables[name].selectExpr(
            bulk_line_expr(catalog[name], empty_as_null=empty_as_null) + " AS line"
        )
        lines_df.write.text(f"{folder}/{name}", lineSep="\n")

    if tables:
        run_concurrently(
            next(iter(tables.values())).sparkSession,
            (partial(write_table, name) for name in tables),
        )


def read_bulk_text(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> DataFrame:
    """Read an export into a DataFrame with ``table_name`` and ``line`` columns."""
    return union_all(
        spark.read.text(f"{folder}/{name}", lineSep="\n").selectExpr(
            f"{literal(name)} AS table_name", "value AS line"
        )
        for name in table_names
    )
