"""Export tables as a plain-text SQL dump that a database or ``restore_dump`` can restore."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.dump_format import (
    END_OF_DATA_MARKER,
    format_copy_header,
    format_tsvector,
)
from sparedock.functions.sql import literal, quoted
from sparedock.functions.text import to_tsv_line
from sparedock.functions.values import as_text
from sparedock.operators.joins import union_all
from sparedock.operators.ordering import aggregate

ROWS_PER_BLOCK = 10_000


def write_dump(
    tables: Mapping[str, DataFrame],
    catalog: Catalog,
    folder: str,
    *,
    schema: str = "public",
    compress: bool = True,
) -> None:
    """Write the tables, including tsvector columns, to a new directory of UTF-8 files. COPY blocks never span files."""
    blocks_df = union_all(
        _blocks(df, catalog[name], schema) for name, df in tables.items()
    )
    blocks_df.write.text(
        folder, compression="gzip" if compress else "none", lineSep="\n"
    )


def _blocks(rows: DataFrame, table: Table, schema: str) -> DataFrame:
    text_exprs = (
        (
            format_tsvector(quoted(c.name))
            if c.type == "tsvector"
            else as_text(quoted(c.name), c)
        )
        for c in table.columns
    )
    block_expr = f"monotonically_increasing_id() DIV {ROWS_PER_BLOCK} AS block"
    lines_df = rows.selectExpr(block_expr, f"{to_tsv_line(text_exprs)} AS line")
    header_lines = [
        "-- Table data",
        "SET client_encoding = 'UTF8';",
        format_copy_header(schema, table.name, table.column_names),
    ]
    concat_args = ", ".join(
        (*map(literal, header_lines), "collect_list(line)", literal(END_OF_DATA_MARKER))
    )
    return aggregate(
        lines_df, ["block"], f"concat_ws({literal(chr(10))}, {concat_args}) AS text"
    ).select("text")
