"""Decode file contents into numbered text records, and filter records by target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparedock.functions.encoding import (
    DEFAULT_ENCODING,
    decode_latin1,
    finish_decoding,
    partially_decode,
)
from sparedock.functions.names import is_data_file, table_name_from_path
from sparedock.functions.sql import pushdown_barrier, literal, is_in
from sparedock.functions.text import is_blank
from sparedock.runtime.sizing import COMPRESSED_BYTES_PER_TASK, core_count, input_bytes
from sparedock.sources.chunks import RANGE_BYTES, Chunks

# For up to this many tables, add a plain substring predicate that can be pushed down to Parquet to
# skip the row groups of other tables.
_MAX_PUSHDOWN_TABLES = 8

_LF = literal("\n")
_CR = literal("\r")
_CRLF = literal("\r\n")


def filter_data_files(
    files: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Filter to rows from data files of the given tables (all by default) and add ``table_name``."""
    if tables is not None and 0 < len(tables) <= _MAX_PUSHDOWN_TABLES:
        files = files.where(
            " OR ".join(
                f"contains(file_path, {literal(table[1:] + '.')})" for table in tables
            )
        )
    has_data_file_name = is_data_file("file_path")
    predicate = (
        has_data_file_name
        if tables is None
        else f"{is_in(table_name_from_path('file_path'), tables)} AND {has_data_file_name}"
    )
    if tables is not None and len(tables) == 1:
        return files.where(predicate).selectExpr(
            "*", f"{literal(tables[0])} AS table_name"
        )
    return files.where(predicate).selectExpr(
        "*", pushdown_barrier(table_name=table_name_from_path("file_path"))
    )


def filter_records(
    lines_df: DataFrame, tables: Sequence[str] | None = None
) -> DataFrame:
    """Filter to records, the non-blank lines of data files, and add ``table_name``."""
    return filter_data_files(lines_df, tables).where(f"NOT {is_blank('line')}")


def _split_lines_sql(encoding: str) -> str:
    normalized_text = f"replace(replace({partially_decode('content', encoding)}, {_CRLF}, {_LF}), {_CR}, {_LF})"
    return f"transform(split({normalized_text}, {_LF}), line -> {finish_decoding('line', encoding)})"


def _split_records_sql(encoding: str) -> str:
    return f"filter({_split_lines_sql(encoding)}, line -> NOT {is_blank('line')})"


def line_count(encoding: str) -> str:
    """Return a SQL expression that counts the lines in ``content``, which must end with a line ending."""
    return f"size({_split_lines_sql(encoding)}) - 1"


def record_count(encoding: str) -> str:
    return f"size({_split_records_sql(encoding)})"


def decode_lines(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Explode each file's ``content`` into physical lines, including blank ones, numbered from 1."""
    split_df = files.selectExpr(
        "*", pushdown_barrier(_lines=_split_lines_sql(encoding))
    )
    return _explode_with_line_numbers(
        split_df,
        "IF(element_at(_lines, -1) = '', slice(_lines, 1, size(_lines) - 1), _lines)",
    )


def decode_records(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Explode each file's ``content`` into non-blank lines, numbered from 1 in ``line_no``.

    Only CRLF, LF and CR are line endings, and padding is preserved. A file without records produces one row
    with a null line. Rows that hold a chunk of a file give their line offset in ``lines_before``.
    """
    return _explode_with_line_numbers(files, _split_records_sql(encoding))


def _explode_with_line_numbers(files: DataFrame, lines_sql: str) -> DataFrame:
    passthrough_cols = [
        column
        for column in files.columns
        if column not in ("content", "_lines", "lines_before")
    ]
    first_line_no = "lines_before + 1" if "lines_before" in files.columns else "1L"
    exploded_df = files.selectExpr(
        *passthrough_cols,
        f"{first_line_no} AS start",
        f"posexplode_outer({lines_sql}) AS (place, line)",
    )
    return exploded_df.selectExpr(*passthrough_cols, "start + place AS line_no", "line")


def decode_files(
    files: DataFrame,
    encoding: str = DEFAULT_ENCODING,
    tables: Sequence[str] | None = None,
    work: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Decode files or file chunks, given as ``delivery``, ``file_path`` and ``content``, into records.

    Only data files of the given tables (all by default) are decoded. Whole files larger than ``range_bytes`` are
    eagerly split into chunks in the scratch folder ``work``, so that each file is decoded in parallel.
    """
    key_cols = [
        column
        for column in ("delivery", "file_path", "lines_before")
        if column in files.columns
    ]
    data_files_df = filter_data_files(files, tables).selectExpr(*key_cols, "content")
    is_oversized = f"length(content) > {range_bytes}"
    needs_split = (
        "lines_before" not in key_cols
        and not data_files_df.where(is_oversized).isEmpty()
    )
    parts_df = (
        data_files_df.where(f"({is_oversized}) IS NOT TRUE")
        if needs_split
        else data_files_df
    )
    if input_bytes(files) < COMPRESSED_BYTES_PER_TASK * core_count(files):
        parts_df = parts_df.repartition(core_count(files), *key_cols)
    if needs_split:
        ranges_df = data_files_df.where(is_oversized).selectExpr(
            *key_cols, f"inline({_line_aligned_ranges_sql(range_bytes)})"
        )
        chunks_df = Chunks.write(ranges_df, work and f"{work}/ranges").placed(
            record_count(encoding)
        )
        parts_df = parts_df.selectExpr("*", "0L AS lines_before").unionByName(chunks_df)
    return decode_records(parts_df, encoding)


def _line_aligned_ranges_sql(block_size: int) -> str:
    """Return a SQL expression that splits ``content`` into line-aligned chunks.

    Each block of ``block_size`` bytes after the first is split at its first line ending, if it has one.
    A split between CR and LF adds an empty line, but no record.
    """
    first_line_end = f"regexp_instr({decode_latin1(f'substring(whole, at + 1, {block_size})')}, '[' || {_CRLF} || ']')"
    line_ends = f"transform(sequence({block_size}, length(whole) - 1, {block_size}), at -> {first_line_end})"
    split_offsets = f"array_compact(transform({line_ends}, (found, i) -> IF(found > 0, (i + 1) * {block_size} + found, NULL)))"
    chunk_fields = "bigint(i) AS chunk_no, i + 2 = size(cuts) AS is_last, substring(whole, cuts[i] + 1, cuts[i + 1] - cuts[i])"
    chunks = f"transform(sequence(0, size(cuts) - 2), i -> struct({chunk_fields} AS content))"
    # Bind the bytes and offsets as lambda arguments, so the bytes are copied from the row once and the offsets computed once.
    with_offsets = f"transform(array(concat(array(0), {split_offsets}, array(length(whole)))), cuts -> {chunks})[0]"
    return f"transform(array(content), whole -> {with_offsets})[0]"
