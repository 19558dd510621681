"""Profiles and audits of delivered data, for detecting data quality issues before a load."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparedock.catalog import Catalog
from sparedock.functions.encoding import DEFAULT_ENCODING, decode_latin1, code_page
from sparedock.functions.part_numbers import validate_barcode
from sparedock.functions.sql import literal
from sparedock.functions.text import is_blank
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import FILE_KEY, transform_rows
from sparedock.operators.slots import slot_names, slot_label
from sparedock.runtime.sizing import core_count, input_bytes, shuffle_partitions
from sparedock.sources.records import filter_records

# Values are counted in chunks of about this in-memory size, regardless of how many rows a task reads.
RUN_BYTES = 16 << 20

# On-disk input bytes per task when summing the per-chunk counts.
STORED_BYTES_PER_TASK = 4 << 20


def profile_line_lengths(lines: DataFrame) -> DataFrame:
    """Count records by delivery, table and line length, with each length's ``share`` and the table's ``usual_length``."""
    group_by = ["delivery", "table_name", "length(line) AS line_length"]
    counts = aggregate(filter_records(lines), group_by, "count(*) AS record_count")
    shares = counts.selectExpr(
        "*",
        "record_count / sum(record_count) OVER (PARTITION BY delivery, table_name) AS share",
    )
    # Safe to broadcast: table numbers have three digits, so there are at most 1,000 rows.
    joined = shares.join(most_common_lengths(counts).hint("broadcast"), "table_name")
    return joined.selectExpr(*shares.columns, "usual_length")


def most_common_lengths(counts: DataFrame) -> DataFrame:
    """Return each table's most frequent ``line_length``, weighted by ``record_count``. Ties resolve to the smallest."""
    totals = aggregate(
        counts, ["table_name", "line_length"], "sum(record_count) AS records"
    )
    return aggregate(
        totals,
        ["table_name"],
        "min_by(line_length, struct(-records, line_length)) AS usual_length",
    )


def profile_columns(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum length of each delivered column's cleaned text.

    The number of tasks scales with the input size, so memory per task stays bounded.
    """
    keys = ["table_name", "slot", "value"]
    input_size = input_bytes(lines)
    # Spark reports the maximum possible size when the input size is unknown.
    num_partitions = (
        max(core_count(lines), input_size // STORED_BYTES_PER_TASK)
        if input_size < sys.maxsize
        else shuffle_partitions(lines)
    )
    partial_counts = transform_rows(lines, catalog, _value_counts).repartition(
        num_partitions, *keys
    )
    frequencies = aggregate(partial_counts, keys, "sum(rows) AS rows")
    statistics = aggregate(
        frequencies,
        ["table_name", "slot"],
        "sum(rows) AS row_count",
        "sum(IF(value IS NULL, rows, 0)) AS null_count",
        f"sum(IF({is_blank('value')}, rows, 0)) AS blank_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )
    column_name_expr = slot_label({table.name: table.loaded_names for table in catalog})
    return statistics.selectExpr(
        "table_name",
        f"{column_name_expr} AS column_name",
        "* EXCEPT (table_name, slot)",
    )


def _value_counts(rows: DataFrame, tables: Catalog) -> DataFrame:
    """Return partial counts (``rows``) by table, ``slot`` and ``value`` for each chunk of the input."""
    column_counts = {table.name: len(table.loaded) for table in tables}

    def count_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        for name in chunk["table_name"].unique():
            table_rows = chunk.filter(pc.equal(chunk["table_name"], name))
            for slot in range(column_counts[name.as_py()]):
                values, counts = table_rows.column(slot).value_counts().flatten()
                names = pa.repeat(name, len(values))
                slots = pa.repeat(pa.scalar(slot, pa.int32()), len(values))
                yield pa.record_batch(
                    {
                        "table_name": names,
                        "slot": slots,
                        "value": values,
                        "rows": counts,
                    }
                )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= RUN_BYTES:
                yield from count_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from count_chunk(pa.Table.from_batches(buffer))

    slot_values = rows.select(*slot_names(tables), "table_name")
    return slot_values.mapInArrow(
        count_partition, "table_name string, slot int, value string, rows long"
    )


def audit_encodings(files: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Classify each file as ``ascii``, ``utf8``, the given single-byte encoding, or ``damaged`` if invalid in that encoding."""
    undefined_bytes = [
        byte
        for byte, character in enumerate(code_page(encoding))
        if character == "\N{REPLACEMENT CHARACTER}"
    ]
    pattern = literal(f"[{''.join(map(chr, undefined_bytes))}]")
    return files.selectExpr(
        "*", f"{decode_latin1('content')} AS characters"
    ).selectExpr(
        *FILE_KEY,
        "CAST(length(content) AS bigint) AS byte_count",
        f"CAST({f'regexp_count(characters, {pattern})' if undefined_bytes else 0} AS bigint) AS undefined_bytes",
        "startswith(content, X'EFBBBF') AS has_bom",
        "CASE WHEN octet_length(characters) = length(content) THEN 'ascii' "
        "WHEN is_valid_utf8(CAST(content AS string)) THEN 'utf8' "
        f"WHEN undefined_bytes > 0 THEN 'damaged' ELSE {literal(encoding)} END AS verdict",
    )


def audit_barcodes(barcodes: DataFrame) -> DataFrame:
    """Validate each barcode and count the articles and suppliers that use it."""
    article_barcodes = barcodes.selectExpr("eannr", "dlnr", "artnr").distinct()
    counts = aggregate(
        article_barcodes,
        ["eannr"],
        "count(*) AS article_count",
        "count(DISTINCT dlnr) AS supplier_count",
    )
    return counts.where(f"NOT {is_blank('eannr')}").selectExpr(
        "eannr",
        f"{validate_barcode('eannr')} AS verdict",
        "article_count",
        "supplier_count",
    )
