"""Test helpers for building delivery lines, input directories and small tables."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparedock.sources.dataset import SCHEMAS
from tests.brute_force.rules import RECORD_LAYOUTS

LINES_SCHEMA = "delivery string, file_path string, line_no bigint, line string, received_at timestamp"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

_DEFAULTS = {
    "dlnr": "0042",
    "lflag": "0",
    "vknzielart": "002",
    "sprachnr": "001",
    "price": "1.50",
}


def line(table, form=0, **values):
    """Build a fixed-width line. Strings are right-padded, numbers zero-padded, and fields with no default set to 1."""
    _, length, widths = RECORD_LAYOUTS[table][form]
    values = {**_DEFAULTS, "sa": table[1:], **values}
    fields = ((values.get(name, 1), width) for name, width in widths)
    return "".join(
        (v.ljust(width) if isinstance(v, str) else str(v).zfill(width))[:width]
        for v, width in fields
    ).ljust(length)


def encode_lines(lines, line_ending="\r\n"):
    return "".join(text + line_ending for text in lines).encode("cp1252")


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_line_rows(files):
    """Build ``LINES_SCHEMA`` rows from {(delivery, file_path): lines}."""
    return [
        (*file_key, line_no, text, NOON)
        for file_key, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_lines_df(spark, files):
    return make_df(spark, make_line_rows(files), LINES_SCHEMA)


def write_files(directory, files):
    """Write {relative path: bytes or lines} under a directory and return its path as a string."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else encode_lines(content)
        )
    return str(directory)


def run_in_duckdb(statement, data_dir):
    """Run a SQL statement against a dataset's tables in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return [
            tuple(row.values())
            for row in connection.sql(statement).to_arrow_table().to_pylist()
        ]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset, normalizing timestamps, lists and floats for comparison."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.timestamp()
        if isinstance(value, list):
            return tuple(value)
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )
