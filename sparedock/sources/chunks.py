"""Represent files of any size as *chunks*: line-aligned byte ranges that tasks fetch and write to the scratch folder.

Lines are decoded, counted and numbered entirely in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sparedock.operators.joins import with_join_hint
from sparedock.runtime.scratch import materialize_with_metrics
from sparedock.runtime.sizing import core_count, is_small

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "delivery": "string",
        "file_path": "string",
        "chunk_no": "int64",
        "is_last": "bool",
        "content": "binary",
        "error": "string",
    }
)
CHUNK_SCHEMA = from_arrow_schema(_CHUNK_ARROW_SCHEMA)

# Target chunk size. Files are split at the first line ending after each multiple of this size.
RANGE_BYTES = 4 << 20

_BATCH_BYTES = 8 << 20

# Parquet is read in batches of thousands of rows, so rows this large need small row groups to fit in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def batch_chunks(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.get("content", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_ARROW_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _CHUNK_ARROW_SCHEMA)


@dataclass(frozen=True)
class Chunks:
    """Materialized file chunks and their write metrics.

    Every file, even an empty one, has chunks numbered from 0. A row with an ``error`` invalidates its entire delivery.
    """

    written: DataFrame
    continued: int
    failed: int
    first_failure: str | None

    @classmethod
    def write(cls, chunks_df: DataFrame, path: str | None = None) -> Chunks:
        if "error" not in chunks_df.columns:
            chunks_df = chunks_df.selectExpr("*", "CAST(NULL AS string) AS error")
        materialized_df, metrics = materialize_with_metrics(
            chunks_df,
            "count_if(NOT is_last) AS continued",
            "count(error) AS failed",
            "min(concat(delivery, ': ', error)) AS first_failure",
            path=path,
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        return cls(
            materialized_df,
            metrics.get("continued", 0),
            metrics.get("failed", 0),
            metrics.get("first_failure"),
        )

    def failures(self) -> DataFrame:
        return self.written.where("error IS NOT NULL").selectExpr("delivery", "error")

    def placed(self, line_count_sql: str) -> DataFrame:
        """Return the chunks of error-free deliveries with their line offsets.

        ``lines_before`` is the sum of ``line_count_sql`` over the preceding chunks of the same file.
        """
        chunks_df = self.written
        key_cols = ["delivery", "file_path", "chunk_no"]
        if self.failed:
            chunks_df = chunks_df.join(
                with_join_hint(self.failures(), self.failed), "delivery", "anti"
            )
        if not self.continued:
            return chunks_df.selectExpr(
                "delivery", "file_path", "content", "0L AS lines_before"
            )

        counts_df = chunks_df.where("NOT is_last").selectExpr(
            *key_cols, f"{line_count_sql} AS lines"
        )
        running_total = (
            "sum(lines) OVER (PARTITION BY delivery, file_path ORDER BY chunk_no)"
        )
        offsets_df = counts_df.selectExpr(
            "delivery", "file_path", "chunk_no + 1", running_total
        ).toDF(*key_cols, "lines_before")
        content_df = chunks_df.where("chunk_no = 0 OR length(content) > 0")
        if is_small(content_df):
            content_df = content_df.repartition(core_count(content_df), *key_cols)
        joined_df = content_df.join(
            with_join_hint(offsets_df, self.continued), key_cols, "left"
        )
        return joined_df.selectExpr(
            "delivery",
            "file_path",
            "content",
            "coalesce(lines_before, 0L) AS lines_before",
        )
