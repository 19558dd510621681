"""Stream archives to the tasks that extract them, as rows of consecutive parts.

The JVM reads an archive a few megabytes at a time while Python decompresses the parts received so far, so there
is no limit on archive size. A 7z archive stores its index at the end, so the index is located and sent first.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, lit

from sparedock.runtime.file_access import read_bytes
from sparedock.runtime.sizing import inline_table, is_large, task_count_for_files
from sparedock.sources import sevenzip

# Pickle these two modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sevenzip)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 4 << 20

# An archive counts as large if its size exceeds the average bytes per task divided by this number.
_LARGE_ARCHIVES_PER_PARTITION = 4


class ArchivePart(NamedTuple):
    start: int
    content: bytes
    is_index: bool = True


class MissingByteRangeError(OSError):
    """Raised when no part covers a requested byte range. ``args`` holds the range's start and stop offsets."""


class StreamingPartReader:
    """File-like reader over a stream of parts. Buffers all index parts but only the most recent data part."""

    def __init__(self, size: int, parts: Iterable[ArchivePart]):
        self._size = size
        self._coming = iter(parts)
        self._held = []
        self._at = 0

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = offset + (0, self._at, self._size)[whence]
        return self._at

    def read(self, count: int) -> bytes:
        chunks = []
        stop = min(self._at + count, self._size)
        while self._at < stop:
            if part := next(
                (
                    part
                    for part in self._held
                    if 0 <= self._at - part.start < len(part.content)
                ),
                None,
            ):
                chunks.append(part.content[self._at - part.start : stop - part.start])
                self._at += len(chunks[-1])
            elif part := next(self._coming, None):
                self._held = [
                    *(buffered for buffered in self._held if buffered.is_index),
                    part,
                ]
            elif not all(buffered.is_index for buffered in self._held):
                raise sevenzip.UnreadableArchiveError("its parts are not in order")
            else:
                raise MissingByteRangeError(self._at, stop)
        return b"".join(chunks)


def dealt_by_size(archives_df: DataFrame) -> DataFrame:
    """Give each large archive its own partition, largest first, and hash-partition the rest.

    Spark launches tasks in partition order, so the longest tasks start first and small archives fill in at the end.
    Only the names and sizes of the largest archives are collected to the driver, at most a few per core.
    """
    max_large_count = _LARGE_ARCHIVES_PER_PARTITION * task_count_for_files(
        archives_df, sys.maxsize
    )
    size_observation = Observation()
    sizes_df = archives_df.select("archive_name", "size").observe(
        size_observation, F.sum("size").alias("size")
    )
    largest_rows = (
        sizes_df.orderBy(desc("size"), "archive_name").limit(max_large_count).collect()
    )
    total_bytes = size_observation.get["size"] if largest_rows else 0
    num_tasks = task_count_for_files(archives_df, total_bytes)
    large_names = dict.fromkeys(
        name
        for name, size in largest_rows
        if size * num_tasks * _LARGE_ARCHIVES_PER_PARTITION > total_bytes
    )
    if not large_names:
        return (
            archives_df
            if is_large(archives_df)
            else archives_df.repartition(num_tasks, "archive_name")
        )
    ranks_df = inline_table(
        archives_df.sparkSession,
        list(enumerate(large_names)),
        "_rank int, archive_name string",
    )
    partition_id = expr(
        f"coalesce(_rank, {len(large_names)} + pmod(hash(archive_name), {num_tasks}))"
    )
    ranked_df = archives_df.join(broadcast(ranks_df), "archive_name", "left")
    return ranked_df.repartitionById(
        len(large_names) + (num_tasks if len(large_names) < len(largest_rows) else 0),
        partition_id,
    ).drop("_rank")


def split_archives_into_parts(archives_df: DataFrame) -> DataFrame:
    """Partition archives by size and split them into parts.

    The rows of each archive are contiguous and in the order that ``iter_archives`` expects.
    """
    if "content" in archives_df.columns:
        content_df = archives_df.selectExpr(
            "archive_name", "coalesce(content, X'') AS content"
        )
        partitioned_df = dealt_by_size(
            content_df.selectExpr("*", "bigint(length(content)) AS size")
        )
        return partitioned_df.selectExpr(
            "archive_name",
            "size",
            "0 AS place",
            "0L AS start",
            "false AS is_index",
            "content",
        )
    spark = archives_df.sparkSession
    files_df = dealt_by_size(archives_df.select("archive_name", "path", "size"))

    # The start header points to the main header, which in turn points to the packed index.
    missing_range_udf = arrow_udf(
        _find_first_missing_ranges, "start long, stop long"
    ).asNondeterministic()
    files_df = files_df.selectExpr(
        "*", f"IF(size > {PART_BYTES}, {sevenzip.START_HEADER_BYTES}L, 0L) AS lead"
    )
    files_df = files_df.withColumn(
        "first", read_bytes(spark, "path", "size", "0", "lead")
    )
    files_df = files_df.withColumn(
        "header", missing_range_udf("size", "first", lit(0), lit(b""))
    )
    files_df = files_df.withColumn(
        "second", read_bytes(spark, "path", "size", "header.start", "header.stop")
    )
    files_df = files_df.withColumn(
        "packed", missing_range_udf("size", "first", "header.start", "second")
    )

    index_bounds = [
        ("0L", "lead"),
        ("header.start", "header.stop"),
        ("packed.start", "IF(packed.stop > 0, header.start, 0)"),
    ]
    index_ranges = ", ".join(
        f"struct({start} AS start, {stop} AS stop, true AS is_index)"
        for start, stop in index_bounds
    )
    data_range = f"struct(at AS start, at + {PART_BYTES} AS stop, false AS is_index)"
    data_ranges = f"transform(sequence(0L, size, {PART_BYTES}L), at -> {data_range})"
    all_ranges = f"concat(filter(array({index_ranges}), range -> range.stop > range.start), {data_ranges})"
    parts_df = files_df.selectExpr(
        "archive_name", "path", "size", f"posexplode({all_ranges}) AS (place, range)"
    )
    content_col = read_bytes(spark, "path", "size", "range.start", "range.stop").alias(
        "content"
    )
    return parts_df.select(
        "archive_name", "size", "place", "range.start", "range.is_index", content_col
    )


def iter_archives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, StreamingPartReader]]:
    """Yield the name and a reader for each archive in a partition of ``split_archives_into_parts`` output.

    A reader is valid only until the next archive is requested.
    """

    def iter_keyed_parts() -> Iterator[tuple[tuple, ArchivePart]]:
        archive_no = 0
        for batch in batches:
            for row, content in zip(
                batch.drop_columns(["content"]).to_pylist(), batch["content"]
            ):
                archive_no += row["place"] == 0
                yield (archive_no, row["archive_name"], row["size"]), ArchivePart(
                    row["start"], content.as_py(), row["is_index"]
                )

    for (_, name, size), group in groupby(iter_keyed_parts(), key=lambda item: item[0]):
        yield name, StreamingPartReader(size, (part for _, part in group))


def _find_first_missing_ranges(
    sizes: pa.Array, firsts: pa.Array, starts: pa.Array, seconds: pa.Array
) -> pa.Array:
    """Return the next byte range needed to open each archive, given two of its parts.

    The range is empty if no more bytes are requested or the first part is empty.
    """

    def find_missing_range(
        size: int, first_part: bytes, second_start: int, second_part: bytes
    ) -> tuple[int, int]:
        try:
            next(
                sevenzip.members(
                    StreamingPartReader(
                        size if first_part else 0,
                        [
                            ArchivePart(0, first_part),
                            ArchivePart(second_start, second_part),
                        ],
                    )
                ),
                None,
            )
        except MissingByteRangeError as error:
            return error.args
        except sevenzip.UnreadableArchiveError:
            pass
        return 0, 0

    columns = (values.to_pylist() for values in (sizes, firsts, starts, seconds))
    return pa.array(
        map(find_missing_range, *columns),
        pa.struct({"start": pa.int64(), "stop": pa.int64()}),
    )
