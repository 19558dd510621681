"""Select, verify and extract 7z archives in parallel.

An archives DataFrame has ``archive_name`` and either binary ``content`` or a ``path`` and ``size``.
Python only decompresses, in a single pass; decoding, counting and all later steps run in the JVM.
"""

from __future__ import annotations

import fnmatch
import logging
import re
import sys
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparedock.functions.encoding import DEFAULT_ENCODING
from sparedock.functions.names import (
    ARCHIVE_SUFFIX,
    DATA_FILE_PATTERN,
    archive_stem,
    has_archive_suffix,
    is_logistics,
)
from sparedock.functions.sql import matches
from sparedock.sources.chunks import CHUNK_SCHEMA, Chunks, batch_chunks
from sparedock.sources.listing import list_files
from sparedock.sources.parts import PART_BYTES, split_archives_into_parts, iter_archives
from sparedock.sources.records import decode_records, record_count
from sparedock.sources.sevenzip import UnreadableArchiveError, members

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

DEFAULT_PATTERN = f"*{ARCHIVE_SUFFIX}"

_MEMBER_SCHEMA = pa.schema(
    {
        "archive_name": "string",
        "error": "string",
        "is_data_file": "bool",
        "size": "int64",
    }
)
_DIGEST_SCHEMA = pa.schema(
    {"archive_name": "string", "byte_count": "int64", "sha256": "string"}
)
_ROWS_PER_BATCH = 10_000


def list_archives(
    spark: SparkSession, folder: str, work: str | None = None
) -> DataFrame:
    """List a directory non-recursively as an archives DataFrame, including hidden and empty files."""
    files_df = list_files(
        spark, [folder], ".*", recursive=False, path=work and f"{work}/archives"
    )
    return files_df.drop("delivery").withColumnRenamed("file_path", "archive_name")


def select_for_sync(
    archives_df: DataFrame, pattern: str = DEFAULT_PATTERN, limit: int | None = None
) -> DataFrame:
    """Select the archives that match a case-sensitive glob, excluding hidden files and logistics data.

    If ``limit`` is set, keep only the first ``limit`` archives in name order.
    """
    name_filter = matches("archive_name", fnmatch.translate(pattern))
    selected_df = archives_df.where(
        f"{name_filter} AND NOT startswith(archive_name, '.') AND NOT {is_logistics('archive_name')}"
    )
    if limit is None:
        return selected_df
    return selected_df.join(
        selected_df.select("archive_name").orderBy("archive_name").limit(limit),
        "archive_name",
        "semi",
    )


def select_for_single_load(archives_df: DataFrame) -> DataFrame:
    """Select the archives that can be loaded by name. Unlike a sync, this ignores case and includes hidden files."""
    name_col = "archive_name"
    return archives_df.where(
        f"{has_archive_suffix(name_col)} AND {archive_stem(name_col)} <> '' AND NOT {is_logistics(name_col)}"
    )


def archive_lines(
    archives_df: DataFrame, encoding: str = DEFAULT_ENCODING, work: str | None = None
) -> DataFrame:
    """Return the lines of the archives' data files, numbered by record, with the archive name as ``delivery``.

    Archives are extracted eagerly into the scratch directory ``work``. An unreadable archive produces only a
    single row with its ``error``, even if parts of it are intact.
    """
    chunks = _unpack_to_chunks(archives_df, work)
    chunks_df = chunks.placed(record_count(encoding))
    if chunks.failed:
        chunks_df = chunks_df.unionByName(chunks.failures(), allowMissingColumns=True)
    return decode_records(chunks_df, encoding)


def unpack_archives(
    archives_df: DataFrame,
    encoding: str = DEFAULT_ENCODING,
    *,
    strict: bool = False,
    work: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Extract the archives eagerly in one pass. Return their lines and the unreadable archives with their ``error``.

    Unreadable archives are logged as a warning, or raise UnreadableArchiveError in strict mode.
    """
    chunks = _unpack_to_chunks(archives_df, work)
    if chunks.failed:
        message = f"{chunks.failed} archives are unreadable. The first is {chunks.first_failure}."
        if strict:
            raise UnreadableArchiveError(message)
        logger.warning(message)
    lines_df = decode_records(chunks.placed(record_count(encoding)), encoding)
    return lines_df, chunks.failures().withColumnRenamed("delivery", "archive_name")


def inspect_archives(archives_df: DataFrame) -> DataFrame:
    """Verify each archive and count its files, data files and bytes. The counts are null if it has an ``error``."""
    members_df = split_archives_into_parts(archives_df).mapInArrow(
        _inspect_batches, from_arrow_schema(_MEMBER_SCHEMA)
    )
    aggregates = {
        "file_count": "count(size)",
        "data_file_count": "count_if(is_data_file)",
        "unpacked_bytes": "sum(size)",
    }
    count_exprs = (
        f"IF(count(error) = 0, coalesce({expr}, 0), NULL) AS {name}"
        for name, expr in aggregates.items()
    )
    return members_df.groupBy("archive_name").agg(
        F.min("error").alias("error"), *map(F.expr, count_exprs)
    )


def checksum_archives(archives_df: DataFrame) -> DataFrame:
    """Compute the ``byte_count`` and ``sha256`` of each archive's raw bytes, without validating its contents."""
    return split_archives_into_parts(archives_df).mapInArrow(
        _digest_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (
            {"archive_name": name, **_compute_digest(archive)}
            for name, archive in iter_archives(batches)
        ),
        _DIGEST_SCHEMA,
    )


def _compute_digest(archive: BinaryIO) -> dict:
    digest, size = sha256(), 0
    while block := archive.read(PART_BYTES):
        digest.update(block)
        size += len(block)
    return {"byte_count": size, "sha256": digest.hexdigest()}


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _unpack_to_chunks(archives_df: DataFrame, work: str | None) -> Chunks:
    return Chunks.write(
        split_archives_into_parts(archives_df).mapInArrow(
            _unpack_batches, CHUNK_SCHEMA
        ),
        work and f"{work}/unpacked",
    )


def _is_data_file(path: str) -> bool:
    return re.fullmatch(DATA_FILE_PATTERN, path.rpartition("/")[2]) is not None


def _inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {"archive_name": name, **row}
        for name, archive in iter_archives(batches)
        for row in _inspect_archive(archive)
    )
    return _to_record_batches(rows, _MEMBER_SCHEMA)


def _inspect_archive(archive: BinaryIO) -> Iterator[dict]:
    """Yield one row per member, then a final row with any ``error``, so that empty archives also produce a row."""
    try:
        for member in members(archive):
            # Count bytes while verifying them, since the size in a corrupt header cannot be trusted.
            yield {
                "is_data_file": _is_data_file(member.path),
                "size": sum(map(len, member.pieces)),
            }
        yield {"error": None}
    except UnreadableArchiveError as error:
        yield {"error": str(error)}


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return batch_chunks(
        {"delivery": name, **chunk}
        for name, archive in iter_archives(batches)
        for chunk in iter_archive_chunks(archive)
    )


def iter_archive_chunks(archive: BinaryIO) -> Iterator[dict]:
    """Stream each data file as line-aligned chunks, stopping with an ``error`` row if the archive is corrupt.

    If several members have the same path, only the last one is used.
    """
    try:
        for member in members(archive):
            if member.replaced or not _is_data_file(member.path):
                continue
            chunk_no, buffer = 0, b""
            for block in member.pieces:
                if end := max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1:
                    yield {
                        "file_path": member.path,
                        "chunk_no": chunk_no,
                        "is_last": False,
                        "content": buffer[:end],
                    }
                    chunk_no += 1
                buffer = buffer[end:] + block
            yield {
                "file_path": member.path,
                "chunk_no": chunk_no,
                "is_last": True,
                "content": buffer,
            }
    except UnreadableArchiveError as error:
        yield {"error": str(error)}
