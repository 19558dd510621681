"""Exact deduplication by sorting the full texts and comparing adjacent rows.

Normalised texts are range-partitioned on sampled boundaries and each partition is sorted externally, so duplicates
end up adjacent with the smallest id first. Equality is always decided by a full byte comparison, never by a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, substring, xxhash64

from sparedock.llm.frames import (
    DOC_KEY_TYPE,
    document_key,
    keep_documents,
    text_or_empty,
)
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.runtime.scratch import materialize, eager_shuffle_cleanup

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# Length of the text prefix used for range partitioning. Keeps the sample small regardless of text length.
_SPLITTER_BYTES = 24

_RESULT_SCHEMA = "keep_id long, group_size long, kept boolean, text_sha256 string"
_RUNS_SCHEMA = f"doc {DOC_KEY_TYPE}, {_RESULT_SCHEMA}, open_run long, content binary"


def exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; the
    digest is computed on this normalised text. Null and empty texts form one group. Exactly one row per group is
    marked ``kept``, even if that row is repeated: the one with the smallest id, with nulls ordered last.
    Empty input returns no rows, and other columns are ignored.
    """
    groups_df = _find_duplicate_groups(docs, id_col, text_col)
    return groups_df.select(
        col("doc.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all columns and their original text."""
    return keep_documents(
        docs,
        _find_duplicate_groups(docs, id_col, text_col).where("kept"),
        id_col,
        text_col,
    )


def _find_duplicate_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    content = regexp_replace(
        text_or_empty(text_col), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("doc"), content.alias("content")
    ).select(
        "*",
        substring("content", 1, _SPLITTER_BYTES).alias("head"),
        xxhash64("content").alias("hash"),
    )
    # To avoid skew, the hash lets range boundaries split texts with a common prefix, and the id a hot duplicate group.
    id_order = col("doc.id").asc_nulls_last()
    sorted_df = keyed_df.repartitionByRange(
        "head", "hash", id_order
    ).sortWithinPartitions("head", "hash", "content", id_order)
    with eager_shuffle_cleanup(docs.sparkSession):
        runs_df = materialize(
            sorted_df.drop("head").mapInArrow(_label_duplicate_runs, _RUNS_SCHEMA)
        )
    closed_runs_df = runs_df.where("open_run IS NULL").drop("open_run", "content")
    return closed_runs_df.unionByName(
        _merge_open_runs(runs_df.where("open_run IS NOT NULL"))
    )


def _label_duplicate_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label runs of identical texts in sorted batches.

    A run at a batch boundary may continue in another batch or partition. These open runs get increasing ids
    in ``open_run``, and their first row retains the text so they can be merged later.
    """
    next_run_id = TaskContext.get().partitionId() << 40
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["hash"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        run_starts, run_indices = (
            np.flatnonzero(is_run_start),
            np.cumsum(is_run_start) - 1,
        )
        is_open = (hashes == hashes[0]) | (hashes == hashes[-1])
        digests = pa.array(
            [
                hashlib.sha256(content[start].as_buffer()).hexdigest()
                for start in run_starts
            ]
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "keep_id": batch["doc"].field("id").take(run_starts[run_indices]),
                "group_size": np.bincount(run_indices)[run_indices],
                "kept": is_run_start,
                "text_sha256": digests.take(run_indices),
                "open_run": pa.array(next_run_id + run_indices, mask=~is_open),
                "content": content.take(
                    pa.array(np.arange(len(batch)), mask=~(is_run_start & is_open))
                ),
            }
        )
        next_run_id += len(run_starts)


def _merge_open_runs(open_runs_df: DataFrame) -> DataFrame:
    """Merge open runs that have the same text, aggregating only the first row of each run."""
    first_rows_df = open_runs_df.where("kept")
    groups_df = first_rows_df.groupBy("content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.min("open_run").alias("first_run"),
    )
    run_groups_df = skew_safe_join(
        first_rows_df.select("content", "open_run"), groups_df, ["content"]
    ).drop("content")
    joined_df = size_aware_join(
        open_runs_df.select("doc", "kept", "text_sha256", "open_run"),
        run_groups_df,
        ["open_run"],
    )
    return joined_df.withColumn("kept", expr("kept AND open_run = first_run")).drop(
        "open_run", "first_run"
    )
