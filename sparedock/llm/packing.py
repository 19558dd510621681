"""Packs documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Chunks longer than a third of the capacity fit at most two per sequence and are paired by greedy
matching. The rest are packed best-fit decreasing. Chunks of equal length are interchangeable, so the
plan is computed from a histogram of lengths, whose size is bounded by the capacity.
Each chunk then looks up its placement by its rank among the chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from sparedock.llm.arrays import (
    as_binaries,
    limit_batch_bytes,
    byte_lengths,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from sparedock.llm.frames import (
    column,
    long_array_literal,
    repartition_if_small,
    text_or_empty,
    unique_column_name,
)
from sparedock.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, resolve_tokenizer_path
from sparedock.runtime.scratch import materialize
from sparedock.runtime.sizing import shuffle_partitions

# Bytes of text that a task encodes per batch. Larger batches share more repeated words but use more memory.
_BATCH_BYTES = 32 << 20


class Placement(NamedTuple):
    """Assigns ``count`` equal-length chunks, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def cut_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    ``tokenizer`` is a ``tokenizers`` library file, given by path or by its name in ``TOKENIZER_DIR``.
    Each chunk has the document id, a zero-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its ``ids`` as little-endian 32-bit integers. A null or empty text produces one chunk with
    only ``end_id``. Duplicate rows and null ids are encoded like any other row; other columns are ignored.
    """
    _check_capacity(capacity)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
    )

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in limit_batch_bytes(batches, "text", _BATCH_BYTES):
            encoder = encoder or TextEncoder(broadcast_tokenizer.value)
            row_offset = 0
            for encoded in encoder.encode(batch["text"]):
                yield _chunk_documents(
                    batch["id"].slice(row_offset, len(encoded)),
                    encoded,
                    capacity,
                    end_id,
                )
                row_offset += len(encoded)

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    chunks_df = repartition_if_small(texts_df).mapInArrow(
        tokenize_and_chunk, "id long, piece int, start long, length long, ids binary"
    )
    return chunks_df.withColumnRenamed("id", id_col)


def pack_pieces(
    chunks_df: DataFrame,
    *,
    capacity: int,
    order: Sequence[str] = ("doc_id", "piece"),
    path: str | None = None,
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    The packing is global, independent of partitioning, and leaves no gaps between chunks. The ``order``
    columns break ties between chunks of equal length; duplicate rows are each placed separately.
    Raises ValueError if a length is null or not between 1 and ``capacity``. Empty input gives empty output.
    The chunks are materialized once, at ``path`` if given, and the result reads from that copy.
    """
    _check_capacity(capacity)
    chunks_df = materialize(chunks_df, path)
    counts = dict(
        chunks_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    rank_col = unique_column_name(chunks_df, "rank")
    plan_col = unique_column_name(chunks_df, "plan")
    plan_array = np.array(plan_packing(counts, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements_df = chunks_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan_array.T)))
    )
    placement = col(plan_col)
    relative_rank = col(rank_col) - placement["first_rank"]
    joined_df = _rank_chunks(chunks_df, counts, order, rank_col).join(
        broadcast(placements_df.select(struct("*").alias(plan_col))),
        (col("length") == placement["length"])
        & relative_rank.between(0, placement["count"] - 1),
    )
    return joined_df.withColumns(
        {
            "sequence_id": placement["first_sequence"]
            + call_function("div", relative_rank, placement["per_sequence"]),
            "offset": placement["offset"]
            + relative_rank % placement["per_sequence"] * col("length"),
        }
    ).drop(rank_col, plan_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, chunk ``lengths`` and concatenated token ``ids``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    ids_expr = (
        "aggregate(parts, X'', (before, part) -> concat(before, part.ids)) AS ids"
    )
    return grouped_df.selectExpr("sequence_id", "parts.length AS lengths", ids_expr)


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the chunk placements from the number of chunks of each length.

    Sequences with the same layout are tracked as a single run. Each length starts at most three runs, so
    the plan size is bounded by the capacity, regardless of the counts.
    """
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        plan.pair_longest(large_lengths)
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        while plan.left[length]:
            plan.fill_tightest_gap(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.left = dict(counts)
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.sequences = 0
        # Runs of sequences with equal free space as (gap, first sequence id, sequence count), smallest gap first.
        self.gaps: list[tuple[int, int, int]] = []

    def pair_longest(self, large_lengths: list[int]) -> None:
        """Pair the longest chunks with the longest that fit alongside them. Remove exhausted lengths from the sorted list."""
        length = large_lengths[-1]
        num_fitting = bisect_right(
            large_lengths,
            self.capacity - length,
            hi=len(large_lengths) - (self.left[length] == 1),
        )
        pair = [length, large_lengths[num_fitting - 1]] if num_fitting else [length]
        num_sequences = min(
            self.left[chunk_length] // pair.count(chunk_length) for chunk_length in pair
        )
        first_sequence = self._open(num_sequences)
        gap = self.capacity
        for chunk_length in pair:
            gap = self._place(chunk_length, first_sequence, num_sequences, 1, gap)
            if not self.left[chunk_length]:
                del large_lengths[bisect_left(large_lengths, chunk_length)]
        self._offer(gap, first_sequence, num_sequences)

    def fill_tightest_gap(self, length: int) -> None:
        """Place chunks in the best-fit gap. A gap only shrinks as it fills, so it takes all that fit before the next is used."""
        remaining = self.left[length]
        best_fit_index = bisect_left(self.gaps, (length,))
        if best_fit_index < len(self.gaps):
            gap, first_sequence, num_sequences = self.gaps.pop(best_fit_index)
        else:
            num_sequences = -(-remaining // (self.capacity // length))
            gap = self.capacity
            first_sequence = self._open(num_sequences)
        per_sequence = min(gap // length, remaining)
        num_filled = min(num_sequences, remaining // per_sequence)
        self._offer(
            self._place(length, first_sequence, num_filled, per_sequence, gap),
            first_sequence,
            num_filled,
        )
        self._offer(gap, first_sequence + num_filled, num_sequences - num_filled)

    def _open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        gap: int,
    ) -> int:
        first_rank = self.counts[length] - self.left[length]
        self.placements.append(
            Placement(
                length,
                first_rank,
                num_sequences * per_sequence,
                first_sequence,
                per_sequence,
                self.capacity - gap,
            )
        )
        self.left[length] -= num_sequences * per_sequence
        return gap - per_sequence * length

    def _offer(self, gap: int, first_sequence: int, num_sequences: int) -> None:
        if gap and num_sequences:
            insort(self.gaps, (gap, first_sequence, num_sequences))


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")


def _chunk_documents(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_counts = byte_lengths(encoded) // TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(
        flat_bytes(encoded).view(TOKEN_ID_DTYPE), np.cumsum(token_counts), end_id
    )
    chunk_counts = token_counts // capacity + 1
    doc_index = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    lengths = np.minimum(token_counts[doc_index] + 1 - chunk_index * capacity, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_index * capacity,
            "length": lengths,
            "ids": as_binaries(token_ids, sizes_to_offsets(lengths)).cast(pa.binary()),
        }
    )


def _rank_chunks(
    chunks_df: DataFrame, counts: Mapping[int, int], order: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank the chunks of each length from 0. To avoid skew, frequent lengths are hashed into buckets ranked consecutively.

    A bucket is at most about a quarter of a shuffle partition, so the broadcast table of bucket offsets
    has no more rows than the capacity plus four per partition.
    """
    bucket_col = unique_column_name(chunks_df, "bucket")
    start_col = unique_column_name(chunks_df, "bucket_start")
    rows_per_bucket = sum(counts.values()) // (4 * shuffle_partitions(chunks_df)) + 1
    buckets_per_length = long_array_literal(
        counts.get(length, 0) // rows_per_bucket + 1
        for length in range(max(counts, default=0) + 1)
    )
    sort_keys = list(map(column, order))
    bucketed_df = chunks_df.withColumn(
        bucket_col,
        pmod(xxhash64(*sort_keys), get(buckets_per_length, col("length").cast("int"))),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("length", bucket_col)
        .count()
        .select("length", bucket_col, bucket_offset.alias(start_col))
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", bucket_col).orderBy(*sort_keys))
        - 1
    )
    joined_df = bucketed_df.join(broadcast(offsets_df), ["length", bucket_col])
    return joined_df.select(
        *map(column, chunks_df.columns),
        (col(start_col) + rank_in_bucket).alias(rank_col),
    )
