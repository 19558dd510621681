"""Size-balanced sharding by histogram sort, using only DataFrame functions.

Each pass computes the exact bytes below a set of probe keys, then refines the probes around every boundary
that is still out of tolerance. The passes read only keys and sizes. The full rows are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    get,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sparedock.llm.frames import (
    column,
    long_array_literal,
    text_or_empty,
    unique_column_name,
)
from sparedock.runtime.files import glob_escaped
from sparedock.runtime.scratch import materialize, work_folder
from sparedock.runtime.sizing import shuffle_partitions

# Each pass splits the key range around every unresolved boundary into this many buckets.
_FAN_OUT = 32

# Together with the fan-out, this bounds the histogram size.
MAX_RANGES = 1 << 15

# Long.MIN_VALUE + 1, which leaves room for a splitter below every key.
_MIN_KEY = 1 - (1 << 63)


class _Splitter(NamedTuple):
    """A range boundary: its inclusive upper key and the exact number of rows at or below that key."""

    key: int
    rows: int


def content_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Return a sort key that orders documents pseudorandomly but keeps identical texts adjacent.

    The low bits come from the id, so a group of duplicates is split only when needed to balance the shards.
    """
    text_bits = shiftleft(shiftright(xxhash64(text_or_empty(text_col)), 24), 24)
    return text_bits.bitwiseOR(shiftrightunsigned(xxhash64(column(id_col)), 40))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column,
    size: Column,
    ties: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Add a 0-based ``shard`` id and ``slot``, the row's contiguous 0-based position within its shard.

    Shards are consecutive ranges of ``key``, which must be a deterministic long. Each boundary deviates by at most
    ``tolerance`` times the average shard's total ``size``, or by half the total size of one key's rows. Rows
    with equal keys, including duplicates, go to the same shard and are ordered by the ``ties`` columns.
    Null keys sort first, and null or negative sizes count as 0. Some shards are empty if there are too few
    rows, and empty input returns no rows. The result is independent of the input partitioning.
    """
    if not 1 <= num_shards <= MAX_RANGES or not 0 <= tolerance < 0.5:
        raise ValueError(
            f"There must be 1 to {MAX_RANGES} shards, and a tolerance from 0 to under 0.5."
        )
    key = greatest(key.cast("long"), lit(_MIN_KEY))
    size = greatest(size.cast("long"), lit(0))

    # Split shards into task-sized ranges with extra, looser boundaries so that no task has to sort a whole shard.
    num_ranges = num_shards * min(
        -(-shuffle_partitions(df) // num_shards), MAX_RANGES // num_shards
    )
    shard_quantiles = [Fraction(shard, num_shards) for shard in range(1, num_shards)]
    tolerances = {
        Fraction(i, num_ranges): 0.25 / num_ranges for i in range(1, num_ranges)
    }
    tolerances |= dict.fromkeys(shard_quantiles, tolerance / num_shards)
    with work_folder(df.sparkSession) as work_dir:
        sizes_df = materialize(
            df.select(key.alias("key"), size.alias("size")), f"{work_dir}/sizes"
        )
        splitters = _find_splitters(sizes_df, tolerances)

    min_splitter = _Splitter(_MIN_KEY - 1, 0)
    shard_starts = [
        min_splitter,
        *sorted(splitters[quantile] for quantile in shard_quantiles),
    ]
    range_starts = sorted({min_splitter, *splitters.values()})
    range_to_shard = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(range_starts, range_to_shard)
    ]

    sort_key_col = unique_column_name(df, "sort_key")
    range_col = unique_column_name(df, "part")
    keyed_df = df.withColumn(sort_key_col, key)
    keyed_df = keyed_df.withColumn(
        range_col,
        _count_below([start.key for start in range_starts[1:]], col(sort_key_col)),
    )
    row_index = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(sort_key_col, *map(column, ties))
        )
        - 1
    )
    output_cols = {
        "shard": get(long_array_literal(range_to_shard), range_col).cast("int"),
        "slot": get(long_array_literal(slot_offsets), range_col) + row_index,
    }
    return (
        keyed_df.repartitionById(len(range_starts), col(range_col))
        .withColumns(output_cols)
        .drop(sort_key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet, with a ``shard=N`` partition for each non-empty shard.

    The path must not exist. There is no additional shuffle: each range becomes one sorted file of consecutive
    slots. Returns a manifest of ``file``, ``shard``, ``first_slot``, ``rows`` and ``file_bytes``, which lets
    readers locate any slot. Empty input returns an empty manifest.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    written_df = sharded_df.sparkSession.read.schema("slot long, shard int").parquet(
        glob_escaped(path)
    )
    files_df = written_df.selectExpr(
        "_metadata.file_path AS file", "shard", "slot", "_metadata.file_size"
    )
    return files_df.groupBy("file", "shard").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("rows"),
        F.max("file_size").alias("file_bytes"),
    )


def _find_splitters(
    sizes_df: DataFrame, tolerances: Mapping[Fraction, float]
) -> dict[Fraction, _Splitter]:
    """Find a splitter for each size-weighted quantile, within its tolerance as a fraction of the total size."""
    splitters, probes = {}, set()
    while len(splitters) < len(tolerances):
        buckets = sizes_df.groupBy(
            _count_below(sorted(probes), col("key")).alias("cell")
        )
        histogram = sorted(
            buckets.agg(F.min("key"), F.max("key"), count("*"), F.sum("size")).collect()
        )
        if not histogram:
            return dict.fromkeys(tolerances, _Splitter(_MIN_KEY, 0))
        _, min_keys, max_keys, row_counts, bucket_sizes = zip(*histogram)
        rows_below = list(accumulate(row_counts, initial=0))
        size_below = list(accumulate(bucket_sizes, initial=0))

        probes = set()
        for quantile in tolerances.keys() - splitters.keys():
            target_size = quantile * size_below[-1]
            bucket = max(bisect_left(size_below, target_size) - 1, 0)
            low, high = min_keys[bucket], max_keys[bucket]
            error, nearest = min(
                (
                    target_size - size_below[bucket],
                    _Splitter(low - 1, rows_below[bucket]),
                ),
                (
                    size_below[bucket + 1] - target_size,
                    _Splitter(high, rows_below[bucket + 1]),
                ),
            )
            if low == high or error <= tolerances[quantile] * size_below[-1]:
                splitters[quantile] = nearest
            else:
                probes.update(
                    low - 1 + (high - low + 1) * step // _FAN_OUT
                    for step in range(_FAN_OUT + 1)
                )
    return splitters


def _count_below(probes: Sequence[int], key: Column) -> Column:
    """Count the sorted probes that are less than the key, using binary search."""
    probe_array = long_array_literal(probes)
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(probes).bit_length() or 1)))
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(probe_array, acc + step - 1) < key, acc + step
        ).otherwise(acc),
    )
