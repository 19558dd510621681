"""Join helpers that handle large inputs on both sides and skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame

from sparedock.functions.sql import is_in, quoted
from sparedock.runtime.scratch import materialize_with_metrics
from sparedock.runtime.sizing import can_inline, input_bytes, table_from_rows

# Maximum total on-disk input size of a broadcast side. Padded text compresses so well that
# Spark's own estimate would treat millions of keys as only a few megabytes.
BROADCAST_INPUT_BYTES = 2 << 20

# A side with narrow rows, such as file names, may also be broadcast if its row count is known to be within this limit.
BROADCAST_ROWS = 500_000

# Maximum number of keys for which Spark's runtime Bloom filter, as sized in ``runtime.session``, is effective.
MAX_FILTER_KEYS = 32_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def size_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, forcing a sort-merge join unless a broadcastable side is known to be small."""
    broadcast_candidates = (right, left) if how == "inner" else (right,)
    if all(input_bytes(side) > BROADCAST_INPUT_BYTES for side in broadcast_candidates):
        right = right.hint("merge")
    return left.join(right, list(keys), how)


def with_join_hint(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` is within the broadcast limit, or a sort-merge hint otherwise."""
    return df.hint("broadcast" if max_rows <= BROADCAST_ROWS else "merge")


def filter_by_names(rows: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is in ``names``, using a pushed-down filter for short lists and a semi join otherwise."""
    if can_inline(names):
        return rows.where(is_in(column, names))
    names_df = table_from_rows(
        rows.sparkSession, [(name,) for name in names], "_name string"
    )
    return rows.join(
        with_join_hint(names_df, len(names)), rows[column] == names_df["_name"], "semi"
    )


def can_prefilter(max_keys: int) -> bool:
    return max_keys <= MAX_FILTER_KEYS


def prefilter_by_keys(
    stored: DataFrame, delivered: DataFrame, max_rows: int, work: str
) -> DataFrame:
    """Drop stored rows whose ``row_key`` is not in ``delivered``, when doing so is worth the cost.

    The semi join prunes rows at the scan: small key sets are broadcast, and larger ones use Spark's runtime
    filter. If there are too many keys for that, or the stored side is no larger, all rows are returned.
    """
    if not can_prefilter(max_rows) or input_bytes(stored) <= max(
        input_bytes(delivered), BROADCAST_INPUT_BYTES
    ):
        return stored
    keys = delivered.select("row_key")
    if max_rows > BROADCAST_ROWS:
        keys, metrics = materialize_with_metrics(
            keys.distinct(), "count(*) AS keys", path=f"{work}/keys-{uuid4().hex}"
        )
        # Spark only builds a runtime filter from a plain scan with a comparison predicate.
        keys = keys.where("row_key >= ''")
        max_rows = metrics.get("keys", 0)
    # The key count is bounded, so a hash join is safe and avoids sorting the stored rows.
    return stored.join(
        keys.hint("broadcast" if max_rows <= BROADCAST_ROWS else "shuffle_hash"),
        "row_key",
        "semi",
    )


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``size_aware_join`` in which adaptive query execution can always split the left side's hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That excludes the most common case, where one side has just been
    grouped by the join key. Adding the key's hash to the join keys forces a separate shuffle on each side.
    This costs an extra shuffle, so use it only when the number of rows per key is unbounded.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))}) AS _key_hash"
    joined = size_aware_join(
        left.selectExpr("*", hash_expr),
        right.selectExpr("*", hash_expr),
        ["_key_hash", *keys],
        how,
    )
    return joined.drop("_key_hash")
