"""First and last rows, running totals and lagged values, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparedock.functions.sql import quoted
from sparedock.operators.joins import size_aware_join
from sparedock.runtime.scratch import materialize

# Maximum number of consecutive sequence values (line or job numbers) in one window partition.
BLOCK_SIZE = 100_000


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)`` with SQL expression strings."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the first row per key in the given order, plus any extra aggregates over the key's rows.

    Partial aggregation reduces the data before the shuffle, regardless of how many rows share a key.
    """
    return _select_per_key(df, keys, "min_by", order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the last row per key in the given order."""
    return _select_per_key(df, keys, "max_by", order_by, aggregates)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: Sequence[str],
    aggregates: Sequence[str],
) -> DataFrame:
    value_cols = ", ".join(
        quoted(column) for column in df.columns if column not in keys
    )
    row_expr = (
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)})) AS _row"
    )
    return aggregate(df, list(map(quoted, keys)), row_expr, *aggregates).selectExpr(
        "* EXCEPT (_row)", "_row.*"
    )


def total_before(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add ``total_before``, the sum of ``weight`` over the group's preceding rows. The ordering must have no ties.

    The rows are range-partitioned, so one window runs within each range and another over the range
    totals. Range boundaries come from sampling, so the partitioned rows are materialized first.
    """
    partitioned = df.repartitionByRange(*map(expr, (*group_by, *order_by)))
    materialized = materialize(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _range", f"{weight} AS _weight"
        )
    )
    keys = [*group_by, "_range"]
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    offsets = aggregate(materialized, keys, "sum(_weight) AS _total").selectExpr(
        *keys,
        f"sum(_total) OVER ({partition_clause} ORDER BY _range) - _total AS _start",
    )
    running_total = f"sum(_weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    return materialized.join(offsets, keys).selectExpr(
        *df.columns, f"_start + {running_total} - _weight AS total_before"
    )


def number_lines(
    lines: DataFrame,
    group_by: Sequence[str],
    file_cols: Sequence[str],
    file_order: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``position``, a line's 1-based row number in its group, ordered by ``file_order`` and then ``line_no``.

    ``file_cols`` identify a file within a group. The running total is computed over per-block line
    counts only; the lines themselves are sorted within their block.
    """
    with_blocks = lines.selectExpr("*", f"line_no DIV {block_size} AS _block")
    block_keys = [*group_by, *file_cols, "_block"]
    block_counts = aggregate(with_blocks, block_keys, "count(*) AS _lines")
    offsets = total_before(block_counts, group_by, [*file_order, "_block"], "_lines")
    numbered = with_blocks.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY line_no) AS _place",
    )
    return size_aware_join(numbered, offsets, block_keys).selectExpr(
        *lines.columns, "total_before + _place AS position"
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    sequence_col: str,
    value_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``previous``, the non-null ``value_col`` of the key's preceding row in ``sequence_col`` order.

    The sequence is split into blocks. The first row of each block takes the last value of the key's previous block.
    """
    with_blocks = df.selectExpr("*", f"{sequence_col} DIV {block_size} AS _block")
    previous_block_values = aggregate(
        with_blocks, [key, "_block"], f"max_by({value_col}, {sequence_col}) AS _last"
    ).selectExpr(
        key,
        "_block",
        f"lag(_last) OVER (PARTITION BY {key} ORDER BY _block) AS _carried",
    )
    lag_in_block = (
        f"lag({value_col}) OVER (PARTITION BY {key}, _block ORDER BY {sequence_col})"
    )
    joined = size_aware_join(with_blocks, previous_block_values, [key, "_block"])
    return joined.selectExpr(
        *df.columns, f"coalesce({lag_in_block}, _carried) AS previous"
    )
