"""Size-based heuristics for partitioning, collecting and inlining data."""

from __future__ import annotations

from collections.abc import Sequence, Sized

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparedock.functions.sql import literal
from sparedock.runtime.scratch import materialize

# Below this many bytes on disk per core, a scan has too few splits to keep all cores busy.
SMALL_BYTES_PER_CORE = 2 << 20

# At or above this many bytes per core, every core has several full splits to process.
LARGE_BYTES_PER_CORE = 256 << 20

# Whole files and archives need far more processing per byte on disk than table rows do.
COMPRESSED_BYTES_PER_TASK = 8 << 20
_MAX_TASKS_PER_CORE = 32

# Maximum number of items to inline as literals. Longer lists go into a table, as they slow down plan analysis.
MAX_INLINE_ITEMS = 1_000


def input_bytes(df: DataFrame) -> int:
    """Return the on-disk size of the DataFrame's distinct source tables, using only file listings."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    tables = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(table.computeStats().sizeInBytes()) for table in tables.values())


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the DataFrame is too small to use all cores. ``share`` is its estimated selectivity."""
    return not df.isStreaming and input_bytes(
        df
    ) * share < SMALL_BYTES_PER_CORE * core_count(df)


def is_large(df: DataFrame) -> bool:
    return input_bytes(df) >= LARGE_BYTES_PER_CORE * core_count(df)


def can_inline(items: Sized) -> bool:
    return len(items) <= MAX_INLINE_ITEMS


def repartition_in_blocks(lines_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition lines evenly regardless of file size, keeping adjacent lines together for better compression."""
    return lines_df.repartition(
        num_partitions, expr("hash(delivery, file_path, line_no DIV 1024)")
    )


def repartition_if_small(lines_df: DataFrame, share: float = 1.0) -> DataFrame:
    """Repartition a small input across all cores. Larger inputs are returned without a shuffle."""
    return (
        repartition_in_blocks(lines_df, core_count(lines_df))
        if is_small(lines_df, share)
        else lines_df
    )


def task_count_for_files(files_df: DataFrame, size: int) -> int:
    """Return the number of tasks to use for whole files or archives totalling ``size`` bytes."""
    num_cores = core_count(files_df)
    return max(
        num_cores,
        min(size // COMPRESSED_BYTES_PER_TASK, _MAX_TASKS_PER_CORE * num_cores),
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Above ``limit`` rows, raise ValueError rather than truncate."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from SQL literals, so that it needs no Python workers and Spark knows its size."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    df = spark.sql(f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))")
    return df if rows else df.limit(0)


def table_from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from rows, inlining small inputs and materializing larger ones in the scratch directory."""
    if can_inline(rows):
        return inline_table(spark, rows, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = [[row[i] for row in rows] for i in range(len(arrow_schema))]
    return materialize(spark.createDataFrame(pa.table(columns, schema=arrow_schema)))
