"""Materialize intermediate tables in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from sparedock.runtime.files import Folder, glob_escaped

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OUTPUT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OUTPUT_WRITERS = 32

_SCAN_TASKS_PER_CORE = 4


def scratch_root(spark: SparkSession) -> str:
    """Return the session's ``spark.checkpoint.dir``, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="sparedock-")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the scratch directory."""
    return f"{scratch_root(spark)}/sparedock-{label}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory path. It is deleted on success and kept on failure to allow a restart."""
    folder = Folder(spark, scratch_path(spark, "work"))
    yield folder.path
    folder.file_system.delete(folder.location, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each action's shuffle files when it finishes instead of waiting for garbage collection.

    Intended for blocks whose actions write tables, so their shuffle output is never reused.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep one file open per partition in each write task, so that partitioned writes skip the sort."""
    return _override_conf(spark, _OUTPUT_WRITERS_CONF, str(_MAX_OUTPUT_WRITERS))


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Split scans into several tasks per core. At about one per core, a few extra tasks would double the runtime."""
    num_tasks = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return _override_conf(spark, "spark.sql.files.minPartitionNum", str(num_tasks))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def materialize(
    frame: DataFrame, path: str | None = None, *, partition_by: str | None = None
) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back, so that it is computed only once."""
    path = path or scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path, partitionBy=partition_by)
    return _read_back(frame, path)


def materialize_with_metrics(
    frame: DataFrame, *aggregates: str, path: str | None = None, **options: Any
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the named aggregates observed during the write."""
    path = path or scratch_path(frame.sparkSession, "table")
    metrics = write_with_metrics(frame, path, *aggregates, **options)
    return _read_back(frame, path), metrics


def write_with_metrics(
    frame: DataFrame,
    path: str,
    *aggregates: str,
    partition_by: str | None = None,
    **options: Any,
) -> dict[str, Any]:
    """Write a new Parquet table and return the named aggregates observed during the write."""
    observation = Observation()
    observed_df = frame.observe(observation, *map(expr, aggregates))
    observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get


def _read_back(frame: DataFrame, path: str) -> DataFrame:
    return frame.sparkSession.read.schema(frame.schema).parquet(glob_escaped(path))
