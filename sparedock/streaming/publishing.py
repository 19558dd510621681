"""Exactly-once writes to a table store from long-running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparedock.plans.compaction import compact_small_writes
from sparedock.runtime.files import Folder
from sparedock.runtime.scratch import materialize_with_metrics, work_folder
from sparedock.sinks.store import TableStore, TableVersion
from sparedock.sinks.tables import TableSpec


class CheckpointResetError(RuntimeError):
    """Raised when a stream's checkpoint differs from the one under which its earlier batches were published."""


def start_publishing(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    tables: Sequence[TableSpec],
    process_batch: Callable[[DataFrame, TableVersion], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``tables`` with ``process_batch`` for every micro-batch, and publish each change with its batch ID.

    Spark checkpoints the stream in the store's folder and may replay the last batch after a restart.
    The published batch ID shows whether that batch was already committed. If the checkpoint is lost, batch IDs
    restart and are no longer comparable, so the stream fails until ``forget_stream`` is called.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it stops after
    processing all available input.
    """
    marker_key = _commit_marker_key(name)
    checkpoint = Folder(store.spark, f"{store.root}/streams/{name}")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = store.open()
        query_id = checkpoint.read_json("metadata")["id"]
        last_commit = version.marks.get(marker_key, {"query": query_id, "batch": -1})
        if not isinstance(last_commit, dict) or last_commit["query"] != query_id:
            raise CheckpointResetError(
                f"The progress of {name!r} was reset. Call forget_stream to read all input anew."
            )
        if last_commit["batch"] < batch_id:
            process_batch(batch_df, version)
            for table in tables:
                compact_small_writes(version, table)
            version.publish(**{marker_key: {"query": query_id, "batch": batch_id}})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    return writer.foreachBatch(publish_batch).trigger(**trigger).start()


def forget_stream(store: TableStore, name: str) -> None:
    """Clear a stream's commit marker so it can restart after a checkpoint reset. Any remaining input is reprocessed."""
    version = store.open()
    version.marks.pop(_commit_marker_key(name), None)
    version.publish()


def merge_partial_aggregates(
    version: TableVersion,
    table: TableSpec,
    partial_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge partial aggregates into an aggregate table, rewriting only the affected partitions.

    The table holds all of the stream's state. Data may be arbitrarily late, so no watermark could safely evict
    a group, and a state store would grow without bound on the executors.
    """
    with work_folder(version.store.spark) as work_dir:
        aggregated_df, metrics = materialize_with_metrics(
            merge_fn(partial_df),
            f"{table.partitions} AS touched",
            path=f"{work_dir}/batch",
        )
        if metrics["touched"]:
            version.rewrite(
                table,
                lambda existing_df: merge_fn(existing_df.unionByName(aggregated_df)),
                metrics["touched"],
            )


def _commit_marker_key(name: str) -> str:
    return f"stream_{name}"
