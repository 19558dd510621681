"""Compact tables to keep reads fast: merge small writes, partition large ones and remove purged rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from sparedock.functions.sql import is_in
from sparedock.operators.ordering import aggregate
from sparedock.runtime.parallel import run_concurrently
from sparedock.sinks.job_log import Job
from sparedock.sinks.store import TableVersion
from sparedock.sinks.tables import PARTITION, WRITE, TableSpec
from sparedock.sinks.target import FETCHES, FILE_LOADS, QUARANTINE, Target, spec_of

# Writes with fewer than SMALL_WRITE_ROWS rows are merged once a table has more than MAX_SMALL_WRITES of them.
MAX_SMALL_WRITES = 16
SMALL_WRITE_ROWS = 2_000_000

# A write is rewritten once its fraction of live rows falls below this threshold.
MIN_LIVE_RATIO = 0.5


def compact_tables(target: Target) -> Job:
    """Move adopted files into supplier partitions, merge small writes and rewrite mostly purged ones.

    Table contents do not change. A write with no live rows is only removed from the table metadata.
    The job's ``copied`` metric holds the number of rewritten rows per table.
    """
    tables = [*map(spec_of, target.catalog), QUARANTINE, FILE_LOADS, FETCHES]
    with target.jobs.start(source="compact") as job:
        version = target.open()
        row_counts = run_concurrently(
            target.spark, (partial(_compact, version, table) for table in tables)
        )
        version.publish()
        job.progress["copied"] = {
            table.name: count for table, count in zip(tables, row_counts) if count
        }
        job.message = (
            f"Copied {sum(row_counts)} rows of {len(job.progress['copied'])} tables."
        )
    return job


def compact_small_writes(version: TableVersion, table: TableSpec) -> None:
    """Merge small writes so that a table's write count scales with its size, not with the number of batches."""
    if small_write_ids := _select_small_writes(version, table):
        _rewrite(version, table, small_write_ids)


def _compact(version: TableVersion, table: TableSpec) -> int:
    ids_to_rewrite = {""} if table.name in version.adopted else set()
    if writes := version.writes.get(table.name):
        # This reads no data columns unless a write is only partially live.
        live_counts = dict(
            aggregate(
                version.scan(table).where(f"{WRITE} <> ''"), [WRITE], "count(*)"
            ).collect()
        )
        writes[:] = [write for write in writes if write.id in live_counts]
        ids_to_rewrite |= {
            write.id
            for write in writes
            if live_counts[write.id] < MIN_LIVE_RATIO * write.rows
        }
    ids_to_rewrite |= _select_small_writes(version, table)
    return _rewrite(version, table, ids_to_rewrite) if ids_to_rewrite else 0


def _select_small_writes(version: TableVersion, table: TableSpec) -> set[str]:
    small_write_ids = [
        write.id
        for write in version.writes.get(table.name, ())
        if write.rows < SMALL_WRITE_ROWS
    ]
    return set(small_write_ids) if len(small_write_ids) > MAX_SMALL_WRITES else set()


def _rewrite(
    version: TableVersion, table: TableSpec, write_ids: Collection[str]
) -> int:
    """Replace the given writes with a single write of their live rows. An empty id denotes adopted files."""
    merged_write = version.store.write(
        table, version.scan(table).where(is_in(WRITE, write_ids)).drop(WRITE, PARTITION)
    )
    version.writes[table.name] = [
        write
        for write in version.writes.get(table.name, ())
        if write.id not in write_ids
    ]
    if "" in write_ids:
        del version.adopted[table.name]
    return version.add(table, merged_write).rows
