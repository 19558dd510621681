"""Versioned, partitioned Parquet tables with atomic multi-table commits.

Data files are stored in ``tables/<name>/_write=<id>/_partition=<value>/`` and are never modified or deleted. A job
writes new directories and then creates the next manifest, ``versions/N.json``, which lists each table's writes and
when each partition was last cleared. Reads turn the manifest into a filter on the two partition columns, so Spark's
partition pruning selects the directories to scan.

A *mixed* write stores a small number of rows in a single directory to avoid one tiny file per partition. It is
filtered row by row instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparedock.functions.sql import case_when, literal, map_lookup, is_in
from sparedock.operators.joins import union_all
from sparedock.runtime.files import Folder, glob_escaped
from sparedock.runtime.scratch import write_with_metrics
from sparedock.runtime.sizing import inline_table
from sparedock.sinks.tables import PARTITION, WRITE, TableSpec

_VERSION_FILE = "{}.json"
_MIXED_PREFIX = "mixed-"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has published a version since this job opened the tables."""


class Write(NamedTuple):
    """A directory of written rows.

    ``only`` is a SQL predicate that selects the visible rows. ``turn`` is the write's sequence number: clearing a
    partition hides its rows in all earlier writes.
    """

    id: str
    rows: int
    only: str = "true"
    turn: int = 0

    @property
    def is_mixed(self) -> bool:
        return self.id.startswith(_MIXED_PREFIX)


class TableStore:
    """The tables under one root directory. Supports a single writer; a concurrent writer fails on publish."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root)).qualified()
        self.versions = Folder(spark, f"{self.root}/versions")
        # Write directories are immutable, so cache scans to avoid listing their files on every read.
        self.scan = lru_cache(64)(self._scan)

    def open(self) -> TableVersion:
        """Return the latest published version of the tables."""
        if not (version_number := self.versions.last_number(_VERSION_FILE)):
            return TableVersion(self, 0, {}, {}, {}, {})
        manifest = self.versions.read_json(_VERSION_FILE.format(version_number))
        writes = {
            name: [Write(*write) for write in table_writes]
            for name, table_writes in manifest.pop("writes").items()
        }
        return TableVersion(self, version_number, writes, **manifest)

    def write(
        self,
        table: TableSpec,
        rows: DataFrame,
        *,
        mixed: bool = False,
        partition: str | None = None,
    ) -> Write:
        """Write rows for any number of partitions to a new directory, which is not visible until added to a version.

        Pass ``partition`` when all rows are known to belong to one partition, to skip the shuffle and sort.
        """
        prefix, table = (
            (_MIXED_PREFIX, replace(table, partition=None)) if mixed else ("", table)
        )
        write_id = prefix + uuid.uuid4().hex
        folder = Folder(
            self.spark, f"{self.root}/tables/{table.name}/{WRITE}={write_id}"
        )
        if partition is None:
            # Rebalance to get evenly sized files and to split skewed partitions across tasks.
            rebalanced_df = rows.selectExpr("*", table.placed).hint(
                "rebalance", *([PARTITION] if table.partition else [])
            )
            metrics = write_with_metrics(
                rebalanced_df, folder.path, "count(*) AS rows", partition_by=PARTITION
            )
        else:
            metrics = write_with_metrics(
                rows, f"{folder.path}/{PARTITION}={partition}", "count(*) AS rows"
            )
        if not (row_count := metrics.get("rows", 0)):
            folder.file_system.delete(folder.location, True)
        return Write(write_id, row_count)

    def _scan(self, table: TableSpec, write_ids: frozenset[str]) -> DataFrame:
        base_path = f"{self.root}/tables/{table.name}"
        reader = self.spark.read.schema(table.scanned).option("basePath", base_path)
        return reader.parquet(
            *(
                f"{glob_escaped(base_path)}/{WRITE}={write_id}"
                for write_id in sorted(write_ids)
            )
        )


@dataclass
class TableVersion:
    """A snapshot of the tables plus pending changes, which other readers cannot see until ``publish``.

    ``adopted`` lists external, unpartitioned Parquet paths. ``marks`` holds progress checkpoints for a restarted
    job or stream. Different tables may be modified from different threads.
    """

    store: TableStore
    number: int
    writes: dict[str, list[Write]]
    cleared: dict[str, dict[str, int]]
    adopted: dict[str, list[str]]
    marks: dict[str, Any]

    def has(self, table: TableSpec) -> bool:
        return bool(self.writes.get(table.name) or self.adopted.get(table.name))

    def scan(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or the given partitions, including the ``_write`` and ``_partition`` columns."""
        spark = self.store.spark
        cleared_seq_expr = map_lookup(self.cleared.get(table.name, {}), PARTITION, -1)
        dfs = []
        table_writes = self.writes.get(table.name, ())
        # Row-level predicates would prevent partition pruning, so scan filtered and mixed writes separately.
        for is_filtered, is_mixed in product((False, True), repeat=2):
            if writes := [
                write
                for write in table_writes
                if (write.only != "true", write.is_mixed) == (is_filtered, is_mixed)
            ]:
                write_seq_expr = case_when(
                    (
                        (f"{WRITE} = {literal(w.id)} AND {w.only}", str(w.turn))
                        for w in writes
                    ),
                    "NULL",
                )
                df = self.store.scan(table, frozenset(w.id for w in writes))
                with_partition_df = (
                    df.drop(PARTITION).selectExpr("*", table.placed) if is_mixed else df
                )
                dfs.append(
                    with_partition_df.where(f"{write_seq_expr} > {cleared_seq_expr}")
                )
        if paths := self.adopted.get(table.name):
            external_df = spark.read.schema(table.schema).parquet(
                *map(glob_escaped, paths)
            )
            dfs.append(
                external_df.selectExpr("*", f"'' AS {WRITE}", table.placed).where(
                    f"{cleared_seq_expr} < 0"
                )
            )
        df = union_all(dfs) if dfs else inline_table(spark, [], table.scanned)
        return (
            df if partitions is None else df.where(is_in(PARTITION, sorted(partitions)))
        )

    def read(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.scan(table, partitions).drop(WRITE, PARTITION)

    def add(self, table: TableSpec, write: Write) -> Write:
        if write.rows:
            self.writes.setdefault(table.name, []).append(
                write._replace(turn=self._turn(table) + 1)
            )
        return write

    def append(self, table: TableSpec, rows: DataFrame) -> Write:
        return self.add(table, self.store.write(table, rows))

    def clear(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> None:
        """Truncate a table, or the given partitions, as a metadata-only operation."""
        if partitions is None:
            for metadata in (self.writes, self.cleared, self.adopted):
                metadata.pop(table.name, None)
        elif self.has(table):
            self.cleared.setdefault(table.name, {}).update(
                dict.fromkeys(partitions, self._turn(table))
            )

    def rewrite(
        self,
        table: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str],
    ) -> Write:
        """Overwrite the given partitions with their transformed rows. Other partition directories are not read."""
        write = self.store.write(table, transform(self.read(table, partitions)))
        self.clear(table, partitions)
        return self.add(table, write)

    def publish(self, **marks: Any) -> None:
        self.marks.update(marks)
        manifest = {
            name: getattr(self, name)
            for name in ("writes", "cleared", "adopted", "marks")
        }
        try:
            self.store.versions.create_json(
                _VERSION_FILE.format(self.number + 1), manifest
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.store.root} has changed since version {self.number}."
            ) from error
        self.number += 1

    def _turn(self, table: TableSpec) -> int:
        return max(
            [
                0,
                *self.cleared.get(table.name, {}).values(),
                *(w.turn for w in self.writes.get(table.name, ())),
            ]
        )
