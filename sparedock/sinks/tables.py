"""Schema and partitioning of stored tables."""

from __future__ import annotations

from dataclasses import dataclass

# The two partition columns: the ID of the write that added the row, and the row's logical partition.
WRITE, PARTITION = "_write", "_partition"

SHARED_PARTITION = "other"


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and partitioning of a stored table.

    ``partition`` is a SQL expression with bounded cardinality. Rows for which it is null go to ``SHARED_PARTITION``.
    """

    name: str
    schema: str
    partition: str | None = None

    @property
    def partition_text(self) -> str:
        return f"coalesce(CAST({self.partition or 'NULL'} AS string), '{SHARED_PARTITION}')"

    @property
    def placed(self) -> str:
        """The select expression that computes the ``_partition`` column."""
        return f"{self.partition_text} AS {PARTITION}"

    @property
    def partitions(self) -> str:
        """The aggregate expression that collects the distinct partition values."""
        return f"collect_set({self.partition_text})"

    @property
    def scanned(self) -> str:
        return f"{self.schema}, {WRITE} string, {PARTITION} string"
