"""Batch planning: select one delivery per supplier from the landing folder, ordered by supplier id."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from sparedock.functions.names import (
    ARCHIVE_SUFFIX,
    archive_stem,
    has_archive_suffix,
    is_logistics,
    is_safe_name,
)
from sparedock.functions.sql import is_in
from sparedock.functions.suppliers import get_owner_keys
from sparedock.operators.joins import filter_by_names
from sparedock.operators.ordering import first_per_key
from sparedock.runtime.sizing import table_from_rows


def select_supplier_sources(listing: DataFrame) -> DataFrame:
    """Return ``supplier_id``, ``kind`` and ``delivery`` per supplier from a listing of ``delivery`` and ``is_folder``.

    The id is the folder name, or the archive name without its suffix. Unsafe and logistics ids are dropped.
    An archive takes precedence over a folder with the same id, and remaining ties go to the name that sorts first.
    """
    candidates = listing.where(
        f"is_folder OR {has_archive_suffix('delivery')}"
    ).selectExpr(
        f"IF(is_folder, delivery, {archive_stem('delivery')}) AS supplier_id",
        "IF(is_folder, 'folder', 'archive') AS kind",
        "delivery",
    )
    is_valid_id = f"{is_safe_name('supplier_id')} AND supplier_id NOT IN ('.', '..') AND NOT {is_logistics('supplier_id')}"
    return first_per_key(
        candidates.where(is_valid_id),
        ["supplier_id"],
        ["kind <> 'archive'", "delivery"],
    )


class PlanEntry(NamedTuple):
    id: str
    kind: str
    path: str


@dataclass(frozen=True)
class SupplierPlan:
    """The selected sources, sorted lexicographically by supplier id, so ``10`` comes before ``9``."""

    entries: tuple[PlanEntry, ...]

    @classmethod
    def from_listing(cls, listing: DataFrame) -> SupplierPlan:
        rows = select_supplier_sources(listing).collect()
        return cls(
            tuple(
                sorted(
                    PlanEntry(row.supplier_id, row.kind, row.delivery) for row in rows
                )
            )
        )

    @property
    def ids(self) -> list[str]:
        return [entry.id for entry in self.entries]

    def deliveries(self, kind: str | None = None) -> list[str]:
        return [entry.path for entry in self.entries if kind in (None, entry.kind)]

    @cached_property
    def delivery_set(self) -> frozenset[str]:
        return frozenset(self.deliveries())

    def only(self, deliveries: Iterable[str]) -> SupplierPlan:
        selected_paths = set(deliveries)
        return SupplierPlan(
            tuple(entry for entry in self.entries if entry.path in selected_paths)
        )

    def leading(self, predicate: Callable[[PlanEntry], bool]) -> SupplierPlan:
        """Return the longest prefix of the plan whose entries satisfy the predicate."""
        return SupplierPlan(tuple(takewhile(predicate, self.entries)))

    def in_steps(self, chunk_size: int | None) -> list[SupplierPlan]:
        """Split the plan into chunks of ``chunk_size`` entries, or one chunk if unset. An empty plan has no chunks."""
        chunk_size = chunk_size or len(self.entries) or 1
        return [
            SupplierPlan(self.entries[start : start + chunk_size])
            for start in range(0, len(self.entries), chunk_size)
        ]

    def found_in(self, listing: DataFrame) -> SupplierPlan:
        """Keep the entries whose delivery is still in the listing with the same kind."""
        kind_by_delivery = dict(
            self.planned(listing)
            .selectExpr("delivery", "IF(is_folder, 'folder', 'archive')")
            .collect()
        )
        return SupplierPlan(
            tuple(
                entry
                for entry in self.entries
                if kind_by_delivery.get(entry.path) == entry.kind
            )
        )

    def planned(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose ``delivery`` is in the plan."""
        return filter_by_names(df, "delivery", self.deliveries())

    @property
    def supplier_of_delivery(self) -> str:
        """An expression that derives the supplier id from a planned row's ``delivery`` without a join."""
        return self.supplier_of("delivery")

    def supplier_of(self, delivery_col: str) -> str:
        """Build an expression that derives the supplier id from a column of planned deliveries.

        Only folders whose names end in the archive suffix need to be listed in the expression.
        """
        ambiguous_folders = [
            name
            for name in self.deliveries("folder")
            if name.lower().endswith(ARCHIVE_SUFFIX)
        ]
        is_archive = f"{has_archive_suffix(delivery_col)} AND NOT {is_in(delivery_col, ambiguous_folders)}"
        return f"IF({is_archive}, {archive_stem(delivery_col)}, {delivery_col})"

    def suppliers(self, spark: SparkSession) -> DataFrame:
        return table_from_rows(
            spark, [(supplier_id,) for supplier_id in self.ids], "supplier_id string"
        )

    def with_owning_ids(self, df: DataFrame) -> DataFrame:
        """Add ``first_id`` and ``last_id``: the first and last plan ids matching a row's ``owner``, or null if none do."""
        ids_by_owner: dict[str, list[str]] = {}
        for supplier_id in self.ids:
            for owner in get_owner_keys(supplier_id):
                ids_by_owner.setdefault(owner, []).append(supplier_id)
        id_bounds = [(owner, ids[0], ids[-1]) for owner, ids in ids_by_owner.items()]
        owners_df = table_from_rows(
            df.sparkSession, id_bounds, "owner string, first_id string, last_id string"
        )
        return df.join(broadcast(owners_df), "owner", "left")
