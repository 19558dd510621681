"""Look up the stored keys to compare a delivery against, without shuffling all stored keys."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sparedock.catalog import SUPPLIER_COLUMN, Table
from sparedock.functions.sql import literal, is_in, case_by_value
from sparedock.operators.joins import can_prefilter, union_all, prefilter_by_keys
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import select_stored_keys
from sparedock.operators.slots import column_value_expr
from sparedock.operators.staging import StagedLines
from sparedock.plans.purging import remaining_rows
from sparedock.runtime.sizing import collect_bounded, input_bytes
from sparedock.sinks.store import TableVersion
from sparedock.sinks.tables import PARTITION
from sparedock.sinks.target import spec_of

# A main supplier accounts for more than 1/N of a delivery's rows, so there are always fewer than N of them.
MAX_MAIN_SUPPLIERS = 128


@dataclass(frozen=True)
class StoredKeys:
    """The keys that remain in a table version after a purge. Empty if there is no version."""

    version: TableVersion | None
    staged: StagedLines
    work: str
    purge: Sequence[str] = ()

    def rivals_of(
        self, lines: DataFrame, columns: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame | None:
        """Return ``table_name`` and ``row_key`` for a superset of the stored rows whose keys match ``lines``.

        Returns None if none of the searched tables is stored. ``columns`` maps each table to search to the
        columns to compare, and defaults to every table's primary key. If those include the supplier column,
        only the partitions of the suppliers in ``lines`` are read.

        A delivery may have too many keys to prefilter by. In that case, all stored keys that contain a main
        supplier's code are kept, and the rest are filtered by the few delivered keys that contain no such code.
        The split depends only on the key text, so it is correct regardless of a stored row's supplier column.
        """
        catalog = self.staged.catalog
        columns = columns or {table.name: table.key for table in catalog}
        stored = {
            name: remaining_rows(self.version, catalog[name], self.purge)
            for name, key_columns in columns.items()
            if key_columns and self.version and self.version.has(spec_of(catalog[name]))
        }
        if not stored:
            return None
        prunable_tables = [name for name in stored if SUPPLIER_COLUMN in columns[name]]
        if sum(input_bytes(stored[name]) for name in prunable_tables) > input_bytes(
            lines
        ):
            suppliers = lines.selectExpr(
                f"{column_value_expr(catalog, SUPPLIER_COLUMN)} AS {SUPPLIER_COLUMN}"
            )
            partitions = suppliers.selectExpr(
                *(spec_of(catalog[name]).partitions for name in prunable_tables)
            ).first()
            stored |= {
                name: stored[name].where(is_in(PARTITION, values))
                for name, values in zip(prunable_tables, partitions)
            }
        keys = union_all(
            select_stored_keys(catalog[name], rows, columns[name])
            for name, rows in stored.items()
        ).drop("owner")
        if can_prefilter(self.staged.rows) or input_bytes(keys) <= input_bytes(lines):
            return prefilter_by_keys(keys, lines, self.staged.rows, self.work)

        keyed_lines = lines.where(
            f"row_key IS NOT NULL AND NOT {is_in('table_name', sorted(columns.keys() - stored))}"
        )
        supplier_exprs = {
            name: _supplier_key_part(catalog[name], columns[name]) for name in stored
        }
        pattern = "|".join(map(re.escape, self._main_suppliers(keyed_lines)))
        is_main = (
            f"({case_by_value('table_name', supplier_exprs, 'row_key')} RLIKE {literal(pattern)})"
            if pattern
            else "false"
        )
        other_lines = keyed_lines.where(f"NOT {is_main}")
        other_keys = prefilter_by_keys(
            keys.where(f"NOT {is_main}"), other_lines, other_lines.count(), self.work
        )
        return keys.where(is_main).unionByName(other_keys)

    def _main_suppliers(self, lines: DataFrame) -> list[str]:
        counts = aggregate(
            lines,
            [f"{column_value_expr(self.staged.catalog, SUPPLIER_COLUMN)} AS code"],
            "count(*) AS rows",
        )
        main_suppliers = counts.where(
            f"rows * {MAX_MAIN_SUPPLIERS} > {self.staged.rows} AND trim(code) <> ''"
        )
        return sorted(
            row.code
            for row in collect_bounded(
                main_suppliers, MAX_MAIN_SUPPLIERS, "main suppliers"
            )
        )


def _supplier_key_part(table: Table, key_columns: Sequence[str]) -> str | None:
    """Return SQL for the substring of a derived ``row_key`` that covers the supplier in all line forms, else None."""
    derived_key = table.derived_key
    if (
        derived_key is None
        or tuple(key_columns) != (derived_key.column,)
        or SUPPLIER_COLUMN not in derived_key.parts
    ):
        return None
    if not (
        spans := [
            derived_key.span(SUPPLIER_COLUMN, form)
            for form in table.forms
            if derived_key.fits(form)
        ]
    ):
        return None
    starts, stops = zip(*spans)
    return f"substring(row_key, {min(starts) + 1}, {max(stops) - min(starts)})"
