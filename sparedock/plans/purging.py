"""Purge suppliers' rows from the catalog tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from sparedock.catalog import SUPPLIER_COLUMN, Catalog, Table
from sparedock.functions.sql import literal, is_in, quoted
from sparedock.functions.suppliers import extract_supplier_code, supplier_code
from sparedock.operators.joins import union_all
from sparedock.operators.ordering import aggregate
from sparedock.runtime.parallel import run_concurrently
from sparedock.sinks.job_log import Job
from sparedock.sinks.store import TableVersion
from sparedock.sinks.tables import PARTITION, SHARED_PARTITION
from sparedock.sinks.target import Target, partition_of, spec_of

# Stored row counts by table name and supplier id.
OwnedRowCounts = dict[str, dict[str, int]]


class PurgeBlocked(RuntimeError):
    """Raised when a purge would delete rows that remaining rows still reference."""


def purge_supplier(target: Target, supplier_id: str) -> Job:
    """Delete a supplier's rows from every table. The job's ``purged`` entry holds the row counts by table."""
    with target.jobs.start(source="purge", supplier=supplier_id) as job:
        version = target.open()
        owned_counts = purge(version, target.catalog, [supplier_id])
        version.publish()
        purged_counts = {
            name: counts[supplier_id] for name, counts in owned_counts.items()
        }
        job.progress["purged"] = purged_counts
        job.message = f"Deleted {sum(purged_counts.values())} rows from {len(purged_counts)} tables."
    return job


def purge(
    version: TableVersion, catalog: Catalog, supplier_ids: Sequence[str]
) -> OwnedRowCounts:
    """Count and delete the suppliers' rows, without publishing the version."""
    owned_counts = count_owned_rows(version, catalog, supplier_ids)
    delete_owned_rows(version, catalog, supplier_ids, owned_counts)
    return owned_counts


def owned_rows(
    version: TableVersion, table: Table, supplier_ids: Sequence[str]
) -> DataFrame:
    """Return the suppliers' stored rows, reading only their partitions."""
    partitions = set(map(partition_of, _first_owner_by_code(table, supplier_ids)))
    return version.read(spec_of(table), partitions).where(
        _is_owned_expr(table, supplier_ids)
    )


def remaining_rows(
    version: TableVersion, table: Table, supplier_ids: Sequence[str]
) -> DataFrame:
    """Return the stored rows that remain after purging the suppliers. Their dedicated partitions are pruned."""
    partitions = set(map(partition_of, _first_owner_by_code(table, supplier_ids)))
    rows = version.scan(spec_of(table)).where(
        f"NOT {is_in(PARTITION, sorted(partitions - {SHARED_PARTITION}))}"
    )
    return (
        rows.where(f"NOT {_is_owned_expr(table, supplier_ids)}")
        if SHARED_PARTITION in partitions
        else rows
    )


def count_owned_rows(
    version: TableVersion, catalog: Catalog, supplier_ids: Sequence[str]
) -> OwnedRowCounts:
    """Count the suppliers' rows in all tables in one aggregation. Each row is attributed to the first matching id."""
    owners_by_table = {
        table.name: _first_owner_by_code(table, supplier_ids)
        for table in catalog
        if version.has(spec_of(table))
    }
    code_dfs = [
        owned_rows(version, table, supplier_ids).selectExpr(
            f"{literal(table.name)} AS name", f"{_supplier_code_expr(table)} AS code"
        )
        for table in catalog
        if owners_by_table.get(table.name)
    ]
    owned_counts = {}
    code_counts = (
        aggregate(union_all(code_dfs), ["name", "code"], "count(*)").collect()
        if code_dfs
        else ()
    )
    for name, code, row_count in sorted(code_counts):
        owned_counts.setdefault(name, {})[owners_by_table[name][code]] = row_count
    return owned_counts


def delete_owned_rows(
    version: TableVersion,
    catalog: Catalog,
    supplier_ids: Sequence[str],
    owned_counts: OwnedRowCounts,
) -> None:
    """Drop the partitions of suppliers that own rows. Only the partition shared by non-standard ids is rewritten."""
    check_references(version, catalog, supplier_ids)

    def delete_from_table(table: Table) -> None:
        owner_ids = [
            supplier_id
            for supplier_id in supplier_ids
            if supplier_id in owned_counts[table.name]
        ]
        partitions = set(map(partition_of, _first_owner_by_code(table, owner_ids)))
        keep_condition = f"NOT {_is_owned_expr(table, owner_ids)}"
        version.clear(spec_of(table), partitions - {SHARED_PARTITION})
        if SHARED_PARTITION in partitions:
            version.rewrite(
                spec_of(table), lambda df: df.where(keep_condition), [SHARED_PARTITION]
            )

    run_concurrently(
        version.store.spark,
        (partial(delete_from_table, catalog[name]) for name in owned_counts),
    )


def check_references(
    version: TableVersion, catalog: Catalog, supplier_ids: Sequence[str]
) -> None:
    """Raise PurgeBlocked if purging the suppliers would leave orphan rows."""
    for child in catalog:
        for parent_name, columns in child.parents.items():
            parent = catalog[parent_name] if parent_name in catalog else None
            if (
                parent is None
                or not _first_owner_by_code(parent, supplier_ids)
                or _shares_owner_with_parent(child, parent, columns)
            ):
                continue
            remaining_df = remaining_rows(version, child, supplier_ids)
            deleted_df = owned_rows(version, parent, supplier_ids)
            if not remaining_df.join(deleted_df, list(columns), "semi").isEmpty():
                raise PurgeBlocked(
                    f"Rows of {child.name} refer to rows of {parent.name} that would be deleted."
                )


def _shares_owner_with_parent(
    child: Table, parent: Table, columns: Sequence[str]
) -> bool:
    """Return whether the foreign key implies that child and parent have the same supplier, so no check is needed."""
    return (
        SUPPLIER_COLUMN in columns
        and child.supplier_column.is_number == parent.supplier_column.is_number
    )


def _is_owned_expr(table: Table, supplier_ids: Sequence[str]) -> str:
    """Build a SQL predicate for whether a stored row belongs to one of the suppliers. It never evaluates to null."""
    codes = _first_owner_by_code(table, supplier_ids)
    return (
        f"coalesce({is_in(_supplier_code_expr(table), codes)}, false)"
        if codes
        else "false"
    )


def _supplier_code_expr(table: Table) -> str:
    return extract_supplier_code(quoted(SUPPLIER_COLUMN), table.supplier_column)


def _first_owner_by_code(table: Table, supplier_ids: Sequence[str]) -> dict[str, str]:
    """Map each supplier code, as used in the table's supplier column, to the first id that resolves to it."""
    if table.supplier_column is None:
        return {}
    owners = {
        supplier_code(supplier_id, numeric=table.supplier_column.is_number): supplier_id
        for supplier_id in reversed(supplier_ids)
    }
    return {
        code: supplier_id for code, supplier_id in owners.items() if code is not None
    }
