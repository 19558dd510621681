"""Dry-run reports for loads and purges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog
from sparedock.functions.names import FILE_ORDER
from sparedock.functions.text import is_blank
from sparedock.operators.file_outcomes import (
    NumberedFiles,
    first_file_per_key,
    first_file_per_supplier_key,
)
from sparedock.operators.fixed_width import match_forms
from sparedock.operators.integrity import union_stored_keys
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import FILE_KEY, parse_accepted_records, repeat_key
from sparedock.operators.staging import StagedLines
from sparedock.operators.supplier_plan import SupplierPlan
from sparedock.runtime.scratch import materialize
from sparedock.runtime.sizing import inline_table
from sparedock.sources.records import filter_data_files


def reconcile_record_counts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the ``accepted``, ``rejected`` and ``repeated`` records in each known fixed-width file."""
    file_cols = [*FILE_KEY, "table_name"]
    count_inputs = match_forms(
        filter_data_files(lines, catalog.names), catalog
    ).selectExpr(
        *file_cols,
        f"NOT {is_blank('line')} AS is_record",
        "reject IS NOT NULL AS is_reject",
        "0L AS repeats",
    )
    if dedup_catalog := Catalog(table for table in catalog if table.repeat_key):
        rows = parse_accepted_records(lines, dedup_catalog)
        duplicate_counts = aggregate(
            rows, [*file_cols, repeat_key(dedup_catalog)], "count(*) - 1 AS repeats"
        )
        count_inputs = count_inputs.unionByName(
            duplicate_counts.selectExpr(*file_cols, "repeats"), allowMissingColumns=True
        )
    return aggregate(
        count_inputs,
        file_cols,
        "count_if(is_record) AS record_count",
        "count_if(is_record AND NOT is_reject) - sum(repeats) AS accepted",
        "count_if(is_record AND is_reject) AS rejected",
        "sum(repeats) AS repeated",
    )


def compute_refresh_totals(
    lines: DataFrame, plan: SupplierPlan, catalog: Catalog
) -> DataFrame:
    """Count the rows a truncate-and-load batch would load per ``file``, ``table`` and ``supplier``, and in ``total``."""
    staged = StagedLines.keys_of(plan.planned(lines), catalog)
    supplier_expr = plan.supplier_of_delivery
    numbered = NumberedFiles.of(staged, (supplier_expr, *FILE_ORDER))
    files = numbered.outcomes(
        first_file_per_key(numbered.number(staged.lines()))
    ).where("outcome <> 'unknown_table'")
    scope_cols = ["scope", "supplier_id", "table_name", "file_path"]
    rollup_levels = (
        "'file', supplier, table_name, file_path, 'table', supplier, table_name, '', "
        "'supplier', supplier, '', '', 'total', '', '', ''"
    )
    scoped = files.selectExpr("*", f"{supplier_expr} AS supplier").selectExpr(
        f"stack(4, {rollup_levels}) AS ({', '.join(scope_cols)})", "rows_added"
    )
    default_rows = [
        ("total", "", "", "", 0),
        *(("supplier", supplier_id, "", "", 0) for supplier_id in plan.ids),
    ]
    zero_counts = inline_table(
        lines.sparkSession,
        default_rows,
        ", ".join([*(f"{c} string" for c in scope_cols), "rows_added bigint"]),
    )
    return aggregate(
        scoped.unionByName(zero_counts), scope_cols, "sum(rows_added) AS rows_loaded"
    )


def run_preflight_checks(
    lines: DataFrame,
    plan: SupplierPlan,
    stored: Mapping[str, DataFrame],
    catalog: Catalog,
) -> DataFrame:
    """Find the first bad file at which a fail-fast reload would abort, for each supplier independently.

    The ``verdict`` is ``ok``, ``fails`` or ``no_files``, and ``rows_before`` counts the rows loaded up to that point.
    """
    staged = StagedLines.keys_of(plan.planned(lines), catalog)
    supplier_expr = plan.supplier_of_delivery
    numbered = NumberedFiles.of(staged)
    stored_keys = union_stored_keys(stored, catalog)
    outcomes = numbered.outcomes(
        first_file_per_supplier_key(
            numbered.number(staged.lines()), stored_keys, supplier_expr
        )
    )
    files = materialize(
        outcomes.where("outcome <> 'unknown_table'").selectExpr(
            f"{supplier_expr} AS supplier_id",
            f"struct({', '.join(FILE_ORDER)}) AS place",
            "outcome",
            "rows_added",
        )
    )
    # Safe to broadcast: there is at most one row per supplier, and the plan size has already been checked.
    first_failures = aggregate(
        files.where("outcome <> 'loaded'"), ["supplier_id"], "min(place) AS stop"
    )
    progress = aggregate(
        files.join(first_failures.hint("broadcast"), "supplier_id", "left"),
        ["supplier_id", "stop.file_path AS first_bad_file"],
        "sum(IF(stop IS NULL OR place < stop, rows_added, 0)) AS loaded",
    )
    return (
        plan.suppliers(lines.sparkSession)
        .join(progress, "supplier_id", "left")
        .selectExpr(
            "supplier_id",
            "CASE WHEN loaded IS NULL THEN 'no_files' WHEN first_bad_file IS NULL THEN 'ok' ELSE 'fails' END AS verdict",
            "first_bad_file",
            "coalesce(loaded, 0) AS rows_before",
        )
    )


def compute_purge_totals(
    stored: Mapping[str, DataFrame], plan: SupplierPlan, catalog: Catalog
) -> DataFrame:
    """Count the stored rows that each supplier's purge in a batch would delete, per table and in ``total``."""
    owner_counts = aggregate(
        union_stored_keys(stored, catalog), ["table_name", "owner"], "count(*) AS rows"
    )
    # A supplier id maps to one owner per table, so each row here represents one table affected by that id.
    deleted_counts = (
        plan.with_owning_ids(owner_counts)
        .where("first_id IS NOT NULL")
        .selectExpr(
            "first_id AS supplier_id",
            "explode(array(table_name, 'total')) AS table_name",
            "rows",
        )
    )
    zero_counts = plan.suppliers(owner_counts.sparkSession).selectExpr(
        "supplier_id", "'total' AS table_name", "0L AS rows"
    )
    agg_exprs = (
        "sum(rows) AS rows_deleted",
        "CAST(count_if(rows > 0) AS int) AS tables_touched",
    )
    return aggregate(
        deleted_counts.unionByName(zero_counts),
        ["supplier_id", "table_name"],
        *agg_exprs,
    )
