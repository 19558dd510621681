"""Replay the valid rows of rejected files from the quarantine, without re-reading any delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.rows import columns_as_text, row_key_expr
from sparedock.functions.sql import case_when, literal, is_in
from sparedock.operators.file_outcomes import KEY_COLUMNS
from sparedock.operators.joins import skew_safe_join, union_all, prefilter_by_keys
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import LINE_KEY, row_key
from sparedock.operators.slots import (
    slot_names,
    case_by_table,
    with_codegen_barrier,
    slot_for_column,
    slots_as_text,
)
from sparedock.plans.loading import LoadOptions
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import small_scan_partitions, materialize, work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.store import TableVersion
from sparedock.sinks.target import (
    HELD_REASON,
    QUARANTINE,
    Target,
    parse_held_rows,
    spec_of,
)

# Sort key that reproduces the original load order.
_REPLAY_ORDER = "struct(job_id, run_no, file_no, line_no)"


def replay_quarantine(
    target: Target, job_id: int | None = None, *, options: LoadOptions = LoadOptions()
) -> tuple[Job, DataFrame]:
    """Replay the rows of rejected files individually, in load order, for one job or for all jobs.

    Returns the job and a report with each row's ``action``. A valid row is ``inserted`` unless its key
    already exists at that point, in which case it is a ``duplicate`` (same values) or a ``conflict`` (different values).
    Existing rows are never updated, and foreign keys are not checked. Only ``invalid`` and conflicting rows stay in
    the quarantine, so a second replay inserts nothing.
    """
    catalog = target.catalog
    entry_filter = f"file_no IS NOT NULL AND {is_in('table_name', catalog.names)}"
    held_filter = f"{entry_filter} AND kind = {literal(HELD_REASON)}"
    with target.jobs.start(source="replay", replayed_job=job_id) as job, work_folder(
        target.spark
    ) as work_dir:
        version = target.open()
        entries_df = version.read(
            QUARANTINE, None if job_id is None else [f"{job_id:d}"]
        ).where(entry_filter)
        held_df = entries_df.where(held_filter)
        held_count, table_names, partitions = held_df.selectExpr(
            "count(*)", "collect_set(table_name)", QUARANTINE.partitions
        ).first()
        # Avoid reading tables that have no rows to replay.
        catalog = catalog.only(*sorted(table_names)) if table_names else catalog
        with small_scan_partitions(target.spark):
            actions_df = materialize(
                _assign_actions(held_df, held_count, version, catalog, work_dir)
            )
        action_counts = aggregate(
            actions_df, ["table_name", "action"], "count(*)"
        ).collect()
        inserted_counts = {
            name: row_count
            for name, action, row_count in sorted(action_counts)
            if action == "inserted"
        }

        def insert_rows(table: Table) -> None:
            rows = actions_df.where(
                f"table_name = {literal(table.name)} AND action = 'inserted'"
            )
            version.append(
                spec_of(table),
                options.typed(parse_held_rows(rows, Catalog([table])), table, job),
            )

        def remove_resolved_entries() -> None:
            conflicts_df = actions_df.where("action = 'conflict'").select(
                *entries_df.columns
            )
            version.rewrite(
                QUARANTINE,
                lambda df: df.where(f"NOT ({held_filter})").unionByName(conflicts_df),
                partitions,
            )

        if any(action != "conflict" for _, action, _ in action_counts):
            run_concurrently(
                target.spark,
                [
                    remove_resolved_entries,
                    *(partial(insert_rows, catalog[name]) for name in inserted_counts),
                ],
            )
            version.publish()
        job.progress.update(
            tables=inserted_counts, total_rows=sum(inserted_counts.values())
        )
        job.message = f"Inserted {sum(inserted_counts.values())} rows from the quarantine into {len(inserted_counts)} tables."

    invalid_df = entries_df.where("kind = 'invalid'").selectExpr(
        *LINE_KEY, "table_name", "'invalid' AS action"
    )
    parsed_df = parse_held_rows(actions_df, catalog).select(
        *LINE_KEY, "table_name", "action", *slot_names(catalog)
    )
    valid_df = with_codegen_barrier(parsed_df, catalog).selectExpr(
        *invalid_df.columns, f"{slots_as_text(catalog)} AS row_text"
    )
    return job, valid_df.unionByName(invalid_df, allowMissingColumns=True)


def _assign_actions(
    held_df: DataFrame, count: int, version: TableVersion, catalog: Catalog, work: str
) -> DataFrame:
    """Label each quarantined row as ``inserted``, ``duplicate`` or ``conflict``.

    Stored rows have a null ``turn`` and sort first, so one aggregation finds the first row of every key.
    The slot columns are dropped before the join, since ``cells`` holds the same values.
    """
    values_expr = case_by_table(
        catalog,
        lambda t: _string_array_expr(
            [slot_for_column(t, name) for name in _comparison_columns(t)]
        ),
        _string_array_expr([]),
    )
    rows = parse_held_rows(held_df, catalog)
    for column_expr in (f"{row_key(catalog)} AS row_key", f"{values_expr} AS compared"):
        rows = with_codegen_barrier(rows, catalog).selectExpr("*", column_expr)
    rows = materialize(
        rows.selectExpr(*held_df.columns, "row_key", "compared"), f"{work}/held"
    )
    rows = rows.selectExpr("*", f"{_REPLAY_ORDER} AS turn")
    candidates_df = rows.where("row_key IS NOT NULL").selectExpr(
        *KEY_COLUMNS, "turn", "compared"
    )
    stored_dfs = [
        version.read(spec_of(table)).selectExpr(
            f"{row_key_expr(columns_as_text(table, table.key))} AS row_key",
            f"{literal(table.name)} AS table_name",
            f"{_string_array_expr(columns_as_text(table, _comparison_columns(table)))} AS compared",
        )
        for table in catalog
        if table.key and version.has(spec_of(table))
    ]
    if stored_dfs:
        candidates_df = candidates_df.unionByName(
            prefilter_by_keys(union_all(stored_dfs), candidates_df, count, work),
            allowMissingColumns=True,
        )
    first_per_key_df = aggregate(
        candidates_df, KEY_COLUMNS, "min(struct(turn, compared)) AS winner"
    )
    cases = [
        ("turn = winner.turn", "'inserted'"),
        ("compared = winner.compared", "'duplicate'"),
    ]
    action_expr = case_when(cases, "'conflict'")
    keyed_df = skew_safe_join(rows, first_per_key_df, KEY_COLUMNS).selectExpr(
        *held_df.columns, f"{action_expr} AS action"
    )
    return keyed_df.unionByName(
        rows.where("row_key IS NULL").selectExpr(
            *held_df.columns, "'inserted' AS action"
        )
    )


def _comparison_columns(table: Table) -> list[str]:
    """Return the non-key columns to compare, excluding the normalised number, which may have been backfilled."""
    return [
        name
        for name in table.loaded_names
        if name not in (*table.key, table.search and table.search.normal)
    ]


def _string_array_expr(texts: list[str]) -> str:
    return f"CAST(array({', '.join(texts)}) AS array<string>)"
