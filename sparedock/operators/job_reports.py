"""Reports over a log of partial job updates, such as ``JobLog.updates``.

Each column of a job's state comes from the update with the highest ``seq`` that sets it. This is a
max aggregation, so duplicate and late updates are harmless and states can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.functions.names import is_logistics
from sparedock.functions.sql import pushdown_barrier, literal
from sparedock.operators.ordering import aggregate, with_previous_value
from sparedock.runtime.scratch import materialize
from sparedock.sinks.job_log import BATCH_KIND

# Maps each state field to (data type, condition under which an update sets it, value expression).
_STATE_FIELDS = {
    "status": ("string", "status <> ''", "status"),
    "dry_run": ("boolean", "dry_run IS NOT NULL", "dry_run"),
    "message": ("string", "message IS NOT NULL", "message"),
    "progress": ("string", "progress IS NOT NULL", "progress"),
    "error_count": ("int", "errors IS NOT NULL", "size(errors)"),
    "finished_at": (
        "timestamp",
        "finished IS NOT NULL",
        "IF(finished, updated_at, NULL)",
    ),
}

MERGEABLE_SCHEMA = ", ".join(
    [
        "job_id bigint, last_seq bigint, started_at struct<seq bigint, value timestamp>",
        *(
            f"{name} struct<seq bigint, value {data_type}>"
            for name, (data_type, _, _) in _STATE_FIELDS.items()
        ),
    ]
)


def to_mergeable_states(updates: DataFrame) -> DataFrame:
    """Convert each update to a partial state in which every value is paired with its ``seq``."""
    return updates.selectExpr(
        "job_id",
        "seq AS last_seq",
        "struct(seq, updated_at AS value) AS started_at",
        *(
            f"IF({is_set}, struct(seq, {value} AS value), NULL) AS {name}"
            for name, (_, is_set, value) in _STATE_FIELDS.items()
        ),
    )


def merge_states(states: DataFrame) -> DataFrame:
    latest_exprs = (f"max({name}) AS {name}" for name in ("last_seq", *_STATE_FIELDS))
    return aggregate(states, ["job_id"], "min(started_at) AS started_at", *latest_exprs)


def finalize_states(merged: DataFrame) -> DataFrame:
    """Unwrap merged states into plain values, dropping each field's ``seq``."""
    fields = ("started_at", "finished_at", "status", "dry_run", "message", "progress")
    return merged.selectExpr(
        "job_id",
        "last_seq",
        *(f"{n}.value AS {n}" for n in fields),
        "coalesce(error_count.value, 0) AS error_count",
    )


def job_states(updates: DataFrame) -> DataFrame:
    """Return the current state of every job. A restart clears ``finished_at``."""
    return finalize_states(merge_states(to_mergeable_states(updates)))


def get_latest_jobs(
    updates: DataFrame, limit: int = 50, job_id: int | None = None
) -> DataFrame:
    """Return the states of the jobs with the highest ids, or of one job. Updates are filtered before merging."""
    if job_id is not None:
        selected_updates = updates.where(f"job_id = {int(job_id)}")
    else:
        latest_ids = (
            updates.selectExpr("job_id")
            .distinct()
            .orderBy("job_id", ascending=False)
            .limit(limit)
        )
        selected_updates = updates.join(latest_ids, "job_id", "semi")
    return (
        job_states(selected_updates)
        .drop("last_seq", "progress")
        .orderBy("job_id", ascending=False)
        .limit(limit)
    )


def summarize_errors(updates: DataFrame) -> DataFrame:
    """Aggregate each job's latest errors by level, table and the first line of the message."""
    jobs = aggregate(
        updates,
        ["job_id"],
        "max_by(errors, IF(errors IS NOT NULL, seq, NULL)) AS errors",
        "max_by(status, IF(status <> '', seq, NULL)) AS status",
    )
    first_line = f"substring_index(coalesce(e.message, ''), {literal(chr(10))}, 1)"
    error_key = f"coalesce(e.level, 'error') AS level, coalesce(e.table_name, '') AS table_name, {first_line} AS headline"
    distinct_errors = (
        f"array_distinct(transform(array_compact(errors), e -> struct({error_key})))"
    )
    return aggregate(
        jobs.selectExpr("job_id", "status", f"inline({distinct_errors})"),
        ["level", "table_name", "headline"],
        "count(*) AS job_count",
        "count_if(status = 'completed') AS completed_jobs",
        "max(job_id) AS last_job_id",
    )


def _variant_get(variant: str, path: str, data_type: str) -> str:
    return f"try_variant_get({variant}, '${path}', '{data_type}')"


def _supplier_batch_states(updates: DataFrame) -> DataFrame:
    """Return ``job_id``, ``status`` and the parsed progress JSON (``saved``) for each supplier batch."""
    # Wrap the JSON in an array so that trailing text is a parse error; the parser would otherwise ignore it.
    progress_expr = _variant_get(
        "try_parse_json(concat('[', progress, ']'))", "", "array<variant>"
    )
    parsed = job_states(updates).selectExpr(
        "job_id", "status", pushdown_barrier(parsed=progress_expr)
    )
    jobs = parsed.where("size(parsed) = 1").selectExpr(
        "job_id", "status", "get(parsed, 0) AS saved"
    )
    return jobs.where(
        f"{_variant_get('saved', '.kind', 'string')} = {literal(BATCH_KIND)}"
    )


def get_pending_suppliers(updates: DataFrame) -> DataFrame:
    """List the suppliers each unfinished batch must load on restart, and whether to truncate or purge first."""
    plans = (
        _supplier_batch_states(updates)
        .where("NOT status <=> 'completed'")
        .selectExpr(
            "job_id",
            f"{_variant_get('saved', '.supplier_plan', 'array<variant>')} AS plan",
            "coalesce(size(plan) > 0, false) AS has_plan",
            f"IF(has_plan, plan, {_variant_get('saved', '.suppliers', 'array<variant>')}) AS entries",
            f"coalesce({_variant_get('saved', '.index', 'bigint')}, 0) AS done",
            f"coalesce({_variant_get('saved', '.truncate_first', 'boolean')}, false) AS empty_first",
            f"coalesce({_variant_get('saved', '.truncated_at_start', 'boolean')}, false) AS emptied",
        )
    )
    supplier_id = f"IF(has_plan, {_variant_get('e', '.id', 'string')}, {_variant_get('e', '', 'string')})"
    step = f"struct({supplier_id} AS id, coalesce({_variant_get('e', '.kind', 'string')}, 'folder') AS kind)"
    pending_steps = f"filter(transform(entries, e -> {step}), (s, i) -> i >= done AND NOT {is_logistics('s.id')})"
    return plans.selectExpr(
        "job_id", "empty_first", "emptied", f"posexplode({pending_steps}) AS (i, step)"
    ).selectExpr(
        "job_id",
        "i + 1 AS step_no",
        "step.id AS supplier_id",
        "step.kind",
        "i = 0 AND empty_first AND NOT emptied AS truncate_now",
        "NOT empty_first OR (i = 0 AND emptied) AS purge_first",
    )


def compute_volume_changes(updates: DataFrame) -> DataFrame:
    """Compare each supplier's loaded row count with its previous batch; ``shrunk`` flags a drop of more than half."""
    supplier_entries = _supplier_batch_states(updates).selectExpr(
        "job_id",
        f"explode({_variant_get('saved', '.by_supplier', 'map<string, variant>')}) AS (supplier_id, entry)",
    )
    row_counts = supplier_entries.where(
        f"schema_of_variant({_variant_get('entry', '.rows', 'variant')}) = 'BIGINT'"
    ).selectExpr(
        "job_id",
        "supplier_id",
        f"{_variant_get('entry', '.rows', 'bigint')} AS rows_loaded",
    )
    return with_previous_value(
        materialize(row_counts), "supplier_id", "job_id", "rows_loaded"
    ).selectExpr(
        *row_counts.columns,
        "previous AS previous_rows",
        "coalesce(2 * CAST(rows_loaded AS decimal(20)) < previous, false) AS shrunk",
    )
