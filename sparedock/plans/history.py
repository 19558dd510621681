"""Version history of a table's rows with validity periods (SCD Type 2).

A reload replaces a supplier's rows, so this is the only place where earlier prices are retained.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sparedock.catalog import Table
from sparedock.functions.names import LOAD_ORDER
from sparedock.functions.sql import quoted
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import to_typed_rows
from sparedock.sinks.job_log import Job
from sparedock.sinks.tables import TableSpec
from sparedock.sinks.target import Target


def build_version_history(
    rows: DataFrame, key_columns: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per version of each key: ``version_no`` (from 1), the values, ``valid_from`` and ``valid_to``.

    A new version starts when the tracked values differ from the previously received ones. Rows with the
    same key and ``received_at`` are first deduplicated to the last one in load order, so the window
    ordering has no ties.
    """
    keys = list(map(quoted, key_columns))
    values_expr = f"struct({', '.join(map(quoted, tracked_columns))})"
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY received_at)"
    states_df = aggregate(
        rows,
        [*keys, "received_at"],
        f"max_by({values_expr}, struct({', '.join(LOAD_ORDER)})) AS _state",
    )
    changes_df = states_df.selectExpr(
        "*", f"_state <=> lag(_state) {window} AS _same"
    ).where("NOT _same")
    return changes_df.selectExpr(
        *keys,
        f"CAST(row_number() {window} AS bigint) AS version_no",
        "_state.*",
        "received_at AS valid_from",
        f"lead(received_at) {window} AS valid_to",
    )


def build_history(
    target: Target,
    table_name: str,
    lines: DataFrame,
    tracked_columns: Sequence[str] | None = None,
) -> Job:
    """Rebuild a table's history from the valid rows in ``lines``.

    ``lines`` must contain all lines delivered for the table so far, with their ``received_at``.
    By default every delivered column is tracked. Untracked columns are null in the history.
    """
    table = target.catalog[table_name]
    if not table.key:
        raise ValueError(f"{table.name} has no primary key to follow its rows by.")
    tracked_columns = tracked_columns or [
        column.name for column in table.delivered if column.name not in table.key
    ]
    with target.jobs.start(source="history", table=table.name) as job:
        version = target.open()
        spec = _history_table_spec(table)
        version.clear(spec)
        write_result = version.append(
            spec,
            build_version_history(
                to_typed_rows(lines, table), table.key, tracked_columns
            ),
        )
        version.publish()
        job.progress["versions"] = write_result.rows
        job.message = f"Wrote {write_result.rows} versions of the rows of {table.name}."
    return job


def read_history(
    target: Target, table_name: str, as_of: datetime | None = None
) -> DataFrame:
    """Return a table's full history, or only the version of each key that was valid at ``as_of``."""
    history_df = target.open().read(_history_table_spec(target.catalog[table_name]))
    if as_of is None:
        return history_df
    return history_df.where(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )


def _history_table_spec(table: Table) -> TableSpec:
    columns_ddl = ", ".join(
        f"{quoted(column.name)} {column.spark_type}" for column in table.loaded
    )
    return TableSpec(
        f"{table.name}_history",
        f"{columns_ddl}, version_no bigint, valid_from timestamp, valid_to timestamp",
    )
