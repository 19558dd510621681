"""Backfills that update stored rows after a load. Only partitions containing affected rows are rewritten."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from sparedock.catalog import SUPPLIER_COLUMN, Table
from sparedock.functions.rows import key_text
from sparedock.functions.sql import literal, quoted, replace_columns_when
from sparedock.functions.suppliers import supplier_code
from sparedock.operators.ordering import aggregate
from sparedock.operators.search import with_search_columns
from sparedock.plans.merges import append_to_quarantine
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import materialize_with_metrics, work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.tables import PARTITION
from sparedock.sinks.target import Target, partition_of, spec_of


def make_searchable(
    target: Target, supplier_id: str, table_names: Sequence[str] | None = None
) -> Job:
    """Backfill one supplier's normalised part numbers and search tokens, in the given tables or all searchable ones.

    Keys are not rebuilt, and other suppliers' rows keep their values even if they are stale.
    """
    code = supplier_code(supplier_id)
    supplier_filter = f"{SUPPLIER_COLUMN} = {literal(code)}"
    tables = (
        target.catalog.only(*table_names)
        if table_names
        else [table for table in target.catalog if table.search]
    )
    with target.jobs.start(source="make_searchable", supplier=supplier_id) as job:
        version = target.open()

        def backfill_table(table: Table) -> None:
            def fill_search_columns(df: DataFrame) -> DataFrame:
                return with_search_columns(
                    _mark_updated(df, supplier_filter, job), table, supplier_filter
                )

            if version.has(spec_of(table)):
                version.rewrite(
                    spec_of(table), fill_search_columns, [partition_of(code)]
                )

        run_concurrently(
            target.spark, (partial(backfill_table, table) for table in tables)
        )
        version.publish()
        job.message = f"Filled the search columns of supplier {code}."
    return job


def trim_column(target: Target, table_name: str, column: str) -> Job:
    """Trim leading and trailing spaces from a string column for all suppliers. Other whitespace is preserved.

    Rows are never deduplicated. Resulting duplicate keys are reported in the quarantine table as ``equal_key``.
    """
    table = target.catalog[table_name]
    quoted_col = quoted(column)
    spec = spec_of(table)
    needs_trim = f"{quoted_col} <> trim({quoted_col})"
    with target.jobs.start(source="trim_column", column=column) as job, work_folder(
        target.spark
    ) as work_dir:

        def trim_values(df: DataFrame) -> DataFrame:
            select_exprs = replace_columns_when(
                df.columns, {column: f"trim({quoted_col})"}
            )
            return _mark_updated(df, needs_trim, job).selectExpr(*select_exprs)

        version = target.open()
        if (
            partitions := version.scan(spec)
            .where(needs_trim)
            .selectExpr(f"collect_set({PARTITION})")
            .first()[0]
        ):
            version.rewrite(spec, trim_values, partitions)
        if column in table.key:
            count_exprs = (
                "count(*) AS copies",
                f"count_if(_job_id = {job.id}) AS trimmed",
            )
            key_counts = aggregate(
                version.read(spec), list(map(quoted, table.key)), *count_exprs
            )
            duplicates_df = key_counts.where("copies > 1 AND trimmed > 0").selectExpr(
                f"{literal(table.name)} AS table_name",
                "'equal_key' AS kind",
                f"concat(copies, ' rows have the key ', {key_text(table)}) AS reason",
            )
            duplicates_df, metrics = materialize_with_metrics(
                duplicates_df, "count(*) AS keys", path=f"{work_dir}/equal-keys"
            )
            if metrics.get("keys"):
                append_to_quarantine(version, duplicates_df, job.id)
                job.report(
                    "warning",
                    f"Trimming made keys equal.\nKeys affected: {metrics['keys']}.",
                    table_name=table.name,
                )
        version.publish()
        job.message = f"Trimmed {table.name}.{column}."
    return job


def _mark_updated(df: DataFrame, condition: str, job: Job) -> DataFrame:
    audit_values = {"_job_id": str(job.id), "_run_no": "1", "_action": "'updated'"}
    return df.selectExpr(*replace_columns_when(df.columns, audit_values, condition))
