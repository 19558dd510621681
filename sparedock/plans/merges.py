"""Row-level inserts and upserts for one table. Unlike loads, these quarantine bad lines, never whole files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.names import RECENCY_ORDER
from sparedock.functions.sql import literal, replace_columns_when
from sparedock.operators.file_outcomes import NumberedFiles, first_file_per_key
from sparedock.operators.merging import (
    select_new_rows,
    find_duplicate_new_keys,
    upsert_rows,
    drop_known_rows,
)
from sparedock.operators.ordering import aggregate, last_per_key
from sparedock.operators.rows import LINE_KEY
from sparedock.operators.slots import typed_columns
from sparedock.operators.staging import StagedLines
from sparedock.plans.loading import LoadOptions
from sparedock.plans.stored_keys import StoredKeys
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import work_folder
from sparedock.runtime.sizing import repartition_if_small
from sparedock.sinks.job_log import Job
from sparedock.sinks.store import TableVersion
from sparedock.sinks.tables import PARTITION, WRITE
from sparedock.sinks.target import (
    QUARANTINE,
    Target,
    lineage_exprs,
    spec_of,
    with_job_id,
)
from sparedock.sources.records import filter_data_files


def stage_table(
    lines: DataFrame, table: Table, options: LoadOptions, work_dir: str
) -> StagedLines:
    """Stage the lines of one table in a work directory."""
    catalog = options.adapt(Catalog([table]))
    table_lines = repartition_if_small(
        filter_data_files(lines, [table.name]).drop("table_name")
    )
    return StagedLines.write(options.classify(table_lines, catalog), catalog, work_dir)


def append_rows(
    version: TableVersion, table: Table, rows: DataFrame, job_id: int | None
) -> int:
    """Append staged rows to their table and return the number of rows written."""
    return version.append(
        spec_of(table), rows.selectExpr(*typed_columns(table), *lineage_exprs(job_id))
    ).rows


def append_to_quarantine(
    version: TableVersion, entries_df: DataFrame, job_id: int | None
) -> None:
    version.append(QUARANTINE, with_job_id(entries_df, job_id))


def append_new_keys(
    version: TableVersion,
    table: Table,
    staged: StagedLines,
    work_dir: str,
    job_id: int | None,
    *,
    report_doubles: bool = False,
) -> int:
    """Append the first staged row of each new key, quarantine bad lines and return the number of rows appended.

    With ``report_doubles``, new keys duplicated within a file are also recorded in the quarantine, as ``doubled_key``.
    """
    valid_df = staged.keyed_lines().where("status = 'valid'")
    stored_keys_df = StoredKeys(version, staged, work_dir).rivals_of(valid_df)
    problems_df = staged.problems()
    if report_doubles:
        duplicates_df = find_duplicate_new_keys(valid_df, stored_keys_df).selectExpr(
            *LINE_KEY,
            "table_name",
            "'doubled_key' AS kind",
            "concat(copies, ' rows have the key ', row_key) AS reason",
        )
        problems_df = problems_df.unionByName(duplicates_df, allowMissingColumns=True)
    write_tasks = [
        lambda: append_rows(
            version, table, select_new_rows(valid_df, stored_keys_df), job_id
        ),
        lambda: append_to_quarantine(version, problems_df, job_id),
    ]
    return run_concurrently(version.store.spark, write_tasks)[0]


def insert_new_keys(
    target: Target,
    table_name: str,
    lines: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Insert the first delivered row of every new primary key. Existing rows are never updated."""
    table = target.catalog[table_name]
    with target.jobs.start(source="insert_new_keys") as job, work_folder(
        target.spark
    ) as work_dir:
        version = target.open()
        staged = stage_table(lines, table, options, work_dir)
        inserted_count = append_new_keys(
            version, table, staged, work_dir, job.id, report_doubles=True
        )
        version.publish()
        _record_inserts(job, table, inserted_count)
    return job


def insert_new_rows(
    target: Target,
    table_name: str,
    lines: DataFrame,
    compare_columns: Sequence[str] | None = None,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Insert rows that match neither a stored row nor a row of an earlier file, without relying on a primary key.

    By default all columns present in a fixed-width line are compared. Nulls never compare equal.
    """
    table = target.catalog[table_name]
    compare_columns = compare_columns or [column.name for column in table.delivered]
    with target.jobs.start(source="insert_new_rows") as job, work_folder(
        target.spark
    ) as work_dir:
        version = target.open()
        staged = stage_table(lines, table, options, work_dir)
        numbered_files = NumberedFiles.of(staged, path=f"{work_dir}/numbered")
        valid_df = staged.keyed_lines({table.name: compare_columns}).where(
            "status = 'valid'"
        )
        rows = numbered_files.number(valid_df)
        stored_keys_df = StoredKeys(version, staged, work_dir).rivals_of(
            valid_df, {table.name: compare_columns}
        )
        new_rows_df = drop_known_rows(rows, first_file_per_key(rows, stored_keys_df))
        write_tasks = [
            lambda: append_rows(version, table, new_rows_df, job.id),
            lambda: append_to_quarantine(version, staged.problems(), job.id),
        ]
        inserted_count, _ = run_concurrently(target.spark, write_tasks)
        version.publish()
        _record_inserts(job, table, inserted_count)
    return job


def upsert(
    target: Target,
    table_name: str,
    lines: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Upsert the latest delivered row of every key into a table. ``lines`` must include ``received_at``.

    Each merged row's ``_action`` is set to ``inserted``, ``updated`` or ``unchanged``.
    If the key includes the supplier, only the partitions of the suppliers in the input are rewritten.
    """
    table = target.catalog[table_name]
    spec = spec_of(table)
    with target.jobs.start(source="upsert") as job, work_folder(
        target.spark
    ) as work_dir:
        version = target.open()
        staged = stage_table(lines, table, options, work_dir)
        valid_df = staged.keyed_lines().where("status = 'valid'")
        columns = [*typed_columns(table), *lineage_exprs(job.id)]
        latest_df = last_per_key(valid_df, ["row_key"], RECENCY_ORDER).selectExpr(
            *columns
        )
        if (
            table.supplier_column is not None
            and table.supplier_column.name in table.key
        ):
            affected_partitions = (
                valid_df.selectExpr(*columns).selectExpr(spec.partitions).first()[0]
            )
        else:
            affected_partitions = (
                version.scan(spec).selectExpr(f"collect_set({PARTITION})").first()[0]
            )

        def merge(stored_df: DataFrame) -> DataFrame:
            merged_df = upsert_rows(stored_df, latest_df, table)
            return merged_df.selectExpr(
                *replace_columns_when(
                    stored_df.columns, {"_action": "action"}, "action <> 'kept'"
                )
            )

        write_tasks = [
            lambda: version.rewrite(spec, merge, affected_partitions),
            lambda: append_to_quarantine(version, staged.problems(), job.id),
        ]
        write_result, _ = run_concurrently(target.spark, write_tasks)
        merged_df = version.scan(spec).where(
            f"{WRITE} = {literal(write_result.id)} AND _job_id = {job.id}"
        )
        job.progress["actions"] = dict(
            aggregate(merged_df, ["_action"], "count(*)").collect()
        )
        version.publish()
        job.message = f"Merged the delivered rows into {table.name}."
    return job


def quarantine_rejects(target: Target, records_df: DataFrame) -> DataFrame:
    """Write the rejects among parsed or matched records to the quarantine table, and return the remaining records."""
    with target.jobs.start(source="quarantine") as job:
        rejects_df = records_df.where("reject IS NOT NULL").selectExpr(
            *LINE_KEY, "table_name", "'rejected' AS kind", "reject AS reason", "line"
        )
        version = target.open()
        append_to_quarantine(version, rejects_df, job.id)
        version.publish()
        job.message = "Set aside the records that fit no layout."
    return records_df.where("reject IS NULL").drop("reject")


def _record_inserts(job: Job, table: Table, row_count: int) -> None:
    job.progress.update(tables={table.name: row_count}, total_rows=row_count)
    job.message = f"Inserted {row_count} rows into {table.name}."
