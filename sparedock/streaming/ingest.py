"""Streaming ingestion of archives and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparedock.operators.rows import LINE_KEY
from sparedock.operators.slots import slots_as_text
from sparedock.operators.staging import StagedLines, cluster_by_table
from sparedock.plans.loading import LoadOptions
from sparedock.plans.merges import append_new_keys, append_to_quarantine, stage_table
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import work_folder
from sparedock.sinks.store import TableVersion
from sparedock.sinks.tables import TableSpec
from sparedock.sinks.target import QUARANTINE, Target, spec_of
from sparedock.sources.archives import archive_lines, select_for_sync
from sparedock.sources.records import filter_data_files
from sparedock.streaming.publishing import start_publishing

STAGED_ROWS = TableSpec(
    "staged_rows",
    "archive_name string, file_path string, record_no bigint, table_name string, row_text string",
    partition="table_name",
)


def start_archive_ingest(
    target: Target,
    archives_df: DataFrame,
    *,
    options: LoadOptions = LoadOptions(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append the valid rows from a stream of archives to ``STAGED_ROWS`` as bulk-load text, without key checks.

    Unreadable archives, rejected records and invalid rows are written to the quarantine table.
    """
    catalog = options.adapt(target.catalog)

    def process_batch(batch_df: DataFrame, version: TableVersion) -> None:
        with work_folder(target.spark) as work_dir:
            classified_df = options.classify(
                archive_lines(batch_df, options.encoding, work_dir), catalog
            )
            staged = StagedLines.write(
                cluster_by_table(classified_df, catalog), catalog, work_dir
            )
            valid_df = (
                staged.lines()
                .where("status = 'valid'")
                .selectExpr(
                    "delivery AS archive_name",
                    "file_path",
                    "line_no AS record_no",
                    "table_name",
                    f"{slots_as_text(catalog)} AS row_text",
                )
            )
            writes = [
                lambda: version.append(STAGED_ROWS, valid_df),
                lambda: append_to_quarantine(version, staged.problems(), None),
            ]
            run_concurrently(target.spark, writes)

    tables = [STAGED_ROWS, QUARANTINE]
    return start_publishing(
        select_for_sync(archives_df),
        target,
        "archive_ingest",
        tables,
        process_batch,
        interval,
    )


def start_insert_only_merge(
    target: Target,
    table_name: str,
    lines_df: DataFrame,
    *,
    options: LoadOptions = LoadOptions(),
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of lines into a table, inserting each new key once, however late, and never updating rows."""
    table = target.catalog[table_name]

    def process_batch(batch_df: DataFrame, version: TableVersion) -> None:
        with work_folder(target.spark) as work_dir:
            append_new_keys(
                version,
                table,
                stage_table(batch_df, table, options, work_dir),
                work_dir,
                None,
            )

    table_lines_df = filter_data_files(lines_df, [table_name]).selectExpr(
        *LINE_KEY, "line"
    )
    return start_publishing(
        table_lines_df,
        target,
        f"insert_{table_name}",
        [spec_of(table), QUARANTINE],
        process_batch,
        interval,
    )
