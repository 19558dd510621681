"""Queries that run a load job and read back the tables it wrote."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES, LayoutSheet, catalog_from_definitions
from sparedock.functions.names import ARCHIVE_SUFFIX
from sparedock.functions.rows import key_text
from sparedock.functions.sql import literal
from sparedock.functions.suppliers import supplier_code
from sparedock.operators.delimited import DEFAULT_DELIMITER
from sparedock.operators.joins import union_all
from sparedock.operators.ordering import aggregate
from sparedock.operators.supplier_plan import SupplierPlan
from sparedock.plans import replay
from sparedock.plans.archives import load_archive, preview_sync, sync_archives
from sparedock.plans.batch import Listener, load_batch, resume_batch
from sparedock.plans.folders import load_folders, load_supplier_lines
from sparedock.plans.loading import LoadOptions, Mode
from sparedock.queries.common import (
    DEFAULT_SUPPLIER,
    read_target_rows,
    create_empty_target,
    read_delivery_lines,
    get_supplier_plan,
    create_stored_target,
)
from sparedock.sinks.target import Target
from sparedock.sources.dataset import Dataset
from sparedock.sources.landing import DatasetLanding
from sparedock.sources.records import filter_data_files


def sync_remote_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the downloaded archives and return the resulting rows."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset)
    sync_archives(target, dataset.table("remote_archives"))
    return read_target_rows(target)


def sync_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives that a sync would fetch, in order."""
    dataset = Dataset(spark, folder)
    return preview_sync(create_empty_target(dataset), dataset.table("remote_archives"))


def sync_archives_append(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the archives in append mode and return each file's outcome and number of rows added."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset)
    sync_archives(target, dataset.table("remote_archives"), empty_first=False)
    files = target.file_loads().where("outcome NOT IN ('unreadable', 'unknown_table')")
    return files.selectExpr(
        "delivery AS archive_name", "file_path", "table_name", "outcome", "rows_added"
    )


def load_local_archive(
    spark: SparkSession, folder: str, name: str = DEFAULT_SUPPLIER + ARCHIVE_SUFFIX
) -> DataFrame:
    """Overwrite the catalogue with the contents of one archive and return the resulting rows."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset)
    load_archive(target, dataset.table("remote_archives"), name)
    return read_target_rows(target)


def replace_supplier_folder(
    spark: SparkSession, folder: str, supplier_id: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Purge one supplier, reload it from its folder and return all catalogue rows."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset)
    load_supplier_lines(target, supplier_id, read_delivery_lines(dataset, supplier_id))
    return read_target_rows(target)


def load_folder_new_rows(
    spark: SparkSession, folder: str, supplier_id: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Insert only the new rows from one supplier's folder and return all catalogue rows."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset)
    load_supplier_lines(
        target, supplier_id, read_delivery_lines(dataset, supplier_id), purge=False
    )
    return read_target_rows(target)


def load_delimited_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue from the raw bytes of the semicolon-delimited deliveries and return its rows."""
    dataset = Dataset(spark, folder)
    target = create_empty_target(dataset)
    load_folders(
        target,
        dataset.table("delimited_files"),
        Mode.REFRESH,
        options=LoadOptions(delimiter=DEFAULT_DELIMITER),
    )
    return read_target_rows(target)


def reload_and_index_supplier(
    spark: SparkSession, folder: str, supplier_id: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Reload one supplier, populating search columns on write, and return its article and reference numbers."""
    dataset = Dataset(spark, folder)
    target = create_stored_target(dataset, SPARES.only("t200", "t203"))
    lines = filter_data_files(
        read_delivery_lines(dataset, supplier_id), target.catalog.names
    ).drop("table_name")
    load_supplier_lines(
        target, supplier_id, lines, options=LoadOptions(searchable=True)
    )
    return union_all(
        target.read(table.name)
        .where(f"dlnr = {literal(supplier_code(supplier_id))}")
        .selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{key_text(table)} AS key_text",
            "artnr",
            f"{table.search.number} AS original",
            f"{table.search.normal} AS normalized",
            f"get({table.search.tokens}, 0) AS token",
        )
        for table in target.catalog
    )


def load_supplier_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the rows of each supplier in the landing folder and return all catalogue rows."""
    target = create_stored_target(Dataset(spark, folder))
    load_batch(target, DatasetLanding(folder))
    return read_target_rows(target)


def load_batch_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the catalogue once, load every supplier in the landing folder and return the resulting rows."""
    target = create_stored_target(Dataset(spark, folder))
    load_batch(target, DatasetLanding(folder), empty_first=True)
    return read_target_rows(target)


def load_by_layout_sheet(
    spark: SparkSession, folder: str, use_sheet: bool = True
) -> DataFrame:
    """Load every supplier using the dataset's column definitions and layout sheet, and return the resulting rows."""
    dataset = Dataset(spark, folder)
    sheet = (
        LayoutSheet(dataset.table("position_map"))
        if dataset.has("position_map")
        else None
    )
    target = create_empty_target(
        dataset,
        catalog_from_definitions(
            dataset.table("catalog_columns"), sheet, use_sheet=use_sheet
        ),
    )
    load_batch(target, DatasetLanding(folder), empty_first=True)
    return read_target_rows(target)


def load_with_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load every supplier, rejecting files that reference a missing article, and return each file's outcome."""
    target = create_empty_target(Dataset(spark, folder))
    load_batch(
        target,
        DatasetLanding(folder),
        empty_first=True,
        options=LoadOptions(foreign_keys=True),
    )
    return (
        target.file_loads()
        .where("outcome <> 'unknown_table'")
        .selectExpr(
            "delivery",
            "file_path",
            "table_name",
            "outcome",
            "orphans AS orphan_rows",
            "rows_added AS rows_loaded",
        )
    )


def replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load a batch, replay its rejected files from the quarantine and return each replayed row's outcome."""
    target = create_empty_target(Dataset(spark, folder))
    load_batch(target, DatasetLanding(folder), empty_first=True)
    _, report = replay.replay_quarantine(target)
    return report


def resume_supplier_batch(
    spark: SparkSession, folder: str, stop_at: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Fail and resume a supplier replacement batch, and return each row with the run that wrote it (0 if none)."""
    dataset = Dataset(spark, folder)
    target = _fail_and_resume(
        dataset,
        _make_failure_listener(get_supplier_plan(dataset), stop_at),
        empty_first=False,
    )
    return target.all_rows().selectExpr(
        "table_name", "row_text", "coalesce(_run_no, 0) AS run_no"
    )


def resume_full_refresh(
    spark: SparkSession, folder: str, stop_at: str = DEFAULT_SUPPLIER
) -> DataFrame:
    """Fail and resume a full refresh, and return row counts by supplier, table and run."""
    dataset = Dataset(spark, folder)
    plan = get_supplier_plan(dataset)
    return _count_rows_by_run(
        _fail_and_resume(
            dataset, _make_failure_listener(plan, stop_at), empty_first=True
        ),
        plan,
    )


def resume_failed_table(
    spark: SparkSession, folder: str, failing: str = "t400"
) -> DataFrame:
    """Fail one table's writes during a full refresh, resume, and return row counts by supplier, table and run.

    The resumed run writes that table and the first supplier, where the batch stopped. All other rows come from run 1.
    """

    def fail_one_table(supplier_id: str, table_name: str) -> None:
        if table_name == failing:
            raise InjectedFailure(
                f"Stopped before {table_name} of supplier {supplier_id}."
            )

    dataset = Dataset(spark, folder)
    return _count_rows_by_run(
        _fail_and_resume(dataset, fail_one_table, empty_first=True),
        get_supplier_plan(dataset),
    )


class InjectedFailure(RuntimeError):
    """Raised deliberately to exercise batch recovery."""


def _make_failure_listener(plan: SupplierPlan, stop_at: str) -> Listener:
    """Return a listener that fails at the first supplier ID >= ``stop_at``, letting it write only its articles."""
    partial_supplier_id = min(
        (supplier_id for supplier_id in plan.ids if supplier_id >= stop_at),
        default=None,
    )

    def listener(supplier_id: str, table_name: str) -> None:
        if supplier_id >= stop_at and (supplier_id, table_name) != (
            partial_supplier_id,
            "t200",
        ):
            raise InjectedFailure(
                f"Stopped before {table_name} of supplier {supplier_id}."
            )

    return listener


def _fail_and_resume(
    dataset: Dataset, listener: Listener, *, empty_first: bool
) -> Target:
    """Run a batch until it fails, then resume it from the target's folder alone, as a new process would."""
    initial_target = create_stored_target(dataset)
    with suppress(InjectedFailure):
        load_batch(
            initial_target,
            DatasetLanding(dataset.folder),
            empty_first=empty_first,
            listener=listener,
        )

    reopened_target = Target(dataset.spark, initial_target.root)
    last_job = reopened_target.jobs.get(reopened_target.jobs.last_id())
    if last_job.status != "completed":
        resume_batch(reopened_target, last_job.id)
    return reopened_target


def _count_rows_by_run(target: Target, plan: SupplierPlan) -> DataFrame:
    rows = target.all_rows().where("_run_no IS NOT NULL")
    counts = aggregate(
        rows,
        ["_delivery AS delivery", "table_name", "_run_no AS run_no"],
        "count(*) AS row_count",
    )
    return counts.selectExpr(
        f"{plan.supplier_of_delivery} AS supplier_id",
        "table_name",
        "run_no",
        "row_count",
    )
