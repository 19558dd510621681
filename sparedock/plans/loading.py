"""Steps shared by all loads: stage the lines, validate the files, write the accepted rows and record the results."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property, partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Row

from sparedock.catalog import Catalog, Table
from sparedock.functions.encoding import DEFAULT_ENCODING
from sparedock.functions.names import FILE_ORDER
from sparedock.functions.sql import literal, is_in, replace_columns_when
from sparedock.operators.file_outcomes import (
    REJECTED_OUTCOMES,
    NumberedFiles,
    distinct_keys_per_file,
    first_file_per_key,
    only_refused,
    reject_files_with_orphans,
    exclude_rejected_files,
)
from sparedock.operators.joins import size_aware_join, union_all
from sparedock.operators.merging import drop_known_rows
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import FILE_KEY, LINE_KEY
from sparedock.operators.search import with_search_columns
from sparedock.operators.slots import slots_as_map, typed_columns
from sparedock.operators.staging import StagedLines, classify_lines, cluster_by_table
from sparedock.operators.supplier_plan import SupplierPlan
from sparedock.plans import purging
from sparedock.plans.stored_keys import StoredKeys
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import materialize, work_folder
from sparedock.runtime.sizing import can_inline
from sparedock.sinks.job_log import Job
from sparedock.sinks.store import TableStore, TableVersion, Write
from sparedock.sinks.tables import TableSpec
from sparedock.sinks.target import (
    FILE_LOADS,
    HELD_REASON,
    QUARANTINE,
    Target,
    lineage_exprs,
    spec_of,
    with_job_id,
)

# A write mixes suppliers in shared files if it has at most this many rows from at least this many deliveries.
# One small file per supplier would then cost more to write and open than scanning all the rows.
MIXED_ROWS = 100_000
MAX_MIXED_DELIVERIES = 16

# Quarantine writes of up to this many rows are coalesced into one file. Larger ones are written in parallel
# by the tasks that produce the rows.
COALESCE_MAX_ROWS = 100_000

_PROBLEMS = {
    "unknown_table": ("warning", "Skipped files of a table that the catalog lacks."),
    "unreadable": ("error", "Skipped unreadable archives."),
    "invalid": ("error", "Refused files with invalid rows."),
    "key_conflict": ("error", "Refused files with a primary key that is taken."),
    "orphans": ("error", "Refused files with rows whose parent row was not loaded."),
}


class InputRefused(RuntimeError):
    """Raised for input that a load must not skip, such as an unknown table or a rejected file in strict mode."""


class Mode(Enum):
    """How a load handles existing rows."""

    REFRESH = "empty all tables first"
    APPEND = "keep them, and refuse files that repeat one of their keys"
    TOP_UP = "keep them, and skip the rows that repeat one of their keys"


@dataclass(frozen=True)
class LoadOptions:
    """Parsing and validation options for a load.

    Files are fixed-width unless ``delimiter`` is set. ``strict`` fails the load on any file-level
    problem, before anything is written. ``searchable`` populates the normalised numbers and
    search tokens of the loaded rows. ``foreign_keys`` rejects a file containing a row whose parent row is
    neither stored nor loaded from an earlier file.
    """

    encoding: str = DEFAULT_ENCODING
    delimiter: str | None = None
    empty_as_null: bool = True
    strict: bool = False
    searchable: bool = False
    foreign_keys: bool = False

    def adapt(self, catalog: Catalog) -> Catalog:
        """Adapt the catalog to the file format. Unsupported types raise InputRefused instead of loading as text."""
        adapted = (
            catalog.fixed_width() if self.delimiter is None else catalog.delimited()
        )
        if unsupported_columns := [
            f"{t.name}.{c.name} ({c.type})"
            for t in adapted
            for c in t.columns
            if not c.is_known
        ]:
            raise InputRefused(
                f"The type of {unsupported_columns[0]} cannot be checked."
            )
        return adapted

    def typed(self, rows: DataFrame, table: Table, job: Job) -> DataFrame:
        """Cast valid rows from slot columns to the table schema, adding lineage and optional search columns."""
        typed_df = rows.selectExpr(
            *typed_columns(table), *lineage_exprs(job.id, job.run_no)
        )
        return (
            with_search_columns(typed_df, table)
            if self.searchable and table.search
            else typed_df
        )

    def classify(self, lines: DataFrame, catalog: Catalog) -> DataFrame:
        return classify_lines(
            lines,
            self.adapt(catalog),
            delimiter=self.delimiter,
            empty_as_null=self.empty_as_null,
        )


@dataclass(frozen=True)
class ValidatedLoad:
    """Staged rows and their file outcomes, ready to be written.

    ``totals`` has one row per table and outcome (and per supplier, if the batch's ``plan`` has only a few), so it
    does not grow with the data. An incremental load (``Mode.TOP_UP``) writes only the ``new`` rows.
    """

    staged: StagedLines
    files: DataFrame
    totals: list[Row]
    new: StagedLines | None = None
    plan: SupplierPlan | None = None

    @classmethod
    def of(
        cls, staged: StagedLines, files: DataFrame, plan: SupplierPlan | None = None
    ) -> ValidatedLoad:
        """Build a load by aggregating the file outcomes. In a batch, all files must belong to the ``plan``."""
        null_supplier_expr = "CAST(NULL AS string)"
        supplier_expr = plan.supplier_of_delivery if plan else null_supplier_expr
        totals_df = aggregate(
            files,
            [
                f"{supplier_expr if plan and can_inline(plan.entries) else null_supplier_expr} AS supplier",
                "table_name",
                "outcome",
            ],
            "count(*) AS files",
            "approx_count_distinct(delivery, 0.15) AS deliveries",
            "sum(records) AS records",
            "sum(rows_added) AS rows",
            "sum(IF(outcome = 'loaded', rejected, 1)) AS flaws",
            "min(concat_ws('/', delivery, file_path)) AS first_file",
            f"min({supplier_expr}) AS first_supplier",
        )
        return cls(
            staged,
            files,
            sorted(totals_df.collect(), key=lambda total: total.first_file),
            plan=plan,
        )

    def part(self, suppliers: SupplierPlan) -> ValidatedLoad:
        """Return this load restricted to a subset of the batch's suppliers."""
        if len(suppliers.entries) == len(self.plan.entries):
            return self
        if not can_inline(self.plan.entries):
            return self.of(
                self.staged.narrowed(suppliers.planned),
                suppliers.planned(self.files),
                suppliers,
            )
        supplier_filter = suppliers.planned
        supplier_ids = set(suppliers.ids)
        totals = [total for total in self.totals if total.supplier in supplier_ids]
        if len(totals) == len(self.totals):
            return self
        return replace(
            self,
            staged=self.staged.narrowed(supplier_filter),
            files=supplier_filter(self.files),
            totals=totals,
        )

    @property
    def known(self) -> list[Row]:
        """The totals for files whose table is in the catalog."""
        return [
            total for total in self.totals if total.table_name in self.staged.catalog
        ]

    def rows_by_table(self) -> dict[str, int]:
        row_counts = Counter()
        for total in self.known:
            row_counts[total.table_name] += total.rows
        return dict(sorted(row_counts.items()))

    @cached_property
    def rows_by_supplier(self) -> dict[str, dict[str, int]]:
        """Row counts by table for each supplier in the batch that has a file for a known table."""
        if can_inline(self.plan.entries):
            row_counts = defaultdict(Counter)
            for total in self.known:
                row_counts[total.supplier][total.table_name] += total.rows
            return {
                supplier_id: dict(table_counts)
                for supplier_id, table_counts in row_counts.items()
            }
        known_files_df = self.files.where(
            is_in("table_name", self.staged.catalog.names)
        )
        counts_df = aggregate(
            known_files_df,
            [f"{self.plan.supplier_of_delivery} AS id", "table_name"],
            "sum(rows_added) AS rows",
        )
        by_supplier_df = aggregate(
            counts_df,
            ["id"],
            "map_from_entries(sort_array(collect_list((table_name, rows))))",
        )
        return dict(by_supplier_df.toLocalIterator())

    def report(self, job: Job, *, strict: bool) -> None:
        """Log file-level problems to the job, and raise in strict mode. The quarantine table lists each file."""
        problems = [total for total in self.totals if total.outcome in _PROBLEMS]
        for total in problems:
            level, summary = _PROBLEMS[total.outcome]
            context = {
                "supplier": total.supplier,
                "table_name": total.table_name,
                "file_name": total.first_file,
            }
            job.report(level, f"{summary}\nFiles affected: {total.files}.", **context)
        if strict and problems:
            raise InputRefused(
                f"Strict mode: {problems[0].first_file} is {problems[0].outcome}; nothing was loaded."
            )

    @property
    def destinations(self) -> list[TableSpec]:
        """All tables that a load may append to, in scheduling order, with the largest catalog tables first."""
        row_counts = self.rows_by_table()
        largest_first = sorted(
            self.staged.catalog, key=lambda table: -row_counts.get(table.name, 0)
        )
        return [QUARANTINE, *map(spec_of, largest_first), FILE_LOADS]

    def write(
        self, store: TableStore, table: TableSpec, job: Job, options: LoadOptions
    ) -> Write:
        """Write all suppliers' rows for one of the ``destinations``, without adding the write to a version."""
        if table == QUARANTINE and any(total.flaws for total in self.totals):
            row_count = sum(
                total.records if total.outcome in REJECTED_OUTCOMES else total.flaws
                for total in self.totals
            )
            return store.write(
                table,
                self._set_aside(job),
                partition=str(job.id) if row_count > COALESCE_MAX_ROWS else None,
            )
        if table == FILE_LOADS and self.totals:
            return store.write(table, with_job_id(self.files.drop("file_no"), job.id))
        if row_count := self.rows_by_table().get(table.name):
            delivery_count = sum(
                total.deliveries
                for total in self.totals
                if total.table_name == table.name and total.rows
            )
            mixed = row_count <= MIXED_ROWS and delivery_count >= MAX_MIXED_DELIVERIES
            return store.write(
                table,
                self._typed_rows(self.staged.catalog[table.name], job, options),
                mixed=mixed,
            )
        return Write("", 0)

    def _typed_rows(self, table: Table, job: Job, options: LoadOptions) -> DataFrame:
        totals = [total for total in self.totals if total.table_name == table.name]
        rejected_count = sum(
            total.files for total in totals if total.outcome in REJECTED_OUTCOMES
        )
        files = self.files.where(f"table_name = {literal(table.name)}")
        return options.typed(
            exclude_rejected_files(
                (self.new or self.staged).lines(table), files, rejected_count
            ),
            table,
            job,
        )

    def _set_aside(self, job: Job) -> DataFrame:
        """Build the quarantine entries: rejected lines, plus each file that was not loaded and all its rows."""
        file_entries_df = self.files.where(
            "outcome NOT IN ('loaded', 'unreadable')"
        ).selectExpr(
            *FILE_KEY, "table_name", "'refused_file' AS kind", "outcome AS reason"
        )
        entries_df = (
            self.staged.problems()
            .where("kind <> 'invalid'")
            .unionByName(file_entries_df, allowMissingColumns=True)
        )
        if rejected_totals := [
            total for total in self.totals if total.outcome in REJECTED_OUTCOMES
        ]:
            staged = self.staged.where(
                is_in(
                    "table_name",
                    sorted({total.table_name for total in rejected_totals}),
                )
            )
            # Join directly after the scan, so the values of all other lines are never copied.
            rejected_filter = partial(
                only_refused,
                files=self.files,
                most_refused=sum(total.files for total in rejected_totals),
            )
            row_entries_df = (
                staged.narrowed(rejected_filter)
                .lines()
                .selectExpr(
                    *LINE_KEY,
                    "table_name",
                    f"IF(status = 'valid', {literal(HELD_REASON)}, status) AS kind",
                    "coalesce(reason, outcome) AS reason",
                    "line",
                    f"{job.run_no} AS run_no",
                    "file_no",
                    f"IF(status = 'valid', {slots_as_map(self.staged.catalog)}, NULL) AS cells",
                )
            )
            entries_df = entries_df.unionByName(
                row_entries_df, allowMissingColumns=True
            )
        return with_job_id(entries_df, job.id)


def report_layout_problems(job: Job, catalog: Catalog, usable_catalog: Catalog) -> None:
    for table in (table for table in catalog if table.name not in usable_catalog):
        job.report(
            "warning",
            f"The table's widths cannot be derived.\n{table.layout_problem}",
            table_name=table.name,
        )


def check_files(
    staged: StagedLines,
    version: TableVersion | None,
    options: LoadOptions,
    work: str,
    *,
    purge: Sequence[str] = (),
    order: Sequence[str] = FILE_ORDER,
    reserved_keys: DataFrame | None = None,
) -> DataFrame:
    """Return each staged file's outcome, checked against ``reserved_keys`` and the stored rows left after the purge."""
    numbered_files = NumberedFiles.of(staged, order, f"{work}/numbered")
    stored_keys = StoredKeys(version, staged, work, purge)
    lines = staged.keyed_lines()
    existing_key_dfs = [
        df for df in (stored_keys.rivals_of(lines), reserved_keys) if df is not None
    ]
    files = numbered_files.outcomes(
        first_file_per_key(
            numbered_files.number(lines),
            union_all(existing_key_dfs) if existing_key_dfs else None,
        )
    )
    if options.foreign_keys:
        files = _check_foreign_keys(files, numbered_files, stored_keys)
    return materialize(files, f"{work}/files")


def _check_foreign_keys(
    files: DataFrame, numbered_files: NumberedFiles, stored_keys: StoredKeys
) -> DataFrame:
    """Reject files with orphan rows. Parent tables go first, since rows of a rejected file cannot be referenced."""
    staged = stored_keys.staged
    work_dir = stored_keys.work
    catalog = staged.catalog
    references = defaultdict(lambda: defaultdict(list))
    for table in catalog:
        for parent, columns in table.parents.items():
            if parent not in catalog:
                raise InputRefused(
                    f"{table.name} refers to {parent}, which this load does not know."
                )
            references[parent][tuple(sorted(columns))].append(table.name)
    for parent in TopologicalSorter(
        {table.name: table.parents for table in catalog}
    ).static_order():
        for index, (columns, children) in enumerate(references[parent].items()):
            files = materialize(files, f"{work_dir}/files-before-{parent}-{index}")
            lines = staged.keyed_lines(dict.fromkeys((parent, *children), columns))
            rows = numbered_files.number(lines)
            staged_parents_df = exclude_rejected_files(
                rows.where(f"table_name = {literal(parent)}"),
                files,
                numbered_files.count,
            )
            stored_parents_df = stored_keys.rivals_of(
                lines.where(is_in("table_name", children)), {parent: columns}
            )
            files = reject_files_with_orphans(
                files,
                rows.where(is_in("table_name", children)),
                staged_parents_df,
                stored_parents_df,
            )
    return files


def load_lines(
    target: Target,
    job: Job,
    lines: DataFrame,
    mode: Mode,
    options: LoadOptions,
    purge: str | None = None,
) -> None:
    """Load the lines atomically, optionally purging a supplier first, and record the results in the job.

    If no file belongs to a known table, the job fails and no table is truncated, but the purge is still applied.
    """
    catalog = options.adapt(target.catalog)
    version = target.open()
    purge_ids = [] if purge is None else [purge]
    with work_folder(target.spark) as work_dir:
        staged = StagedLines.write(
            options.classify(cluster_by_table(lines, catalog), catalog),
            catalog,
            work_dir,
        )
        if mode is Mode.TOP_UP:
            validated = _check_incremental_load(staged, version, options, work_dir)
        else:
            base_version = version if mode is Mode.APPEND else None
            validated = ValidatedLoad.of(
                staged,
                check_files(staged, base_version, options, work_dir, purge=purge_ids),
            )
        report_layout_problems(job, target.catalog, catalog)
        validated.report(job, strict=options.strict)
        if mode is Mode.REFRESH and validated.known:
            for table in target.catalog:
                version.clear(spec_of(table))
        write_tasks = (
            partial(validated.write, target, table, job, options)
            for table in validated.destinations
        )
        purged_counts, *write_results = run_concurrently(
            target.spark,
            [partial(purging.purge, version, catalog, purge_ids), *write_tasks],
        )
        for table, write_result in zip(validated.destinations, write_results):
            version.add(table, write_result)
        version.publish()

    loaded_counts = validated.rows_by_table()
    job.progress.update(tables=loaded_counts, total_rows=sum(loaded_counts.values()))
    if purge is not None:
        job.progress["purged"] = {
            name: counts[purge] for name, counts in purged_counts.items()
        }
    job.message = (
        f"Added {sum(loaded_counts.values())} rows to {len(loaded_counts)} tables."
    )
    if not validated.known:
        job.fail("None of the delivered files belongs to a table of the catalog.")


def _check_incremental_load(
    staged: StagedLines, version: TableVersion, options: LoadOptions, work: str
) -> ValidatedLoad:
    """Reject files that fail validation on their own, then select the new rows from the remaining files.

    Tables without a primary key are compared on all their delivered columns.
    """
    numbered_files = NumberedFiles.of(staged, path=f"{work}/numbered")
    stored_keys = StoredKeys(version, staged, work)
    files = numbered_files.outcomes(
        distinct_keys_per_file(numbered_files.number(staged.keyed_lines()))
    )
    if options.foreign_keys:
        files = _check_foreign_keys(files, numbered_files, stored_keys)
    files = materialize(files, f"{work}/files")

    compare_columns = {
        t.name: t.key or [column.name for column in t.delivered] for t in staged.catalog
    }
    candidates_df = numbered_files.number(
        exclude_rejected_files(
            lines := staged.keyed_lines(compare_columns), files, numbered_files.count
        )
    )
    first_files_df = first_file_per_key(
        candidates_df, stored_keys.rivals_of(lines, compare_columns)
    )
    new_rows_df = cluster_by_table(
        drop_known_rows(candidates_df, first_files_df).drop("repeats"), staged.catalog
    )
    staged_new = StagedLines.write(new_rows_df, staged.catalog, f"{work}/new")

    added_counts_df = aggregate(staged_new.written, FILE_KEY, "count(*) AS added")
    columns = replace_columns_when(files.columns, {"rows_added": "coalesce(added, 0)"})
    return replace(
        ValidatedLoad.of(
            staged,
            size_aware_join(files, added_counts_df, FILE_KEY, "left").selectExpr(
                *columns
            ),
        ),
        new=staged_new,
    )
