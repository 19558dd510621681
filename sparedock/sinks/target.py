"""The load target: catalog tables, quarantine and audit tables, and the job log."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES, Catalog, Table
from sparedock.functions.rows import row_text, build_schema_ddl
from sparedock.functions.sql import literal, matches, is_in, quoted
from sparedock.functions.suppliers import CODE_LENGTH, extract_supplier_code
from sparedock.operators.joins import union_all
from sparedock.operators.ordering import aggregate
from sparedock.operators.slots import slots_from_map
from sparedock.runtime.files import Folder
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.sizing import inline_table
from sparedock.sinks.commits import CommitLog
from sparedock.sinks.job_log import JobLog
from sparedock.sinks.store import TableStore
from sparedock.sinks.tables import PARTITION, SHARED_PARTITION, WRITE, TableSpec

# Row-level lineage: the job, run and action that last modified the row, and its source line.
LINEAGE_COLUMNS = {
    "_job_id": "bigint",
    "_run_no": "int",
    "_action": "string",
    "_delivery": "string",
    "_file_path": "string",
    "_line_no": "bigint",
}
LINEAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LINEAGE_COLUMNS.items()
)

# Quarantined lines and files. File-level entries have no line. Rows from a rejected file carry
# its ``file_no``, which together with the job and run determines the load order.
QUARANTINE = TableSpec(
    "quarantine",
    "job_id bigint, delivery string, file_path string, line_no bigint, table_name string, kind string, "
    "reason string, line string, run_no int, file_no bigint, cells map<string, string>",
    partition="job_id",
)

# Quarantine ``kind`` for a valid row from a rejected file. Its ``cells`` map column names to converted values.
HELD_REASON = "held"

FILE_LOADS = TableSpec(
    "file_loads",
    "job_id bigint, delivery string, file_path string, table_name string, outcome string, records bigint, "
    "rejected bigint, invalid bigint, orphans bigint, rows_added bigint",
)

FETCHES = TableSpec("fetches", "job_id bigint, archive_name string, size bigint")

# Each well-formed supplier code gets its own partition. All other values share one, so that bad data in
# the supplier column cannot inflate the partition count.
_REGULAR_CODE_PATTERN = f"[0-9]{{1,{CODE_LENGTH}}}"


def partition_of(code: str) -> str:
    return code if re.fullmatch(_REGULAR_CODE_PATTERN, code) else SHARED_PARTITION


def spec_of(table: Table) -> TableSpec:
    """Build a catalog table's storage spec, adding lineage columns and partitioning by any supplier column."""
    partition_expr = None
    if table.supplier_column:
        code_expr = extract_supplier_code(
            quoted(table.supplier_column.name), table.supplier_column
        )
        partition_expr = (
            f"IF({matches(code_expr, _REGULAR_CODE_PATTERN)}, {code_expr}, NULL)"
        )
    return TableSpec(
        table.name, f"{build_schema_ddl(table)}, {LINEAGE_SCHEMA}", partition_expr
    )


def lineage_exprs(job_id: int | None, run_no: int = 1) -> list[str]:
    """Return select expressions for the lineage columns of newly inserted rows."""
    return [
        f"CAST({literal(job_id)} AS bigint) AS _job_id",
        f"{run_no} AS _run_no",
        "'inserted' AS _action",
        "delivery AS _delivery",
        "file_path AS _file_path",
        "line_no AS _line_no",
    ]


def with_job_id(df: DataFrame, job_id: int | None) -> DataFrame:
    return df.selectExpr(f"CAST({literal(job_id)} AS bigint) AS job_id", "*")


def parse_held_rows(quarantine_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the valid quarantined rows for the catalog's tables, with ``cells`` expanded into slot columns."""
    held_df = quarantine_df.where(
        f"kind = {literal(HELD_REASON)} AND {is_in('table_name', catalog.names)}"
    )
    return held_df.selectExpr("*", *slots_from_map(catalog, "cells"))


class Target(TableStore):
    """A catalog stored under one root directory, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog = SPARES):
        super().__init__(spark, root)
        self.catalog = catalog
        self.jobs = JobLog(spark, f"{self.root}/jobs")
        self.commits = CommitLog(spark, f"{self.root}/commits")

    def adopt(self, paths: Mapping[str, str]) -> Target:
        """Register external Parquet tables, keyed by table name, as initial data without copying or modifying them.

        Every job has to scan them in full until ``compact_tables`` rewrites their rows into supplier partitions.
        """
        version = self.open()
        for name, path in paths.items():
            external_folder = Folder(self.spark, path)
            if version.cleared.get(name):
                raise ValueError(
                    f"{name} cannot adopt files any more, since rows of it have been purged or replaced."
                )
            if any(
                is_folder and "=" in entry
                for entry, is_folder in external_folder.entries().items()
            ):
                raise ValueError(
                    f"{path} keeps columns in the names of its folders, which a table cannot do."
                )
            version.adopted[name] = sorted(
                {
                    *version.adopted.get(self.catalog[name].name, ()),
                    external_folder.qualified(),
                }
            )
        version.publish()
        return self

    def read(self, name: str, *, origin: bool = False) -> DataFrame:
        """Read the latest published version of a catalog table. Set ``origin`` to include the lineage columns."""
        table = self.catalog[name]
        df = self.open().read(spec_of(table))
        return df if origin else df.drop(*LINEAGE_COLUMNS)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all catalog tables from one consistent snapshot, keyed by table name."""
        version = self.open()
        return {
            table.name: version.read(spec_of(table)).drop(*LINEAGE_COLUMNS)
            for table in self.catalog
        }

    def quarantine(self) -> DataFrame:
        return self.open().read(QUARANTINE)

    def file_loads(self) -> DataFrame:
        """Return the outcome of each file in each load."""
        return self.open().read(FILE_LOADS)

    def fetches(self) -> DataFrame:
        """Return the archives that each job fetched from a file share."""
        return self.open().read(FETCHES)

    def all_rows(self) -> DataFrame:
        """Union all catalog tables as ``table_name`` and ``row_text``, plus the lineage and partition columns."""
        version = self.open()
        tables = [table for table in self.catalog if version.has(spec_of(table))]
        if not tables:
            partition_schema = f"{WRITE} string, {PARTITION} string"
            return inline_table(
                self.spark,
                [],
                f"table_name string, row_text string, {LINEAGE_SCHEMA}, {partition_schema}",
            )

        def scan_as_text(table: Table) -> DataFrame:
            select_exprs = (
                f"{literal(table.name)} AS table_name",
                f"{row_text(table)} AS row_text",
            )
            return version.scan(spec_of(table)).selectExpr(
                *select_exprs, *LINEAGE_COLUMNS, WRITE, PARTITION
            )

        return union_all(
            run_concurrently(
                self.spark, (partial(scan_as_text, table) for table in tables)
            )
        )

    def partition_sizes(self) -> DataFrame:
        """Return the row count and number of distinct writes for each table and supplier partition."""
        group_keys = ["table_name", f"{PARTITION} AS supplier"]
        return aggregate(
            self.all_rows(),
            group_keys,
            "count(*) AS row_count",
            f"count(DISTINCT {WRITE}) AS write_count",
        )
