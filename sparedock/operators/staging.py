"""The staging phase of every load: parse and validate each line once, then materialise the results."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparedock.catalog import Catalog, Table
from sparedock.functions.names import is_data_file, table_name_from_path
from sparedock.functions.sql import pushdown_barrier, case_when, literal, is_in
from sparedock.functions.text import is_blank
from sparedock.operators.delimited import parse_delimited
from sparedock.operators.fixed_width import parse_fixed_width
from sparedock.operators.rows import (
    LINE_KEY,
    deduplicate_within_file,
    repeat_key,
    row_key,
)
from sparedock.operators.slots import slot_names
from sparedock.operators.validation import prune_catalog, validate
from sparedock.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    concurrent_output_writers,
)
from sparedock.runtime.sizing import is_large

# A task may buffer one open row group per table. Small row groups also increase read parallelism within a table.
_ROW_GROUP_BYTES = 16 << 20


def cluster_by_table(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Cluster lines by table within each partition, unless the staged output will be partitioned by table.

    Call this before parsing into slots, while the rows are still narrow. A hash sorts faster than the table name.
    """
    if len(catalog) <= 1 or is_large(lines):
        return lines
    return lines.sortWithinPartitions(
        expr(f"hash({table_name_from_path('file_path')})")
    )


def classify_lines(
    lines: DataFrame,
    catalog: Catalog,
    *,
    delimiter: str | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """Parse and validate data file lines, adding ``table_name``, ``status``, ``reason`` and converted slot values.

    The status is ``valid``, ``invalid``, ``rejected``, ``blank``, ``unknown_table`` or, for the single
    row of an archive with an ``error``, ``unreadable``. Only invalid and rejected lines keep their raw
    text. With a delimiter, pass ``catalog.delimited()``. There is no shuffle, so this supports streaming.
    """
    if "error" not in lines.columns:
        lines = lines.selectExpr("*", "CAST(NULL AS string) AS error")
    records = lines.where(
        f"error IS NOT NULL OR {is_data_file('file_path')}"
    ).selectExpr("*", pushdown_barrier(table_name=table_name_from_path("file_path")))
    if delimiter is None:
        parsed_df = parse_fixed_width(records, catalog, empty_as_null=empty_as_null)
    else:
        parsed_df = parse_delimited(
            records, catalog, delimiter=delimiter, empty_as_null=empty_as_null
        )
    status_expr = case_when(
        [
            ("error IS NOT NULL", "'unreadable'"),
            (f"line IS NULL OR {is_blank('line')}", "'blank'"),
            (f"NOT {is_in('table_name', catalog.names)}", "'unknown_table'"),
            ("reject IS NOT NULL", "'rejected'"),
            ("violation IS NOT NULL", "'invalid'"),
        ],
        "'valid'",
    )
    return validate(
        parsed_df.selectExpr("*", f"{repeat_key(catalog)} AS repeat_key"), catalog
    ).selectExpr(
        *(column for column in records.columns if column not in ("line", "error")),
        f"{status_expr} AS status",
        "IF(status IN ('rejected', 'invalid'), coalesce(reject, violation), error) AS reason",
        "IF(status IN ('rejected', 'invalid'), line, NULL) AS line",
        "IF(status IN ('valid', 'invalid'), repeat_key, NULL) AS repeat_key",
        *slot_names(catalog),
    )


@dataclass(frozen=True)
class StagedLines:
    """Classified lines, materialised so that they can be read repeatedly and filtered by table.

    Lines with a ``repeat_key`` are deduplicated once, and ``firsts`` holds their first occurrences.
    ``rows`` is an upper bound on the number of valid rows.
    """

    written: DataFrame
    catalog: Catalog
    firsts: DataFrame | None
    rows: int

    @classmethod
    def write(
        cls, classified_df: DataFrame, catalog: Catalog, work: str | None = None
    ) -> StagedLines:
        """Materialise classified lines, partitioning large inputs by table.

        Smaller inputs should go through ``cluster_by_table`` first, so that scans can skip other tables.
        """
        work = work or scratch_path(classified_df.sparkSession, "staged")
        partition_col = (
            "table_name" if len(catalog) > 1 and is_large(classified_df) else None
        )
        metric_exprs = ("count(repeat_key) AS candidates", "count(*) AS rows")
        # Slots are never used for data skipping, and their dictionaries and statistics take much of the write time.
        options = {
            "parquet.block.size": _ROW_GROUP_BYTES,
            "parquet.size.statistics.enabled": False,
        }
        for name in (*slot_names(catalog), "line_no"):
            options |= {
                f"parquet.enable.dictionary#{name}": False,
                f"parquet.column.statistics.enabled#{name}": False,
            }
        with concurrent_output_writers(classified_df.sparkSession):
            staged_df, metrics = materialize_with_metrics(
                classified_df,
                *metric_exprs,
                path=f"{work}/lines",
                partition_by=partition_col,
                **options,
            )
        if not metrics["candidates"]:
            return cls(staged_df, catalog, None, metrics["rows"])
        needs_dedup = is_in(
            "table_name", (table.name for table in catalog if table.repeat_key)
        )
        deduped_df = deduplicate_within_file(
            staged_df.where(f"{needs_dedup} AND repeat_key IS NOT NULL")
        ).drop("repeat_key")
        return cls(
            staged_df,
            catalog,
            materialize(deduped_df, f"{work}/firsts"),
            metrics["rows"],
        )

    @classmethod
    def keys_of(cls, lines: DataFrame, catalog: Catalog) -> StagedLines:
        """Stage fixed-width lines with a ``row_key`` but no slots, which is enough to check files but not to load them."""
        pruned_catalog = prune_catalog(catalog, key=True)
        columns = (
            *LINE_KEY,
            "table_name",
            "status",
            "repeat_key",
            f"{row_key(pruned_catalog)} AS row_key",
        )
        return cls.write(
            classify_lines(
                cluster_by_table(lines, pruned_catalog), pruned_catalog
            ).selectExpr(*columns),
            pruned_catalog,
        )

    def where(self, condition: str) -> StagedLines:
        return self.narrowed(lambda lines: lines.where(condition))

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> StagedLines:
        return StagedLines(
            filter_fn(self.written),
            self.catalog,
            None if self.firsts is None else filter_fn(self.firsts),
            self.rows,
        )

    def lines(self, table: Table | None = None) -> DataFrame:
        """Return the deduplicated lines, optionally for one table, with the duplicate count in ``repeats``."""
        staged = self.where(f"table_name = {literal(table.name)}") if table else self
        lines = staged.written.selectExpr("*", "0L AS repeats")
        if staged.firsts is None or (table and not table.repeat_key):
            return lines
        return lines.where("repeat_key IS NULL").unionByName(
            staged.firsts, allowMissingColumns=True
        )

    def keyed_lines(
        self, columns: Mapping[str, Sequence[str]] | None = None
    ) -> DataFrame:
        """Return ``lines`` with a ``row_key`` column."""
        if "row_key" in self.written.columns:
            return self.lines()
        return self.lines().selectExpr(
            "*", f"{row_key(self.catalog, columns)} AS row_key"
        )

    def problems(self) -> DataFrame:
        """Return rejected lines, invalid rows and unreadable archives in the quarantine table's schema."""
        bad_records = self.written.where(
            "status IN ('rejected', 'invalid', 'unreadable')"
        )
        return bad_records.selectExpr(
            *LINE_KEY, "table_name", "status AS kind", "reason", "line"
        )
