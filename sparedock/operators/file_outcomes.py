"""Decide which files to accept in the second phase of a load. Each file loads completely or not at all."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparedock.catalog import Catalog
from sparedock.functions.names import FILE_ORDER
from sparedock.functions.sql import is_in, replace_columns_when
from sparedock.functions.suppliers import supplier_owns_row
from sparedock.operators.joins import with_join_hint, size_aware_join
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import FILE_KEY
from sparedock.operators.staging import StagedLines
from sparedock.runtime.scratch import materialize_with_metrics

KEY_COLUMNS = ("row_key", "table_name")
REJECTED_OUTCOMES = ("invalid", "key_conflict", "orphans")

# The checks treat stored rows as a virtual file that precedes all others.
_STORED_FILE_NO_EXPR = "-1L AS file_no"


@dataclass(frozen=True)
class NumberedFiles:
    """Staged files with their line counts and a ``file_no`` that increases in load order.

    Rows can then be shuffled with one number instead of the file key columns, and the first file for a
    key is a simple minimum, which Spark computes with a hash aggregate rather than a sort.
    """

    tallies: DataFrame
    count: int
    catalog: Catalog

    @classmethod
    def of(
        cls,
        staged: StagedLines,
        order_by: Sequence[str] = FILE_ORDER,
        path: str | None = None,
    ) -> NumberedFiles:
        """Count each file's lines and number the files. ``order_by`` must end with ``delivery`` and ``file_path``."""
        line_counts = aggregate(
            staged.lines(),
            [*FILE_KEY, "table_name"],
            "count_if(status NOT IN ('blank', 'unreadable')) + sum(repeats) AS records",
            *(
                f"count_if(status = '{status}') AS {status}"
                for status in ("unreadable", "rejected", "invalid", "valid")
            ),
        )
        numbered = line_counts.orderBy(*map(expr, order_by)).selectExpr(
            "*", "monotonically_increasing_id() AS file_no"
        )
        materialized, metrics = materialize_with_metrics(
            numbered, "count(*) AS files", path=path
        )
        return cls(materialized, metrics["files"], staged.catalog)

    def number(self, lines: DataFrame) -> DataFrame:
        """Add ``file_no`` to each line. The lines are shuffled only if there are too many files to broadcast."""
        return lines.join(
            with_join_hint(self.tallies.selectExpr(*FILE_KEY, "file_no"), self.count),
            list(FILE_KEY),
            "left",
        )

    def outcomes(self, file_keys: DataFrame) -> DataFrame:
        """Return one row per file with its ``outcome``, line counts and ``rows_added``.

        The outcome is ``unreadable``, ``unknown_table``, ``invalid``, ``key_conflict`` or ``loaded``. A
        file is conflict-free if and only if ``file_keys`` assigns it as many keys as it has valid rows,
        so the keys never have to be joined back to the rows.
        """
        key_counts = with_join_hint(
            aggregate(file_keys, ["file_no"], "count(*) AS held"), self.count
        )
        has_key = is_in(
            "table_name", (table.name for table in self.catalog if table.key)
        )
        return self.tallies.join(key_counts, "file_no", "left").selectExpr(
            *FILE_KEY,
            "file_no",
            "table_name",
            f"CASE WHEN unreadable > 0 THEN 'unreadable' WHEN NOT {is_in('table_name', self.catalog.names)} "
            f"THEN 'unknown_table' WHEN invalid > 0 THEN 'invalid' WHEN {has_key} AND coalesce(held, 0) < valid "
            "THEN 'key_conflict' ELSE 'loaded' END AS outcome",
            "records",
            "rejected",
            "invalid",
            "0L AS orphans",
            "IF(outcome = 'loaded', valid, 0) AS rows_added",
        )


def first_file_per_key(
    lines: DataFrame, stored_keys: DataFrame | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first file containing each key of the valid, numbered lines, excluding ``stored_keys``.

    Keys are compared only among rows with equal ``within`` columns. This takes a single aggregation,
    and partial aggregation reduces hot keys before the shuffle.
    """
    file_keys = _valid_keyed_rows(lines).selectExpr(*KEY_COLUMNS, *within, "file_no")
    if stored_keys is not None:
        file_keys = file_keys.unionByName(
            stored_keys.selectExpr(*KEY_COLUMNS, _STORED_FILE_NO_EXPR)
        )
    return aggregate(
        file_keys, [*KEY_COLUMNS, *within], "min(file_no) AS file_no"
    ).where("file_no >= 0")


def distinct_keys_per_file(lines: DataFrame) -> DataFrame:
    """Return each file's distinct keys, for loads where only duplicates within a file count as conflicts."""
    return _valid_keyed_rows(lines).selectExpr(*KEY_COLUMNS, "file_no").distinct()


def first_file_per_supplier_key(
    lines: DataFrame, stored_keys: DataFrame, supplier_id: str
) -> DataFrame:
    """Apply ``first_file_per_key`` per delivery, treating the stored rows its supplier owns as already purged."""
    existing_keys = stored_keys.selectExpr(*KEY_COLUMNS, "owner", "true AS is_stored")
    joined = size_aware_join(
        first_file_per_key(lines, within=["delivery"]),
        existing_keys,
        KEY_COLUMNS,
        "left",
    )
    return joined.where(
        f"is_stored IS NULL OR {supplier_owns_row(supplier_id, 'owner')}"
    )


def reject_files_with_orphans(
    files: DataFrame,
    children: DataFrame,
    parents: DataFrame,
    stored_keys: DataFrame | None,
) -> DataFrame:
    """Count each file's orphan rows and change its outcome from ``loaded`` to ``orphans`` if it has any.

    An orphan is a valid row of ``children`` whose ``row_key`` is neither in ``stored_keys`` nor among the
    ``parents`` of an earlier file. As in SQL, a foreign key containing a null needs no parent.
    """
    parent_keys = _valid_keyed_rows(parents).selectExpr("row_key", "file_no")
    if stored_keys is not None:
        parent_keys = parent_keys.unionByName(
            stored_keys.selectExpr("row_key", _STORED_FILE_NO_EXPR)
        )
    references = aggregate(
        _valid_keyed_rows(children), ["row_key", "file_no"], "count(*) AS rows"
    )
    joined = size_aware_join(
        references,
        aggregate(parent_keys, ["row_key"], "min(file_no) AS since"),
        ["row_key"],
        "left",
    )
    orphan_counts = aggregate(
        joined.where("since IS NULL OR since > file_no"),
        ["file_no"],
        "sum(rows) AS found",
    )
    updates = {
        "orphans": "orphans + found",
        "outcome": "IF(outcome = 'loaded', 'orphans', outcome)",
        "rows_added": "0",
    }
    files_with_counts = size_aware_join(files, orphan_counts, ["file_no"], "left")
    return files_with_counts.selectExpr(
        *replace_columns_when(files.columns, updates, "found > 0")
    )


def exclude_rejected_files(
    rows: DataFrame, files: DataFrame, most_refused: int
) -> DataFrame:
    """Return the valid rows of accepted files.

    ``most_refused`` is an upper bound on the number of rejected files. The rows are shuffled only if
    that is too many to broadcast.
    """
    valid_rows = rows.where("status = 'valid'")
    return (
        valid_rows.join(_rejected_files(files, most_refused), list(FILE_KEY), "anti")
        if most_refused
        else valid_rows
    )


def only_refused(rows: DataFrame, files: DataFrame, most_refused: int) -> DataFrame:
    """Return the valid and invalid rows of rejected files, with each file's ``file_no`` and ``outcome``."""
    return rows.where("status IN ('valid', 'invalid')").join(
        _rejected_files(files, most_refused), list(FILE_KEY)
    )


def _rejected_files(files: DataFrame, max_rejected: int) -> DataFrame:
    return with_join_hint(
        files.where(is_in("outcome", REJECTED_OUTCOMES)).selectExpr(
            *FILE_KEY, "file_no", "outcome"
        ),
        max_rejected,
    )


def _valid_keyed_rows(lines: DataFrame) -> DataFrame:
    return lines.where("status = 'valid' AND row_key IS NOT NULL")
