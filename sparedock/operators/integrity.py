"""Cross-row integrity checks for primary keys, foreign keys, derived keys and supplier ownership."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparedock.catalog import SUPPLIER_COLUMN, Catalog, Table
from sparedock.functions.sql import pushdown_barrier, literal, quoted
from sparedock.functions.suppliers import supplier_owns_row
from sparedock.operators.file_outcomes import KEY_COLUMNS
from sparedock.operators.joins import size_aware_join, union_all
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import (
    FILE_KEY,
    key_as_text,
    row_key,
    row_owner_expr,
    select_valid,
    select_stored_keys,
    transform_rows,
)
from sparedock.operators.slots import case_by_table, slot_for_column, column_value_expr
from sparedock.operators.supplier_plan import SupplierPlan
from sparedock.operators.validation import prune_catalog


def union_stored_keys(
    stored_tables: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Union the results of ``select_stored_keys`` for several tables."""
    return union_all(
        select_stored_keys(catalog[name], df) for name, df in stored_tables.items()
    )


def find_key_conflicts(
    lines: DataFrame, stored_tables: Mapping[str, DataFrame], catalog: Catalog
) -> DataFrame:
    """Find primary keys that are duplicated within a delivery or would conflict with stored rows on append.

    Rows are first aggregated by key and file to eliminate hot keys. The rest needs one more shuffle by key.
    """
    keyed_catalog = Catalog(
        table for table in prune_catalog(catalog, key=True) if table.key
    )
    valid_rows = select_valid(
        lines,
        keyed_catalog,
        lambda tables: [*FILE_KEY, "table_name", f"{row_key(tables)} AS row_key"],
    )
    counts_per_file = aggregate(
        valid_rows, [*KEY_COLUMNS, *FILE_KEY], "count(*) AS copies"
    ).drop("file_path")
    all_keys = counts_per_file.unionByName(
        union_stored_keys(stored_tables, catalog).drop("owner"),
        allowMissingColumns=True,
    )
    counts = aggregate(
        all_keys.repartition(*KEY_COLUMNS),
        [*KEY_COLUMNS, "delivery"],
        "sum(copies) AS copies",
        "count(*) AS file_count",
    )
    flagged = counts.selectExpr(
        "*",
        f"bool_or(delivery IS NULL) OVER (PARTITION BY {', '.join(KEY_COLUMNS)}) AS is_stored",
    )
    return flagged.where(
        "delivery IS NOT NULL AND (copies > 1 OR is_stored)"
    ).selectExpr(
        "delivery",
        "table_name",
        f"{key_as_text(keyed_catalog, 'row_key')} AS key_text",
        "copies",
        "file_count",
        "is_stored",
    )


def orphans(
    lines: DataFrame, stored_parents: DataFrame, catalog: Catalog, parent_table: str
) -> DataFrame:
    """Count delivered rows whose parent row is neither in the same delivery nor already stored.

    Parents and children are read in one scan and matched in one aggregation. Only the keys that remain
    unmatched are anti-joined against the stored rows.
    """
    child_tables = [table.name for table in catalog if parent_table in table.parents]
    parent_key = catalog[parent_table].key
    key_columns = list(map(quoted, parent_key))

    def build_select_exprs(tables: Catalog) -> list[str]:
        return [
            "delivery",
            "table_name",
            *(
                f"{column_value_expr(tables, name)} AS {quoted(name)}"
                for name in parent_key
            ),
        ]

    valid_rows = select_valid(
        lines,
        prune_catalog(catalog.only(parent_table, *child_tables), parent_key),
        build_select_exprs,
    )
    count_exprs = (
        f"count_if(table_name = {literal(name)}) AS {quoted(name)}"
        for name in (parent_table, *child_tables)
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    unmatched = aggregate(valid_rows, ["delivery", *key_columns], *count_exprs).where(
        f"{quoted(parent_table)} = 0 AND {key_not_null}"
    )
    orphan_keys = size_aware_join(
        unmatched, stored_parents.selectExpr(*key_columns), parent_key, "anti"
    )
    return orphan_keys.unpivot(
        ["delivery", *parent_key], child_tables, "table_name", "orphan_rows"
    ).where("orphan_rows > 0")


def count_stored_orphans(
    stored_tables: Mapping[str, DataFrame], catalog: Catalog, parent_table: str
) -> DataFrame:
    """Count total rows, rows with a null foreign key and orphan rows per stored child table and supplier."""
    parent_key = catalog[parent_table].key
    columns = list(map(quoted, dict.fromkeys([SUPPLIER_COLUMN, *parent_key])))
    child_rows = union_all(
        df.selectExpr(f"{literal(name)} AS table_name", *columns)
        for name, df in stored_tables.items()
        if parent_table in catalog[name].parents
    )
    counts = aggregate(child_rows, ["table_name", *columns], "count(*) AS rows")
    key_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in parent_key)
    return aggregate(
        size_aware_join(
            counts,
            stored_tables[parent_table].selectExpr(
                *map(quoted, parent_key), "true AS found"
            ),
            parent_key,
            "left",
        ),
        ["table_name", SUPPLIER_COLUMN],
        "sum(rows) AS row_count",
        f"sum(IF({key_not_null}, 0, rows)) AS unassigned_rows",
        f"sum(IF({key_not_null} AND found IS NULL, rows, 0)) AS orphan_rows",
    )


def find_key_collisions(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Find derived keys shared by rows whose key fields differ, as opposed to true duplicates."""

    def encode_key_fields(table: Table) -> str:
        """Build SQL that concatenates the key fields, length-prefixed to keep their boundaries unambiguous."""
        slot_columns = [
            slot_for_column(table, name) for name in table.derived_key.parts
        ]
        return f"concat_ws(':', {', '.join(f'octet_length({column}), {column}' for column in slot_columns)})"

    def select_key_fields(df: DataFrame, tables: Catalog) -> DataFrame:
        return df.selectExpr(
            "table_name",
            f"{row_key(tables)} AS row_key",
            f"{case_by_table(tables, encode_key_fields)} AS fields",
        )

    count_exprs = ("count(DISTINCT fields) AS identities", "count(*) AS row_count")
    keyed_rows = transform_rows(
        lines, prune_catalog(catalog, key=True), select_key_fields
    )
    return aggregate(keyed_rows, ["table_name", "row_key"], *count_exprs).where(
        "identities > 1"
    )


def count_foreign_supplier_rows(
    lines: DataFrame, plan: SupplierPlan, catalog: Catalog
) -> DataFrame:
    """Count rows that a planned supplier delivers but does not own, flagging those a later supplier purges."""

    def build_select_exprs(tables: Catalog) -> list[str]:
        return [
            "delivery",
            "table_name",
            f"{column_value_expr(tables, SUPPLIER_COLUMN)} AS dlnr",
            f"{row_owner_expr(tables)} AS owner",
        ]

    supplier_tables = Catalog(
        table
        for table in prune_catalog(catalog, [SUPPLIER_COLUMN])
        if table.supplier_column
    )
    valid_rows = select_valid(plan.planned(lines), supplier_tables, build_select_exprs)
    counts = aggregate(valid_rows, valid_rows.columns, "count(*) AS row_count")
    with_supplier_ids = plan.with_owning_ids(
        counts.selectExpr("*", f"{plan.supplier_of_delivery} AS supplier_id")
    )
    foreign_counts = with_supplier_ids.selectExpr(
        "*", pushdown_barrier(is_own=supplier_owns_row("supplier_id", "owner"))
    ).where("NOT is_own")
    purged_later_expr = "coalesce(last_id > supplier_id, false) AS purged_later"
    return foreign_counts.selectExpr(
        "supplier_id", "table_name", "dlnr", "row_count", purged_later_expr
    )
