"""Restore the catalog tables from a plain-text SQL dump, without a database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.dump_format import (
    parse_copy_fields,
    has_valid_escapes,
    is_tsvector,
    parse_copy_header,
    parse_tsvector,
)
from sparedock.functions.sql import (
    array_literal,
    pushdown_barrier,
    case_when,
    literal,
    quoted,
)
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import row_key
from sparedock.operators.slots import slot_names, slot, slot_for_column
from sparedock.operators.validation import validate
from sparedock.runtime.parallel import run_concurrently
from sparedock.runtime.scratch import materialize_with_metrics, work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.target import Target, lineage_exprs, spec_of
from sparedock.sources.dumps import DumpLines, DumpRefused, read_dump


def restore_dump(
    target: Target, paths: str | Sequence[str], *, empty_first: bool = False
) -> Job:
    """Restore plain or gzip-compressed dump files into empty tables, or replace all rows with ``empty_first``.

    Fields are mapped to columns by name and preserved as is, including empty strings, padding, keys and search vectors.
    Columns missing from a COPY block are null. The job's ``tables`` entry holds the row counts.

    The restore is atomic. DumpRefused reports the first unknown table or column, wrong field count, value that
    is invalid for its column, duplicate primary key or file that ends within a block.
    """
    spark = target.spark
    paths = [paths] if isinstance(paths, str) else list(map(str, paths))
    with target.jobs.start(source="dump") as job, work_folder(spark) as work_dir:
        version = target.open()
        for spec in map(spec_of, target.catalog):
            if (
                not empty_first
                and version.has(spec)
                and not version.read(spec).isEmpty()
            ):
                raise DumpRefused(
                    f"{spec.name} has rows already. Restore with empty_first to replace them."
                )
            version.clear(spec)
        dump = read_dump(spark, paths, work_dir)
        blocks = [
            _parse_block_header(header, target.catalog) for header in dump.openings
        ]
        tables, write_results = (
            target.catalog.only(*(table.name for table, _ in blocks)),
            [],
        )
        if blocks:
            dump_catalog = _with_vectors_as_text(tables)
            rows = _stage_validated_rows(dump, blocks, dump_catalog, work_dir)
            write_tasks = (
                partial(
                    version.append,
                    spec_of(t),
                    _to_typed_rows(rows, t, dump_catalog[t.name], job),
                )
                for t in tables
            )
            _, *write_results = run_concurrently(
                spark, [partial(_check_unique_keys, rows, dump_catalog), *write_tasks]
            )
        version.publish()
        job.progress["tables"] = {
            table.name: write_result.rows
            for table, write_result in zip(tables, write_results)
        }
        job.progress["total_rows"] = sum(
            write_result.rows for write_result in write_results
        )
        job.message = (
            f"Restored {job.progress['total_rows']} rows of {len(tables)} tables."
        )
    return job


def _parse_block_header(header: str, catalog: Catalog) -> tuple[Table, list[str]]:
    """Validate a COPY block header and return its table and column names."""
    name, columns = parse_copy_header(header) or (None, [])
    if name not in catalog:
        raise DumpRefused(f"The dump has an unknown table: {header}")
    table = catalog[name]
    if invalid_columns := [
        column
        for column in columns
        if column not in table.column_names or columns.count(column) > 1
    ]:
        raise DumpRefused(
            f"The dump has an unknown or doubled column {invalid_columns[0]}: {header}"
        )
    if unsupported_columns := [
        column for column in table.columns if not column.is_known
    ]:
        raise DumpRefused(
            f"The type of {name}.{unsupported_columns[0].name} cannot be checked."
        )
    return table, columns or table.column_names


def _with_vectors_as_text(catalog: Catalog) -> Catalog:
    """Return the catalog with the dump's schema, in which ``tsvector`` columns are ordinary text fields."""
    return Catalog(
        replace(
            table,
            columns=tuple(
                replace(c, type="text") if c.type == "tsvector" else c
                for c in table.columns
            ),
        )
        for table in catalog.delimited()
    )


def _stage_validated_rows(
    dump: DumpLines,
    blocks: Sequence[tuple[Table, list[str]]],
    catalog: Catalog,
    work_dir: str,
) -> DataFrame:
    """Parse and validate the rows of all tables into slot columns in one pass, and stage them partitioned by table."""

    def field_expr(index: int) -> str:
        positions_by_block = (
            dict(zip(columns, range(len(columns)))) for _, columns in blocks
        )
        column_by_block = (
            dict(enumerate(table.column_names)).get(index) for table, _ in blocks
        )
        return f"get(fields, {array_literal(positions.get(name, -1) for positions, name in zip(positions_by_block, column_by_block))}[opening])"

    fields_df = dump.lines.selectExpr(
        "*", pushdown_barrier(fields=parse_copy_fields("line"))
    )
    slot_exprs = (
        f"{field_expr(index)} AS {slot(index)}" for index in range(catalog.widest)
    )
    format_checks = [
        ("NOT is_valid_utf8(line)", "'text that is not UTF-8'"),
        (
            f"size(fields) <> {array_literal(len(columns) for _, columns in blocks)}[opening]",
            "'a wrong number of fields'",
        ),
        (f"NOT {has_valid_escapes('line')}", "'an unknown escape'"),
    ]
    table_name_expr = (
        f"{array_literal(table.name for table, _ in blocks)}[opening] AS table_name"
    )
    rows = validate(
        fields_df.selectExpr(
            "file",
            "line_no",
            table_name_expr,
            f"{case_when(format_checks)} AS flaw",
            *slot_exprs,
        ),
        catalog,
    )
    vector_columns = sorted(
        {
            (table.name, c.name)
            for table, _ in blocks
            for c in table.columns
            if c.type == "tsvector"
        }
    )
    invalid_vector_expr = case_when(
        (
            f"table_name = {literal(name)} AND NOT {is_tsvector(slot_for_column(catalog[name], column))}",
            literal(column),
        )
        for name, column in vector_columns
    )
    problem_expr = f"coalesce(flaw, violation, 'not_a_vector in ' || {invalid_vector_expr}) AS problem"
    staged_df, metrics = materialize_with_metrics(
        rows.selectExpr(
            "file", "line_no", "table_name", problem_expr, *slot_names(catalog)
        ),
        "min(IF(problem IS NULL, NULL, format_string('%s, line %d, has %s', file, line_no, problem))) AS problem",
        path=f"{work_dir}/rows",
        partition_by="table_name",
    )
    if metrics.get("problem"):
        raise DumpRefused(f"The dump cannot be restored: {metrics['problem']}.")
    return staged_df


def _check_unique_keys(rows: DataFrame, catalog: Catalog) -> None:
    key_counts_df = aggregate(
        rows, ["table_name", f"{row_key(catalog)} AS row_key"], "count(*) AS rows"
    )
    if duplicate := key_counts_df.where("rows > 1 AND row_key IS NOT NULL").first():
        raise DumpRefused(
            f"The dump repeats a primary key of {duplicate.table_name}: {duplicate.row_key!r}."
        )


def _to_typed_rows(
    rows: DataFrame, table: Table, dump_table: Table, job: Job
) -> DataFrame:
    def cast_expr(name: str) -> str:
        column = table.column(name)
        slot_name = slot_for_column(dump_table, name)
        return (
            parse_tsvector(slot_name)
            if column.type == "tsvector"
            else f"CAST({slot_name} AS {column.spark_type})"
        )

    table_df = rows.where(f"table_name = {literal(table.name)}").selectExpr(
        "*", "'dump' AS delivery", "file AS file_path"
    )
    return table_df.selectExpr(
        *(f"{cast_expr(name)} AS {quoted(name)}" for name in table.column_names),
        *lineage_exprs(job.id),
    )
