"""Data quality checks and dry-run load reports for deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES, Catalog
from sparedock.operators.delimited import parse_delimited
from sparedock.operators.fixed_width import match_forms
from sparedock.operators.integrity import (
    find_key_collisions,
    find_key_conflicts,
    count_foreign_supplier_rows,
    orphans,
    count_stored_orphans,
)
from sparedock.operators.inventory import first_records_per_file, with_record_numbers
from sparedock.operators.joins import union_all
from sparedock.operators.load_reports import (
    reconcile_record_counts,
    run_preflight_checks,
    compute_purge_totals,
    compute_refresh_totals,
)
from sparedock.operators.merging import diff_releases
from sparedock.operators.profiling import (
    audit_barcodes,
    audit_encodings,
    profile_columns,
    profile_line_lengths,
)
from sparedock.operators.rows import FILE_KEY, LINE_KEY, to_text_rows, transform_rows
from sparedock.operators.search import audit_search_columns
from sparedock.operators.validation import (
    can_be_invalid,
    list_violations,
    prune_catalog,
)
from sparedock.plans import merges
from sparedock.queries.common import create_empty_target, get_supplier_plan
from sparedock.sources.dataset import Dataset
from sparedock.sources.records import decode_files, filter_records

# Maximum number of characters shown for a sampled rejected line.
FIXED_EXCERPT, DELIMITED_EXCERPT = 120, 200


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines whose length matches no layout and return the quarantine table."""
    dataset = Dataset(spark, folder)
    target = create_empty_target(dataset)
    merges.quarantine_rejects(
        target, match_forms(filter_records(dataset.lines(), SPARES.names), SPARES)
    )
    return target.quarantine().selectExpr(
        *LINE_KEY, "table_name", "reason", "length(line) AS line_length", "line"
    )


def sample_rejects(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rejected records of each fixed-width and delimited file, truncated for display."""

    def sample_excerpts(matched: DataFrame, mode: str, max_length: int) -> DataFrame:
        rejects = matched.where("reject IS NOT NULL")
        truncated = rejects.selectExpr(
            f"'{mode}' AS parse_mode",
            *LINE_KEY,
            "line_length",
            f"left(line, {max_length}) AS excerpt",
        )
        return first_records_per_file(truncated, count).drop("record_no")

    dataset = Dataset(spark, folder)
    lines = filter_records(dataset.lines(), SPARES.names)
    fixed_samples = with_record_numbers(
        sample_excerpts(match_forms(lines, SPARES), "fixed", FIXED_EXCERPT), lines
    )
    records = filter_records(
        decode_files(dataset.table("delimited_files"), tables=SPARES.names)
    )
    delimited_samples = sample_excerpts(
        parse_delimited(records, SPARES), "delimited", DELIMITED_EXCERPT
    )
    samples = fixed_samples.unionByName(
        delimited_samples.selectExpr("*", "line_no AS record_no")
    )
    return samples.selectExpr(
        "parse_mode", *FILE_KEY, "record_no", "line_length", "excerpt"
    )


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records accepted, rejected or dropped as duplicate addresses in each file of a known table."""
    return reconcile_record_counts(Dataset(spark, folder).lines(), SPARES)


def dedup_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the first address per file, supplier and address type, and count the duplicates dropped."""
    table = SPARES["t040"]
    return to_text_rows(Dataset(spark, folder).lines(), table).selectExpr(
        *LINE_KEY, *table.loaded_names, "repeats AS dropped"
    )


def value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List delivered values that violate their column's type, length or not-null constraint."""

    def find_violations(rows: DataFrame, tables: Catalog) -> DataFrame:
        return list_violations(rows, tables, LINE_KEY)

    return transform_rows(
        Dataset(spark, folder).lines(spread=True),
        Catalog(filter(can_be_invalid, prune_catalog(SPARES))),
        find_violations,
    )


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find primary keys that are duplicated within a delivery or already stored."""
    dataset = Dataset(spark, folder)
    return find_key_conflicts(dataset.lines(spread=True), dataset.stored(), SPARES)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles that delivered rows reference but that are neither in the same delivery nor stored."""
    dataset = Dataset(spark, folder)
    violations = orphans(
        dataset.lines(spread=True), dataset.table("stored_articles"), SPARES, "t200"
    )
    return violations.selectExpr(
        "delivery", "table_name", "dlnr", "artnr", "orphan_rows"
    )


def orphaned_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count each supplier's stored references and linkages whose article key is missing or matches no stored article."""
    return count_stored_orphans(Dataset(spark, folder).stored(), SPARES, "t200")


def stale_search_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored rows with missing or stale search columns per supplier, to show which need ``make_searchable``."""
    stored = Dataset(spark, folder).stored(
        *(table.name for table in SPARES if table.search)
    )
    return union_all(
        audit_search_columns(rows, SPARES[name]) for name, rows in stored.items()
    )


def derived_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct references or criteria that produce the same derived key."""
    return find_key_collisions(
        Dataset(spark, folder).lines(spread=True), SPARES.only("t203", "t210")
    )


def foreign_supplier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows delivered with another supplier's code, which the delivering supplier's purge never deletes."""
    dataset = Dataset(spark, folder)
    return count_foreign_supplier_rows(
        dataset.lines(spread=True), get_supplier_plan(dataset), SPARES
    )


def preflight_supplier_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report the file at which a fail-fast reload of each supplier would abort."""
    dataset = Dataset(spark, folder)
    return run_preflight_checks(
        dataset.lines(spread=True), get_supplier_plan(dataset), dataset.stored(), SPARES
    )


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that a full refresh would load, per file, table and supplier and in total."""
    dataset = Dataset(spark, folder)
    return compute_refresh_totals(
        dataset.lines(spread=True), get_supplier_plan(dataset), SPARES
    )


def purge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that each supplier's purge would delete in a batch."""
    dataset = Dataset(spark, folder)
    return compute_purge_totals(dataset.stored(), get_supplier_plan(dataset), SPARES)


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the planned deliveries with the stored release and return the added, removed and changed keys."""
    dataset = Dataset(spark, folder)
    return diff_releases(
        get_supplier_plan(dataset).planned(dataset.lines(spread=True, arrival=True)),
        dataset.stored(),
        SPARES,
    )


def line_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivery's line lengths with the table's typical length to detect layout drift."""
    return profile_line_lengths(Dataset(spark, folder).lines())


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null, blank and distinct counts and the maximum length of every delivered column."""
    return profile_columns(Dataset(spark, folder).lines(spread=True), SPARES)


def encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which raw files would be corrupted by decoding as Windows-1252, such as UTF-8 files."""
    return audit_encodings(Dataset(spark, folder).table("delimited_files"))


def barcode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered barcode's format and check digit, and count the articles that share it."""
    return audit_barcodes(to_text_rows(Dataset(spark, folder).lines(), SPARES["t209"]))
