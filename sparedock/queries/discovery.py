"""Queries that discover, unpack and order delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES, catalog_from_columns
from sparedock.functions.encoding import DEFAULT_ENCODING
from sparedock.functions.names import is_safe_name, table_name_from_path
from sparedock.functions.suppliers import numeric_id, padded_id
from sparedock.operators.inventory import (
    count_data_files,
    first_records_per_file,
    union_in_load_order,
    list_data_files,
    route_tables,
)
from sparedock.operators.ordering import total_before
from sparedock.operators.rows import FILE_KEY
from sparedock.operators.supplier_plan import select_supplier_sources
from sparedock.sources.archives import (
    inspect_archives,
    select_for_single_load,
    unpack_archives,
)
from sparedock.sources.dataset import Dataset
from sparedock.sources.records import decode_files, filter_records


def discover_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every delivered data file with its table, line count and record count."""
    return list_data_files(Dataset(spark, folder).lines())


def discovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count tables and data files per delivery and in total."""
    return count_data_files(Dataset(spark, folder).lines())


def route_known_tables(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report whether each delivered table is in the target's column definitions, and the files skipped if not."""
    dataset = Dataset(spark, folder)
    _, report = route_tables(
        dataset.lines(),
        catalog_from_columns(dataset.table("catalog_columns")).names,
        strict=strict,
    )
    return report


def sample_records(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` records of each data file, for manual inspection of its layout."""
    samples = first_records_per_file(
        filter_records(Dataset(spark, folder).lines()), count
    )
    return samples.selectExpr(*FILE_KEY, "record_no", "line_no", "line")


def decode_file_records(
    spark: SparkSession, folder: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Decode the raw delimited data files into numbered text records."""
    records = decode_files(Dataset(spark, folder).table("delimited_files"), encoding)
    return records.where("line IS NOT NULL").selectExpr(
        *FILE_KEY, "line_no AS record_no", "line"
    )


def unpack_archive_records(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Unpack the data files of all readable archives into numbered text records."""
    lines, _ = unpack_archives(
        Dataset(spark, folder).table("remote_archives"), strict=strict
    )
    return lines.where("line IS NOT NULL").selectExpr(
        "delivery AS archive_name",
        "file_path",
        f"{table_name_from_path('file_path')} AS table_name",
        "line_no AS record_no",
        "line",
    )


def verify_local_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the name and content of each archive available for a single-archive load."""
    reports = inspect_archives(
        select_for_single_load(Dataset(spark, folder).table("remote_archives"))
    )
    return reports.selectExpr(
        "archive_name",
        f"{is_safe_name('archive_name')} AS name_ok",
        "error IS NULL AS readable",
        "file_count",
        "data_file_count",
        "unpacked_bytes",
    )


def resolve_supplier_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Select one source per supplier in the landing folder, with its batch position and purge key values."""
    sources = select_supplier_sources(Dataset(spark, folder).table("delivery_listing"))
    return total_before(sources, [], ["supplier_id"]).selectExpr(
        "supplier_id",
        "total_before + 1 AS plan_no",
        "kind",
        "delivery",
        f"{padded_id('supplier_id')} AS dlnr_text",
        f"{numeric_id('supplier_id')} AS dlnr_number",
    )


def union_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Union each known table's records from the landing folder and the archives, numbered in load order."""
    dataset = Dataset(spark, folder)
    remote_lines, _ = unpack_archives(dataset.table("remote_archives"))
    return union_in_load_order(
        {"landing": dataset.lines(), "remote": remote_lines}, SPARES.names
    )
