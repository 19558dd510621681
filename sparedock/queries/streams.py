"""Queries that run a streaming job until all available data is processed and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES, Catalog
from sparedock.queries.common import create_empty_target, create_stored_target
from sparedock.sources.dataset import Dataset
from sparedock.streaming.ingest import (
    STAGED_ROWS,
    start_archive_ingest,
    start_insert_only_merge,
)
from sparedock.streaming.monitoring import (
    read_job_states,
    read_reject_rates,
    start_job_states,
    start_reject_counts,
)


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack and parse all incoming archives and return the staging table."""
    dataset = Dataset(spark, folder)
    target = create_empty_target(dataset)
    start_archive_ingest(target, dataset.stream("remote_archives")).awaitTermination()
    return target.open().read(STAGED_ROWS)


def stream_insert_linkages(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each new linkage key from the stream of lines once and return the linkages table."""
    dataset = Dataset(spark, folder)
    table = SPARES["t400"]
    target = create_stored_target(dataset, Catalog([table]))
    start_insert_only_merge(
        target, table.name, dataset.stream("delivery_lines")
    ).awaitTermination()
    value_columns = (
        "artnr",
        "dlnr",
        "genartnr",
        "vknzielart",
        "vknzielnr",
        "lfdnr",
        "lflag",
    )
    linkages = target.read(table.name, origin=True)
    return linkages.selectExpr(
        f"{table.key[0]} AS row_key",
        *value_columns,
        "_action <=> 'inserted' AS inserted",
    )


def stream_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and rejects per delivery and hour of arrival."""
    dataset = Dataset(spark, folder)
    target = create_empty_target(dataset)
    start_reject_counts(
        target, dataset.stream("delivery_lines"), SPARES
    ).awaitTermination()
    return read_reject_rates(target)


def stream_job_states(spark: SparkSession, folder: str) -> DataFrame:
    """Process the stream of job updates and return the current state of each job."""
    dataset = Dataset(spark, folder)
    target = create_empty_target(dataset)
    start_job_states(target, dataset.stream("job_updates")).awaitTermination()
    return read_job_states(target)
