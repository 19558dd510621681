"""Reports on the load job history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.operators.job_reports import (
    summarize_errors,
    get_latest_jobs,
    get_pending_suppliers,
    compute_volume_changes,
)
from sparedock.sources.dataset import Dataset


def job_history(
    spark: SparkSession, folder: str, limit: int = 50, job_id: int | None = None
) -> DataFrame:
    """Return the current state of the latest jobs, or of the job with ``job_id``."""
    return get_latest_jobs(Dataset(spark, folder).table("job_updates"), limit, job_id)


def job_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise job errors by level, table and headline."""
    return summarize_errors(Dataset(spark, folder).table("job_updates"))


def resume_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the pending suppliers of each unfinished batch."""
    return get_pending_suppliers(Dataset(spark, folder).table("job_updates"))


def supplier_volume_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each supplier's loaded row count between batches, flagging drops of more than half."""
    return compute_volume_changes(Dataset(spark, folder).table("job_updates"))
