"""Fetch supplier archives from a remote share into the download folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.functions.encoding import DEFAULT_ENCODING
from sparedock.functions.names import ARCHIVE_SUFFIX
from sparedock.functions.sql import literal
from sparedock.operators.joins import size_aware_join
from sparedock.operators.ordering import aggregate
from sparedock.runtime.file_access import write_file
from sparedock.runtime.files import Folder
from sparedock.runtime.scratch import materialize, work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.target import FETCHES, Target, with_job_id
from sparedock.sources.archives import (
    DEFAULT_PATTERN,
    checksum_archives,
    list_archives,
    select_for_sync,
    unpack_archives,
)
from sparedock.sources.parts import dealt_by_size


def fetch_archives(
    target: Target,
    share: str,
    downloads: str,
    *,
    pattern: str = DEFAULT_PATTERN,
    limit: int | None = None,
) -> Job:
    """Copy the archives that a sync would select, including unreadable ones, between folders on any file systems.

    Tasks stream the archives, largest first. Each copy is atomic and overwrites any download with the same name;
    other downloads are kept. If listing the share or a transfer fails, the job fails with that error.
    If nothing is selected, the job completes with a warning. ``Target.fetches`` lists what each job fetched.
    """
    spark = target.spark
    download_dir = Folder(target.spark, str(downloads))
    with target.jobs.start(
        source="fetch", pattern=pattern, limit=limit
    ) as job, work_folder(spark) as work_dir:
        selected_df = dealt_by_size(
            select_for_sync(list_archives(spark, str(share), work_dir), pattern, limit)
        )
        download_dir.file_system.mkdirs(download_dir.location)
        destination = (
            f"concat_ws('/', {literal(download_dir.qualified())}, archive_name)"
        )
        version = target.open()
        bytes_copied = write_file(spark, destination, sources="array((path, size))")
        fetched = version.append(
            FETCHES,
            with_job_id(
                selected_df.select("archive_name", bytes_copied.alias("size")), job.id
            ),
        )
        job.progress["archives"], job.message = (
            fetched.rows,
            f"Fetched {fetched.rows} archives.",
        )
        if fetched.rows:
            version.publish()
        else:
            job.report("warning", "The share has no archive to fetch.")
    return job


def describe_downloads(
    spark: SparkSession, downloads: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """List each archive in a folder with its ``byte_count``, ``sha256`` and the ``record_count`` of its data files.

    ``record_count`` is null if the archive is unreadable.
    """
    with work_folder(spark) as work_dir:
        files = list_archives(spark, str(downloads), work_dir)
        archives = files.where(f"endswith(archive_name, {literal(ARCHIVE_SUFFIX)})")
        lines, unreadable_df = unpack_archives(archives, encoding, work=work_dir)
        summary_df = checksum_archives(archives)
        for details_df in (
            unreadable_df,
            aggregate(lines, ["delivery AS archive_name"], "count(line) AS records"),
        ):
            summary_df = size_aware_join(
                summary_df, details_df, ["archive_name"], "left"
            )
        record_count_expr = (
            "IF(error IS NULL, coalesce(records, 0), NULL) AS record_count"
        )
        return materialize(
            summary_df.selectExpr(
                "archive_name", "byte_count", "sha256", record_count_expr
            )
        )
