"""Load jobs for a download folder of 7z archives.

``downloads`` is the folder's path, or a DataFrame of archives as described in ``sources.archives``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from sparedock.functions.names import (
    ARCHIVE_SUFFIX,
    LOGISTICS_MARKER,
    SAFE_NAME_PATTERN,
)
from sparedock.functions.sql import literal
from sparedock.operators.ordering import total_before
from sparedock.plans.loading import LoadOptions, Mode, load_lines
from sparedock.runtime.scratch import work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.target import Target
from sparedock.sources.archives import (
    DEFAULT_PATTERN,
    archive_lines,
    list_archives,
    select_for_sync,
)


def sync_archives(
    target: Target,
    downloads: str | DataFrame,
    *,
    empty_first: bool = True,
    pattern: str = DEFAULT_PATTERN,
    limit: int | None = None,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Run a full refresh from the selected archives, or append their files if ``empty_first`` is False.

    If no archive is selected, the job completes with a warning. If the selected archives contain no file
    for a known table, it fails. In both cases existing rows are left unchanged.
    """
    with target.jobs.start(source="remote", pattern=pattern, limit=limit) as job:
        selected_df = select_for_sync(
            _resolve_archives(target, downloads), pattern, limit
        )
        if selected_df.selectExpr("archive_name").isEmpty():
            job.message = "The download folder has no archive to load."
            job.report("warning", job.message)
        else:
            _load_archives(target, job, selected_df, empty_first, options)
    return job


def preview_sync(
    target: Target,
    downloads: str | DataFrame,
    *,
    pattern: str = DEFAULT_PATTERN,
    limit: int | None = None,
) -> DataFrame:
    """Dry-run a sync: return each selected archive's ``archive_name`` and ``fetch_order`` without reading its content."""
    with target.jobs.start(
        dry_run=True, source="remote", pattern=pattern, limit=limit
    ) as job:
        names_df = select_for_sync(
            _resolve_archives(target, downloads).selectExpr("archive_name"),
            pattern,
            limit,
        )
        ranked_df = total_before(names_df, [], ["archive_name"])
        job.message = "Listed the archives without loading them."
    return ranked_df.selectExpr("archive_name", "total_before + 1 AS fetch_order")


def load_archive(
    target: Target,
    downloads: str | DataFrame,
    name: str,
    *,
    empty_first: bool = True,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Load one archive by name. With ``empty_first``, this overwrites the rows of *all* suppliers.

    A missing or unreadable archive fails the job and leaves existing rows unchanged.
    """
    if not re.fullmatch(f"{SAFE_NAME_PATTERN}(?i:{re.escape(ARCHIVE_SUFFIX)})", name):
        raise ValueError(
            f"{name!r} is not the plain name of a {ARCHIVE_SUFFIX} archive."
        )
    if LOGISTICS_MARKER in name.lower():
        raise ValueError(f"{name!r} holds logistics data, which is never loaded.")
    with target.jobs.start(source="local", archive=name) as job:
        archive_df = _resolve_archives(target, downloads).where(
            f"archive_name = {literal(name)}"
        )
        if archive_df.selectExpr("archive_name").isEmpty():
            job.fail(f"The download folder has no archive named {name}.")
        else:
            _load_archives(target, job, archive_df, empty_first, options)
    return job


def _resolve_archives(target: Target, downloads: str | DataFrame) -> DataFrame:
    return (
        downloads
        if isinstance(downloads, DataFrame)
        else list_archives(target.spark, str(downloads))
    )


def _load_archives(
    target: Target,
    job: Job,
    archives: DataFrame,
    empty_first: bool,
    options: LoadOptions,
) -> None:
    with work_folder(target.spark) as work_dir:
        lines = archive_lines(archives, options.encoding, work_dir)
        load_lines(
            target, job, lines, Mode.REFRESH if empty_first else Mode.APPEND, options
        )
