"""Load jobs for folders of flat files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparedock.plans.loading import LoadOptions, Mode, load_lines
from sparedock.runtime.files import Folder
from sparedock.runtime.scratch import work_folder
from sparedock.sinks.job_log import Job
from sparedock.sinks.target import Target
from sparedock.sources.folders import folder_lines
from sparedock.sources.listing import get_folder_name
from sparedock.sources.records import decode_files


def load_supplier(
    target: Target,
    folder: str,
    *,
    purge: bool = True,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Reload a supplier, using the folder name as its id; see ``load_supplier_lines``."""
    path = Folder(target.spark, str(folder)).qualified()
    with work_folder(target.spark) as work_dir:
        lines = folder_lines(target.spark, [path], options.encoding, work_dir)
        return load_supplier_lines(
            target, get_folder_name(path), lines, purge=purge, options=options
        )


def load_supplier_lines(
    target: Target,
    supplier_id: str,
    lines: DataFrame,
    *,
    purge: bool = True,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Replace a supplier's rows with its delivery, or insert only the missing rows if ``purge`` is False.

    The purge is scoped to ``supplier_id``, regardless of the delivery's contents: rows for other suppliers
    are loaded as usual, and their existing rows are not deleted.
    """
    with target.jobs.start(source="folder", supplier=supplier_id, purge=purge) as job:
        if purge:
            load_lines(target, job, lines, Mode.APPEND, options, purge=supplier_id)
        else:
            load_lines(target, job, lines, Mode.TOP_UP, options)
    return job


def load_folders(
    target: Target,
    folders: Sequence[str] | DataFrame,
    mode: Mode,
    *,
    options: LoadOptions = LoadOptions(),
) -> Job:
    """Load multiple deliveries in one job, from folder paths or a DataFrame of files as accepted by ``decode_files``."""
    with target.jobs.start(
        source="folders", mode=mode.name.lower()
    ) as job, work_folder(target.spark) as work_dir:
        if isinstance(folders, DataFrame):
            lines = decode_files(folders, options.encoding, work=work_dir)
        else:
            lines = folder_lines(
                target.spark, list(map(str, folders)), options.encoding, work_dir
            )
        load_lines(target, job, lines, mode, options)
    return job
