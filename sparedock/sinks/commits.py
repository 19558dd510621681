"""Commit log for batch jobs, recording the table and deliveries that each write covers.

A write is committed as soon as it finishes, well before it is published, so that a restarted job can skip it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparedock.runtime.files import Folder, glob_escaped
from sparedock.runtime.sizing import inline_table

_SCHEMA = "run_no int, check_id string, table_name string, write_id string, rows bigint, deliveries array<string>"


class Commit(NamedTuple):
    """A completed write to one table. ``check_id`` identifies the validation run for its source files."""

    run_no: int
    check_id: str
    table_name: str
    write_id: str
    rows: int
    deliveries: list[str]


class CommitLog:
    """Stores each commit as a small JSON file, in one directory per job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def record(self, job_id: int, commit: Commit) -> None:
        self._folder(job_id).create_json(
            f"{commit.table_name}-{uuid.uuid4().hex}.json", commit._asdict()
        )

    def read(self, job_id: int) -> DataFrame:
        """Return the commits of the given job."""
        if not (folder := self._folder(job_id)).exists():
            return inline_table(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).json(glob_escaped(folder.path))

    def _folder(self, job_id: int) -> Folder:
        return Folder(self._spark, f"{self._path}/job-{job_id}")
