"""Append-only log of load jobs, including the progress needed to resume a batch."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparedock.runtime.files import Folder
from sparedock.runtime.sizing import inline_table

logger = logging.getLogger(__name__)

# One row per update. Null means not supplied; ``finished`` is true to end a job and false to reopen it.
UPDATE_SCHEMA = (
    "job_id bigint, seq bigint, updated_at timestamp, status string, dry_run boolean, message string, "
    "progress string, "
    "errors array<struct<level string, message string, supplier string, table_name string, file_name string>>, "
    "finished boolean"
)

# Value of ``progress["kind"]`` for a job that loads all suppliers in a landing directory.
BATCH_KIND = "supplier_batch"


def _update_file_name(job_id: int | str, seq: int | str) -> str:
    return f"job-{job_id}-update-{seq}.json"


@dataclass
class Job:
    """The state of a job. As a context manager, it marks the job completed, or marks it failed and re-raises."""

    folder: Folder = field(repr=False)
    id: int
    progress: dict[str, Any]
    dry_run: bool = False
    status: str = "running"
    message: str | None = None
    errors: list[dict[str, str | None]] = field(default_factory=list)
    seq: int = 0

    def __post_init__(self) -> None:
        self._reported = {frozenset(entry.items()) for entry in self.errors}

    @property
    def run_no(self) -> int:
        """The run number, which is 1 unless the job is a resumed batch."""
        return self.progress.get("run_no", 1)

    def report(self, level: str, message: str, **context: str | None) -> None:
        """Record a ``warning`` or ``error``, ignoring duplicates.

        ``context`` may include ``supplier``, ``table_name`` or ``file_name``.
        """
        entry = {"level": level, "message": message, **context}
        if frozenset(entry.items()) not in self._reported:
            self._reported.add(frozenset(entry.items()))
            logger.info("Job %d: %s", self.id, entry)
            self.errors.append(entry)

    def fail(self, message: str) -> None:
        """Mark the job as failed without raising an exception."""
        self.report("error", message)
        self.status, self.message = "failed", message

    def save(self, finished: bool | None = None) -> None:
        update = {
            "job_id": self.id,
            "seq": self.seq + 1,
            "updated_at": datetime.now(UTC).isoformat(timespec="milliseconds"),
            "status": self.status,
            "dry_run": self.dry_run,
            "message": self.message,
            "progress": json.dumps(self.progress),
            "errors": self.errors,
            "finished": finished,
        }
        self.folder.create_json(_update_file_name(self.id, update["seq"]), update)
        self.seq += 1

    def __enter__(self) -> Job:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is not None:
            self.fail(str(error) or error_type.__name__)
        elif self.status == "running":
            self.status = "completed"
        self.save(finished=True)


class JobLog:
    """Stores each job update as a small JSON file in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def start(self, *, dry_run: bool = False, **progress: Any) -> Job:
        """Create and save a new running job."""
        job = Job(self._folder, self.last_id() + 1, progress, dry_run)
        job.save()
        return job

    def last_id(self) -> int:
        return self._folder.last_number(_update_file_name("{}", 1))

    def get(self, job_id: int) -> Job:
        """Load the latest saved state of a job."""
        seq = self._folder.last_number(_update_file_name(job_id, "{}"))
        if seq == 0:
            raise LookupError(f"There is no job {job_id}.")
        latest_update = self._folder.read_json(_update_file_name(job_id, seq))
        state = {
            name: latest_update[name]
            for name in ("dry_run", "status", "message", "errors", "seq")
        }
        return Job(self._folder, job_id, json.loads(latest_update["progress"]), **state)

    def updates(self) -> DataFrame:
        """Return all job updates, as input for the reports in ``operators.job_reports``."""
        if not self._folder.exists():
            return inline_table(self._spark, [], UPDATE_SCHEMA)
        return self._spark.read.schema(UPDATE_SCHEMA).json(self._folder.path)
