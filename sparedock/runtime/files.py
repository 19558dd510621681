"""Read and write small metadata files through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Transfer data in chunks, because the JVM holds several copies of each call's payload.
_BYTES_PER_CALL = 1 << 20


def glob_escaped(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._hadoop_path(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.location)

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and authority), without URL encoding."""
        return self.file_system.makeQualified(self.location).toString()

    def entries(self) -> dict[str, bool]:
        """List the directory, mapping each entry name to whether it is a subdirectory."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        return {
            entry.getPath().getName(): entry.isDirectory()
            for entry in self.file_system.listStatus(self.location)
        }

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        stream = self.file_system.open(self._child(name))
        try:
            return json.loads(
                b"".join(iter(lambda: bytes(stream.readNBytes(_BYTES_PER_CALL)), b""))
            )
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically. Raises FileExistsError if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        text = json.dumps(value) + "\n"
        stream = self.file_system.create(temp_path, False)
        try:
            for start in range(0, len(text), _BYTES_PER_CALL):
                stream.write(text[start : start + _BYTES_PER_CALL].encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def last_number(self, name_format: str) -> int:
        """Return the highest n for which ``name_format.format(n)`` exists, or 0 if there is none.

        Files must be numbered consecutively from 1. Binary search keeps the lookup fast for long histories.
        """
        low, high = 0, 1
        while self.has(name_format.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.has(name_format.format(mid)) else (low, mid)
        return low

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
