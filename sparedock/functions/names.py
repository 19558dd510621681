"""Naming conventions for files, archives and folders."""

from __future__ import annotations

from sparedock.functions.sql import literal, matches

# A data file name consists of the table number and a per-table sequence number, e.g. 400.0001.
DATA_FILE_PATTERN = r"[0-9]{3}\.[0-9]{4}"
SAFE_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
ARCHIVE_SUFFIX = ".7z"
# Deliveries whose name contains this marker (case-insensitive) hold logistics data and are never loaded.
LOGISTICS_MARKER = "_logistics"


def file_name(path: str) -> str:
    return f"substring_index({path}, '/', -1)"


def is_data_file(path: str) -> str:
    return matches(file_name(path), DATA_FILE_PATTERN)


def table_name_from_path(path: str) -> str:
    """Derive the table name from a data file path, e.g. ``t400`` from ``links/400.0001``."""
    return f"concat('t', CAST(substring(CAST({path} AS binary), -8, 3) AS string))"


def is_safe_name(name: str) -> str:
    return matches(name, SAFE_NAME_PATTERN)


def is_logistics(name: str) -> str:
    return f"({name} RLIKE {literal('(?i)' + LOGISTICS_MARKER)})"


def has_archive_suffix(name: str) -> str:
    """Check whether the name ends with the archive extension (case-insensitive)."""
    return f"(endswith({name}, {literal(ARCHIVE_SUFFIX)}) OR endswith({name}, {literal(ARCHIVE_SUFFIX.upper())}))"


def archive_stem(name: str) -> str:
    return f"substring({name}, 1, length({name}) - {len(ARCHIVE_SUFFIX)})"


# Files are loaded in order of name, delivery and path. Row recency is by receipt time, then load order.
FILE_ORDER = (file_name("file_path"), "delivery", "file_path")
LOAD_ORDER = (*FILE_ORDER, "line_no")
RECENCY_ORDER = ("received_at", *LOAD_ORDER)
