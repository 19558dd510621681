"""Load supplier flat-file deliveries into a vehicle spare parts catalog with Apache Spark."""

from sparedock.catalog import (
    SPARES,
    Catalog,
    catalog_from_definitions,
    catalog_from_toml,
)
from sparedock.plans.archives import load_archive, preview_sync, sync_archives
from sparedock.plans.backfills import make_searchable, trim_column
from sparedock.plans.compaction import compact_tables
from sparedock.plans.fetching import describe_downloads, fetch_archives
from sparedock.plans.folders import load_folders, load_supplier
from sparedock.plans.history import build_history, read_history
from sparedock.plans.loading import InputRefused, LoadOptions, Mode
from sparedock.plans.merges import insert_new_keys, insert_new_rows, upsert
from sparedock.plans.purging import PurgeBlocked, purge_supplier
from sparedock.plans.replay import replay_quarantine
from sparedock.plans.restoring import restore_dump
from sparedock.runtime.session import get_session
from sparedock.sinks.dumps import write_dump
from sparedock.sinks.target import Target
from sparedock.sources.dumps import DumpRefused

__all__ = [
    "SPARES",
    "Catalog",
    "DumpRefused",
    "InputRefused",
    "LoadOptions",
    "Mode",
    "PurgeBlocked",
    "Target",
    "build_history",
    "catalog_from_definitions",
    "catalog_from_toml",
    "compact_tables",
    "describe_downloads",
    "fetch_archives",
    "get_session",
    "insert_new_keys",
    "insert_new_rows",
    "load_archive",
    "load_folders",
    "load_supplier",
    "make_searchable",
    "preview_sync",
    "read_history",
    "replay_quarantine",
    "restore_dump",
    "sync_archives",
    "trim_column",
    "upsert",
    "write_dump",
]
