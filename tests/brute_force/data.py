"""In-memory reference dataset, with tables as lists of dicts and deliveries as parsed files."""

from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import rules
from tests.java_archives import read_archive

_STORED_TABLE_NAMES = {
    "t042": "stored_countries",
    "t200": "stored_articles",
    "t203": "stored_references",
    "t400": "stored_linkages",
}


@dataclass
class Record:
    """A non-blank line with its cleaned (``text``) and type-converted (``row``) values. Both are None if rejected."""

    file: "File" = field(repr=False)
    line_no: int
    record_no: int
    line: str
    received_at: object
    text: dict | None = None
    row: dict | None = None
    violations: dict = field(default_factory=dict)
    repeat: bool = False

    @property
    def place(self):
        return self.file.delivery, self.file.path, self.line_no

    @property
    def table(self):
        return self.file.table

    @cached_property
    def key(self):
        return self.table, rules.key_text(self.table, self.row)


class File:
    def __init__(self, delivery, path, lines, delimited=False, parse=rules.parse_fixed):
        """Parse and validate ``lines``, a list of (line_no, line, received_at) tuples."""
        self.delivery = delivery
        self.path = path
        self.table = rules.get_table_name(path)
        self.order = (rules.get_file_name(path), delivery, path)
        self.known = self.table in rules.COLUMNS
        self.line_count = len(lines)
        non_blank = [line for line in sorted(lines) if line[1].strip()]
        self.records = [
            Record(self, line_no, n, line, ts)
            for n, (line_no, line, ts) in enumerate(non_blank, 1)
        ]
        seen_address_keys = set()
        for record in self.records if self.known else ():
            record.text = (rules.parse_delimited if delimited else parse)(
                self.table, record.line
            )
            if record.text is None:
                continue
            converted = {
                name: rules.convert_value(self.table, name, value)
                for name, value in record.text.items()
            }
            record.row = {name: value for name, (value, _) in converted.items()}
            record.violations = {
                name: violation
                for name, (_, violation) in converted.items()
                if violation
            }
            if self.table == "t040" and not delimited:
                record.repeat = record.key in seen_address_keys
                seen_address_keys.add(record.key)
        self.rejects = [
            record for record in self.records if self.known and record.text is None
        ]
        self.rows = [
            record for record in self.records if record.text and not record.repeat
        ]
        self.valid = [record for record in self.rows if not record.violations]

    @classmethod
    def from_bytes(cls, delivery, path, content, delimited=False):
        return cls(
            delivery,
            path,
            [(n, line, None) for n, line in enumerate(rules.decode(content), 1)],
            delimited,
        )


def get_data_files(files):
    """Return only the data files, sorted in load order."""
    return sorted((file for file in files if file.table), key=lambda file: file.order)


class ReferenceDataset:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    @cached_property
    def landing(self):
        lines_by_file = defaultdict(list)
        for row in self.table("delivery_lines"):
            lines_by_file[row["delivery"], row["file_path"]].append(
                (row["line_no"], row["line"], row["received_at"])
            )
        return get_data_files(
            File(*file_key, lines) for file_key, lines in lines_by_file.items()
        )

    @cached_property
    def delimited(self):
        rows = self.table("delimited_files")
        return get_data_files(
            File.from_bytes(row["delivery"], row["file_path"], row["content"], True)
            for row in rows
        )

    @cached_property
    def archives(self):
        """Map each archive name to its (path, content) members, or to None if the archive is unreadable."""
        return {
            row["archive_name"]: read_archive(self.spark, row["content"])
            for row in self.table("remote_archives")
        }

    @cached_property
    def remote(self):
        members = (
            (name, *member)
            for name, entries in self.archives.items()
            for member in dict(entries or ()).items()
        )
        return get_data_files(File.from_bytes(*member) for member in members)

    @cached_property
    def stored(self):
        """Map each table to its stored rows, with derived key columns renamed to ``key``."""
        return {
            table: [
                {"key" if "_dlnr_" in c else c: value for c, value in row.items()}
                for row in self.table(name)
            ]
            for table, name in _STORED_TABLE_NAMES.items()
        }

    @cached_property
    def plan(self):
        """Map each supplier ID to its (kind, delivery) source, in plan order."""
        sources = defaultdict(list)
        for entry in self.table("delivery_listing"):
            name = entry["delivery"]
            if entry["is_folder"]:
                sources[name].append(("folder", name))
            elif name.lower().endswith(".7z"):
                sources[name[:-3]].append(("archive", name))
        safe_ids = [
            i
            for i in sorted(sources)
            if all(c.isascii() and (c.isalnum() or c in "_.-") for c in i)
        ]
        return {
            i: min(sources[i])
            for i in safe_ids
            if i not in ("", ".", "..") and "_logistics" not in i.lower()
        }

    @cached_property
    def planned(self):
        """Map each planned supplier ID to its landing files for known tables."""
        return {
            i: [f for f in self.landing if f.known and f.delivery == name]
            for i, (_, name) in self.plan.items()
        }

    @cached_property
    def jobs(self):
        """Map each job ID to its latest state, built by applying its updates in sequence."""
        states = {}
        for update in sorted(
            self.table("job_updates"), key=lambda row: (row["job_id"], row["seq"])
        ):
            state = states.setdefault(
                update["job_id"],
                defaultdict(lambda: None, started_at=update["updated_at"]),
            )
            state.update(
                {
                    c: v
                    for c, v in update.items()
                    if v is not None and (c, v) != ("status", "")
                }
            )
            if update["finished"] is not None:
                state["finished_at"] = (
                    update["updated_at"] if update["finished"] else None
                )
            state["error_count"] = len(state["errors"] or ())
        return states

    def rows(self, *tables, valid=False, planned=False):
        """Return the parsed landing records for the given tables (all by default), in load order."""
        deliveries = {name for _, name in self.plan.values()}
        files = [
            f
            for f in self.landing
            if (not tables or f.table in tables)
            and (not planned or f.delivery in deliveries)
        ]
        return [
            record for file in files for record in (file.valid if valid else file.rows)
        ]

    def newest(self, table, key=lambda record: record.key, planned=False):
        """Return the latest valid row for each key."""
        sorted_records = sorted(
            self.rows(table, valid=True, planned=planned),
            key=lambda record: record.received_at,
        )
        return {key(record): record.row for record in sorted_records}
