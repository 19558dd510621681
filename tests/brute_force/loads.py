"""Reference implementations of loads and other table updates, processed one file at a time."""

from collections import Counter, defaultdict

from tests.brute_force.rules import (
    COLUMNS,
    PRIMARY_KEYS,
    escape,
    key_text,
    normalize_number,
    is_supplier_row,
    row_text,
    token,
)

SUPPLIER_ID = "0042"


class Catalogue:
    """In-memory tables of (row, source record) pairs. The record is None for previously stored rows."""

    def __init__(self, stored=None, purged_ids=()):
        self.tables = defaultdict(list)
        self.taken = set()
        for table, rows in (stored or {}).items():
            for row in rows:
                if not any(
                    is_supplier_row(supplier_id, table, row)
                    for supplier_id in purged_ids
                ):
                    self.tables[table].append((row, None))
                    self.taken.add((table, key_text(table, row)))

    def load(self, file, should_drop=lambda record: False):
        """Append a file atomically. Its valid rows reserve their primary keys even if the file is rejected."""
        rows = [record for record in file.rows if not should_drop(record)]
        has_conflict = False
        for record in rows:
            if PRIMARY_KEYS[file.table] and not record.violations:
                has_conflict |= record.key in self.taken
                self.taken.add(record.key)
        if any(record.violations for record in rows):
            return "invalid", 0
        if has_conflict:
            return "key_conflict", 0
        self.tables[file.table] += [(record.row, record) for record in rows]
        return "loaded", len(rows)

    def load_all(self, files):
        for file in files:
            self.load(file)
        return self

    def entries(self):
        return [
            (table, row, record)
            for table, rows in self.tables.items()
            for row, record in rows
        ]

    def texts(self):
        return [(table, row_text(table, row)) for table, row, _ in self.entries()]


def is_synced(name):
    return (
        name.endswith(".7z")
        and not name.startswith(".")
        and "_logistics" not in name.lower()
    )


def _get_synced_files(data):
    return [file for file in data.remote if file.known and is_synced(file.delivery)]


def _get_supplier_files(data):
    return [
        file for file in data.landing if file.known and file.delivery == SUPPLIER_ID
    ]


def _run_full_refresh(data, files):
    return Catalogue(None if files else data.stored).load_all(files).texts()


def _run_batch_load(data, empty_first):
    supplier_ids = list(data.plan)
    catalogue = (
        Catalogue()
        if empty_first and supplier_ids
        else Catalogue(data.stored, supplier_ids)
    )
    for index, supplier_id in enumerate(supplier_ids):
        later_ids = [] if empty_first else supplier_ids[index + 1 :]
        for file in data.planned[supplier_id]:
            dlnrs = {record.row.get("dlnr") for record in file.rows}
            to_purge = {
                dlnr
                for dlnr in dlnrs
                if any(
                    is_supplier_row(i, file.table, {"dlnr": dlnr}) for i in later_ids
                )
            }
            catalogue.load(
                file,
                lambda record, to_purge=to_purge: record.row.get("dlnr") in to_purge,
            )
    return catalogue


def _get_supplier_and_run(data, record):
    supplier_id = next(
        i for i, (_, delivery) in data.plan.items() if delivery == record.file.delivery
    )
    return supplier_id, 1 if supplier_id < SUPPLIER_ID else 2


def sync_remote_archives(data):
    return _run_full_refresh(data, _get_synced_files(data))


def sync_dry_run(data):
    names = sorted(
        filter(
            is_synced, (row["archive_name"] for row in data.table("remote_archives"))
        )
    )
    return [(name, order) for order, name in enumerate(names, 1)]


def sync_archives_append(data):
    catalogue = Catalogue(data.stored)
    return [
        (file.delivery, file.path, file.table, *catalogue.load(file))
        for file in _get_synced_files(data)
    ]


def load_local_archive(data):
    return _run_full_refresh(
        data,
        [
            file
            for file in _get_synced_files(data)
            if file.delivery == f"{SUPPLIER_ID}.7z"
        ],
    )


def replace_supplier_folder(data):
    return (
        Catalogue(data.stored, [SUPPLIER_ID])
        .load_all(_get_supplier_files(data))
        .texts()
    )


def load_folder_new_rows(data):
    catalogue = Catalogue(data.stored)
    for file in _get_supplier_files(data):
        keys = [
            record.key if PRIMARY_KEYS[file.table] else row_text(file.table, record.row)
            for record in file.valid
        ]
        if len(file.valid) == len(file.rows) and (
            not PRIMARY_KEYS[file.table] or len(set(keys)) == len(keys)
        ):
            catalogue.tables[file.table] += [
                (r.row, r)
                for r, key in zip(file.rows, keys)
                if key not in catalogue.taken
            ]
            catalogue.taken.update(keys)
    return catalogue.texts()


def load_delimited_folders(data):
    return Catalogue().load_all(file for file in data.delimited if file.known).texts()


def reload_and_index_supplier(data):
    catalogue = Catalogue(data.stored, [SUPPLIER_ID]).load_all(
        _get_supplier_files(data)
    )
    return [
        (
            table,
            key_text(table, row),
            row["artnr"],
            row[column],
            normalize_number(row[column]),
            token(row[column]),
        )
        for table, column in (("t200", "artnr"), ("t203", "refnr"))
        for row, _ in catalogue.tables[table]
        if row["dlnr"] == SUPPLIER_ID
    ]


def load_supplier_batch(data):
    return _run_batch_load(data, empty_first=False).texts()


def load_batch_full_refresh(data):
    return _run_batch_load(data, empty_first=True).texts()


def resume_supplier_batch(data):
    entries = _run_batch_load(data, empty_first=False).entries()
    return [
        (t, row_text(t, row), _get_supplier_and_run(data, record)[1] if record else 0)
        for t, row, record in entries
    ]


def resume_full_refresh(data):
    entries = _run_batch_load(data, empty_first=True).entries()
    counts = Counter(
        (*_get_supplier_and_run(data, record), table)
        for table, _, record in entries
        if record
    )
    return [
        (supplier_id, table, run, row_count)
        for (supplier_id, run, table), row_count in counts.items()
    ]


def resume_failed_table(data):
    first_id = min(data.planned, default=None)
    rows = resume_full_refresh(data)
    return [
        (
            supplier_id,
            table,
            2 if table == "t400" or supplier_id == first_id else 1,
            count,
        )
        for supplier_id, table, _, count in rows
    ]


def load_with_foreign_keys(data):
    catalogue, loaded_articles = Catalogue(), set()
    for file in (file for files in data.planned.values() for file in files):
        article_keys = [
            (record.row.get("artnr"), record.row.get("dlnr")) for record in file.valid
        ]
        orphan_count = (
            sum(key not in loaded_articles for key in article_keys)
            if "key" in COLUMNS[file.table]
            else 0
        )
        outcome, row_count = catalogue.load(file)
        if outcome == "loaded" and orphan_count:
            outcome, row_count = "orphans", 0
        if outcome == "loaded" and file.table == "t200":
            loaded_articles.update(article_keys)
        yield file.delivery, file.path, file.table, outcome, orphan_count, row_count


def replay_quarantine(data):
    catalogue = Catalogue()
    rejected_files = [
        file
        for files in data.planned.values()
        for file in files
        if catalogue.load(file)[0] != "loaded"
    ]
    text_by_key = {
        record.key: row_text(table, row) for table, row, record in catalogue.entries()
    }
    for record in (record for file in rejected_files for record in file.rows):
        text = None if record.violations else row_text(record.table, record.row)
        if record.violations:
            action = "invalid"
        elif not PRIMARY_KEYS[record.table] or record.key not in text_by_key:
            action, text_by_key[record.key] = "inserted", text
        else:
            action = "duplicate" if text_by_key[record.key] == text else "conflict"
        yield *record.place, record.table, action, text


def article_history(data):
    snapshots = defaultdict(dict)
    for record in data.rows("t200", valid=True):
        values = tuple(record.row[name] for name in ("beznr", "size", "price", "lflag"))
        snapshots[record.row["dlnr"], record.row["artnr"]][record.received_at] = values
    for article_key, by_time in snapshots.items():
        times = sorted(by_time)
        change_times = [
            ts
            for prev_ts, ts in zip([None, *times], times)
            if by_time.get(prev_ts) != by_time[ts]
        ]
        for version, (valid_from, valid_to) in enumerate(
            zip(change_times, [*change_times[1:], None]), 1
        ):
            yield *article_key, version, *by_time[valid_from], valid_from, valid_to


def preflight_supplier_loads(data):
    for supplier_id, files in data.planned.items():
        catalogue = Catalogue(data.stored if files else None, [supplier_id])
        total_rows = 0
        failed_path = None
        for file in files:
            outcome, row_count = catalogue.load(file)
            if outcome != "loaded":
                failed_path = file.path
                break
            total_rows += row_count
        yield supplier_id, (
            "no_files" if not files else "fails" if failed_path else "ok"
        ), failed_path, total_rows


def load_summary(data):
    catalogue = Catalogue()
    totals = Counter({("total", "", "", ""): 0})
    for supplier_id, files in data.planned.items():
        totals["supplier", supplier_id, "", ""] = 0
        for file in files:
            _, row_count = catalogue.load(file)
            totals["file", supplier_id, file.table, file.path] += row_count
            totals["table", supplier_id, file.table, ""] += row_count
            totals["supplier", supplier_id, "", ""] += row_count
            totals["total", "", "", ""] += row_count
    return [(*scope, row_count) for scope, row_count in totals.items()]


def purge_summary(data):
    before = dict(data.stored)
    for supplier_id in data.plan:
        after = {
            table: [row for row in rows if not is_supplier_row(supplier_id, table, row)]
            for table, rows in before.items()
        }
        deleted = {
            table: len(before[table]) - len(after[table])
            for table in before
            if len(after[table]) < len(before[table])
        }
        yield from (
            (supplier_id, table, row_count, 1) for table, row_count in deleted.items()
        )
        yield supplier_id, "total", sum(deleted.values()), len(deleted)
        before = after


def purge_supplier(data):
    return Catalogue(data.stored, ["42"]).texts()


def partition_stored_release(data):
    codes = (
        (table, str(row["dlnr"]).strip(" "))
        for table, rows in data.stored.items()
        for row in rows
    )
    counts = Counter(
        (table, c if c.isascii() and c.isdigit() and len(c) <= 4 else "other")
        for table, c in codes
    )
    return [(*partition, row_count, 1) for partition, row_count in counts.items()]


def _get_search_columns(row, number_col, normalized_col, vectors_col):
    if row["dlnr"] == SUPPLIER_ID:
        normalized = normalize_number(row[number_col])
        return normalized, normalized and normalized.lower()
    return row[normalized_col], (
        None
        if row[vectors_col] is None
        else " ".join(entry for entry in row[vectors_col] if entry is not None)
    )


def normalize_article_numbers(data):
    columns = ("artnr", "artnr_raw", "artnr_raw_vectors")
    return [
        (row["artnr"], row["dlnr"], *_get_search_columns(row, *columns))
        for row in data.stored["t200"]
    ]


def normalize_reference_numbers(data):
    columns = ("refnr", "refnr_raw", "short_name_vectors")
    return [
        (row["key"], row["dlnr"], row["refnr"], *_get_search_columns(row, *columns))
        for row in data.stored["t203"]
    ]


def trim_country_codes(data):
    for row in data.stored["t042"]:
        code = row["lkz"].strip(" ")
        yield row["dlnr"], row["sa"], code, row["entry"], row["lflag"], code != row[
            "lkz"
        ]


def export_bulk_text(data):
    for table, row, _ in Catalogue(data.stored).entries():
        values = (
            None if row[c] == "" and (table, c) != ("t042", "lkz") else row[c]
            for c in COLUMNS[table]
        )
        yield table, "\t".join(map(escape, values))


def publish_to_database(data):
    return Catalogue(data.stored).texts()


def _merge_new_keys(data, table):
    rows = {row["key"]: (row, None) for row in data.stored[table]}
    for record in data.rows(table, valid=True):
        rows.setdefault(record.row["key"], (record.row, record))
    return rows.values()


def insert_new_by_key(data):
    for row, record in _merge_new_keys(data, "t203"):
        yield row["key"], row_text("t203", row), *(
            record.place if record else (None, None, None)
        )


def stream_insert_linkages(data):
    columns = [name for name in COLUMNS["t400"] if name != "sa"]
    return [
        (*map(row.get, columns), record is not None)
        for row, record in _merge_new_keys(data, "t400")
    ]


def stream_archive_ingest(data):
    return [
        (*r.place, r.table, row_text(r.table, r.row))
        for file in _get_synced_files(data)
        for r in file.valid
    ]


def insert_new_by_row(data):
    columns = [name for name in COLUMNS["t200"] if name != "artnr_raw"]
    existing_rows = {tuple(map(row.get, columns)) for row in data.stored["t200"]}
    for file in (file for file in data.delimited if file.table == "t200"):
        castable_records = [
            r
            for r in file.rows
            if not {"not_a_number", "out_of_range"} & set(r.violations.values())
        ]
        rows = [
            (record.place, tuple(map(record.row.get, columns)))
            for record in castable_records
        ]
        yield from (
            (*location, *values)
            for location, values in rows
            if None in values or values not in existing_rows
        )
        existing_rows.update(values for _, values in rows)


def upsert_articles(data):
    stored = {("t200", key_text("t200", row)): row for row in data.stored["t200"]}
    delivered = data.newest("t200")
    columns = ("sa", "beznr", "size", "price", "lflag")
    for key in stored.keys() | delivered.keys():
        old, new = stored.get(key), delivered.get(key)
        if old and new:
            action = (
                "unchanged"
                if all(old[name] == new[name] for name in columns)
                else "updated"
            )
        else:
            action = "kept" if old else "inserted"
        row = new or old
        yield row["artnr"], row["dlnr"], old and old["artnr_raw"], *map(
            row.get, columns
        ), action


def release_diff(data):
    for table, rows in data.stored.items():
        stored, delivered = {
            (table, key_text(table, row)): row for row in rows
        }, data.newest(table, planned=True)
        yield from ((*key, "added", None) for key in delivered.keys() - stored.keys())
        yield from ((*key, "removed", None) for key in stored.keys() - delivered.keys())
        for key in stored.keys() & delivered.keys():
            changed = [
                c
                for c in COLUMNS[table]
                if not c.endswith("_raw") and stored[key][c] != delivered[key][c]
            ]
            if changed:
                yield *key, "changed", ",".join(changed)
