"""Reference implementations of file discovery, parsing and data quality checks."""

import re
from collections import Counter, defaultdict
from functools import partial

from tests.brute_force import rules
from tests.brute_force.data import File
from tests.brute_force.loads import Catalogue
from tests.brute_force.rules import (
    COLUMNS,
    RECORD_LAYOUTS,
    PRIMARY_KEYS,
    clean,
    digits,
    escape,
    get_full_column_name,
    key_text,
    is_supplier_row,
)


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _get_records(files, tables=None):
    return [
        record
        for file in files
        if tables is None or file.table in tables
        for record in file.records
    ]


def discover_data_files(data):
    return [
        (f.delivery, f.path, f.table, int(f.path[-4:]), f.line_count, len(f.records))
        for f in data.landing
    ]


def discovery_summary(data):
    yield "total", "", len({file.table for file in data.landing}), len(data.landing)
    files = grouped(data.landing, lambda file: file.delivery)
    for delivery in {row["delivery"] for row in data.table("delivery_lines")}:
        yield "delivery", delivery, len({file.table for file in files[delivery]}), len(
            files[delivery]
        )


def route_known_tables(data):
    known_tables = {row["table_name"] for row in data.table("catalog_columns")}
    for table, files in grouped(data.landing, lambda file: file.table).items():
        names = (
            None
            if table in known_tables
            else ",".join(sorted({rules.get_file_name(file.path) for file in files}))
        )
        yield table, table in known_tables, len(files), len(_get_records(files)), names


def sample_records(data):
    return [
        (f.delivery, f.path, r.record_no, r.line_no, r.line)
        for f in data.landing
        for r in f.records[:5]
    ]


def decode_file_records(data):
    return [(*record.place, record.line) for record in _get_records(data.delimited)]


def unpack_archive_records(data):
    return [
        (r.file.delivery, r.file.path, r.table, r.record_no, r.line)
        for r in _get_records(data.remote)
    ]


def verify_local_archives(data):
    for name, members in data.archives.items():
        if (
            len(name) > 3
            and name.lower().endswith(".7z")
            and "_logistics" not in name.lower()
        ):
            counts = (None, None, None)
            if members is not None:
                data_files = [path for path, _ in members if rules.get_table_name(path)]
                counts = (
                    len(members),
                    len(data_files),
                    sum(len(content) for _, content in members),
                )
            yield name, re.fullmatch(
                r"[\w.-]+", name, re.ASCII
            ) is not None, members is not None, *counts


def resolve_supplier_plan(data):
    for position, (supplier_id, source) in enumerate(data.plan.items(), 1):
        numeric_id = (
            int(supplier_id)
            if digits(supplier_id) and int(supplier_id) < 2**63
            else None
        )
        yield supplier_id, position, *source, (
            supplier_id.zfill(4) if digits(supplier_id) else supplier_id
        ), numeric_id


def union_deliveries(data):
    files = [(file, "landing") for file in data.landing] + [
        (file, "remote") for file in data.remote
    ]
    counts = Counter()
    for file, origin in sorted(files, key=lambda pair: (pair[0].order, pair[1])):
        for record in file.records if file.known else ():
            counts[file.table] += 1
            yield file.table, counts[
                file.table
            ], origin, file.delivery, file.path, record.line


def parse_schema_widths(data):
    int_widths = {"smallint": 5, "integer": 9, "bigint": 18}
    schemas = grouped(
        sorted(data.table("catalog_columns"), key=lambda c: c["ordinal"]),
        lambda c: c["table_name"],
    )
    for table in ("t001", "t040", "t110", "t200", "t211"):
        excluded = ("artnr_raw", "artnr_dlnr_genartnr")
        columns = [
            c
            for c in schemas[table]
            if c["data_type"] != "tsvector" and c["column_name"] not in excluded
        ]
        width_maps = (
            {
                **int_widths,
                "varchar": c["char_max_len"],
                "numeric": c["numeric_precision"] or 10,
            }
            for c in columns
        )
        widths = [
            width_by_type.get(column["data_type"]) or 0
            for column, width_by_type in zip(columns, width_maps)
        ]
        for record in _get_records(data.landing, [table]):
            if widths and min(widths) > 0 and len(record.line) == sum(widths):
                for column, raw in zip(
                    columns, rules.cut(record.line, enumerate(widths)).values()
                ):
                    yield *record.place, table, column["ordinal"], column[
                        "column_name"
                    ], clean(raw)


def _parse_layout_sheet(data):
    rows = sorted(data.table("position_map"), key=lambda row: row["row_no"])
    trimmed_rows = [
        {name: (cell or "").strip() for name, cell in row.items() if name != "row_no"}
        for row in rows
    ]
    for table, entries in grouped(
        trimmed_rows, lambda entry: entry["table_name"].lower()
    ).items():
        lengths = [
            int(entry["pdf_record_length"])
            for entry in entries
            if digits(entry["pdf_record_length"])
        ]
        yield table, entries, max(lengths, default=0)


def _slice_records(data, table, slices, length):
    for record in _get_records(data.landing, [table]):
        for name, (start, width) in (
            slices.items() if len(record.line) >= length else ()
        ):
            raw = record.line[start : start + width]
            yield *record.place, table, name, (
                raw.strip() if (table, name) == ("t042", "lkz") else clean(raw)
            )


def _get_offset_layouts(data):
    for table, entries, length in _parse_layout_sheet(data):
        fields = (
            (e["db_column_name"], e["pos_0based_start"], e["field_length"])
            for e in entries
        )
        slices = {
            n: (int(start), int(size))
            for n, start, size in fields
            if n and digits(start) and digits(size) and int(size)
        }
        yield table, slices, max([length, *map(sum, slices.values())])


def _get_fitted_layouts(data):
    int_widths = {
        "smallint": 5,
        "int2": 5,
        "integer": 9,
        "int": 9,
        "int4": 9,
        "bigint": 18,
        "int8": 18,
    }
    width_pattern = (
        r"(?:varchar|char|numeric)\((\d+)\)|(?:numeric|decimal)\((\d+) *, *\d+\)"
    )
    for table, entries, length in _parse_layout_sheet(data):
        valid_flags = (
            digits(e["db_column_ordinal"]) and e["db_column_name"] for e in entries
        )
        if (
            not length
            or not all(valid_flags)
            or any(e["pos_0based_start"] and e["field_length"] for e in entries)
        ):
            continue
        entries = sorted(entries, key=lambda entry: int(entry["db_column_ordinal"]))
        types = [entry["pg_type"].lower() for entry in entries]
        widths = [
            (
                int(m[1] or m[2])
                if (m := re.fullmatch(width_pattern, t))
                else int_widths.get(t, 0)
            )
            for t in types
        ]
        int_indexes = [i for i, t in enumerate(types) if t in int_widths]
        if len(int_indexes) == 1:
            widths[int_indexes[0]] += length - sum(widths)
        if sum(widths) == length and min(widths) > 0:
            slices = {
                e["db_column_name"]: (sum(widths[:i]), widths[i])
                for i, e in enumerate(entries)
            }
            yield table, slices, length


def parse_position_map(data):
    return [
        row
        for layout in _get_offset_layouts(data)
        for row in _slice_records(data, *layout)
    ]


def parse_fitted_layout(data):
    return [
        row
        for layout in _get_fitted_layouts(data)
        for row in _slice_records(data, *layout)
    ]


def _get_schema_widths(data):
    """Yield (table, field widths) for each table whose widths can all be derived from its column types."""
    int_widths = {"smallint": 5, "integer": 9, "bigint": 18}
    excluded = ["refnr", "ersatznr", "artnr_raw", "reserviert"]
    schemas = grouped(
        sorted(data.table("catalog_columns"), key=lambda c: c["ordinal"]),
        lambda c: c["table_name"],
    )
    for table, columns in schemas.items():
        widths = [
            (
                name,
                {
                    **int_widths,
                    "varchar": c["char_max_len"],
                    "numeric": c["numeric_precision"] or 10,
                }.get(c["data_type"]),
            )
            for c in columns
            if (name := c["column_name"])
            not in excluded + ["lkz", "exclude"] * (table == "t204")
            and "_dlnr" not in name
            and c["data_type"] != "tsvector"
        ]
        if all(width for _, width in widths):
            yield table, widths


def _parse_by_layouts(sheet, schemas, table, line):
    if table in sheet:
        slices, length = sheet[table]
        raw = len(line) >= length and {
            name: line[start : start + width] for name, (start, width) in slices.items()
        }
    elif table == "t030" or (table, len(line)) in (
        ("t203", 71),
        ("t204", 61),
        ("t209", 48),
    ):
        return rules.parse_fixed(table, line)
    else:
        raw = len(line) == sum(width for _, width in schemas[table]) and rules.cut(
            line, schemas[table]
        )
    try:
        return rules.clean_fields(table, raw) if raw else None
    except KeyError:
        return None


def _get_sheet_layouts(data):
    return {
        table: layout
        for table, *layout in (*_get_fitted_layouts(data), *_get_offset_layouts(data))
        if layout[0]
    }


def load_by_layout_sheet(data):
    """Load files using the layout sheet, assuming column definitions match the built-in ones except for widths."""
    schemas = dict(_get_schema_widths(data))
    parser = partial(_parse_by_layouts, _get_sheet_layouts(data), schemas)
    files = (
        file
        for files in data.planned.values()
        for file in files
        if file.table in schemas
    )
    reparsed = (
        File(
            f.delivery,
            f.path,
            [(r.line_no, r.line, None) for r in f.records],
            parse=parser,
        )
        for f in files
    )
    return Catalogue().load_all(reparsed).texts()


def parse_variable_descriptions(data):
    for record in _get_records(data.landing, ["t030"]):
        if values := rules.parse_short_description(record.line):
            yield *record.place, *map(
                values.get, ("beznr", "sprachnr", "dlnr", "sa", "bez", "lflag")
            )


def parse_mixed_descriptions(data):
    for record in data.rows("t030"):
        yield *record.place, "long" if len(record.line) == 102 else "short", *map(
            record.text.get, COLUMNS["t030"]
        )


def parse_barcodes(data):
    return [(*record.place, *record.text.values()) for record in data.rows("t209")]


def parse_cross_references(data):
    return [(*record.place, *record.text.values()) for record in data.rows("t203")]


def parse_supersessions(data):
    columns = [name for name in COLUMNS["t204"] if name not in ("lkz", "exclude")]
    return [
        (*record.place, *map(record.text.get, columns)) for record in data.rows("t204")
    ]


def parse_delimited_records(data):
    rows = [record for file in data.delimited for record in file.rows]
    return [
        (*r.place, r.table, get_full_column_name(r.table, name), value)
        for r in rows
        for name, value in r.text.items()
    ]


def derive_composite_keys(data):
    return [
        (*record.place, record.table, record.text["key"])
        for record in data.rows("t210", "t211", "t232", "t400")
    ]


def align_to_target(data):
    return [
        (
            *r.place,
            r.table,
            "\t".join(escape(r.text[c] or "") for c in COLUMNS[r.table]),
        )
        for r in data.rows()
    ]


def preview_article_numbers(data):
    rows = [record for record in data.rows("t200") if record.text["dlnr"] == "0042"]
    return [
        (
            *record.place,
            record.text["artnr"],
            rules.normalize_number(record.text["artnr"]),
        )
        for record in rows
    ]


def quarantine_rejects(data):
    for record in (record for file in data.landing for record in file.rejects):
        exact_length = record.table != "t030" and RECORD_LAYOUTS[record.table][0][0]
        yield *record.place, record.table, (
            "wrong_length" if exact_length else "too_short"
        ), len(record.line), record.line


def sample_rejects(data):
    for mode, files, max_chars in (
        ("fixed", data.landing, 120),
        ("delimited", data.delimited, 200),
    ):
        for record in (record for file in files for record in file.rejects[:5]):
            yield mode, *record.place[:2], record.record_no, len(
                record.line
            ), record.line[:max_chars]


def reject_summary(data):
    for file in (file for file in data.landing if file.known):
        duplicates = sum(record.repeat for record in file.records)
        yield file.delivery, file.path, file.table, len(file.records), len(
            file.rows
        ), len(file.rejects), duplicates


def dedup_addresses(data):
    duplicates = Counter(
        (r.file, r.key) for r in _get_records(data.landing, ["t040"]) if r.repeat
    )
    return [
        (*record.place, *record.text.values(), duplicates[record.file, record.key])
        for record in data.rows("t040")
    ]


def value_violations(data):
    return [
        (*r.place, r.table, name, reason, r.text[name])
        for r in data.rows()
        for name, reason in r.violations.items()
    ]


def primary_key_violations(data):
    stored_keys = {
        (table, key_text(table, row))
        for table, rows in data.stored.items()
        for row in rows
    }
    keyed_records = (
        record for record in data.rows(valid=True) if PRIMARY_KEYS[record.table]
    )
    for (delivery, key), records in grouped(
        keyed_records, lambda record: (record.file.delivery, record.key)
    ).items():
        if len(records) > 1 or key in stored_keys:
            yield delivery, *key, len(records), len(
                {record.file for record in records}
            ), key in stored_keys


def foreign_key_violations(data):
    stored = {(row["dlnr"], row["artnr"]) for row in data.stored["t200"]}
    delivered = {
        (r.file.delivery, r.row["dlnr"], r.row["artnr"])
        for r in data.rows("t200", valid=True)
    }
    child_records = data.rows(
        "t203", "t204", "t209", "t210", "t211", "t232", "t400", valid=True
    )
    counts = Counter(
        (r.file.delivery, r.table, r.row["dlnr"], r.row["artnr"]) for r in child_records
    )
    return [
        (*key, count)
        for key, count in counts.items()
        if key[2:] not in stored and (key[0], *key[2:]) not in delivered
    ]


def derived_key_collisions(data):
    key_columns = {
        "t203": ("artnr", "dlnr", "khernr", "refnr_raw", "sort"),
        "t210": ("artnr", "dlnr", "kritnr"),
    }
    for (table, key), rows in grouped(
        data.rows(*key_columns), lambda record: (record.table, record.text["key"])
    ).items():
        natural_keys = {
            tuple(map(record.text.get, key_columns[table])) for record in rows
        }
        if len(natural_keys) > 1:
            yield table, key, len(natural_keys), len(rows)


def foreign_supplier_rows(data):
    for supplier_id, files in data.planned.items():
        counts = Counter(
            (r.table, r.row["dlnr"])
            for file in files
            for r in file.valid
            if "dlnr" in r.row
        )
        for (table, dlnr), row_count in counts.items():
            owner_ids = [
                other_id
                for other_id in data.plan
                if is_supplier_row(other_id, table, {"dlnr": dlnr})
            ]
            if supplier_id not in owner_ids:
                yield supplier_id, table, str(dlnr), row_count, any(
                    other_id > supplier_id for other_id in owner_ids
                )


def line_length_profile(data):
    for table, records in grouped(
        _get_records(data.landing), lambda record: record.table
    ).items():
        length_counts = Counter(len(record.line) for record in records)
        modal_length = min(
            length_counts, key=lambda length: (-length_counts[length], length)
        )
        for delivery, delivery_records in grouped(
            records, lambda record: record.file.delivery
        ).items():
            for length, count in Counter(
                len(record.line) for record in delivery_records
            ).items():
                yield delivery, table, length, count, count / len(
                    delivery_records
                ), modal_length


def column_profile(data):
    for table, rows in grouped(data.rows(), lambda record: record.table).items():
        for name in COLUMNS[table]:
            values = [
                record.text[name] for record in rows if record.text[name] is not None
            ]
            blank_count = sum(not value.strip() for value in values)
            max_length = max(map(len, values), default=None)
            yield table, get_full_column_name(table, name), len(rows), len(rows) - len(
                values
            ), blank_count, len(set(values)), max_length


def encoding_audit(data):
    for row in data.table("delimited_files"):
        content = row["content"]
        undefined_bytes = sum(byte in b"\x81\x8d\x8f\x90\x9d" for byte in content)
        if content.isascii():
            encoding = "ascii"
        elif content.decode("utf-8", "ignore").encode() == content:
            encoding = "utf8"
        else:
            encoding = "damaged" if undefined_bytes else "cp1252"
        yield row["delivery"], row["file_path"], len(
            content
        ), undefined_bytes, content.startswith(b"\xef\xbb\xbf"), encoding


def barcode_audit(data):
    for code, rows in grouped(
        (record.text for record in data.rows("t209")), lambda row: row["eannr"]
    ).items():
        if not digits(code) or len(code) != 13:
            status = "bad_format"
        else:
            status = (
                "bad_check_digit"
                if (sum(map(int, code[::2])) + 3 * sum(map(int, code[1::2]))) % 10
                else "ok"
            )
        if code.strip():
            yield code, status, len({(row["dlnr"], row["artnr"]) for row in rows}), len(
                {row["dlnr"] for row in rows}
            )


def stream_reject_rates(data):
    def get_window_key(record):
        return record.file.delivery, record.received_at.replace(
            minute=0, second=0, microsecond=0
        )

    for key, records in grouped(
        _get_records(data.landing, COLUMNS), get_window_key
    ).items():
        reject_count = sum(record.text is None for record in records)
        yield *key, len(records), reject_count, reject_count / len(records)
