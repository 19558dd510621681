"""Reference implementation of the delivery format's parsing and validation rules, applied value by value."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

A = "artnr:22 dlnr:4 sa:3"

# Per table: the loaded columns with their types (* marks the primary key), and the record layouts as (length, fields).
_TABLE_DEFINITIONS = {
    "t001": (
        "dlnr:4 sa:3 release:4 datum:8 kzvoll:1 khernr:6 marke:20 referenzdat:4 filler:4 format:3 lflag:1",
        [
            (
                "=58",
                "dlnr:4 sa:3 release:4 datum:8 kzvoll:1 khernr:6 marke:20 referenzdat:4 filler:4 format:3 lflag:1",
            )
        ],
    ),
    "t030": (
        "reserviert:22 *dlnr:4 sa:3 *beznr:9 *sprachnr:3 bez:200 lflag:1",
        [("=102", "reserviert:22 dlnr:4 sa:3 beznr:9 sprachnr:3 bez:60 lflag:1")],
    ),
    "t040": (
        "*dlnr:4 sa:3 *adressart:3 name:40 lflag:1",
        [("=51", "dlnr:4 sa:3 adressart:3 name:40 lflag:1")],
    ),
    "t042": (
        "*dlnr:bigint sa:3 *lkz:3 *entry:bigint lflag:1",
        [(">20", "dlnr:4 sa:3 lkz:3 entry:9 lflag:1")],
    ),
    "t110": (
        "*modnr:int hernr:int name:20 lflag:1",
        [("=39", "modnr:9 hernr:9 name:20 lflag:1")],
    ),
    "t120": ("*typenr:int name:20 lflag:1", [(">28", "typenr:7 name:20 lflag:1")]),
    "t200": (
        "*artnr:22 artnr_raw:22 *dlnr:4 sa:3 beznr:int size:smallint price:money lflag:1",
        [("=53", f"{A} beznr:9 size:5 price:9 lflag:1")],
    ),
    "t203": (
        f"*key:59 {A} khernr:6 lkz:3 refnr:22 refnr_raw:22 exclude:1 sort:5 additiv:1 referenzinfo:3 lflag:1",
        [
            (
                "=71",
                f"{A} khernr:6 refnr_raw:22 referenzinfo:3 exclude:1 additiv:1 sort:5 lkz:3 lflag:1",
            )
        ],
    ),
    "t204": (
        f"*key:122 {A} lkz:3 ersatznr:96 ersatznr_raw:96 exclude:1 sort:5 lflag:5",
        [
            ("=61", f"{A} ersatznr_raw:22 sort:5 lflag:5"),
            ("=135", f"{A} ersatznr_raw:96 sort:5 lflag:5"),
        ],
    ),
    "t209": (
        f"*key:42 {A} lkz:3 exclude:1 eannr:13 lflag:1",
        [
            ("=47", f"{A} lkz:3 exclude:1 eannr:13 lflag:1"),
            ("=48", f"{A} lkz:3 exclude:1 eannr:13 lflag:1"),
        ],
    ),
    "t210": (
        f"*key:29 {A} sortnr:3 kritnr:4 kritwert:30 lflag:1",
        [(">67", f"{A} kritnr:4 kritwert:30 sortnr:3 lflag:1")],
    ),
    "t211": (f"*key:31 {A} genartnr:5 lflag:1", [("=35", f"{A} genartnr:5 lflag:1")]),
    "t232": (
        f"*key:29 {A} lkz:3 sortnr:2 dokumentenart:3 docnr:15 lflag:1",
        [(">47", f"{A} sortnr:2 docnr:15")],
    ),
    "t320": (
        "*genartnr:5 beznr:bigint lflag:1",
        [(">24", "genartnr:5 beznr:18 lflag:1")],
    ),
    "t400": (
        f"*key:52 {A} genartnr:5 vknzielart:3 vknzielnr:int lfdnr:int lflag:1",
        [(">56", f"{A} genartnr:5 vknzielart:3 vknzielnr:9 lfdnr:9 lflag:1")],
    ),
}

COLUMNS = {
    t: dict(c.lstrip("*").split(":") for c in columns.split())
    for t, (columns, _) in _TABLE_DEFINITIONS.items()
}
PRIMARY_KEYS = {
    t: [c[1:].split(":")[0] for c in columns.split() if c[0] == "*"]
    for t, (columns, _) in _TABLE_DEFINITIONS.items()
}
RECORD_LAYOUTS = {
    t: [
        (
            length_rule[0] == "=",
            int(length_rule[1:]),
            [(f.split(":")[0], int(f.split(":")[1])) for f in fields.split()],
        )
        for length_rule, fields in layouts
    ]
    for t, (_, layouts) in _TABLE_DEFINITIONS.items()
}
_DERIVED_KEY_NAMES = {
    "t203": "artnr_dlnr_khernr_refnr_sort",
    "t204": "ersatznr_artnr_dlnr",
    "t209": "artnr_dlnr_lkz_eannr",
    "t210": "artnr_dlnr_sortnr",
    "t211": "artnr_dlnr_genartnr",
    "t232": "artnr_dlnr_sortnr",
    "t400": "artnr_dlnr_genartnr_vknzielart_vknzielnr_lfdnr",
}
_INTEGER_BITS = {"smallint": 15, "int": 31, "bigint": 63}


def get_full_column_name(table, column):
    """Return a column's full name. Derived key columns are abbreviated to ``key`` in this module."""
    return _DERIVED_KEY_NAMES[table] if column == "key" else column


def decode(content):
    """Decode a file's content as cp1252 and return its non-blank lines."""
    return [
        line
        for line in re.split("\r\n|\n|\r", content.decode("cp1252", "replace"))
        if line.strip()
    ]


def get_file_name(path):
    return path.rsplit("/", 1)[-1]


def get_table_name(path):
    return (
        "t" + get_file_name(path)[:3]
        if re.fullmatch(r"[0-9]{3}\.[0-9]{4}", get_file_name(path))
        else None
    )


def digits(text):
    return re.fullmatch("[0-9]+", text) is not None


def clean(raw_value):
    return raw_value.strip() or raw_value


def cut(line, widths):
    fields, start = {}, 0
    for name, width in widths:
        fields[name] = line[start : start + width]
        start += width
    return fields


def parse_short_description(line):
    text = line.lstrip()
    if len(text) < 20:
        return None
    raw_fields = cut(
        text,
        [
            ("beznr", 9),
            ("sprachnr", 3),
            ("dlnr", 4),
            ("sa", 3),
            ("bez", len(text) - 20),
        ],
    )
    return {
        "reserviert": None,
        **{name: value.strip() or None for name, value in raw_fields.items()},
        "lflag": text[-1],
    }


def parse_fixed(table, line):
    """Parse a fixed-width line into cleaned values by column, or return None if it is rejected."""
    matching_layouts = [
        widths
        for exact, length, widths in RECORD_LAYOUTS[table]
        if (len(line) == length if exact else len(line) >= length)
    ]
    if not matching_layouts:
        return parse_short_description(line) if table == "t030" else None
    raw_fields = cut(line, matching_layouts[0])
    if table == "t232":
        raw_fields["dokumentenart"] = raw_fields["docnr"][:3]
    return clean_fields(table, raw_fields, blank_is_null=table == "t030")


def clean_fields(table, raw_fields, blank_is_null=False):
    """Clean a line's raw fields and build the derived key. Raises KeyError if one of the key's fields is missing."""
    values = {
        name: (value.strip() or None) if blank_is_null else clean(value)
        for name, value in raw_fields.items()
    }
    if table == "t042" and "lkz" in values:
        values["lkz"] = values["lkz"].strip()
    values["refnr"], values["ersatznr"] = values.get("refnr_raw"), values.get(
        "ersatznr_raw"
    )
    key_templates = {
        "t203": "{artnr}{dlnr}{khernr}{refnr_raw}{sort}",
        "t204": "{ersatznr_raw}{artnr}{dlnr}",
        "t209": "{artnr}{dlnr}{lkz}{eannr}",
        "t210": "{artnr}{dlnr}{kritnr:.3}",
        "t211": "{artnr}{dlnr}{genartnr}",
        "t232": "{artnr}{dlnr}{sortnr} ",
        "t400": "{artnr}{dlnr}{genartnr}{vknzielart}{vknzielnr}{lfdnr}",
    }
    values["key"] = key_templates.get(table, "").format(
        **(values if table == "t203" else raw_fields)
    )
    return {name: values.get(name) for name in COLUMNS[table]}


def split_fields(line, delimiter=";"):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == delimiter:
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            fields[-1] += character
            state = "plain"
    return fields


def parse_delimited(table, line):
    fields = split_fields(line)
    if len(fields) != len(COLUMNS[table]):
        return None
    return {
        name: text if text or (table, name) == ("t042", "lkz") else None
        for name, text in zip(COLUMNS[table], fields)
    }


def convert_value(table, column, text):
    """Cast text to its column's type and return (value, violation). The violation is None for valid input."""
    column_type = COLUMNS[table][column]
    if text is None:
        return None, "null_key" if column in PRIMARY_KEYS[table] else None
    if column_type.isdigit():
        return text, "too_long" if len(text) > int(column_type) else None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)" if column_type == "money" else "[+-]?[0-9]+",
        text.strip(" "),
    ):
        return None, "not_a_number"
    if column_type == "money":
        with localcontext(prec=len(text) + 10):
            number = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        in_range = abs(number) < 10**7
    else:
        number = int(text)
        in_range = (
            -(2 ** _INTEGER_BITS[column_type])
            <= number
            < 2 ** _INTEGER_BITS[column_type]
        )
    return (number, None) if in_range else (None, "out_of_range")


def escape(value):
    return (
        "\\N"
        if value is None
        else str(value).translate({92: "\\\\", 9: "\\t", 10: "\\n", 13: "\\r"})
    )


def row_text(table, row):
    return "\t".join(escape(row[name]) for name in COLUMNS[table])


def key_text(table, row):
    return "\t".join(escape(row[name]) for name in PRIMARY_KEYS[table])


def normalize_number(number):
    return (
        None
        if number is None
        else "".join(c for c in number.lstrip("0") if c.isascii() and c.isalnum())
    )


def token(number):
    return (normalize_number(number) or "").lower() or None


def is_supplier_row(supplier_id, table, row):
    if row.get("dlnr") is None:
        return False
    if table == "t042":
        return digits(supplier_id) and int(supplier_id) == row["dlnr"]
    return row["dlnr"].strip(" ") == (
        supplier_id.zfill(4) if supplier_id.isdigit() else supplier_id
    )
