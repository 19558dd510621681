"""A small edge-case dataset for tests. All data is synthetic, including the corrupted lines and archives."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from sparedock.catalog import SPARES
from sparedock.sources.dataset import SCHEMAS, STORED_TABLES
from tests.brute_force.data import File
from tests.brute_force.rules import COLUMNS, RECORD_LAYOUTS
from tests.builders import NOON, make_arrow_table, line
from tests.java_archives import write_archive

FOLDERS = [
    "0004",
    "0007",
    "00042",
    "0018",
    "0042",
    "18",
    "9",
    "10",
    "AB",
    "0010_Logistics",
    "neu 1",
    "9" * 22,
    "..",
]
LANDING_FILES = ["0007.7z", "0031.7Z", "0031.7z", ".7z", "notes.txt", "0063.7z"]
DELIVERIES = {
    "0007": "0007",
    "0007.7z": "0007",
    "0018": "0018",
    "0031.7Z": "0031",
    "0042": "0042",
    "18": "0018",
    "9": "0009",
    "10": "0010",
    "AB": "AB",
    "0010_Logistics": "0010",
    "unlisted": "0042",
}
PART_NUMBERS = [f"A-{n}" for n in range(10)] + [
    "00a 1",
    "0-012",
    "000",
    "",
    "\tB\\2\xa0",
    "Ä€9",
    "\\N",
    " C 3",
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    "1.5",
    "12,50",
    "+7",
    "-3",
    " 8 ",
    "1e2",
    "99999",
    ".5",
    "5.",
    ".",
    "-0.001",
    "9999999.9",
    "\x007",
]


class _DatasetGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability):
        return self.random.random() < probability

    def values(self, supplier, noise_rate):
        pick = self.pick
        upper_bounds = {
            "beznr": 8,
            "size": 3,
            "entry": 40,
            "modnr": 300,
            "typenr": 60,
            "vknzielnr": 8,
            "lfdnr": 3,
        }
        values = {
            name: self.random.randrange(bound) for name, bound in upper_bounds.items()
        } | {"price": pick(["1.005", "020"])}
        values |= {
            name: pick(EDGE_CASE_NUMERIC_STRINGS)
            for name in values
            if self.sometimes(noise_rate)
        }
        return values | {
            "dlnr": (
                pick(["0042", "0018", "42", " 42", "", "0009"])
                if self.sometimes(0.15)
                else supplier
            ),
            "artnr": pick(PART_NUMBERS),
            "refnr_raw": pick(PART_NUMBERS),
            "ersatznr_raw": pick(PART_NUMBERS),
            "khernr": pick(["000001", "000002", "", "1"]),
            "sort": pick([1, 2, ""]),
            "sprachnr": pick(
                ["001", "001", "004", ""] if noise_rate else ["001", "004"]
            ),
            "bez": pick(["Brake disc", "Öl\tfilter…", ""]),
            "adressart": pick([1, 2, 3, ""]),
            "name": pick(["North", " South\\", ""]),
            "lkz": pick(["D", "", " CH", "\t"]),
            "eannr": pick(["4006381333931", "4006381333932", "40063813", ""]),
            "kritnr": pick(["0010", "0011", "0020"]),
            "genartnr": pick([1, 2]),
            "docnr": pick(["PDF17", " X", ""]),
            "vknzielart": pick(["002", "002", "007"]),
            "lflag": pick("001 "),
        }

    def fixed_lines(self, table, supplier):
        noise_rate = self.pick([0, 0, 0.2])
        for _ in range(self.pick([1, 2, 3, 8])):
            values = self.values(supplier, noise_rate)
            text = line(
                table, self.random.randrange(len(RECORD_LAYOUTS[table])), **values
            )
            if table == "t030" and self.sometimes(0.5):
                prefix = text[29:41] + text[22:29]
                text = (
                    self.pick(["", " \t"])
                    + prefix
                    + self.pick(
                        ["", " Pad ", "x" * 82, "y" * (201 if noise_rate else 200)]
                    )
                    + text[-1]
                )
            yield text
            if self.sometimes(0.25):
                yield self.pick(
                    [
                        "",
                        " \t\xa0",
                        text[:-1],
                        text[:9],
                        text + "~",
                        "junk " * 30,
                        text if noise_rate else " " * 53,
                    ]
                )

    def fixed_files(self, supplier):
        paths = [(table, f"{table[1:]}.0001") for table in COLUMNS]
        paths += [
            (table, f"{self.pick(['', 'late/', 'a/b/'])}{table[1:]}.000{n}")
            for table in COLUMNS
            for n in (1, 2)
        ]
        files = {
            path: list(self.fixed_lines(table, supplier))
            for table, path in paths
            if self.sometimes(0.6)
        }
        axle_lines = [f"{n:06}{n * 3.5:07.2f}{'axle':10}0" for n in range(7)] + [
            "short"
        ]
        return files | {
            "140.0001": axle_lines,
            "200.0009": ["", " "],
            "200.0001.bak": ["x"],
            "200.0001/x": ["x"],
            "x200.0001": ["x"],
        }

    def delivery_lines(self):
        key_collision_lines = [
            line("t203", artnr="X", refnr_raw=number, sort=sort)
            for number, sort in (("12", "3"), ("1", "23"))
        ]
        supersession_chain = [
            line("t204", artnr=f"N{n}", ersatznr_raw=f"N{n + 1}") for n in range(70)
        ]
        reject_lines = [
            text
            for n in range(8)
            for text in (line("t211", artnr=f" 😀{n}"), "", f"cut {n}")
        ]
        edge_case_files = {
            "200.0000": [
                line("t200", artnr=number, beznr=index)
                for index, number in enumerate(PART_NUMBERS[6:])
            ],
            "203.0000": [
                line("t203", artnr="A-7", refnr_raw=number, sort=9)
                for number in PART_NUMBERS
            ],
            "203.0005": key_collision_lines,
            "204.0005": supersession_chain,
            "211.0005": reject_lines,
        }
        for delivery, supplier in DELIVERIES.items():
            extra_files = edge_case_files if delivery == "0042" else {}
            for path, lines in (self.fixed_files(supplier) | extra_files).items():
                for index, text in enumerate(lines):
                    yield delivery, path, index * 21 - 3, text, NOON + timedelta(
                        minutes=self.pick([0, 0, 59, 60, -900])
                    )
        yield "0004", "readme.txt", 1, "no data here", NOON

    def content(self, lines):
        line_endings = self.pick([["\r\n"], ["\n"], ["\r\n", "\n", "\r"]])
        text = "".join(line_text + self.pick(line_endings) for line_text in lines)
        return (text.rstrip("\r\n") if self.sometimes(0.3) else text).encode("cp1252")

    def remote_archives(self, spark):
        names = [
            "0042.7z",
            "0007_1.7z",
            "0018 (2).7z",
            ".0009.7z",
            "0010_LOGISTICS.7z",
            "0031.7Z",
            "0009.bin",
            ".7z",
        ]
        for index, name in enumerate(names):
            files = self.fixed_files(name.strip(".")[:4])
            members = [
                (path, self.content(lines))
                for path, lines in list(files.items())[: 40 if index < 3 else 3]
            ]
            members += [
                ("empty", None),
                ("empty/400.0003", b""),
                ("sub/120.0007", b"0009999\x81" + b" " * 19 + b"0"),
            ]
            archive = write_archive(
                spark, members, ["COPY", "LZMA", "LZMA2"][index % 3]
            )
            yield name, NOON, archive
            if index == 0:
                bit_flipped = archive[:700] + bytes([archive[700] ^ 1]) + archive[701:]
                corrupt_archives = {
                    "cut.7z": archive[:-9],
                    "flipped.7z": bit_flipped,
                    "text.7z": b"hello",
                    "null.7z": None,
                }
                yield from (
                    (corrupt_name, None, content)
                    for corrupt_name, content in corrupt_archives.items()
                )

    def delimited_files(self):
        for index in range(60):
            table, supplier = self.pick([*COLUMNS, "t200", "t200", "t200"]), self.pick(
                ["0042", "0007"]
            )
            lines = [
                self.delimited_line(record.text)
                for record in self.parsed(table, supplier).rows
            ]
            yield supplier, f"set{index}/{table[1:]}.000{index % 3}", self.content(
                lines + lines[: index % 7 == 0]
            )
        for index in (1, 2):
            yield "0042", f"twice/200.000{index}", b"T;;0042;200;1;2;3.0;0\nT;;0042;200;01;2;3;0\nU;;0042;200;;2;3;0"
        yield "0042", "utf8/120.0001", "﻿7;Käfer;0\n8;Bär;0".encode()
        yield "0042", "odd/120.0001", b'9;\x81\x80\x85;0\n\xa0\n10;"open;0\n11;"a""b"c"d;\n12;x;0;\n'
        yield from (
            ("0007", path, content)
            for path, content in {
                "200.0003": b"",
                "999.0001": b"a;b",
                "_200.0001": b"x",
            }.items()
        )

    def delimited_line(self, values):
        def format_field(text):
            text = (
                self.pick(["", "a;b", 'say "hi"', "z" * 70])
                if self.sometimes(0.02)
                else (text or "").strip(" ")
            )
            return '"' + text.replace('"', '""') + '"' if self.sometimes(0.2) else text

        return ";".join(map(format_field, values.values()))

    def parsed(self, table, supplier):
        return File(
            "",
            f"{table[1:]}.0001",
            [
                (n, text, None)
                for n, text in enumerate(self.fixed_lines(table, supplier))
            ],
        )

    def stored(self, table):
        rows_by_key = {}
        for supplier in ["0042", "0042", "0018", "0007", "0009", "7777", "AB"] * 2:
            for record in self.parsed(table, supplier).valid:
                values = list(record.row.values())
                for index, column in enumerate(SPARES[table].loaded):
                    if column.name not in SPARES[table].key and self.sometimes(0.05):
                        values[index] = (
                            None if column.is_number else self.pick([None, "", "\n"])
                        )
                rows_by_key[record.key] = (
                    *values,
                    self.pick([None, [], ["stale", None, "x"]]),
                )
        yield from rows_by_key.values()
        if table == "t042":
            yield from (
                (5, "042", code, 1, "0")
                for code in ("D", "D  ", " D", "   ", "", "\tD ")
            )
        if table == "t200":
            yield "😀" * 22, None, "42 ", "200", None, None, None, "", None
        if table == "t400":
            for offer in range(30):
                for vehicle in [
                    0,
                    *self.random.sample(range(4090, 4099), self.pick([3, 4, 7, 8, 9])),
                ] * 2:
                    key = f"fitment {offer} {self.random.random()}"
                    yield key, f"F{offer}", f"800{offer % 3}", "400", f"0000{offer % 2}", "002", vehicle, 1, "0"

    def job_updates(self):
        pick = self.pick
        for job_id in range(1, 60):
            for seq in self.random.sample(range(1, 9), pick([1, 3, 5])):
                supplier_plan = [
                    {"id": "0007", "kind": "archive"},
                    {"id": "9_Logistics"},
                    {"kind": "folder"},
                    None,
                    {"id": "9"},
                ]
                progress = {
                    "kind": "supplier_batch",
                    "suppliers": ["0042", None, "1_logistics", "18"],
                    "supplier_plan": pick([supplier_plan, [], None]),
                    "index": pick([None, -1, 0, 1, 2, 9]),
                    "truncate_first": pick([None, True, False]),
                    "truncated_at_start": pick([None, True, False]),
                    "by_supplier": {
                        supplier: pick(
                            [{"rows": pick([10, 4, 5, 0, "7", 1.5, None])}, None]
                        )
                        for supplier in ("42", "0042")
                    },
                }
                progress_json = json.dumps(
                    {
                        name: value
                        for name, value in progress.items()
                        if value is not None or self.sometimes(0.5)
                    }
                )
                error = {
                    "level": pick([None, "warning"]),
                    "message": pick([None, "full\nmore", "full"]),
                    "table_name": None,
                }
                update = (
                    job_id * 7001,
                    seq,
                    NOON + timedelta(seconds=self.random.randrange(99)),
                    pick([None, "", "running", "failed", "completed"]),
                    pick([None, True, False]),
                    pick([None, "", "step"]),
                    pick(
                        [
                            None,
                            progress_json,
                            progress_json,
                            progress_json,
                            progress_json[:-4],
                            progress_json + " x",
                            "[]",
                            '{"kind": "other"}',
                            "",
                        ]
                    ),
                    pick([None, None, [], [error, None, error]]),
                    pick([None, None, True, False]),
                )
                yield from [update] * pick([1, 1, 2])

    def number_searches(self):
        terms = [
            *PART_NUMBERS,
            None,
            "a",
            "a11",
            "b1",
            "1a",
            "\xa0 00A1",
            "a1 " * 200,
            "Ａ1",
            "12",
            "0c3x",
        ]
        return [
            (search_id, NOON, term)
            for search_id, term in enumerate(terms * 2)
            for _ in range(1 + search_id % 2)
        ]


def _make_catalog_columns():
    for table in SPARES:
        for ordinal, column in enumerate(table.columns, 1):
            length = (
                column.size
                if column.type == "varchar"
                and (table.name, column.name) != ("t110", "name")
                else None
            )
            precision, scale = (
                (column.size, column.scale)
                if column.type == "numeric"
                else (None, None)
            )
            key_position = (
                table.key.index(column.name) + 1 if column.name in table.key else None
            )
            definition = column.name, column.type, length, precision, scale
            yield table.name, ordinal * 10, *definition, key_position is None, key_position, None


def _make_position_map():
    rows = [
        ("t042", "1", "dlnr", "bigint", "20", "0", "4"),
        ("t042", "3", "lkz", "varchar(3)", "n/a", "6", "3"),
        (" T042\t", "3", " lkz", None, "19", " 7", "3 "),
        ("t042", "3", "lkz", "varchar(3)", None, "7.0", "3"),
        ("t232", "7", "kind", "varchar(3)", "", "31", "3"),
        ("t232", "8", "it's `odd`", "varchar(15)", "", "31", "15"),
        ("t232", "9", "lflag", "varchar(1)", "48", "46", "0"),
        ("t209", "1", "far", "varchar(1)", "", "9" * 12, "1"),
        ("t120", "2", "name", "VARCHAR(20)", "28", "", ""),
        ("t120", "1", "typenr", "integer", "27", "0", ""),
        ("t120", "10", "name", "char(1)", "", None, None),
        ("t140", "1", "axle", "int2", "24", "", ""),
        ("t140", "2", "weight", "numeric(7 , 2)", "24", "", ""),
        ("t140", "2", "label", "varchar(11)", "24", "", ""),
        ("t110", "1", "modnr", "integer", "17", "", ""),
        ("t110", "2", "hernr", "integer", "17", "", ""),
        ("t320", "1", "day", "date", "8", "", ""),
        ("t001", "1", "dlnr", "varchar(5,2)", "5", "", ""),
        ("t040", "1", "dlnr", "decimal(5)", "5", "", ""),
        (None, None, None, None, None, None, None),
    ]
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def write_edge_case_dataset(spark, output_dir, seed=1, empty=False):
    """Write each table as Parquet with its rows in random order, or with no rows if ``empty`` is set."""
    generator = _DatasetGenerator(seed)
    tables = {
        "delivery_lines": generator.delivery_lines(),
        "delivery_listing": [
            (name, name in FOLDERS, None) for name in FOLDERS + LANDING_FILES
        ],
        "remote_archives": generator.remote_archives(spark),
        "delimited_files": (
            (*file, NOON, content) for *file, content in generator.delimited_files()
        ),
        "catalog_columns": _make_catalog_columns(),
        "position_map": _make_position_map(),
        "job_updates": generator.job_updates(),
        "number_searches": generator.number_searches(),
        **{name: generator.stored(table) for table, name in STORED_TABLES.items()},
    }
    for name, rows in tables.items():
        rows = [] if empty else list(rows)
        generator.random.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
