"""Tests for writing and restoring SQL dumps. All dumps are synthetic, including the corrupted ones."""

import gzip
from datetime import date
from decimal import Decimal

import pytest

from sparedock import DumpRefused, Target, catalog_from_toml, restore_dump, write_dump
from sparedock.functions.rows import build_schema_ddl
from sparedock.sinks import dumps
from tests.builders import assert_same_rows, make_df, write_files

CATALOG = catalog_from_toml("""
    t101 = { columns = ["note text"] }
    [t100]
    columns = ["id integer", "name varchar(30)", "price numeric(5, 2)", "day date", "words tsvector"]
    key = ["id"]
    """)
COPY_HEADER = "COPY cat.t100 (name, id) FROM stdin;"


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"), CATALOG)


def write_dump_file(tmp_path, *lines, name="dump.sql"):
    content = "\n".join(lines).encode("utf-8", "surrogateescape")
    input_dir = write_files(
        tmp_path / "in",
        {name: gzip.compress(content) if name.endswith(".gz") else content},
    )
    return f"{input_dir}/{name}"


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_edge_case_values(
    spark, target, tmp_path, monkeypatch, compress
):
    monkeypatch.setattr(dumps, "ROWS_PER_BLOCK", 2)
    texts = [
        None,
        "",
        " a ",
        "\\N",
        "\\\\t\\",
        "\t\r\n\x0b\x85",
        "\\.",
        "-- x",
        "größe 😀",
    ]
    tsvectors = [
        None,
        [],
        [""],
        ["it's", "'':1 ", "a b"],
        ["\\", "\t", "\\N"],
        ["z", "a", "z"],
    ]
    rows_by_table = {
        "t100": [
            (n, text, Decimal("-1.50"), date(2025, 3, 1), tsvectors[n % 6])
            for n, text in enumerate(texts)
        ],
        "t101": [(text,) for text in (*texts, *texts, COPY_HEADER)],
    }
    tables = {
        name: make_df(spark, rows, build_schema_ddl(CATALOG[name])).coalesce(2)
        for name, rows in rows_by_table.items()
    }
    write_dump(
        tables, CATALOG, str(tmp_path / "dump"), schema="My schema", compress=compress
    )
    assert restore_dump(target, str(tmp_path / "dump")).progress["tables"] == {
        "t100": 9,
        "t101": 19,
    }
    for name, rows in rows_by_table.items():
        assert_same_rows(target.read(name), rows)


@pytest.mark.parametrize("large", [False, True])
def test_restores_copy_blocks_across_input_splits_and_ignores_other_lines(
    target, tmp_path, configure, request, large
):
    if large:
        request.getfixturevalue("as_large")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "DROP TABLE t100;",
        "\\.",
        "7\t7",
        COPY_HEADER,
        *(f"n{n}\t{n}" for n in range(200)),
        "\\.",
        "SET x = 1;",
    ]
    lines += ["COPY T101 FROM stdin;", "-- data", "", "\\.", COPY_HEADER, "\\."]
    lines += [
        'COPY "t100" ("words", id) FROM stdin;',
        "'a':1,2B 'b'\t500",
        "\\.",
        "-- done",
    ]
    restore_dump(
        target,
        [
            write_dump_file(tmp_path, *lines),
            write_dump_file(tmp_path, COPY_HEADER, "z\t600", "\\.", name="more.gz"),
        ],
    )
    expected = [
        *((n, f"n{n}", None, n + 5) for n in range(200)),
        (500, None, ["a", "b"], 214),
        (600, "z", None, 2),
    ]
    assert_same_rows(
        target.read("t100", origin=True).select("id", "name", "words", "_line_no"),
        expected,
    )
    assert_same_rows(target.read("t101"), [("-- data",), ("",)])


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (["COPY t999 (id) FROM stdin;", "\\."], "unknown table"),
        (["COPY t100 (id, colour) FROM stdin;", "\\."], "column colour"),
        (
            [COPY_HEADER, "a\t1", "a\t2\t3", "\\."],
            "line 3, has a wrong number of fields",
        ),
        ([COPY_HEADER, "a\tone", "\\."], "not_a_number in id"),
        ([COPY_HEADER, "a\t\\N", "\\."], "null_key in id"),
        ([COPY_HEADER, "a\\Nb\t1", "\\."], "unknown escape"),
        ([COPY_HEADER, "\udcff\t1", "\\."], "not UTF-8"),
        (
            ["COPY t100 (id, words) FROM stdin;", "1\t'open", "\\."],
            "not_a_vector in words",
        ),
        (
            [COPY_HEADER, "a\t1", "\\.", COPY_HEADER, "b\t01", "\\."],
            "repeats a primary key of t100",
        ),
        ([COPY_HEADER, "a\t1", "\\.", COPY_HEADER, "b\t2"], "cut off: .* line 4"),
    ],
)
def test_rejects_invalid_dump_without_committing(target, tmp_path, lines, reason):
    with pytest.raises(DumpRefused, match=reason):
        restore_dump(target, write_dump_file(tmp_path, *lines))
    assert (target.open().number, target.jobs.get(1).status) == (0, "failed")


def test_overwriting_existing_rows_requires_empty_first_and_a_readable_dump(
    target, tmp_path
):
    restore_dump(target, path := write_dump_file(tmp_path, COPY_HEADER, "a\t1", "\\."))
    with pytest.raises(DumpRefused, match="has rows already"):
        restore_dump(target, path)
    with pytest.raises(DumpRefused, match="no dump file"):
        restore_dump(target, write_files(tmp_path / "nothing", {}), empty_first=True)
    truncated_dump_dir = write_files(
        tmp_path / "cut", {"a.gz": gzip.compress(b"-- x\n" * 9)[:-9]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        restore_dump(target, truncated_dump_dir, empty_first=True)
    restore_dump(
        target, write_dump_file(tmp_path, COPY_HEADER, "b\t1", "\\."), empty_first=True
    )
    assert_same_rows(target.read("t100").select("name"), [("b",)])
