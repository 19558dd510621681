"""Tests for reading deliveries: encodings, directory trees and 7z archives. All corrupt input here is synthetic."""

import io
import random
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from sparedock.functions.encoding import code_page
from sparedock.operators.inventory import UnknownTableError, route_tables
from sparedock.runtime.file_access import read_lines
from sparedock.sources import parts, sevenzip
from sparedock.sources.archives import (
    iter_archive_chunks,
    inspect_archives,
    list_archives,
    select_for_sync,
    unpack_archives,
)
from sparedock.sources.records import decode_files, decode_lines, decode_records
from tests.brute_force.rules import decode
from tests.builders import assert_same_rows, make_df, make_lines_df, write_files
from tests.java_archives import read_archive, write_archive


def unpack_archive(content):
    try:
        return [
            (member.path, b"".join(member.pieces))
            for member in sevenzip.members(io.BytesIO(content or b""))
        ]
    except sevenzip.UnreadableArchiveError:
        return None


@pytest.mark.parametrize(
    "encoding", ["cp1252", "latin-1", "cp850", "iso-8859-15", "utf-8"]
)
def test_decoding_matches_python_for_every_byte(spark, encoding):
    raw_lines = [
        b"<" + bytes([byte]) + b">" for byte in range(256) if byte not in b"\r\n"
    ] + ["Käfer €".encode()]
    records = decode_records(
        make_df(spark, [(b"\n".join(raw_lines),)], "content binary"), encoding
    )
    assert_same_rows(
        records,
        [
            (line_no, line.decode(encoding, "replace"))
            for line_no, line in enumerate(raw_lines, 1)
        ],
    )


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_encodings_not_splittable_on_newline_bytes(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        code_page(encoding)


def test_only_cr_and_lf_are_line_terminators(spark):
    files = make_df(
        spark,
        [("a", b"one \r\n\xa0\rtwo\x0b\x85\n\n three"), ("b", b"")],
        "name string, content binary",
    )
    expected_lines = ["one ", "\xa0", "two\x0b…", "", " three"]
    assert_same_rows(
        decode_lines(files),
        [
            *(("a", n, text) for n, text in enumerate(expected_lines, 1)),
            ("b", None, None),
        ],
    )
    expected_records = [
        ("a", 1, "one "),
        ("a", 2, "two\x0b…"),
        ("a", 3, " three"),
        ("b", None, None),
    ]
    assert_same_rows(decode_records(files), expected_records)


@pytest.mark.parametrize(
    ("range_bytes", "encoding"), [(3, "utf-8"), (100, "cp1252"), (4000, "cp1252")]
)
def test_large_file_is_decoded_across_partitions_preserving_record_numbers(
    spark, plan, range_bytes, encoding
):
    choice = random.Random(3).choice
    raw_lines = [
        choice([b" ", f"{i} ä€".encode()]) + choice([b"\r\n", b"\n", b"\r"])
        for i in range(1500)
    ]
    contents = [
        b"\xef\xbb\xbf" + b"".join(raw_lines) + b"x" * 9000 + b"\r\nlast\r",
        b"y" * 5000,
        b"a\nb",
        b"",
        None,
    ]
    rows = [("7", f"400.000{i}", content) for i, content in enumerate(contents)]
    files = make_df(spark, rows, "delivery string, file_path string, content binary")
    records = decode_files(files, encoding, range_bytes=range_bytes)
    assert_same_rows(
        records.where("line IS NOT NULL"),
        decode_records(files, encoding).where("line IS NOT NULL"),
    )
    partition_counts = (
        records.selectExpr("file_path", "spark_partition_id()")
        .distinct()
        .groupBy("file_path")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == len(contents)
        and dict(partition_counts)["400.0000"] > 1
    )
    assert not re.search("Python|Arrow", plan(records))


def test_routing_skips_unknown_tables_or_raises_in_strict_mode(spark):
    lines = make_lines_df(
        spark, {("7", "200.0001"): ["kept"], ("7", "999.0001"): ["skipped"]}
    )
    records, _ = route_tables(lines, ["t200"])
    assert [record.line for record in records.collect()] == ["kept"]
    with pytest.raises(UnknownTableError, match="t999"):
        route_tables(lines, ["t200"], strict=True)


@pytest.mark.parametrize("method", ["COPY", "LZMA", "LZMA2"])
def test_archives_from_java_writer_round_trip(spark, method):
    files = [
        ("größe/200.0001", random.Random(1).randbytes(1_200_000)),
        ("empty", b""),
        ("b", b"x" * 2_500_000),
    ]
    assert (
        unpack_archive(write_archive(spark, [("größe", None), *files], method)) == files
    )


def test_solid_archives_and_compressed_headers_match_java_reader(spark, data_root):
    for content in pq.read_table(data_root / "sf0.01" / "remote_archives.parquet")[
        "content"
    ].to_pylist():
        assert unpack_archive(content) == read_archive(spark, content)


@pytest.mark.parametrize("method", ["COPY", "LZMA2"])
def test_truncation_and_bit_flips_never_cause_silent_corruption(spark, method):
    files = [("200.0001", b"first file\r\n" * 5), ("400.0001", b"second")]
    archive = write_archive(spark, files, method)
    for offset in range(len(archive)):
        assert unpack_archive(archive[:offset]) is None
        assert unpack_archive(
            archive[:offset] + bytes([archive[offset] ^ 0x10]) + archive[offset + 1 :]
        ) in (None, files)


def test_unsupported_compression_method_raises_descriptive_error(spark):
    with pytest.raises(sevenzip.UnreadableArchiveError, match="not supported"):
        list(
            sevenzip.members(
                io.BytesIO(write_archive(spark, [("a", b"text")], "BZIP2"))
            )
        )


def test_record_numbers_continue_across_chunks_of_large_member(spark):
    choice = random.Random(2).choice
    content = b"".join(
        choice([b"%d" % n * 20, b"", b" \xa0"]) + choice([b"\r\n", b"\n", b"\r"])
        for n in range(90_000)
    )
    archive = write_archive(
        spark,
        [("400.0001", b"replaced by the next member"), ("400.0001", content)],
        "COPY",
    )
    assert len(list(iter_archive_chunks(io.BytesIO(archive)))) > 2
    lines, _ = unpack_archives(
        make_df(spark, [("a.7z", archive)], "archive_name string, content binary")
    )
    assert_same_rows(lines.select("line_no", "line"), enumerate(decode(content), 1))


def test_archive_is_read_once_and_rejected_if_last_member_is_corrupt(spark):
    class CountingBytesIO(io.BytesIO):
        bytes_read = 0

        def read(self, size):
            self.bytes_read += size
            return super().read(size)

    archive = write_archive(
        spark,
        [("200.0001", b"intact\n" * 400_000), ("400.0001", b"the last member")],
        "COPY",
    )
    corrupt_stream = CountingBytesIO(archive.replace(b"the last", b"the lost"))
    *chunks, status = iter_archive_chunks(corrupt_stream)
    assert (
        len(chunks) > 2
        and "checksum" in status["error"]
        and corrupt_stream.bytes_read <= len(archive)
    )
    archives = make_df(
        spark,
        [("a.7z", corrupt_stream.getvalue())],
        "archive_name string, content binary",
    )
    lines, unreadable = unpack_archives(archives)
    assert (lines.count(), unreadable.count()) == (0, 1)


def test_unreadable_archives_in_directory_are_reported_or_raise_in_strict_mode(
    spark, tmp_path
):
    valid_archive = write_archive(spark, [("200.0001", b"text"), ("notes.txt", b"12")])
    archives = list_archives(
        spark,
        write_files(
            tmp_path / "a b",
            {".good.7z": valid_archive, "cut.7z": valid_archive[:-1], "no.7z": b""},
        ),
    )
    lines, unreadable = unpack_archives(archives)
    assert_same_rows(lines, [(".good.7z", "200.0001", 1, "text")])
    assert_same_rows(
        unreadable,
        [("cut.7z", "the archive is cut short"), ("no.7z", "it is not a 7z archive")],
    )
    assert_same_rows(
        inspect_archives(archives).where("error IS NULL"), [(".good.7z", None, 2, 1, 6)]
    )
    with pytest.raises(sevenzip.UnreadableArchiveError, match="2 archives"):
        unpack_archives(archives, strict=True)


def test_member_stats_are_aggregated_in_spark_and_null_if_last_member_is_corrupt(spark):
    files = [
        ("a", None),
        ("a/200.0001", b"text"),
        ("400.0001", b""),
        ("notes.txt", b"the last member"),
    ]
    intact = write_archive(spark, files, "COPY")
    empty = write_archive(spark, files[:1])
    contents = [
        ("whole.7z", intact),
        ("damaged.7z", intact.replace(b"the last", b"the lost")),
        ("empty.7z", empty),
    ]
    reports = inspect_archives(
        make_df(spark, contents, "archive_name string, content binary")
    )
    assert_same_rows(
        reports.selectExpr(
            "archive_name",
            "error IS NULL",
            "file_count",
            "data_file_count",
            "unpacked_bytes",
        ),
        [
            ("whole.7z", True, 3, 2, 19),
            ("damaged.7z", False, None, None, None),
            ("empty.7z", True, 0, 0, 0),
        ],
    )
    assert "Aggregate" in reports._jdf.queryExecution().optimizedPlan().toString()


def test_reads_archives_with_special_names_on_every_file_system(
    spark, tmp_path, reached
):
    names = ["a (2).7z", "_x.7z", ".y.7z", "50% [1].7z"]
    input_dir = write_files(
        tmp_path / "_in",
        dict.fromkeys(names, write_archive(spark, [("200.0001", b"text")])),
    )
    lines, _ = unpack_archives(list_archives(spark, reached(input_dir)))
    assert_same_rows(lines, [(name, "200.0001", 1, "text") for name in names])


@pytest.mark.parametrize("part_bytes", [50, 700])
def test_multipart_read_matches_binary_column_read(
    spark, data_root, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(parts, "PART_BYTES", part_bytes)
    inline_archives = spark.read.parquet(
        str(data_root / "sf0.01" / "remote_archives.parquet")
    )
    contents = {
        row.archive_name: row.content or b"" for row in inline_archives.collect()
    }
    archive_files = list_archives(spark, write_files(tmp_path, contents))
    for actual, expected in zip(
        unpack_archives(archive_files), unpack_archives(inline_archives)
    ):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("reached", ["only_hadoop"], indirect=True)
def test_reads_archive_and_lines_beyond_2gb_offset(spark, tmp_path, reached):
    # Build the archive manually as a sparse file: one uncompressed block of zeros followed by a data file.
    filler_size = 2**31 + 5
    text = b"first\r\nsecond\r\n"
    names = b"\0" + "filler\x00200.0001\0".encode("utf-16-le")
    filler_field, total_field = (
        b"\xff" + struct.pack("<Q", size)
        for size in (filler_size, filler_size + len(text))
    )
    streams = (
        b"\6\0\1\x09"
        + total_field
        + b"\0\7\x0b\1\0\1\1\0\x0c"
        + total_field
        + b"\0\x08\x0d\2\x09"
        + filler_field
        + b"\0\0"
    )
    header = b"\1\4" + streams + b"\5\2\x11" + bytes([len(names)]) + names + b"\0\0"
    start_header = struct.pack(
        "<QQI", filler_size + len(text), len(header), zlib.crc32(header)
    )
    with open(path := tmp_path / "_large.7z", "wb") as archive:
        archive.write(
            sevenzip.SIGNATURE
            + b"\0\4"
            + struct.pack("<I", zlib.crc32(start_header))
            + start_header
        )
        text_offset = archive.seek(filler_size, io.SEEK_CUR)
        archive.write(text + header)
    lines, _ = unpack_archives(list_archives(spark, reached(tmp_path)), strict=True)
    assert_same_rows(lines.select("line_no", "line"), [(1, "first"), (2, "second")])
    lines_col = read_lines(
        spark,
        repr(reached(path)),
        *map(str, (path.stat().st_size, text_offset + 1, text_offset + 9)),
    )
    assert spark.range(1).select(lines_col).first()[0] == b"second\r\n"


def test_large_archives_get_dedicated_leading_partitions(spark):
    sizes = [(f"large {n}", (30 - n) << 30) for n in range(20)] + [
        (f"small {n}", 1 << 20) for n in range(2000)
    ]
    partitioned_df = parts.dealt_by_size(
        make_df(spark, sizes[::-1], "archive_name string, size long")
    )
    partition_ids = dict(
        partitioned_df.selectExpr("archive_name", "spark_partition_id()").collect()
    )
    assert [partition_ids.pop(name) for name, _ in sizes[:20]] == list(range(20))
    assert (
        len(partition_ids) == 2000
        and min(partition_ids.values()) >= 20
        and len(set(partition_ids.values())) > 20
    )


def test_select_for_sync_applies_pattern_and_limit(spark):
    names = [
        "b2.7z",
        "a1.7z",
        "a3.7z",
        "a2.7Z",
        "a0_Logistics.7z",
        ".a4.7z",
        "a5.7z",
        "a[.7z",
    ]
    archives = make_df(spark, [(name,) for name in names], "archive_name string")
    assert_same_rows(
        select_for_sync(archives, "*a[0-9]*.7z", limit=2), [("a1.7z",), ("a3.7z",)]
    )
