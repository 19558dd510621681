"""Minimal 7z container parser that decompresses members with the standard ``lzma`` module.

Supports solid and non-solid Copy, LZMA and LZMA2 blocks with plain or packed headers, and verifies
checksums. Members are streamed, so memory usage does not depend on archive size.
"""

from __future__ import annotations

import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO, NamedTuple

# Constants from the 7z format specification: signature, header section IDs and compression methods.
SIGNATURE = b"7z\xbc\xaf\x27\x1c"
END = 0
HEADER = 1
MAIN_STREAMS = 4
FILES = 5
PACK_INFO = 6
UNPACK_INFO = 7
SUBSTREAMS = 8
SIZES = 9
CHECKSUMS = 10
BLOCKS = 11
BLOCK_SIZES = 12
MEMBER_COUNTS = 13
NO_STREAM = 14
EMPTY_FILE = 15
NAMES = 17
PACKED_HEADER = 23
COPY = b"\x00"
LZMA = b"\x03\x01\x01"
LZMA2 = b"\x21"

START_HEADER_BYTES = 32
CHUNK_BYTES = 1 << 20


class UnreadableArchiveError(Exception):
    """Raised when the input is truncated, corrupt or not a supported 7z archive."""


class ArchiveMember(NamedTuple):
    """A file in an archive.

    ``replaced`` is true if a later member has the same path. ``pieces`` is valid only until the next member is requested.
    """

    path: str
    replaced: bool
    size: int
    pieces: Iterator[bytes]


@dataclass
class _Block:
    """A compressed block, with the size and checksum of each member it contains."""

    method: bytes
    settings: bytes
    offset: int = 0
    packed_size: int = 0
    size: int = 0
    checksum: int | None = None
    members: list[tuple[int, int | None]] = field(default_factory=list)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnreadableArchiveError(message)


class _HeaderReader(io.BytesIO):
    def take(self, count: int) -> bytes:
        _require(
            count <= self.getbuffer().nbytes - self.tell(), "the header is cut short"
        )
        return self.read(count)

    def number(self) -> int:
        """Read a variable-length integer. The first byte's leading one bits count the low-order bytes that follow."""
        first_byte = self.take(1)[0]
        extra_bytes = 8 - (first_byte ^ 0xFF).bit_length()
        return int.from_bytes(self.take(extra_bytes), "little") | (
            first_byte & (0x7F >> extra_bytes)
        ) << (8 * extra_bytes)

    def numbers(self, count: int) -> list[int]:
        return [self.number() for _ in range(count)]

    def has(self, section_id: int) -> bool:
        """Consume the next byte if it equals ``section_id``, and return whether it did."""
        found = self.take(1)[0] == section_id
        self.seek(0 if found else -1, io.SEEK_CUR)
        return found

    def expect(self, section_id: int) -> None:
        _require(self.has(section_id), "the header is malformed")

    def flags(self, count: int) -> list[bool]:
        bitmap = self.take((count + 7) // 8)
        return [bool(bitmap[i // 8] & (0x80 >> i % 8)) for i in range(count)]

    def checksums(self, count: int) -> list[int | None]:
        if not self.has(CHECKSUMS):
            return [None] * count
        defined_flags = None if self.number() else self.flags(count)
        return [
            (
                int.from_bytes(self.take(4), "little")
                if not defined_flags or defined_flags[i]
                else None
            )
            for i in range(count)
        ]


def members(archive: BinaryIO) -> Iterator[ArchiveMember]:
    """Yield the files of an archive in stored order, skipping folders.

    Raises UnreadableArchiveError as soon as corruption is detected. Content that the caller skips is still verified.
    """
    header = _find_header(archive)
    if header is None:
        return
    header.expect(HEADER)
    blocks = _read_blocks(header) if header.has(MAIN_STREAMS) else []
    files = _read_files(header) if header.has(FILES) else []
    streams = (stream for block in blocks for stream in _unpack_block(archive, block))
    _require(
        sum(has_stream for _, has_stream in files)
        == sum(len(b.members) for b in blocks),
        "the header is malformed",
    )
    last_index_by_path = {path: index for index, (path, _) in enumerate(files)}
    for index, (path, has_stream) in enumerate(files):
        member = ArchiveMember(
            path,
            index < last_index_by_path[path],
            *(next(streams) if has_stream else (0, iter(()))),
        )
        yield member
        for _ in member.pieces:
            pass


def _find_header(archive: BinaryIO) -> _HeaderReader | None:
    archive_size = archive.seek(0, io.SEEK_END)
    archive.seek(0)
    start_header = archive.read(START_HEADER_BYTES)
    _require(
        start_header.startswith(SIGNATURE) and len(start_header) == START_HEADER_BYTES,
        "it is not a 7z archive",
    )
    start_checksum, offset, size, checksum = struct.unpack("<IQQI", start_header[8:])
    _require(
        zlib.crc32(start_header[12:]) == start_checksum,
        "the header's checksum is wrong",
    )
    _require(
        START_HEADER_BYTES + offset + size <= archive_size, "the archive is cut short"
    )
    if size == 0:
        return None
    archive.seek(START_HEADER_BYTES + offset)
    header = _HeaderReader(archive.read(size))
    _require(
        zlib.crc32(header.getvalue()) == checksum, "the header's checksum is wrong"
    )
    if header.has(PACKED_HEADER):
        streams = (
            chunks
            for block in _read_blocks(header)
            for _, chunks in _unpack_block(archive, block)
        )
        return _HeaderReader(b"".join(chunk for chunks in streams for chunk in chunks))
    return header


def _read_blocks(header: _HeaderReader) -> list[_Block]:
    offset = START_HEADER_BYTES
    packed_sizes = []
    blocks = []
    if header.has(PACK_INFO):
        offset += header.number()
        count = header.number()
        packed_sizes = header.numbers(count) if header.has(SIZES) else []
        header.checksums(len(packed_sizes))
        header.expect(END)
    if header.has(UNPACK_INFO):
        header.expect(BLOCKS)
        count, external = header.numbers(2)
        _require(
            not external and count == len(packed_sizes),
            "its compression method is not supported",
        )
        blocks = [_read_compression_method(header) for _ in range(count)]
        header.expect(BLOCK_SIZES)
        for block, packed_size, size, crc in zip(
            blocks, packed_sizes, header.numbers(count), header.checksums(count)
        ):
            block.offset, block.packed_size, block.size, block.checksum = (
                offset,
                packed_size,
                size,
                crc,
            )
            block.members = [(size, crc)]
            offset += packed_size
        header.expect(END)
    if header.has(SUBSTREAMS):
        _read_members(header, blocks)
    header.expect(END)
    return blocks


def _read_compression_method(header: _HeaderReader) -> _Block:
    num_coders = header.number()
    flags = header.take(1)[0]
    method = header.take(flags & 0x0F)
    _require(
        num_coders == 1 and method in (COPY, LZMA, LZMA2),
        "its compression method is not supported",
    )
    return _Block(method, header.take(header.number()) if flags & 0x20 else b"")


def _read_members(header: _HeaderReader, blocks: list[_Block]) -> None:
    member_counts = (
        header.numbers(len(blocks)) if header.has(MEMBER_COUNTS) else [1] * len(blocks)
    )
    _require(
        header.has(SIZES) or max(member_counts, default=0) <= 1,
        "the header is malformed",
    )
    leading_sizes_by_block = [header.numbers(count - 1) for count in member_counts]
    inherit_flags = [
        count == 1 and block.checksum is not None
        for block, count in zip(blocks, member_counts)
    ]
    checksums = iter(header.checksums(sum(member_counts) - sum(inherit_flags)))
    for block, count, leading_sizes, inherits_checksum in zip(
        blocks, member_counts, leading_sizes_by_block, inherit_flags
    ):
        _require(sum(leading_sizes) <= block.size, "the header is malformed")
        sizes = [*leading_sizes, block.size - sum(leading_sizes)][:count]
        block.members = [
            (size, block.checksum if inherits_checksum else next(checksums))
            for size in sizes
        ]
    header.expect(END)


def _read_files(header: _HeaderReader) -> list[tuple[str, bool]]:
    """Return each file's path and whether it has a data stream."""
    count = header.number()
    properties = {}
    while (property_id := header.number()) != END:
        properties[property_id] = _HeaderReader(header.take(header.number()))
    paths = (
        properties.get(NAMES, _HeaderReader())
        .getvalue()[1:]
        .decode("utf-16-le", "replace")
        .split("\0")[:-1]
    )
    _require(len(paths) == count, "its members have no names")
    empty_stream_flags = (
        properties[NO_STREAM].flags(count)
        if NO_STREAM in properties
        else [False] * count
    )
    empty_file_flags = iter(
        properties[EMPTY_FILE].flags(sum(empty_stream_flags))
        if EMPTY_FILE in properties
        else ()
    )
    return [
        (path, not is_empty)
        for path, is_empty in zip(paths, empty_stream_flags)
        if not is_empty or next(empty_file_flags, False)
    ]


def _create_decompressor(block: _Block) -> lzma.LZMADecompressor | None:
    if block.method == COPY:
        return None
    _require(
        len(block.settings) == (5 if block.method == LZMA else 1),
        "the header is malformed",
    )
    props_byte = block.settings[0]
    if block.method == LZMA:
        options = {
            "id": lzma.FILTER_LZMA1,
            "lc": props_byte % 9,
            "lp": props_byte // 9 % 5,
            "pb": props_byte // 45,
        }
        dict_size = int.from_bytes(block.settings[1:], "little")
    else:
        options = {"id": lzma.FILTER_LZMA2}
        dict_size = (2 + props_byte % 2) << (props_byte // 2 + 11)
    options["dict_size"] = max(4096, min(dict_size, block.size))
    return lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[options])


def _iter_block_chunks(archive: BinaryIO, block: _Block) -> Iterator[bytes]:
    """Yield the block's decompressed content in chunks that never span a member boundary."""
    archive.seek(block.offset)
    packed_remaining = block.packed_size
    unpacked_bytes = 0
    crc = 0
    try:
        decompressor = _create_decompressor(block)
        for remaining, _ in block.members:
            while remaining:
                max_length = min(remaining, CHUNK_BYTES)
                needs_input = decompressor is None or decompressor.needs_input
                packed = (
                    archive.read(
                        min(
                            packed_remaining,
                            CHUNK_BYTES if decompressor else max_length,
                        )
                    )
                    if needs_input
                    else b""
                )
                packed_remaining -= len(packed)
                chunk = (
                    decompressor.decompress(packed, max_length)
                    if decompressor
                    else packed
                )
                _require(
                    bool(chunk or packed or not needs_input), "its data is cut short"
                )
                remaining, unpacked_bytes, crc = (
                    remaining - len(chunk),
                    unpacked_bytes + len(chunk),
                    zlib.crc32(chunk, crc),
                )
                _require(
                    unpacked_bytes < block.size or block.checksum in (None, crc),
                    "a checksum is wrong",
                )
                yield chunk
    except (lzma.LZMAError, EOFError) as error:
        raise UnreadableArchiveError("its data is corrupt") from error


def _unpack_block(
    archive: BinaryIO, block: _Block
) -> Iterator[tuple[int, Iterator[bytes]]]:
    block_chunks = _iter_block_chunks(archive, block)

    def iter_verified_chunks(remaining: int, checksum: int | None) -> Iterator[bytes]:
        crc = 0
        while remaining:
            chunk = next(block_chunks)
            remaining = remaining - len(chunk)
            crc = zlib.crc32(chunk, crc)
            yield chunk
        _require(checksum in (None, crc), "a checksum is wrong")

    return (
        (size, iter_verified_chunks(size, checksum)) for size, checksum in block.members
    )
