"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

SPACE_MARKER = "▁"


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary and normalizer settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    kind: int
    unknown_surface: str
    rewrites: dict[str, str]
    adds_prefix: bool
    trims_spaces: bool


def read_model(content: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model.

    Raises ValueError if the model uses unsupported features that would make encoding differ from SentencePiece.
    """
    pieces = []
    trainer = {}
    normalizer = {}
    denormalizer = {}
    for field_number, value in _fields(content):
        if field_number == 1:
            piece = dict(_fields(value))
            pieces.append(
                Piece(
                    piece[1].decode(),
                    *struct.unpack("<f", piece.get(2, bytes(4))),
                    piece.get(3, NORMAL),
                )
            )
        elif field_number in (2, 3, 5):
            {2: trainer, 3: normalizer, 5: denormalizer}[field_number].update(
                _fields(value)
            )

    piece_types = {piece.kind for piece in pieces}
    unsupported = {
        "a kind other than unigram and BPE": trainer.get(3, UNIGRAM)
        not in (UNIGRAM, BPE),
        "no unknown piece": UNKNOWN not in piece_types,
        "user-defined or unused pieces": piece_types & {USER_DEFINED, UNUSED},
        "spaces that are not marked before words": trainer.get(24)
        or not normalizer.get(5, True),
        "a denormaliser": denormalizer.get(2),
    }
    if violations := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"The model has {violations[0]}, which is not supported.")
    return PieceModel(
        pieces=pieces,
        kind=trainer.get(3, UNIGRAM),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        rewrites=(
            dict(_iter_normalization_rules(normalizer[2])) if normalizer.get(2) else {}
        ),
        adds_prefix=bool(normalizer.get(3, True)),
        trims_spaces=bool(normalizer.get(4, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}.get(tag & 7), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("This is not a SentencePiece model.")
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("This is not a SentencePiece model.")


def _iter_normalization_rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield ``(source, replacement)`` rules, stored as a double-array trie followed by the replacement strings."""
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).tolist()
    replacements = charsmap[4 + trie_size :]

    def get_base(node: int) -> int:
        return node ^ ((units[node] >> 10) << ((units[node] & 0x200) >> 6))

    children = defaultdict(list)
    for node, unit in enumerate(units):
        if unit < 1 << 31 and unit & 0xFF:
            children[node ^ (unit & 0xFF)].append(node)
    stack = [(0, b"")]
    while stack:
        node, source = stack.pop()
        if source and units[node] & 0x100:
            start = units[get_base(node)] & 0x7FFFFFFF
            yield source.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack.extend(
            (child, source + bytes([units[child] & 0xFF]))
            for child in children[get_base(node)]
        )
