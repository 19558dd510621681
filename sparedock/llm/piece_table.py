"""Piece table that represents text as slices of immutable buffers, so edits do not copy the underlying bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple


class Piece(NamedTuple):
    """A reference to the byte range ``[start, stop)`` of a buffer."""

    buffer: bytes | memoryview
    start: int
    stop: int

    @classmethod
    def whole(cls, buffer: bytes | memoryview) -> Piece:
        return cls(buffer, 0, len(buffer))


@dataclass(frozen=True, slots=True)
class PieceTable:
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, buffer: bytes | memoryview) -> PieceTable:
        return cls((Piece.whole(buffer),))

    def split(self, index: int, offsets: Sequence[int]) -> PieceTable:
        """Split the piece at ``index`` at ascending offsets relative to its start, keeping any empty pieces."""
        buffer, start, stop = self.pieces[index]
        bounds = (start, *(start + offset for offset in offsets), stop)
        parts = (Piece(buffer, low, high) for low, high in pairwise(bounds))
        return PieceTable((*self.pieces[:index], *parts, *self.pieces[index + 1 :]))

    def followed_by(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def first(self, count: int) -> PieceTable:
        return PieceTable(self.pieces[:count])

    def permuted(self, order: Sequence[int]) -> PieceTable:
        """Return a reordered table with piece ``order[i]`` at index ``i``."""
        return PieceTable(tuple(self.pieces[index] for index in order))

    def sha256(self) -> str:
        """Return the SHA-256 hex digest of the text without materializing it."""
        digest = sha256()
        for view in self._views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self._views())

    def _views(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:stop] for buffer, start, stop in self.pieces)


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of a permutation."""
    return sorted(range(len(order)), key=order.__getitem__)
