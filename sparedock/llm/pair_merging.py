"""Vectorized byte-pair encoding (BPE) of byte strings, for vocabularies where a token's id is its merge rank.

Strings are bucketed by length into padded matrices, one string per row. Each iteration merges the leftmost
lowest-rank pair in every row, shrinking the matrix by one column, and drops rows with no mergeable pair.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparedock.llm.arrays import (
    byte_lengths,
    flat_bytes,
    sizes_to_offsets,
    slice_by_size,
)

# Sentinel rank for pairs that do not form a token. Also used as the padding id.
NO_MERGE = np.iinfo(np.int32).max

# Merging a row is quadratic in its width, so strings longer than the largest bucket use a heap instead.
BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512)
_MATRIX_CELLS = 1 << 18

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. Each line contains a Base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PairRankTable:
    """Linear-probing hash table mapping a pair of token ids to its merge rank. The load factor is at most 0.25."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys, self._ranks = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, NO_MERGE, np.int32
        )
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.astype(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).astype(np.int64)


class Vocabulary:
    """Byte-level BPE vocabulary and its pair lookup table. Ranks may have gaps, but every byte must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary has a rank for every byte, and no rank twice."
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pairs = PairRankTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )

    def merge(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null byte strings and return the flattened token ids with per-string offsets.

        A string that exactly matches a vocabulary token is encoded as that token without merging.
        """
        sizes = byte_lengths(strings)
        symbols = self._byte_ids[flat_bytes(strings)]
        offsets = sizes_to_offsets(sizes)
        token_ids = pc.index_in(strings, self._tokens).fill_null(-1).to_numpy()
        # A string never has more tokens than bytes, so its ids can be written at its byte offsets.
        merged = np.full(len(symbols), NO_MERGE, np.int32)
        is_token = (token_ids >= 0) & (sizes > 0)
        merged[offsets[:-1][is_token]] = token_ids[is_token]

        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, sizes))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            row_ids, columns = np.flatnonzero(buckets == bucket), np.arange(width)
            for rows in (
                row_ids[batch]
                for batch in slice_by_size(np.full(len(row_ids), width), _MATRIX_CELLS)
            ):
                mask = columns < sizes[rows, None]
                positions = (offsets[rows, None] + columns)[mask]
                matrix = np.full(mask.shape, NO_MERGE, np.int32)
                matrix[mask] = symbols[positions]
                merged[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            ids = self._merge_long(strings[row].as_py())
            merged[offsets[row] : offsets[row] + len(ids)] = ids
        token_positions = np.flatnonzero(merged != NO_MERGE)
        return merged[token_positions], np.searchsorted(token_positions, offsets)

    def join(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. A list that is null or contains an unknown id decodes to null."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._tokens.take(valid_ids), mask=id_lists.is_null()
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. ``ranks[r, c]`` is the rank of the pair starting at ``ids[r, c]``."""
        result, row_ids = np.full_like(matrix, NO_MERGE), np.arange(len(matrix))
        # Pad both sides so that every merged pair has a left and a right neighbour.
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_MERGE)
        ranks = self._pairs.of(ids[:, :-1], ids[:, 1:])
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), pos]
            if (done := min_rank == NO_MERGE).any():
                result[row_ids[done], : ids.shape[1] - 2] = ids[done, 1:-1]
                ids, ranks, row_ids, pos, min_rank = (
                    values[~done] for values in (ids, ranks, row_ids, pos, min_rank)
                )
            rows = np.arange(len(ids))
            keep = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids, ranks = np.where(keep, ids[:, :-1], ids[:, 1:]), np.where(
                keep[:, :-1], ranks[:, :-1], ranks[:, 1:]
            )
            ids[rows, pos] = min_rank
            ranks[rows, pos - 1] = self._pairs.of(ids[rows, pos - 1], min_rank)
            ranks[rows, pos] = self._pairs.of(min_rank, ids[rows, pos + 1])
        return result

    def _merge_long(self, content: bytes) -> list[int]:
        """Encode one long string using a heap, applying merges in the same order as ``_merge_rows``.

        Tokens are indexed by start offset. An end offset of 0 marks a token that was merged into its predecessor.
        """
        ranks, size = self._ranks, len(content)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (ranks.get(content[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heapq.heapify(heap := [pair for pair in pairs if pair[0] is not None])
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            for low, high in ((prev_starts[start], end), (start, ends[end])):
                if (
                    low >= 0
                    and high <= size
                    and (rank := ranks.get(content[low:high])) is not None
                ):
                    heapq.heappush(heap, (rank, low, high))
        return [
            ranks[content[start:end]] for start, end in enumerate(ends[:size]) if end
        ]
