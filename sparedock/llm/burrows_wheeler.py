"""Find duplicate fixed-length windows in a block of strings using its Burrows-Wheeler transform (BWT).

Longest common prefixes (LCPs) of adjacent suffixes are found in order of increasing length, by breadth-first
backward extension of suffix intervals (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the
window length: adjacent suffixes that have not been distinguished by then start with the same window.
"""

from __future__ import annotations

import numpy as np

from sparedock.llm.arrays import run_start_mask, concat_ranges

# Terminator appended to every string. Each occurrence is treated as a distinct symbol.
_END_SYMBOL = 0


def encode_with_terminators(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Map concatenated byte strings of the given sizes to a compact alphabet, with a terminator after each string."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    return np.insert(alphabet[data], np.cumsum(sizes), _END_SYMBOL)


def find_duplicate_windows(
    symbols: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether the window at each position is duplicated, and whether it is the first occurrence."""
    suffix_array = build_suffix_array(symbols, length)
    is_boundary = _short_lcp_mask(symbols[suffix_array - 1], length)
    is_duplicate, is_first = np.zeros((2, len(symbols)), bool)
    is_duplicate[suffix_array[~(is_boundary[:-1] & is_boundary[1:])]] = True
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_boundary[:-1]))] = True
    return is_duplicate, is_first


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, comparing at least ``depth`` symbols and breaking ties by position."""
    size = len(symbols)
    position_bits = size.bit_length()
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - position_bits) // symbol_bits
    keys = np.zeros(size, np.int64)
    unterminated = np.ones(size, bool)
    padded = np.pad(symbols, (0, prefix_length))
    for offset in range(prefix_length):
        unterminated &= padded[offset : offset + size] != _END_SYMBOL
        keys <<= symbol_bits
        keys |= padded[offset : offset + size] * unterminated

    # Track the suffixes that are still tied with a neighbour, and their slots in the suffix array.
    slots = np.arange(size)
    keys, tied_suffixes = _sort_pairs(keys, slots, position_bits)
    is_group_start = run_start_mask(keys) | ~unterminated[tied_suffixes]
    suffix_array = tied_suffixes.copy()
    ranks = np.empty(size, np.int32)
    while prefix_length < depth and not is_group_start.all():
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        ranks[tied_suffixes] = group_ranks
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        keys, tied_suffixes = _sort_pairs(
            group_ranks[unresolved] << position_bits
            | ranks[tied_suffixes + prefix_length],
            tied_suffixes,
            position_bits,
        )
        suffix_array[slots], is_group_start = tied_suffixes, run_start_mask(keys)
        prefix_length *= 2
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & (1 << position_bits) - 1


def _short_lcp_mask(bwt: np.ndarray, length: int) -> np.ndarray:
    """Return whether the LCP is shorter than ``length`` at the boundary before each sorted suffix and after the last."""
    size = len(bwt)
    rows = np.argsort(bwt, kind="stable").astype(np.int32)
    first_column = bwt[rows]
    is_new_symbol = run_start_mask(first_column)

    # For each row: its LF mapping (backward extension), and the previous and next rows with the same BWT symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[rows] = np.arange(size, dtype=np.int32)
    prev_occurrence[rows] = np.where(is_new_symbol, -1, np.roll(rows, 1))
    next_occurrence[rows] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(rows, -1)
    )

    # Start with the single-symbol intervals, whose boundaries have an LCP of zero.
    is_boundary = np.append(is_new_symbol | (first_column == _END_SYMBOL), True)
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    starts, stops = boundaries[:-1], boundaries[1:]
    for _ in range(1, length):
        # An interval has one extension per distinct symbol, spanning that symbol's first to last occurrence in it.
        widths = stops - starts
        interval_rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[
                interval_rows[
                    prev_occurrence[interval_rows] < np.repeat(starts, widths)
                ]
            ]
        )
        stops = (
            np.sort(
                lf_mapping[
                    interval_rows[
                        next_occurrence[interval_rows] >= np.repeat(stops, widths)
                    ]
                ]
            )
            + 1
        )
        # Only intervals that end at a new boundary can produce further new boundaries.
        is_new_boundary = ~is_boundary[stops]
        starts = starts[is_new_boundary]
        stops = stops[is_new_boundary]
        if not len(stops):
            break
        is_boundary[stops] = True
    return is_boundary
