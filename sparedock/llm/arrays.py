"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITESPACE_PATTERN = re.compile(rb"\s")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of a non-null column, or a single oversized row."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]
            # Python workers are reused and would otherwise retain their peak memory for all later tasks.
            pa.default_memory_pool().release_unused()


def limit_array_bytes(arrays: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Apply ``limit_batch_bytes`` to the arrays of a single column."""
    return (
        batch["value"]
        for batch in limit_batch_bytes(
            (pa.record_batch({"value": array}) for array in arrays), "value", max_bytes
        )
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()


def flat_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a non-null string or binary array."""
    if not len(values):
        return np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = values.buffers()
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[values.offset] : offsets[-1]
    ]


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array with one element for the values between each pair of consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def chunk_at_whitespace(text: bytes, chunk_size: int = 1 << 20) -> Iterator[bytes]:
    """Split text at the first ASCII whitespace after every ``chunk_size`` bytes, yielding at least one chunk."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + chunk_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
