"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The vectors are packed into matrix blocks once. Each bidiagonalization step is then a single pass over the blocks,
in which every task centers its rows and computes its share of both matrix-vector products. Rows are never shuffled
and the input covariance matrix is never built; only vector-sized partial sums are combined, by tree reduction.
Tasks are stateless between passes, so losing an executor only requires repacking its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, struct

from sparedock.llm.arrays import sizes_to_offsets, slice_by_size
from sparedock.llm.bidiagonal import truncated_svd
from sparedock.llm.frames import column, with_renamed_struct_fields
from sparedock.runtime.sizing import input_bytes

# Entries per block, small enough to stay in the CPU cache between the two matrix-vector products.
_BLOCK_ENTRIES = 1 << 16

# Each pass does very little work per entry, so smaller tasks would be dominated by overhead.
MIN_BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening model. All variances are population variances (divided by ``rows``).

    ``components`` holds unit row vectors sorted by descending ``variances``, each with its largest-magnitude entry
    positive. ``identity_error`` is the maximum absolute difference between the covariance of the whitened
    training vectors and the identity matrix.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def fit_whitening(
    embeddings: DataFrame, num_components: int, *, vector_col: str = "embedding"
) -> Whitening:
    """Fit up to ``num_components`` principal components on all valid vectors, to double precision.

    A vector is valid if all its entries are finite and it has the most common length among such vectors, with ties
    going to the greatest length. Null and empty vectors are ignored. Duplicate rows count once per occurrence.
    Zero-variance directions are dropped, so empty input or all-identical vectors produce no components.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    if num_components < 1:
        raise ValueError("There is at least one component.")
    vectors = embeddings.select(column(vector_col).cast("array<double>"))
    if embeddings.inputFiles():
        vectors = vectors.coalesce(
            min(input_bytes(embeddings) // MIN_BYTES_PER_TASK + 1, 2**31 - 1)
        )
    blocks = vectors.mapInArrow(
        _pack_matrices, "width int, type string, entries binary"
    ).rdd.map(_unpack_matrix)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(blocks, num_components)
    finally:
        blocks.unpersist()


def whiten(
    embeddings: DataFrame,
    model: Whitening,
    *,
    vector_col: str = "embedding",
    whitened_col: str = "whitened",
) -> DataFrame:
    """Add a column of whitened vectors: centered, projected onto the components and scaled to unit variance.

    The result is null if the vector is null or empty, has a null or non-finite entry, or differs in length from
    the training vectors. All rows are preserved; empty input returns an empty DataFrame.
    """
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = np.zeros(len(vectors), bool)
        chunks = [np.empty(0)]
        for row_indices, block in _iter_matrices(vectors):
            if block.shape[1] == len(mean):
                is_valid[row_indices] = True
                chunks.append(((block - mean) @ projection).ravel())
        offsets = sizes_to_offsets(is_valid * projection.shape[1]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(chunks), mask=pa.array(~is_valid)
        )

    whitened = project(column(vector_col).cast("array<double>")).alias("whitened")
    return with_renamed_struct_fields(
        embeddings, struct(whitened), {"whitened": whitened_col}
    )


def _fit(blocks: RDD, num_components: int) -> Whitening:
    counts_by_width = blocks.map(
        lambda block: {block.shape[1]: len(block)}
    ).treeAggregate({}, _merge_counts, _merge_counts)
    num_rows, width = max(
        ((count, width) for width, count in counts_by_width.items()), default=(0, 0)
    )
    if not num_rows:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0)

    def sum_over_blocks(
        block_fn: Callable[[np.ndarray], np.ndarray], center: np.ndarray
    ) -> np.ndarray:
        def sum_partition(partition: Iterable[np.ndarray]) -> list[np.ndarray]:
            return [
                sum(
                    block_fn(block - center)
                    for block in partition
                    if block.shape[1] == width
                )
            ]

        return blocks.mapPartitions(sum_partition).treeReduce(add)

    def compute_products(recipe: np.ndarray) -> tuple[np.ndarray, float]:
        totals = sum_over_blocks(
            partial(_compute_partial_products, recipe=recipe), mean
        )
        return totals[:-1], totals[-1]

    sums = sum_over_blocks(partial(np.sum, axis=0), np.zeros(width))
    mean = sums / num_rows
    sum_of_squares = float(
        sum_over_blocks(lambda centred: np.square(centred).sum(), mean)
    )
    # Identical vectors differ from their mean only by rounding error, which must not count as variance.
    if sum_of_squares <= num_rows * np.square(1e-13 * mean).sum():
        sum_of_squares = 0.0
    squared_singular_values, components = truncated_svd(
        compute_products, width, sum_of_squares, num_components
    )
    components *= np.sign(
        np.take_along_axis(
            components, abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )

    projection = components.T / np.sqrt(squared_singular_values / num_rows)
    covariance = (
        sum_over_blocks(
            lambda centred: (whitened := centred @ projection).T @ whitened, mean
        )
        / num_rows
    )
    identity_error = float(
        abs(covariance - np.eye(len(squared_singular_values))).max(initial=0)
    )
    return Whitening(
        num_rows,
        sums,
        components,
        squared_singular_values / num_rows,
        sum_of_squares / num_rows,
        identity_error,
    )


def _compute_partial_products(centred: np.ndarray, recipe: np.ndarray) -> np.ndarray:
    """Return this block's contribution to ``X.T @ u`` and ``u @ u``, for the left vector ``u = X @ recipe``."""
    left_vector = centred @ recipe
    return np.append(left_vector @ centred, left_vector @ left_vector)


def _merge_counts(first: dict[int, int], second: dict[int, int]) -> dict[int, int]:
    return first | {
        width: first.get(width, 0) + count for width, count in second.items()
    }


def _iter_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) blocks of bounded size for the vectors whose entries are all finite."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    for width in np.unique(lengths[lengths > 0]):
        matching_indices = np.flatnonzero(lengths == width)
        for row_indices in (
            matching_indices[row_slice]
            for row_slice in slice_by_size(lengths[matching_indices], _BLOCK_ENTRIES)
        ):
            block = (
                vectors.take(row_indices)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
            )
            if (is_finite := np.isfinite(block).all(axis=1)).any():
                yield row_indices[is_finite], block[is_finite]


def _pack_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each matrix block as one row, downcasting to float32 when that is lossless."""
    for _, block in (
        indexed_block
        for batch in batches
        for indexed_block in _iter_matrices(batch.column(0))
    ):
        with np.errstate(over="ignore"):
            block_f32 = block.astype(np.float32)
        block = block_f32 if np.array_equal(block_f32, block) else block
        width = pa.array([block.shape[1]], pa.int32())
        yield pa.record_batch(
            {"width": width, "type": [block.dtype.str], "entries": [block.tobytes()]}
        )


def _unpack_matrix(row: Row) -> np.ndarray:
    return np.frombuffer(row.entries, row.type).reshape(-1, row.width)
