"""Top-k search of one query block against one index shard, with block-max pruning."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparedock.llm.arrays import (
    as_binaries,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from sparedock.llm.postings import Postings

_POSTINGS_AT_ONCE = 1 << 16
_QUERY_TERMS_AT_ONCE = 1 << 16
_SCORES_PER_BATCH = 1 << 20
_BLOCKS_PER_BATCH = 8

# Block maxima are stored only for long posting lists, which are the ones worth skipping. A list is long if it
# covers at least this fraction of the documents, subject to the row and cell limits of the dense matrix.
DOCS_PER_BLOCK = 64
_LONG_LIST_RATIO = 1 / 64
_LONG_LISTS = 768
_MAX_LONG_LIST_CELLS = 1 << 24

# Posting lists are skipped while their cumulative upper bound is below this fraction of the threshold. Any value
# up to 1 is safe, but at 1 nearly every document in the remaining lists needs a lookup.
_PIVOT_SHARE = 0.85

# Impacts are quantized to this step, so sums are exact in any order and identical documents tie across shards.
_QUANTIZATION_STEP = 2.0**-28
_MIN_POSITIVE_SCORE = 1e-30

# Long lists are summed in single precision, so allow for one rounding error per addition.
_ROUNDING_SAFETY_FACTOR = 1 - (_LONG_LISTS + 8) * 2.0**-23

_POSTING_DTYPE = np.dtype([("doc", np.int32), ("impact", np.float32)])


class Bm25(NamedTuple):
    k1: float
    b: float
    average_length: float

    def impacts(
        self, idf: np.ndarray | float, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to a document's score. An ``idf`` of 1 gives the term frequency saturation."""
        length_norm = self.k1 * (
            1 - self.b + self.b * doc_lengths / self.average_length
        )
        return (
            np.ceil(
                idf
                * term_freqs
                * (self.k1 + 1)
                / (term_freqs + length_norm)
                / _QUANTIZATION_STEP
            )
            * _QUANTIZATION_STEP
        ).astype(np.float32)


class IndexShard(NamedTuple):
    """Stored form of ``Postings``, with the maximum saturation per document block for the ``longest`` posting lists."""

    ids: pa.Array
    terms: pa.Array
    copies: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    longest: np.ndarray
    block_max: np.ndarray

    @classmethod
    def of(cls, postings: Postings, scoring: Bm25) -> IndexShard:
        sizes = postings.sizes
        num_blocks = -(-len(postings.lengths) // DOCS_PER_BLOCK)
        longest = np.flatnonzero(sizes >= _LONG_LIST_RATIO * len(postings.lengths))
        longest = longest[np.argsort(-sizes[longest])][
            : min(_LONG_LISTS, _MAX_LONG_LIST_CELLS // (num_blocks * DOCS_PER_BLOCK))
        ]
        block_max = np.zeros(len(longest) * num_blocks, np.float32)
        starts = sizes_to_offsets(sizes)[longest]
        for chunk in slice_by_size(sizes[longest], _POSTINGS_AT_ONCE):
            positions = concat_ranges(starts[chunk], sizes[longest[chunk]])
            docs = postings.docs[positions]
            flat_indices = (np.arange(chunk.start, chunk.stop) * num_blocks).repeat(
                sizes[longest[chunk]]
            ) + docs // DOCS_PER_BLOCK
            np.maximum.at(
                block_max,
                flat_indices,
                scoring.impacts(
                    1.0, postings.counts[positions], postings.lengths[docs]
                ),
            )
        counts = postings.counts.astype(
            np.min_scalar_type(postings.counts.max(initial=0))
        )
        return cls(
            postings.ids,
            postings.terms,
            postings.copies,
            postings.lengths,
            sizes,
            postings.docs,
            counts,
            longest,
            block_max,
        )


class QueryBlock(NamedTuple):
    """Queries in CSR layout: ``bounds`` delimits each query's ``entries``, which index ``terms``, most frequent first."""

    terms: pa.Array
    idf: np.ndarray
    bounds: np.ndarray
    entries: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, postings: Postings, idf: np.ndarray) -> QueryBlock:
        """Build a query block from postings.

        Rows with identical text form one query. Similar queries are adjacent and share many posting lists.
        """
        term_order = np.argsort(np.where(idf > 0, idf, np.inf), kind="stable").astype(
            np.int32
        )
        sizes = postings.sizes[term_order]
        positions = concat_ranges(sizes_to_offsets(postings.sizes)[term_order], sizes)
        query_indices = postings.docs[positions]
        order = np.argsort(query_indices, kind="stable")
        bounds = sizes_to_offsets(
            np.bincount(query_indices, minlength=len(postings.copies))
        )
        return cls(
            postings.terms,
            idf,
            bounds,
            np.repeat(term_order, sizes)[order],
            postings.counts[positions[order]],
        )


Stored = TypeVar("Stored", IndexShard, QueryBlock)


def to_bytes(arrays: IndexShard | QueryBlock) -> pa.Array:
    """Serialize to a single binary value in Arrow IPC format, which supports zero-copy reads."""
    row = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(a)], a)
            for name, a in arrays._asdict().items()
        }
    )
    with pa.ipc.new_stream(sink := pa.BufferOutputStream(), row.schema) as writer:
        writer.write_batch(row)
    content = np.frombuffer(sink.getvalue(), np.uint8)
    return as_binaries(content, np.array([0, len(content)])).cast(pa.binary())


def from_bytes(kind: type[Stored], content: pa.Scalar) -> Stored:
    row = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
    arrays = {name: row[name].values for name in kind._fields}
    return kind(
        *(
            values if name in ("ids", "terms") else values.to_numpy()
            for name, values in arrays.items()
        )
    )


class _QueryBatch(NamedTuple):
    """Flattened posting list metadata for a batch of queries, longest list first within each query.

    ``owners`` holds each list's query index. ``places`` holds its row in the long-list matrix, or -1 for a short list.
    """

    owners: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    places: np.ndarray


class _ScoreAccumulator(NamedTuple):
    """Partial scores indexed by query, block and document.

    ``short`` holds exact sums over the short lists, and ``sums`` holds approximate sums over all lists processed
    so far. A query's sums are only maintained in blocks that are still ``open``, meaning not yet pruned.
    """

    short: np.ndarray
    sums: np.ndarray
    open: np.ndarray


class ShardSearcher:
    """Block-max WAND (Ding and Suel, 2011), vectorized over lists, blocks and query batches instead of single cursors.

    Posting lists are ordered longest first, since their cursors would lag the most. The pivot is the list at which
    the cumulative upper bound approaches the threshold. Only lists from the pivot onwards are read, and long lists
    only in blocks whose maxima reach the threshold. A block is looked up in the skipped lists only if their block
    maxima could raise one of its documents to the threshold. A document is scored exactly only if its upper bound
    still reaches the threshold after that.

    Adjacent queries share most of their long lists, so each batch reads them once, in a matrix multiplication.
    """

    def __init__(self, shard: IndexShard, block: QueryBlock, scoring: Bm25):
        self._block = block
        self._copies = shard.copies
        self._first_rows = sizes_to_offsets(shard.copies)
        self._tie_order = pc.rank(shard.ids, null_placement="at_end").to_numpy()
        # Posting lists are addressed by the query block's term ids. One sentinel id covers all terms that no query uses.
        term_ids = (
            pc.index_in(shard.terms, block.terms).fill_null(len(block.terms)).to_numpy()
        )
        term_to_list = np.full(len(block.terms) + 1, -1)
        idf = np.append(block.idf, 0)[term_ids]
        term_to_list[term_ids] = np.arange(len(shard.terms))
        self._own = term_to_list
        self._sizes = np.append(shard.sizes, 0)[term_to_list]
        self._lists = _score_posting_lists(shard, idf, scoring)

        self._place = np.full(len(term_to_list), -1, np.int16)
        self._place[term_ids[shard.longest]] = np.arange(len(shard.longest))
        self._blocks = -(-len(shard.lengths) // DOCS_PER_BLOCK)
        self._long = np.zeros(
            (len(shard.longest), self._blocks, DOCS_PER_BLOCK), np.float32
        )
        for row, postings in zip(self._long, self._lists.take(shard.longest)):
            postings = np.frombuffer(postings.as_buffer(), _POSTING_DTYPE)
            row.reshape(-1)[postings["doc"]] = postings["impact"]
        saturations = shard.block_max.reshape(len(shard.longest), self._blocks)
        # Quantization rounds up, so an impact can exceed its upper bound by one step.
        self._block_max = (
            idf[shard.longest, None] * saturations
            + _QUANTIZATION_STEP * (saturations > 0)
        ).astype(np.float32)
        self._list_max = self._block_max.max(axis=1)

    def search(
        self, thresholds: np.ndarray, k: int
    ) -> Iterator[list[tuple[int, float]]]:
        """Yield each query's top ``k`` rows that reach its threshold, as (index into ``ids``, score) pairs.

        A threshold of 0 means that none is known yet.
        """
        _, _, bounds, entries, counts = self._block
        min_query_size = (
            _QUERY_TERMS_AT_ONCE
            * max(self._blocks * DOCS_PER_BLOCK, len(self._long))
            // _SCORES_PER_BATCH
        )
        for batch in slice_by_size(
            np.maximum(np.diff(bounds), min_query_size), _QUERY_TERMS_AT_ONCE
        ):
            offsets = bounds[batch.start : batch.stop + 1]
            matched = np.flatnonzero(
                self._sizes.take(entries[offsets[0] : offsets[-1]])
            )
            terms = entries[offsets[0] + matched]
            query_indices = np.arange(len(offsets) - 1).repeat(np.diff(offsets))[
                matched
            ]
            queries = _QueryBatch(
                query_indices,
                terms,
                counts[offsets[0] + matched],
                self._sizes.take(terms),
                self._place.take(terms),
            )
            shape = len(offsets) - 1, self._blocks, DOCS_PER_BLOCK
            scores = _ScoreAccumulator(
                np.zeros(shape), np.empty(shape, np.float32), np.empty(shape[:2], bool)
            )
            query_indices, docs = self._candidates(
                scores, queries, thresholds[batch], k
            )
            yield from self._best(
                query_indices,
                docs,
                self._exact(scores, queries, query_indices, docs),
                thresholds[batch],
                k,
            )

    def _candidates(
        self,
        scores: _ScoreAccumulator,
        queries: _QueryBatch,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, document) pairs whose upper bound reaches the threshold.

        The threshold is raised once ``k`` documents are guaranteed to exceed it.
        """
        self._read(scores, queries, np.flatnonzero(queries.places < 0))
        thresholds = self._with_first_thresholds(scores, queries, thresholds, k)
        cutoffs = np.maximum(
            _ROUNDING_SAFETY_FACTOR * thresholds, _MIN_POSITIVE_SCORE
        ).astype(np.float32)[:, None]

        long_lists = np.flatnonzero(queries.places >= 0)
        query_indices = queries.owners[long_lists]
        cumulative_max = np.append(
            0,
            np.cumsum(
                queries.counts[long_lists]
                * self._list_max.take(queries.places[long_lists])
            ),
        )
        before_pivot = (
            cumulative_max[1:]
            - cumulative_max[query_indices.searchsorted(query_indices)]
            < _PIVOT_SHARE * thresholds[query_indices]
        )
        skipped_lists = long_lists[before_pivot]
        essential_lists = long_lists[~before_pivot]
        skipped_max, essential_max = (
            self._block_bounds(scores, queries, lists)
            for lists in (skipped_lists, essential_lists)
        )

        scores.sums[:] = scores.short
        scores.open[:] = (
            _block_maxima(scores.sums) + essential_max + skipped_max >= cutoffs
        )
        self._read(scores, queries, essential_lists)
        scores.open[:] &= _block_maxima(scores.sums) + skipped_max >= cutoffs
        self._look_up(scores, queries, skipped_lists)

        sums = scores.sums.reshape(len(cutoffs), -1)
        queries_over_k = np.flatnonzero(np.count_nonzero(sums >= cutoffs, axis=1) > k)
        if len(queries_over_k):
            kth_lower_bounds = (
                _ROUNDING_SAFETY_FACTOR
                * _ROUNDING_SAFETY_FACTOR
                * np.partition(sums[queries_over_k], -k, axis=1)[:, -k, None]
            )
            cutoffs[queries_over_k] = np.maximum(
                cutoffs[queries_over_k], kth_lower_bounds
            )
        return np.divmod(np.flatnonzero(sums >= cutoffs), sums.shape[1])

    def _with_first_thresholds(
        self,
        scores: _ScoreAccumulator,
        queries: _QueryBatch,
        thresholds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Initialize missing thresholds from the top-scoring documents in each query's short lists."""
        short_scores = scores.short.reshape(len(thresholds), -1)
        missing = np.flatnonzero(thresholds == 0)
        if not len(missing) or 2 * k > short_scores.shape[1]:
            return thresholds
        top_docs = np.argpartition(-short_scores[missing], 2 * k - 1, axis=1)[
            :, : 2 * k
        ]
        exact_scores = self._exact(
            scores, queries, missing.repeat(2 * k), top_docs.ravel()
        ).reshape(top_docs.shape)
        thresholds = thresholds.copy()
        thresholds[missing] = np.sort(exact_scores, axis=1)[:, -k]
        return thresholds

    def _read(
        self, scores: _ScoreAccumulator, queries: _QueryBatch, list_indices: np.ndarray
    ) -> None:
        """Accumulate posting lists into the query scores: short lists in full, long lists only in open blocks."""
        is_short = queries.places[list_indices] < 0
        short_lists = list_indices[is_short]
        for chunk in (
            short_lists[chunk_slice]
            for chunk_slice in slice_by_size(
                queries.sizes[short_lists], _POSTINGS_AT_ONCE
            )
        ):
            postings = flat_bytes(
                self._lists.take(self._own.take(queries.terms[chunk]))
            ).view(_POSTING_DTYPE)
            flat_indices = (queries.owners[chunk] * scores.short[0].size).repeat(
                queries.sizes[chunk]
            )
            flat_indices += postings["doc"]
            impacts = queries.counts[chunk].astype(float).repeat(queries.sizes[chunk])
            impacts *= postings["impact"]
            np.add.at(scores.short.reshape(-1), flat_indices, impacts)
        self._look_up(scores, queries, list_indices[~is_short])

    def _look_up(
        self, scores: _ScoreAccumulator, queries: _QueryBatch, list_indices: np.ndarray
    ) -> None:
        """Accumulate long posting lists into the approximate scores of open blocks."""
        if not len(list_indices):
            return
        matrix_rows, weights = self._weights(scores, queries, list_indices)
        for blocks in (
            slice(start, start + _BLOCKS_PER_BATCH)
            for start in range(0, self._blocks, _BLOCKS_PER_BATCH)
        ):
            active_queries = np.flatnonzero(scores.open[:, blocks].any(axis=1))
            active_lists = np.flatnonzero(
                weights[active_queries].any(axis=0)
                & self._block_max[matrix_rows, blocks].any(axis=1)
            )
            if len(active_lists):
                impacts = self._long[matrix_rows[active_lists], blocks].reshape(
                    len(active_lists), -1
                )
                partial_scores = (
                    weights[active_queries].take(active_lists, axis=1) @ impacts
                )
                scores.sums[active_queries, blocks] += partial_scores.reshape(
                    len(active_queries), -1, DOCS_PER_BLOCK
                )

    def _block_bounds(
        self, scores: _ScoreAccumulator, queries: _QueryBatch, list_indices: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the given long lists' score contribution, per query and block."""
        matrix_rows, weights = self._weights(scores, queries, list_indices)
        return weights @ self._block_max[matrix_rows]

    def _weights(
        self, scores: _ScoreAccumulator, queries: _QueryBatch, list_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct matrix rows of the given long lists and a query-by-list matrix of term frequencies."""
        is_used = (
            np.bincount(queries.places[list_indices], minlength=len(self._long)) > 0
        )
        weights = np.zeros((len(scores.short), np.count_nonzero(is_used)), np.float32)
        weights[
            queries.owners[list_indices],
            is_used.cumsum().take(queries.places[list_indices]) - 1,
        ] = queries.counts[list_indices]
        return np.flatnonzero(is_used), weights

    def _exact(
        self,
        scores: _ScoreAccumulator,
        queries: _QueryBatch,
        query_indices: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """Compute exact scores for the given (query, document) pairs."""
        long_lists = np.flatnonzero(queries.places >= 0)
        row_width = scores.short[0].size
        row_offsets = queries.places[long_lists].astype(np.intp) * row_width
        counts = queries.counts[long_lists].astype(float)
        bounds = queries.owners[long_lists].searchsorted(
            np.arange(len(scores.short) + 1)
        )
        exact_scores = scores.short.take(query_indices * row_width + docs)
        sizes = np.diff(bounds)[query_indices]
        for chunk in slice_by_size(sizes, _POSTINGS_AT_ONCE):
            list_indices = concat_ranges(bounds[query_indices[chunk]], sizes[chunk])
            impacts = counts.take(list_indices) * self._long.take(
                row_offsets.take(list_indices) + docs[chunk].repeat(sizes[chunk])
            )
            exact_scores[chunk] += np.bincount(
                np.arange(chunk.stop - chunk.start).repeat(sizes[chunk]),
                impacts,
                chunk.stop - chunk.start,
            )
        return exact_scores

    def _best(
        self,
        query_indices: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> Iterator[list[tuple[int, float]]]:
        copies = np.minimum(self._copies[docs], k) * (
            scores >= thresholds[query_indices]
        )
        rows = concat_ranges(self._first_rows[docs], copies)
        query_indices = query_indices.repeat(copies)
        scores = scores.repeat(copies)
        order = np.lexsort((self._tie_order[rows], -scores, query_indices))
        for start, stop in pairwise(
            query_indices.searchsorted(np.arange(len(thresholds) + 1)).tolist()
        ):
            top_k = order[start : min(stop, start + k)]
            yield list(zip(rows[top_k].tolist(), scores[top_k].tolist()))


def _score_posting_lists(shard: IndexShard, idf: np.ndarray, scoring: Bm25) -> pa.Array:
    """Score each posting list with its IDF and pack it into one binary value of (doc, impact) records."""
    postings = np.empty(len(shard.docs), _POSTING_DTYPE)
    offsets = sizes_to_offsets(shard.sizes)
    postings["doc"] = shard.docs
    for list_slice in slice_by_size(shard.sizes, _POSTINGS_AT_ONCE):
        posting_slice = slice(offsets[list_slice.start], offsets[list_slice.stop])
        weights = idf[list_slice].repeat(shard.sizes[list_slice])
        doc_lengths = shard.lengths.take(shard.docs[posting_slice])
        postings["impact"][posting_slice] = scoring.impacts(
            weights, shard.counts[posting_slice], doc_lengths
        )
    return as_binaries(postings.view(np.int64), offsets)


def _block_maxima(sums: np.ndarray) -> np.ndarray:
    # Non-negative floats sort in the same order as their bit patterns, and integer comparison is much faster.
    starts = np.arange(0, sums.size, DOCS_PER_BLOCK)
    return (
        np.maximum.reduceat(sums.reshape(-1).view(np.int32), starts)
        .view(np.float32)
        .reshape(sums.shape[:2])
    )
