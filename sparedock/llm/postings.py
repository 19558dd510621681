"""Inverted index for a single bounded shard of documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparedock.llm.arrays import (
    as_binaries,
    run_start_mask,
    sizes_to_offsets,
    slice_by_size,
)

SHARD_SCHEMA = (
    "ids array<long>, copies array<int>, lengths array<int>, terms array<string>, sizes array<int>, "
    "holders array<int>, docs binary, counts binary"
)

# Shard-local document ids are stored in 16 bits.
MAX_SHARD_DOCS = 1 << 16

_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_WORDS_PER_BATCH = 1 << 20


class Postings(NamedTuple):
    """Posting lists for ``terms``, concatenated in ``docs`` and ``counts``, with list lengths in ``sizes``.

    Rows with identical text are deduplicated into one document, which is indexed and scored once. ``copies``
    holds the row count per document, and ``ids`` holds the row ids, grouped by document and sorted ascending.
    """

    ids: pa.Array
    copies: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, ids: pa.Array, texts: pa.Array) -> Postings:
        """Build posting lists from texts. Terms are lowercased runs of Unicode letters, marks and digits."""
        distinct_texts = texts.dictionary_encode()
        words = pc.ascii_split_whitespace(distinct_texts.dictionary)
        word_offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(
            pc.utf8_lower(words.dictionary), _TERM_SEPARATOR_PATTERN
        )
        non_empty = pc.not_equal(tokens.flatten(), "")
        terms = tokens.flatten().filter(non_empty).dictionary_encode()
        term_offsets = sizes_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        terms_by_word = pa.ListArray.from_arrays(
            term_offsets.astype(np.int32), terms.indices
        )

        pairs, lengths = [], []
        for rows in slice_by_size(np.diff(word_offsets), _WORDS_PER_BATCH):
            batch_offsets = word_offsets[rows.start : rows.stop + 1]
            batch_terms = terms_by_word.take(
                words.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            lengths.append(
                np.diff(
                    batch_terms.offsets.to_numpy()[batch_offsets - batch_offsets[0]]
                )
            )
            pairs.append(batch_terms.flatten().to_numpy())
        pairs, lengths = np.concatenate(pairs, dtype=np.int64), np.concatenate(lengths)
        order = _order_by_similarity(pairs, lengths)
        local_doc_ids = np.argsort(order).astype(np.uint16)
        pairs <<= 16
        pairs |= np.repeat(local_doc_ids, lengths)
        pairs.sort()
        is_run_start = run_start_mask(pairs)
        counts = np.diff(np.flatnonzero(np.append(is_run_start, True)).astype("<u4"))
        pairs = pairs[is_run_start]
        docs = pairs.astype("<u2")
        pairs >>= 16
        id_mapping = pa.record_batch(
            {"doc": local_doc_ids[distinct_texts.indices.to_numpy()], "id": ids}
        )
        id_mapping = id_mapping.sort_by([("doc", "ascending"), ("id", "ascending")])
        copies, sizes = (
            np.bincount(values).astype(np.int32)
            for values in (id_mapping["doc"].to_numpy(), pairs)
        )
        return cls(
            id_mapping["id"],
            copies,
            lengths[order],
            terms.dictionary,
            sizes,
            docs,
            counts,
        )

    @classmethod
    def of_row(cls, batch: pa.RecordBatch | pa.Table, row: int) -> Postings:
        ids, copies, lengths, terms, sizes, docs, counts = (
            batch[name][row] for name in cls._fields
        )
        copies, lengths, sizes = (
            field.values.to_numpy() for field in (copies, lengths, sizes)
        )
        docs = np.frombuffer(docs.as_buffer(), "<u2")
        counts = np.frombuffer(counts.as_buffer(), "<u4")
        return cls(ids.values, copies, lengths, terms.values, sizes, docs, counts)

    def as_row(self) -> dict[str, pa.Array]:
        """Serialize to one row, adding ``holders``: each term's document frequency, counting duplicate rows."""
        list_cols = {
            name: getattr(self, name)
            for name in ("ids", "copies", "lengths", "terms", "sizes")
        }
        list_cols["holders"] = np.add.reduceat(
            self.copies[self.docs], sizes_to_offsets(self.sizes)[:-1], dtype=np.int32
        )
        offsets = np.array([0, len(self.docs)])
        return {
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_cols.items()
            },
            **{
                name: as_binaries(getattr(self, name), offsets).cast(pa.binary())
                for name in ("docs", "counts")
            },
        }


def _order_by_similarity(term_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return indices that sort documents by the shard-wide frequency of their most common term, then by length.

    ``term_ids`` holds the concatenated terms of all documents. The most common term is a proxy for language, so
    most posting lists are absent from most blocks and block-max bounds are tight.
    """
    term_freqs = np.bincount(term_ids).astype(np.int32)
    max_freqs = np.zeros(len(lengths), np.int32)
    max_freqs[lengths > 0] = np.maximum.reduceat(
        term_freqs[term_ids], sizes_to_offsets(lengths)[:-1][lengths > 0]
    )
    return np.lexsort((lengths, max_freqs))
