"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each of which keys a hash table. Two fingerprints within a small Hamming
distance are even closer in at least one segment, so probing a small Hamming ball around each segment finds
every such pair (Norouzi, Punjani and Fleet, 2012). Candidates are then verified with the full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    get,
)
from xxhash import xxh64_intdigest

from sparedock.llm.arrays import chunk_at_whitespace, slice_by_size
from sparedock.llm.frames import (
    document_key,
    keep_documents,
    long_array_literal,
    salt_skewed_keys,
    repartition_if_small,
    text_or_empty,
    with_struct_fields,
)
from sparedock.operators.graphs import (
    EDGES_PER_TASK,
    connected_components,
    label_components,
)
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42

# Skewed hash buckets are salted into groups of about this many fingerprints.
_MAX_CELL_ROWS = 512

# Up to this many fingerprints, three segments keep each bucket to a few hundred entries at most. Above it,
# probing the larger Hamming balls of two segments costs less than the comparisons it saves.
_THREE_SEGMENT_LIMIT = 1 << 29


class _Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def flips(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a segment value."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(flipped_bits)
            for distance in range(self.radius + 1)
            for flipped_bits in combinations(bits, distance)
        ]


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of every input row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if it is set
    in more than half of the XXH64 hashes of the text's shingles. Text with too few words forms a single
    shingle; null, empty or blank text has fingerprint 0. Documents are linked if their Hamming distance is at
    most ``max_distance``, so duplicate rows are always linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Empty input returns no rows; other columns
    are ignored.
    """
    groups_df = _find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return groups_df.select(col("doc.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to one row with the smallest id per ``near_duplicates`` component, preserving all columns."""
    min_id_df = _find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    ).where("doc.id <=> component_id")
    canonical_df = min_id_df.groupBy("component", "component_id").agg(
        F.min("doc.digest").alias("digest")
    )
    return keep_documents(
        docs,
        canonical_df.selectExpr("struct(component_id AS id, digest) AS doc"),
        id_col,
        text_col,
    )


def build_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    cell_part: int = _MAX_CELL_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would, but those pairs are
    never materialized. Each probe yields one row with its neighbours, and each task reduces these rows to a
    spanning forest. Skewed buckets are salted, so a dense cluster is distributed across tasks.
    """
    segments = _segments(max_distance, num_segments)
    bucket_exprs = (
        f"{i << 32}L + (shiftright(fingerprint, {shift}) & {(1 << width) - 1}L)"
        for i, (shift, width, _) in enumerate(segments)
    )
    entries_df = fingerprints.selectExpr(
        "fingerprint",
        f"posexplode(array({', '.join(bucket_exprs)})) AS (segment, cell)",
    )
    salted_df = salt_skewed_keys(
        entries_df.drop("segment"), "cell", cell_part, col("fingerprint")
    )
    buckets_df = (
        salted_df.groupBy("cell", "part")
        .agg(collect_list("fingerprint").alias("members"))
        .drop("part")
    )

    flip_masks = get(
        array(*(long_array_literal(segment.flips()) for segment in segments)), "segment"
    )
    # Matches are symmetric, so only probe from the higher bucket of each pair.
    probes_df = entries_df.select("*", explode(flip_masks).alias("flip")).where(
        "cell ^ flip <= cell"
    )
    candidates_df = skew_safe_join(
        probes_df.selectExpr("cell ^ flip AS cell", "fingerprint"), buckets_df, ["cell"]
    )
    neighbours_expr = f"filter(members, member -> bit_count(member ^ fingerprint) BETWEEN 1 AND {max_distance})"
    verified_df = with_struct_fields(
        candidates_df, expr(f"struct({neighbours_expr} AS partners)"), "partners"
    ).where("size(partners) > 0")
    return verified_df.select("fingerprint", "partners").mapInArrow(
        _build_spanning_forests, "a long, b long"
    )


def _find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs at least one word, and the distance must be from 0 to 63 bits."
        )

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    texts_df = repartition_if_small(
        docs.select(
            document_key(id_col, text_col).alias("doc"),
            text_or_empty(text_col).cast("binary").alias("text"),
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprints_df = materialize(
            texts_df.select("doc", compute_fingerprints("text").alias("fingerprint"))
        )
        distinct_df, metrics = materialize_with_metrics(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc.id").alias("first_id")
            ),
            "count(*) AS count",
        )
        num_segments = max(
            3 if metrics.get("count", 0) <= _THREE_SEGMENT_LIMIT else 2,
            max_distance // 3 + 1,
        )
        components_df = connected_components(
            build_hamming_edges(distinct_df, max_distance, num_segments)
        )
        members_df = materialize(
            size_aware_join(
                components_df.withColumnRenamed("node", "fingerprint"),
                distinct_df,
                ["fingerprint"],
            )
        )

    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_df = skew_safe_join(
        members_df.drop("first_id"), component_ids_df, ["component"]
    )
    assignments_df = size_aware_join(
        distinct_df, labels_df, ["fingerprint"], "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(component_id, first_id) AS component_id",
    )
    return skew_safe_join(fingerprints_df, assignments_df, ["fingerprint"])


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in chunk_at_whitespace(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return _compute_simhash(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _segments(max_distance: int, num_segments: int) -> list[_Segment]:
    """Return segments with the smallest radii such that every pair within ``max_distance`` matches in at least one."""
    if not 2 <= num_segments <= 64:
        raise ValueError("A fingerprint has 2 to 64 segments.")
    radius, remainder = divmod(max_distance, num_segments)
    bounds = [-(-64 * i // num_segments) for i in range(num_segments + 1)]
    segments = (
        _Segment(bounds[i], bounds[i + 1] - bounds[i], radius - (i > remainder))
        for i in range(num_segments)
    )
    return [segment for segment in segments if segment.radius >= 0]


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbour_counts = batch["partners"].value_lengths().to_numpy()
        for row_slice in slice_by_size(neighbour_counts, EDGES_PER_TASK):
            sources = np.repeat(
                batch["fingerprint"][row_slice].to_numpy(), neighbour_counts[row_slice]
            )
            nodes, endpoints = np.unique(
                np.append(sources, batch["partners"][row_slice].flatten()),
                return_inverse=True,
            )
            roots = nodes[label_components(*endpoints.reshape(2, -1), len(nodes))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )
