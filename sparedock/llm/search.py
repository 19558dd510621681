"""Exact BM25 top-k search over a sharded inverted index.

Documents are indexed in their input partitions, in shards of bounded size, so frequent terms do not cause skew.
Queries are split into blocks in the same way. Both are stored as files on shared storage, and each task reads
the shard and query block it needs, so neither is shuffled, broadcast or collected.

Every shard is scored with corpus-wide statistics. Per-shard scores are therefore final, and merging the
per-shard top-k results gives the exact global top-k.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
)

from sparedock.llm.arrays import byte_lengths, slice_by_size
from sparedock.llm.frames import column, repartition_if_small, text_or_empty
from sparedock.llm.postings import MAX_SHARD_DOCS, SHARD_SCHEMA, Postings
from sparedock.llm.shard_search import (
    Bm25,
    IndexShard,
    QueryBlock,
    ShardSearcher,
    from_bytes,
    to_bytes,
)
from sparedock.operators.joins import skew_safe_join
from sparedock.runtime.file_access import read_bytes, write_file
from sparedock.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
    scratch_path,
    work_folder,
)
from sparedock.runtime.sizing import core_count

# Maximum text bytes per index shard and per query block. An oversized text gets its own shard or block.
SHARD_BYTES = 20 << 20
QUERY_BLOCK_BYTES = 16 << 20

# Searching without score thresholds is slower and returns more rows, so the first wave has just enough shards
# to occupy all cores. Each later wave is this many times the size of all previous waves combined.
_WAVE_GROWTH_FACTOR = 7
_MAX_TASKS_PER_CORE = 64

_MATCHES_SCHEMA = "block long, query int, id long, score double"
_RESULTS_SCHEMA = "query_id long, rank int, doc_id long, score double"


@dataclass(frozen=True)
class SearchIndex:
    """A sharded BM25 index.

    ``shards`` lists the index files, built from ``parts`` partitions. ``frequencies`` holds each term's document frequency.
    """

    shards: DataFrame
    frequencies: DataFrame
    parts: int
    documents: int
    scoring: Bm25


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    *,
    k1: float = 1.2,
    b: float = 0.75,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build an inverted index of each row's full text in a new ``folder``.

    Terms are lowercased runs of letters, marks and digits. The index stores the postings, plus the block maxima
    of long posting lists for the given ``k1`` and ``b``. Null or empty text is a document with no terms. Duplicate
    rows are separate documents, and null ids are indexed like any other. Other columns are ignored. Empty input
    produces an index that matches nothing.
    """
    if k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k1 must not be negative, and b must be from 0 to 1.")
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "index")
    with work_folder(spark) as work_dir, eager_shuffle_cleanup(spark):
        postings_df, metrics = materialize_with_metrics(
            _build_index_shards(
                repartition_if_small(_select_texts(docs, id_col, text_col)), shard_bytes
            ),
            "max(part) + 1 AS parts",
            "sum(size(ids)) AS documents",
            "sum(aggregate(arrays_zip(lengths, copies), 0L, (sum, doc) -> sum + doc.lengths * doc.copies)) AS terms",
            path=f"{work_dir}/inverted",
        )
        scoring = Bm25(k1, b, (metrics["terms"] or 1) / (metrics["documents"] or 1))
        shard_terms_df = postings_df.selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, documents)"
        )
        doc_freq_df = materialize(
            shard_terms_df.groupBy("term").agg(F.sum("documents").alias("documents")),
            f"{folder}/terms",
        )

        def serialize_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                content = to_bytes(IndexShard.of(Postings.of_row(row, 0), scoring))
                yield row.select(["part", "shard"]).append_column("content", content)

        serialized_df = postings_df.drop("holders").mapInArrow(
            serialize_shards, "part long, shard long, content binary"
        )
        return SearchIndex(
            _write_shard_files(serialized_df, folder),
            doc_freq_df,
            metrics["parts"] or 0,
            metrics["documents"] or 0,
            scoring,
        )


def top_matches(
    index: SearchIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    Each term is weighted by its frequency in the query and by the inverse document frequency
    ln(1 + (N - n + 0.5) / (n + 0.5)); its contribution is rounded to single precision. Ties are broken by
    ascending id, nulls last. Only documents that share a term with the query match, so null or empty queries
    and empty input return no rows. Every query row is evaluated, including duplicates and rows with a null id.

    Every query block is searched against every shard, so the cost is the product of query and index size.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    spark = queries.sparkSession
    with work_folder(spark) as work_dir, eager_shuffle_cleanup(spark):
        texts_df, metrics = materialize_with_metrics(
            _select_texts(queries, id_col, text_col),
            "sum(octet_length(text)) AS bytes",
            path=f"{work_dir}/queries",
        )
        if not metrics.get("bytes") or not index.documents:
            return spark.createDataFrame([], _RESULTS_SCHEMA)
        num_blocks = int(1.1 * metrics["bytes"] / block_bytes) + 1
        blocks_df = _build_query_blocks(
            index,
            _build_index_shards(texts_df.repartition(num_blocks), block_bytes),
            work_dir,
        )
        top_k_df = _search_in_waves(
            index, blocks_df.drop("askers"), num_blocks, k, work_dir
        )
        results_df = top_k_df.join(
            blocks_df.selectExpr("block", "inline(askers)").hint("merge"),
            ["block", "query"],
        )
        return materialize(
            results_df.selectExpr("query_id", "rank", "id AS doc_id", "score")
        )


def _select_texts(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return rows.select(
        column(id_col).cast("long").alias("id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )


def _build_index_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_id, batch in enumerate(
            _coalesce_batches(batches, shard_bytes), partition_id << 32
        ):
            postings = Postings.of_texts(batch["id"], batch["text"])
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                {"part": [partition_id], "shard": [shard_id], **postings.as_row()}
            )

    return texts.mapInArrow(build_postings, f"part long, shard long, {SHARD_SCHEMA}")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows up to the shard size limit. Each (shard, block) pair adds overhead, so fewer batches are better."""
    remainder = None
    for batch in filter(len, batches):
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        sizes = np.maximum(byte_lengths(combined["text"]), limit // MAX_SHARD_DOCS + 1)
        *full_batches, remainder = (
            combined[row_slice] for row_slice in slice_by_size(sizes, limit)
        )
        yield from full_batches
    if remainder is not None:
        yield remainder


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch[i : i + 1]
            pa.default_memory_pool().release_unused()


def _write_shard_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write each shard's ``content`` to a file and replace that column with the file's ``path`` and ``size``."""
    with_path_df = rows.withColumn("path", concat(lit(f"{folder}/files/"), "shard"))
    written_df = with_path_df.withColumn(
        "size", write_file(rows.sparkSession, "path", "content")
    )
    return materialize(written_df.drop("content"), f"{folder}/listing")


def _build_query_blocks(
    index: SearchIndex, postings_df: DataFrame, folder: str
) -> DataFrame:
    """Write each query block with its IDF weights, and return the file listing with each query's input row ids."""
    postings_df = materialize(postings_df.drop("holders"), f"{folder}/inverted")
    query_terms_df = postings_df.selectExpr(
        "shard", "posexplode(terms) AS (place, term)"
    )
    idf_expr = (
        f"ln(1 + ({index.documents}D - documents + 0.5D) / (documents + 0.5D)) AS idf"
    )
    matched_terms = skew_safe_join(query_terms_df, index.frequencies, ["term"]).groupBy(
        "shard"
    )
    weighted_df = postings_df.join(
        matched_terms.agg(expr(f"collect_list((place, {idf_expr})) AS known")).hint(
            "merge"
        ),
        "shard",
    )

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            postings, (term_indices, idf_values) = (
                Postings.of_row(row, 0),
                row["known"][0].values.flatten(),
            )
            weights = np.zeros(len(postings.terms))
            query_indices = np.arange(len(postings.copies), dtype=np.int32)
            weights[term_indices.to_numpy()] = idf_values.to_numpy()
            id_pairs = pa.StructArray.from_arrays(
                [query_indices.repeat(postings.copies), postings.ids],
                ["query", "query_id"],
            )
            id_mapping = pa.ListArray.from_arrays([0, len(id_pairs)], id_pairs)
            block = QueryBlock.of(postings, weights)
            yield pa.record_batch(
                {
                    "shard": row["shard"],
                    "askers": id_mapping,
                    "content": to_bytes(block),
                }
            )

    serialized_df = weighted_df.mapInArrow(
        serialize_blocks,
        "shard long, askers array<struct<query int, query_id long>>, content binary",
    )
    return _write_shard_files(serialized_df, folder).withColumnRenamed("shard", "block")


def _search_in_waves(
    index: SearchIndex, blocks_df: DataFrame, count: int, k: int, folder: str
) -> DataFrame:
    """Return the ranked matches for all query blocks, pruning each wave with the score thresholds from earlier waves."""
    num_cores = core_count(blocks_df)
    top_k_df = None
    start = 0
    rank_window = Window.partitionBy("block", "query").orderBy(
        desc("score"), asc_nulls_last("id")
    )
    wave_blocks_df = blocks_df.selectExpr(
        "*", "CAST(NULL AS array<struct<query int, score double>>) AS floors"
    )
    while start < index.parts:
        end = min(
            index.parts,
            start + (_WAVE_GROWTH_FACTOR * start or max(num_cores // count, 1)),
        )
        pairs_df = wave_blocks_df.selectExpr(
            "*", f"explode(sequence({start}L, {end - 1}L)) AS part"
        ).join(
            index.shards.selectExpr("part", "path AS shard_path", "size AS shard_size"),
            "part",
        )
        num_tasks = min(count * (end - start), _MAX_TASKS_PER_CORE * num_cores)
        matches_df = _search_shards(pairs_df.repartition(num_tasks), index.scoring, k)
        merged_df = (
            matches_df
            if top_k_df is None
            else matches_df.unionByName(top_k_df.drop("rank"))
        )
        ranked_df = merged_df.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
        top_k_df = materialize(ranked_df, f"{folder}/best-{start}")
        start = end
        thresholds_df = (
            top_k_df.where(col("rank") == k)
            .groupBy("block")
            .agg(expr("collect_list((query, score)) AS floors"))
        )
        wave_blocks_df = blocks_df.join(thresholds_df.hint("merge"), "block", "left")
    return top_k_df


def _search_shards(pairs_df: DataFrame, scoring: Bm25, k: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            shard = from_bytes(IndexShard, row["shard"][0])
            block = from_bytes(QueryBlock, row["queries"][0])
            thresholds, (threshold_indices, kth_scores) = (
                np.zeros(len(block.bounds) - 1),
                row["floors"].flatten().flatten(),
            )
            thresholds[threshold_indices.to_numpy()] = kth_scores.to_numpy()
            results = ShardSearcher(shard, block, scoring).search(thresholds, k)
            matches = np.fromiter(
                ((i, *hit) for i, hits in enumerate(results) for hit in hits),
                "i4, i4, f8",
            )
            query_indices, doc_indices, scores = (
                matches[name] for name in matches.dtype.names
            )
            block_ids = pa.repeat(row["block"][0], len(matches))
            yield pa.record_batch(
                {
                    "block": block_ids,
                    "query": query_indices,
                    "id": shard.ids.take(doc_indices),
                    "score": scores,
                }
            )

    shard_content = read_bytes(
        pairs_df.sparkSession, "shard_path", "shard_size", "0", "shard_size"
    ).alias("shard")
    block_content = read_bytes(
        pairs_df.sparkSession, "path", "size", "0", "size"
    ).alias("queries")
    return pairs_df.select("block", "floors", shard_content, block_content).mapInArrow(
        search_partition, _MATCHES_SCHEMA
    )
