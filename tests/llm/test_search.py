import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sparedock.llm import build_index, search, shard_search, top_matches
from sparedock.llm.postings import Postings
from sparedock.llm.shard_search import Bm25, IndexShard, QueryBlock, ShardSearcher
from tests.llm import brute_force
from tests.llm.corpus import by_id, documents, odd_rows
from tests.llm.cursor_search import PostingCursor, get_top_k_scores


def generate_zipf_texts(count):
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(3000)]
    cum_weights = np.cumsum(1 / np.arange(1, 3001)).tolist()
    return [
        " ".join(
            rng.choices(vocabulary, cum_weights=cum_weights, k=rng.choice([3, 30, 150]))
        )
        for _ in range(count)
    ]


def assert_same_matches(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda m: (by_id(m[0]), m[1], by_id(m[2]), m[3]))
        for rows in (actual, expected)
    )
    assert [tuple(match[:3]) for match in actual] == [match[:3] for match in expected]
    assert [match[3] for match in actual] == pytest.approx(
        [match[3] for match in expected], rel=1e-6
    )


def make_shard_searcher(postings, queries, idf_fn, average_length):
    """Build a searcher for a single shard. `idf_fn` maps posting list sizes to inverse document frequencies."""
    query_postings = Postings.of_texts(pa.array(range(len(queries))), pa.array(queries))
    doc_freqs = dict(zip(postings.terms.to_pylist(), postings.sizes))
    bm25 = Bm25(1.2, 0.75, average_length)
    query_block = QueryBlock.of(
        query_postings,
        idf_fn(
            np.array([doc_freqs[term] for term in query_postings.terms.to_pylist()])
        ),
    )
    return ShardSearcher(IndexShard.of(postings, bm25), query_block, bm25)


def test_search_matches_brute_force_across_multiple_shards_blocks_and_waves(
    spark, as_large, monkeypatch
):
    monkeypatch.setattr(search, "core_count", lambda df: 1)
    texts = generate_zipf_texts(900)
    rows = [
        (n * 7919 % 900, texts[0] if n % 3 == 0 else text)
        for n, text in enumerate(texts)
    ]
    queries = [*rows[::10], (-1, "unknown words"), (-2, "W0"), (-3, "w2999, w1 w1 w1")]
    index = build_index(documents(spark, rows), k1=0.9, b=0.4, shard_bytes=30_000)
    with monkeypatch.context() as patch:
        for collect_method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(index.shards), collect_method, None)
        matches_df = top_matches(
            index, documents(spark, queries), k=5, block_bytes=3000
        )
    assert index.shards.count() > index.parts > 1
    assert_same_matches(
        matches_df.collect(),
        list(brute_force.top_matches(rows, queries, 5, k1=0.9, b=0.4)),
    )


def test_handles_edge_case_rows_as_documents_and_queries(spark):
    rows = odd_rows()
    docs_df = documents(spark, rows)
    matches_df = top_matches(build_index(docs_df), docs_df, k=4)
    assert_same_matches(
        matches_df.collect(), list(brute_force.top_matches(rows, rows, 4))
    )


def test_duplicates_are_indexed_and_scored_once_with_ties_broken_by_smallest_id():
    shard = Postings.of_texts(
        pa.array([None, *range(3000, 0, -1)]),
        pa.array(["hot text"] * 3000 + ["cold text"]),
    )
    assert sorted(shard.copies) == [1, 3000] and len(shard.docs) == 4
    terms = shard.terms.to_pylist()
    assert dict(zip(terms, shard.as_row()["holders"][0].as_py())) == {
        "hot": 3000,
        "text": 3001,
        "cold": 1,
    }
    (matches,) = make_shard_searcher(shard, ["hot"], np.ones_like, 2).search(
        np.zeros(1), 3
    )
    assert [shard.ids[row].as_py() for row, _ in matches] == [2, 3, 4]


def test_supports_k_larger_than_document_block_size(spark):
    rows = list(enumerate(generate_zipf_texts(150) * 2))
    matches_df = top_matches(
        build_index(documents(spark, rows)), documents(spark, rows[::50]), k=70
    )
    assert_same_matches(
        matches_df.collect(), list(brute_force.top_matches(rows, rows[::50], 70))
    )


def test_texts_without_terms_return_no_matches(spark):
    docs_df = documents(spark, [(1, "?!"), (2, None)])
    assert not top_matches(build_index(docs_df), docs_df).collect()


def test_pruning_skips_most_postings_without_changing_results(monkeypatch):
    shard = Postings.of_texts(
        pa.array(range(2000)), pa.array(texts := generate_zipf_texts(2000))
    )
    queries = [" ".join(sorted(set(text.split()))) for text in texts[:50]]
    searcher = make_shard_searcher(
        shard,
        queries,
        lambda doc_freqs: np.log(1 + (2000.5 - doc_freqs) / (doc_freqs + 0.5)),
        60,
    )
    size_by_term = dict(zip(shard.terms.to_pylist(), shard.sizes))
    original_read = searcher._read
    total_postings = sum(
        size_by_term[term] for query in queries for term in query.split()
    )

    def search_and_count_postings():
        sizes = []

        def read_spy(scores, query, lists):
            sizes.extend(query.sizes[lists])
            original_read(scores, query, lists)

        monkeypatch.setattr(searcher, "_read", read_spy)
        return list(searcher.search(np.zeros(50), 3)), sum(sizes)

    pruned_results, postings_read = search_and_count_postings()
    monkeypatch.setattr(shard_search, "_PIVOT_SHARE", 0)
    assert (pruned_results, total_postings) == search_and_count_postings()
    assert postings_read < total_postings / 2


def test_vectorized_search_scores_match_cursor_based_reference():
    def compute_idf(doc_freqs):
        return np.log(1 + (1000.5 - doc_freqs) / (doc_freqs + 0.5))

    shard = Postings.of_texts(
        pa.array(range(1000)), pa.array(texts := generate_zipf_texts(1000))
    )
    indices_by_term = dict(
        zip(
            shard.terms.to_pylist(),
            np.split(np.arange(len(shard.docs)), np.cumsum(shard.sizes)),
        )
    )
    impacts = Bm25(1.2, 0.75, 60).impacts(
        compute_idf(shard.sizes).repeat(shard.sizes),
        shard.counts,
        shard.lengths[shard.docs],
    )
    for query in [text for text in texts if len(text) > 50][:10]:
        query_postings = [
            (indices_by_term[term], count)
            for term, count in Counter(query.split()).items()
        ]
        cursors = [
            PostingCursor(
                shard.docs[indices].tolist(),
                (n * impacts[indices].astype(float)).tolist(),
            )
            for indices, n in query_postings
        ]
        (matches,) = make_shard_searcher(shard, [query], compute_idf, 60).search(
            np.zeros(1), 5
        )
        assert [score for _, score in matches] == get_top_k_scores(cursors, 5)


def test_posting_list_reads_are_batched_across_queries(monkeypatch):
    shard = Postings.of_texts(
        pa.array(range(2000)), pa.array(texts := generate_zipf_texts(2000))
    )
    queries = list(dict.fromkeys(texts))[:200]
    searcher = make_shard_searcher(
        shard,
        queries,
        lambda doc_freqs: np.log(1 + (2000.5 - doc_freqs) / (doc_freqs + 0.5)),
        60,
    )
    read_calls, original_read = [], searcher._read
    monkeypatch.setattr(
        searcher, "_read", lambda *args: read_calls.append(original_read(*args))
    )
    assert [len(matches) for matches in searcher.search(np.zeros(200), 1)] == [1] * 200
    assert len(read_calls) < 10


@pytest.mark.parametrize(
    "at_once, long_lists", [(1 << 16, 768), (50, 768), (1 << 16, 0), (300, 20)]
)
def test_search_matches_exhaustive_scoring_across_batch_sizes_and_thresholds(
    monkeypatch, at_once, long_lists
):
    def compute_idf(doc_freqs):
        return np.log(1 + (1500.5 - doc_freqs) / (doc_freqs + 0.5))

    monkeypatch.setattr(shard_search, "_POSTINGS_AT_ONCE", at_once)
    monkeypatch.setattr(shard_search, "_QUERY_TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(shard_search, "_LONG_LISTS", long_lists)
    # Use two vocabularies so that entire blocks can be pruned for a query. Some texts mix both.
    texts = [
        text.replace("w", "v", [0, -1, -1, 0, 5][n % 5])
        for n, text in enumerate(generate_zipf_texts(1500))
    ]
    shard = Postings.of_texts(pa.array(range(1500)), pa.array(texts))
    queries = list(dict.fromkeys(texts[::13]))
    impacts = np.zeros((len(shard.terms), len(shard.lengths)))
    impacts[np.arange(len(shard.terms)).repeat(shard.sizes), shard.docs] = Bm25(
        1.2, 0.75, 60
    ).impacts(
        compute_idf(shard.sizes).repeat(shard.sizes),
        shard.counts,
        shard.lengths[shard.docs],
    )
    term_ids = {term: n for n, term in enumerate(shard.terms.to_pylist())}
    doc_ids = shard.ids.to_pylist()
    rankings = []
    for query_id in Postings.of_texts(
        pa.array(range(len(queries))), pa.array(queries)
    ).ids.to_pylist():
        scores = (
            impacts[[term_ids[term] for term in queries[query_id].split()]]
            .sum(axis=0)
            .repeat(shard.copies)
            .tolist()
        )
        matches = [match for match in enumerate(scores) if match[1]]
        rankings.append(
            sorted(matches, key=lambda match: (-match[1], doc_ids[match[0]]))[:5]
        )

    thresholds = np.array(
        [
            (0, top_k[-1][1], top_k[0][1], 2 * top_k[0][1])[n % 4]
            for n, top_k in enumerate(rankings)
        ]
    )
    expected = [
        [match for match in top_k if match[1] >= threshold]
        for top_k, threshold in zip(rankings, thresholds)
    ]
    assert (
        list(make_shard_searcher(shard, queries, compute_idf, 60).search(thresholds, 5))
        == expected
    )
