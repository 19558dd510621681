"""Test the built-in queries on a provided dataset against their reference SQL or a brute-force implementation."""

import re
from collections import Counter
from hashlib import sha256
from html import unescape
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparedock.llm import queries
from sparedock.llm.tokenizing import resolve_tokenizer_path
from tests.builders import make_arrow_table, assert_same_rows
from tests.llm import brute_force
from tests.llm.test_byte_pairs import library_for
from tests.llm.test_packing import get_validated_sequence_sizes


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.bm25_search, queries.BM25_SEARCH_SQL),
        (queries.url_filter, queries.URL_FILTER_SQL),
        (queries.fill_in_middle, queries.FILL_IN_MIDDLE_SQL),
    ],
    ids=["exact_dedup", "bm25_search", "url_filter", "fill_in_middle"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_same_rows(query(spark, folder), connection.sql(statement).fetchall())


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, folder, texts
):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    encodings = tokenizer.encode_batch([*texts.values()], add_special_tokens=False)
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    chunks = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in zip(texts, token_ids)
        for start in range(0, len(ids), 4096)
    ]
    pieces = queries.best_fit_packing(spark, folder).collect()
    assert_same_rows(
        [p[:5] for p in pieces],
        [(i, start // 4096, start, len(ids), crc32(ids)) for i, start, ids in chunks],
    )
    sizes = get_validated_sequence_sizes(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 4096
    )
    assert len(sizes) <= 1.005 * sum(sizes) / 4096 + 1


def test_html_extraction_returns_article_text(spark, folder):
    expected = []
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL).group(1)
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.html_extraction(spark, folder), expected)


def test_shard_sizes_are_balanced_to_within_one_document(spark, folder, texts):
    rows = queries.histogram_sharding(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 16] * 16, abs=max(row.size for row in rows)
    )


def test_simhash_dedup_matches_brute_force(spark, folder, texts):
    expected = [
        (i, f"{fingerprint:016x}", cluster_id)
        for i, fingerprint, cluster_id in brute_force.near_duplicates(
            list(texts.items())
        )
    ]
    assert_same_rows(queries.simhash_dedup(spark, folder), expected)


def test_substring_dedup_matches_brute_force(spark, folder, texts):
    expected = []
    spans_by_length = (
        brute_force.find_repeated_spans(texts.values(), length) for length in (400, 200)
    )
    for (doc_id, text), spans, passages in zip(texts.items(), *spans_by_length):
        size = len(text.encode())
        remaining = b"".join(brute_force.split_around_spans(text, spans))
        passages = [
            (a, b)
            for a, b in passages
            if b - a >= 400 or len(text.encode()[a:b].split()) >= 50
        ]
        cleaned = "".join(
            part.decode(errors="ignore")
            for part in brute_force.split_around_spans(text, passages)
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
                cleaned,
            )
        )
    assert_same_rows(queries.substring_dedup(spark, folder), expected)


def test_piece_ids_match_sentencepiece(spark, folder, texts):
    token_ids = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL))
    ).encode([*texts.values()])
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in zip(texts, token_ids)]
    assert_same_rows(queries.sentence_pieces(spark, folder), expected)


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }
    rows = queries.language_id(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(i, crc32(str(i).encode()) % 5 == 0) for i in labels],
    )
    outcomes = Counter(
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    )
    assert outcomes[True] >= 0.98 * outcomes.total()


def test_byte_level_bpe_digests_match_tiktoken(spark, folder, texts):
    token_ids = library_for(queries.BYTE_BPE_RANKS_FILE).encode_ordinary_batch(
        [*texts.values()]
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), token_ids)
    ]
    assert_same_rows(queries.byte_level_bpe(spark, folder), expected)


def test_embedding_whitening_matches_covariance_eigendecomposition(
    spark, folder, tmp_path
):
    embeddings = (
        pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    invalid_embeddings = [
        None,
        *(
            [invalid_value] + [0.5] * 63
            for invalid_value in (None, np.nan, np.inf, -np.inf, 3e38)
        ),
    ]
    rows = [
        *zip(embeddings["vec_id"], embeddings["embedding"]),
        *enumerate(invalid_embeddings, 10**6),
    ]
    pq.write_table(
        make_arrow_table(rows, "vec_id long, embedding array<float>"),
        tmp_path / "embeddings.parquet",
    )
    actual = (
        queries.embedding_whitening(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toPandas()
    )

    x = np.floor(1024 * np.array(embeddings["embedding"])).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]
    whitened = actual["whitened"].to_numpy().reshape(n, 8)
    squared_deviations = zip(
        embeddings["vec_id"], np.square(n * x - x.sum(axis=0)).sum(axis=1)
    )
    assert actual.iloc[:, :4].values.tolist() == [
        [i, c, n, deviation] for i, deviation in squared_deviations for c in range(1, 9)
    ]
    assert whitened == pytest.approx(
        expected * np.sign((expected * whitened).sum(axis=0)), abs=1e-10
    )
    assert actual["explained"].to_numpy() == pytest.approx(
        np.tile(eigenvalues[:-9:-1] / eigenvalues.sum(), n), rel=1e-12
    )
    assert (
        actual["identity_error"].nunique() == 1 and actual["identity_error"][0] < 1e-12
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.best_fit_packing,
        queries.html_extraction,
        queries.bm25_search,
        queries.url_filter,
        queries.histogram_sharding,
        queries.simhash_dedup,
        queries.substring_dedup,
        queries.sentence_pieces,
        queries.language_id,
        queries.byte_level_bpe,
        queries.fill_in_middle,
        queries.embedding_whitening,
    ],
)
def test_empty_tables_return_no_rows(spark, folder, tmp_path, query):
    for name in ("documents", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert not query(spark, str(tmp_path)).collect()
