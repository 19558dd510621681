"""Queries that run each operator with production settings on the ``documents``, ``pages`` or ``embeddings`` table.

Where a query can be expressed in DuckDB SQL, the reference SQL is defined next to it and tests compare the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from sparedock.llm.byte_pairs import encode_byte_pairs
from sparedock.llm.exact_dedup import exact_duplicates
from sparedock.llm.frames import long_array_literal, repartition_if_small, text_or_empty
from sparedock.llm.html_extraction import extract_main_text
from sparedock.llm.infilling import move_middle
from sparedock.llm.language_id import fit_language_model, identify_language
from sparedock.llm.packing import cut_into_pieces, pack_pieces
from sparedock.llm.search import build_index, top_matches
from sparedock.llm.sentence_pieces import encode_pieces
from sparedock.llm.sharding import assign_shards, content_key
from sparedock.llm.simhash import near_duplicates
from sparedock.llm.substring_dedup import (
    MIN_LENGTH,
    PASSAGE_LENGTH,
    PASSAGE_WORDS,
    mark_repeats_by_length,
    remove_spans_from_bytes,
    remove_spans_from_text,
    filter_spans_by_word_count,
)
from sparedock.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from sparedock.llm.whitening import fit_whitening, whiten
from sparedock.runtime.files import glob_escaped
from sparedock.runtime.scratch import work_folder

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 16
NUM_COMPONENTS = 8

# Scale and zero point for quantizing embedding values to integers.
GRID_STEPS, GRID_ORIGIN = 1024, 100_000

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        glob_escaped(f"{str(folder).rstrip('/')}/{table_name}.parquet")
    )


EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY content)
"""


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from that group."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk with the checksum of its token ids and its position in a training sequence."""
    docs = read_table(spark, folder, "documents")
    chunks = cut_into_pieces(
        docs, PACKING_TOKENIZER, capacity=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


BM25_SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms GROUP BY doc_id, term
), corpus AS (
    SELECT count(*) AS n, (SELECT count(*) FROM terms) / count(*) AS average FROM documents
), impacts AS (
    SELECT doc_id, term,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / average)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(q.tf * (ceil(impact * 2 ** 28) / 2 ** 28)::FLOAT::DOUBLE) AS score
    FROM postings q JOIN impacts d USING (term) WHERE q.doc_id % 20 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""


def bm25_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, using every 20th document's full text as a query."""
    docs = read_table(spark, folder, "documents")
    with work_folder(spark) as work_dir:
        return top_matches(
            build_index(docs, work_dir), docs.where("doc_id % 20 = 0"), k=10
        )


URL_FILTER_SQL = rf"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    classified = judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def histogram_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by byte size, including one separator per text."""
    content = text_or_empty("text").cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("bytes").alias("law"),
        content_key().alias("key"),
    )
    sharded = assign_shards(
        docs, NUM_SHARDS, key=col("key"), size=col("size"), ties=["doc_id"]
    )
    return sharded.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document removal counts and a digest of the remainder.

    ``text`` is deduplicated more aggressively for training: shorter duplicate passages of 50+ words are also removed.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", text_or_empty("text").alias("text")
    )
    marked = mark_repeats_by_length(
        docs, {"repeats": MIN_LENGTH, "passages": PASSAGE_LENGTH}
    )
    marked = marked.withColumn(
        "passages",
        filter_spans_by_word_count(col("text"), col("passages"), PASSAGE_WORDS),
    )
    return marked.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remove_spans_from_bytes(col("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
        remove_spans_from_text(col("text"), col("passages")).alias("text"),
    )


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, piece count and whether the ids round-trip to the original text."""
    docs = repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return encode_pieces(docs, SENTENCEPIECE_MODEL, decoded_col="decoded").select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_pieces"),
        (col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. About 20% of documents are held out of training for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(repartition_if_small(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_level_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = repartition_if_small(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return encode_byte_pairs(docs, BYTE_BPE_RANKS_FILE, decoded_col="decoded").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS ends,
           coalesce(array_to_string(units[1:ends[1]], ''), '') AS prefix,
           coalesce(array_to_string(units[ends[1] + 1:ends[2]], ''), '') AS middle,
           coalesce(array_to_string(units[ends[2] + 1:], ''), '') AS suffix,
           CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE content END) AS output_sha256,
       sha256(content) AS restored_sha256
FROM cut
"""


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, span lengths, and digests of the output and restored text."""
    transformed = move_middle(
        read_table(spark, folder, "documents").select("doc_id", "text"), verify=True
    )
    hash_cols = ("output_sha256", "restored_sha256")
    return transformed.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *hash_cols,
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize and whiten the embeddings, returning one row per valid embedding and leading principal component.

    ``deviation`` is the exact squared distance between n times the vector and the sum of all n vectors, or null
    if it overflows a long. Values too large to quantize are treated as non-finite.
    """
    quantize = f"IF(abs(c) < 4e15, floor({GRID_STEPS} * CAST(c AS double)) + {GRID_ORIGIN}, NULL)"
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, c -> {quantize}) AS x"
    )
    model = fit_whitening(vectors, NUM_COMPONENTS, vector_col="x")
    n = lit(model.rows).cast("long")
    sums = long_array_literal(int(total) for total in model.sums.clip(-9e18, 9e18))
    diffs = zip_with(
        "x", sums, lambda value, total: try_subtract(try_multiply(n, value), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    whitened = whiten(vectors, model, vector_col="x").select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )
