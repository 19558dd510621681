"""Pipeline from raw documents to packed training sequences: language filter, three deduplication stages, packing.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every stage except
the last preserves its input columns. All stages return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from sparedock.llm import (
    cut_into_pieces,
    drop_exact_duplicates,
    drop_near_duplicates,
    fit_language_model,
    keep_identified,
    pack_pieces,
    remove_repeats,
)
from sparedock.llm.frames import repartition_if_small
from sparedock.llm.queries import (
    EOS_TOKEN_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
)
from sparedock.llm.substring_dedup import PASSAGE_LENGTH, PASSAGE_WORDS
from sparedock.runtime.scratch import materialize, eager_shuffle_cleanup, work_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a labelled language.

    Unlabelled documents are classified in the same way as labelled ones.
    """
    return keep_identified(repartition_if_small(docs), fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping one row with the smallest id.

    Fully identical rows are deduplicated too. Null text is treated as empty, and null ids sort last.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document with the smallest id per cluster of similar SimHash fingerprints.

    Texts with no words, including nulls, all have a fingerprint of zero. Null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 50 words or 400 bytes, and drop documents that become blank.

    Null and empty texts are left unchanged. The ``n_chars`` column is recomputed if present.
    """
    deduped_df = remove_repeats(
        docs, min_length=PASSAGE_LENGTH, min_words=PASSAGE_WORDS
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, path: str | None = None
) -> DataFrame:
    """Return each document's chunks with their token ids and sequence positions. Null text is treated as empty."""
    chunks_df = cut_into_pieces(
        docs, PACKING_TOKENIZER, capacity=SEQUENCE_TOKENS, end_id=EOS_TOKEN_ID
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")),
        capacity=SEQUENCE_TOKENS,
        path=path,
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing intermediate results in a shared working directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with work_folder(spark) as work_dir, eager_shuffle_cleanup(spark):
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
        return materialize(final_stage(spark, docs, sf_dir, path=f"{work_dir}/pieces"))
