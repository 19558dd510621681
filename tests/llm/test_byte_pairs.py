"""Test byte-level BPE against tiktoken and a naive implementation. The small vocabularies are randomly generated."""

import random
import time
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sparedock.llm import decode_byte_pairs, encode_byte_pairs
from sparedock.llm.byte_pairs import SPLIT_PATTERN, PreTokenizer, encode_texts
from sparedock.llm.pair_merging import (
    BUCKET_WIDTHS,
    NO_MERGE,
    PairRankTable,
    Vocabulary,
    read_ranks,
)
from sparedock.llm.queries import BYTE_BPE_RANKS_FILE
from sparedock.llm.tokenizing import resolve_tokenizer_path
from tests.builders import assert_same_rows, make_df
from tests.llm.corpus import assert_extra_columns_preserved, documents, odd_rows

BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *"a \n\t\x1c\x85\xa0.=-1½é漢😀'",
        "    ",
        "'s",
        "'LL",
        " the",
        "----",
        "<|endoftext|>",
    ]
)
SPLITTER = PreTokenizer(SPLIT_PATTERN)


@cache
def ranks_of(name):
    return read_ranks(resolve_tokenizer_path(name).read_bytes())


@cache
def library_for(name):
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks_of(name), special_tokens={}
    )


@cache
def vocabulary_of(name):
    return Vocabulary(ranks_of(name))


def encode_with_vocabulary(texts, name=BYTE_BPE_RANKS_FILE):
    return encode_texts(pa.array(texts), vocabulary_of(name), SPLITTER)


def naive_bpe_encode(content, ranks):
    parts = [content] if content in ranks else [bytes([byte]) for byte in content]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map(
            "".join
        ),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    ids = encode_with_vocabulary(texts, name)
    assert ids.to_pylist() == [
        library_for(name).encode_ordinary(text) for text in texts
    ]
    assert vocabulary_of(name).join(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_pre_tokenization_matches_tiktoken_across_unicode_versions():
    starts = [*range(0, 0xD800, 256), *range(0xE000, 0x40000, 256)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in range(start, start + 256))
        for start in starts
    ]
    assert encode_with_vocabulary(texts).to_pylist() == library_for(
        BYTE_BPE_RANKS_FILE
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(4))
def test_merges_leftmost_lowest_rank_pair_for_all_bucket_widths(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = BYTES | {
        token: 300 + 2 * i for i, token in enumerate(rng.sample(multibyte_tokens, 35))
    }
    sizes = [
        *range(20),
        *(width + delta for width in BUCKET_WIDTHS for delta in (0, 1)),
        700,
    ]
    strings = [
        bytes(rng.choices(letters, k=size))
        for size in sizes
        for letters in (b"a", b"ab", b"aaabbc")
    ]
    ids, offsets = Vocabulary(ranks).merge(pa.array(strings, pa.large_binary()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        naive_bpe_encode(string, ranks) for string in strings
    ]


def test_pair_rank_table_contains_exactly_the_mergeable_pairs():
    ranks = ranks_of(BYTE_BPE_RANKS_FILE)
    tokens = sorted(ranks, key=ranks.get)[:700]
    left, right = np.indices((len(tokens), len(tokens)))
    assert PairRankTable(ranks).of(left, right).tolist() == [
        [ranks.get(a + b, NO_MERGE) for b in tokens] for a in tokens
    ]


@pytest.mark.parametrize("letters", ["=", "abcdefgh", " "])
def test_encodes_long_unsplittable_text_within_time_limit(letters):
    text = "".join(random.Random(1).choices(letters, k=300_000))
    start_time = time.monotonic()
    assert encode_with_vocabulary([text]).to_pylist() == [
        library_for(BYTE_BPE_RANKS_FILE).encode_ordinary(text)
    ]
    assert time.monotonic() - start_time < 60


def test_edge_case_rows_round_trip_with_inline_and_separate_decoding(spark, capsys):
    rows = odd_rows()
    reference_tokenizer = library_for(BYTE_BPE_RANKS_FILE)
    encoded_df = encode_byte_pairs(
        documents(spark, rows, replaced=["ids", "decoded"]),
        BYTE_BPE_RANKS_FILE,
        decoded_col="decoded",
    )
    encoded_df.where("size(ids) > 0").explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert_extra_columns_preserved(
        actual := decode_byte_pairs(
            encoded_df, BYTE_BPE_RANKS_FILE, decoded_col="again"
        ).collect()
    )
    expected = [
        (
            i,
            text,
            reference_tokenizer.encode_ordinary(text or ""),
            *[(text or "").encode()] * 2,
        )
        for i, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.ids, row.decoded, row.again) for row in actual],
        expected,
    )


def test_null_and_out_of_range_ids_decode_to_null(spark):
    lead_byte_id = library_for(BYTE_BPE_RANKS_FILE).encode_single_token(b"\xc3")
    id_lists = [None, [], [lead_byte_id], [64, None], [-1], [50_256], [2**40]]
    decoded_df = decode_byte_pairs(
        make_df(spark, [(ids,) for ids in id_lists], "ids array<long>").coalesce(1),
        BYTE_BPE_RANKS_FILE,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_custom_split_pattern_and_invalid_utf8(spark):
    docs_df = spark.sql("SELECT CAST(X'6162FF2063' AS string) AS text")
    assert (
        encode_byte_pairs(
            docs_df, BYTE_BPE_RANKS_FILE, pattern=r"\S", decoded_col="text"
        )
        .first()
        .text
        == "ab�c".encode()
    )
    with pytest.raises(ValueError, match="capturing"):
        encode_byte_pairs(docs_df, BYTE_BPE_RANKS_FILE, pattern="(a)|b")


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTES | {b"ab": 7}])
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary(ranks)
