from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparedock.llm import assemble_sequences, cut_into_pieces, pack_pieces
from sparedock.llm.packing import plan_packing
from sparedock.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.builders import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import assert_extra_columns_preserved, documents, odd_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZéİßΣσ'.,!<|> \t\n1\u0301\u00a0\u0085\x1c", "'ll", "'S", "the", "<|endoftext|>"]
)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_validated_sequence_sizes(placements, capacity):
    """Return sorted sequence sizes, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    sizes = []
    for pieces in sequences.values():
        *offsets, size = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and size <= capacity
        sizes.append(size)
    return sorted(sizes)


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    assert encoder.by_words == (request.param == WORDS)
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=20).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        unpack_token_ids(packed_ids)
        for batch in encoder.encode(pa.array(texts))
        for packed_ids in batch.to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_histogram_based_plan_matches_brute_force_packing(case):
    capacity, lengths = case
    plan = plan_packing(Counter(lengths), capacity)
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.count)
    ]
    ranks = [(p.length, p.first_rank + n) for p in plan for n in range(p.count)]
    assert sorted(ranks) == sorted(
        (length, n) for length, count in Counter(lengths).items() for n in range(count)
    )
    assert get_validated_sequence_sizes(placements, capacity) == sorted(
        map(sum, brute_force.packed(lengths, capacity))
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 4097)}, 4096))
        < 10 * 4096
    )


def test_split_pack_and_assemble_preserve_all_tokens_of_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORDS)))
    rows = odd_rows()
    packed_df = pack_pieces(
        cut_into_pieces(documents(spark, rows), WORDS, capacity=1000, end_id=1),
        capacity=1000,
    )
    pieces = packed_df.collect()

    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 1000, start, ids[start : start + 1000])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 1000)
    ]
    assert_same_rows(
        [(p.doc_id, p.piece, p.start, unpack_token_ids(p.ids)) for p in pieces],
        expected,
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length]
        == unpack_token_ids(p.ids)
        for p in pieces
    )
    assert sorted(map(len, sequences.values())) == get_validated_sequence_sizes(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 1000
    )


def test_skewed_lengths_and_duplicate_rows_get_distinct_placements(spark, as_large):
    rows = [(n, 0, 7 if n % 2 else n * 31 % 60 + 1) for n in range(700)] + [
        (None, None, 25)
    ] * 9
    pieces_df = documents(
        spark, rows, PIECES_SCHEMA, replaced=["sequence_id", "offset"]
    )
    assert_extra_columns_preserved(
        packed_rows := pack_pieces(pieces_df, capacity=60).collect()
    )
    expected = brute_force.packed([length for _, _, length in rows], 60)
    assert get_validated_sequence_sizes(
        [(p.sequence_id, p.offset, p.length) for p in packed_rows], 60
    ) == sorted(map(sum, expected))


def test_invalid_piece_lengths_raise_value_error(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            documents(
                spark, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)], PIECES_SCHEMA
            ),
            capacity=8,
        )
