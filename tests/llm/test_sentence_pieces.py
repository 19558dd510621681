"""Compare the transducer with the SentencePiece library. The small test models are hand-built, not trained."""

import random
import struct
import time
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from sparedock.llm import decode_pieces, encode_pieces, piece_transducer
from sparedock.llm.piece_model import (
    BPE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    read_model,
)
from sparedock.llm.piece_transducer import Decoder, Encoder
from sparedock.llm.queries import SENTENCEPIECE_MODEL
from sparedock.llm.tokenizing import resolve_tokenizer_path
from tests.builders import assert_same_rows, make_df
from tests.llm.corpus import assert_extra_columns_preserved, documents, odd_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"a▁ \n\t.=-1é漢😀", "    ", "the", "ing", "----", "<s>", "<0x41>"]
)


def field(field_number, value):
    """Encode a protobuf field whose value is a single-byte varint or length-delimited bytes."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    length_prefix = bytes(
        [len(value) & 0x7F | 0x80, len(value) >> 7 & 0x7F | 0x80, len(value) >> 14]
    )
    return bytes([field_number << 3 | 2]) + length_prefix + value


def build_model_file(model_type, pieces, normalizer_spec=b""):
    vocabulary = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *pieces,
    ]
    entries = (
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + field(3, piece_type)
        for text, score, piece_type in vocabulary
    )
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, field(3, model_type))
        + field(3, normalizer_spec)
    )


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )


@pytest.fixture(scope="module")
def transducers():
    model = read_model(resolve_tokenizer_path(SENTENCEPIECE_MODEL).read_bytes())
    return Encoder(model), Decoder(model)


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
def test_encoding_matches_sentencepiece(library, transducers, texts):
    assert [
        ids
        for batch in transducers[0].encode(pa.array(texts))
        for ids in batch.to_pylist()
    ] == library.encode(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), max_size=2),
    st.lists(st.integers(3, 300) | st.integers(3, 31_999), max_size=12),
)
def test_decoding_matches_sentencepiece(library, transducers, special_ids, ids):
    assert transducers[1].decode(
        pa.array(special_ids + ids, pa.int32())
    ) == library.decode(special_ids + ids)


def test_edge_case_rows_round_trip(spark, library):
    rows = odd_rows()
    actual = decode_pieces(
        encode_pieces(documents(spark, rows), SENTENCEPIECE_MODEL), SENTENCEPIECE_MODEL
    ).collect()
    assert_extra_columns_preserved(actual)
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids, row.text) for row in actual], expected)


def test_encode_udf_is_evaluated_once_when_ids_are_reused(spark, capsys):
    encoded_df = encode_pieces(documents(spark, [(1, "a")]), SENTENCEPIECE_MODEL)
    decode_pieces(encoded_df, SENTENCEPIECE_MODEL).where("size(ids) > 0").explain()
    assert (
        sum(
            node.count("encode(")
            for node in capsys.readouterr().out.splitlines()
            if "EvalPython" in node
        )
        == 1
    )


def test_encoding_and_decoding_share_one_python_eval_node(spark, capsys):
    docs_df = documents(spark, [(1, "a b")], replaced=["ids", "decoded"])
    round_trip_df = encode_pieces(docs_df, SENTENCEPIECE_MODEL, decoded_col="decoded")
    assert round_trip_df.first().decoded == "a b"
    round_trip_df.where("size(ids) > 0").explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


@pytest.mark.parametrize(
    ("letters", "size"),
    [("=", 1_000_000), ("aeinrst", 200_000), ("=- ", 3000), ("ab", 257)],
)
def test_encodes_long_unsegmented_text_within_time_limit(
    library, transducers, letters, size
):
    texts = ["".join(random.Random(1).choices(letters, k=size)), "short"]
    start_time = time.monotonic()
    assert [
        ids
        for batch in transducers[0].encode(pa.array(texts))
        for ids in batch.to_pylist()
    ] == library.encode(texts)
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_per_segment_encoding_matches_batched_encoding(monkeypatch, kind):
    rng = random.Random(kind)
    multi_char_pieces = rng.sample(
        [
            "".join(letters)
            for size in (2, 3, 4)
            for letters in product("abc", repeat=size)
        ],
        50,
    )
    encoder = Encoder(
        read_model(
            build_model_file(
                kind,
                [
                    (text, -rng.randrange(9), NORMAL)
                    for text in (*"ab", *multi_char_pieces)
                ],
            )
        )
    )
    texts = pa.array(["".join(rng.choices("aabbcé", k=size)) for size in range(200)])
    batched_ids = list(encoder.encode(texts))
    monkeypatch.setattr(piece_transducer, "MOST_BYTES_IN_STEP", 0)
    assert list(encoder.encode(texts)) == batched_ids


def test_null_and_out_of_range_ids_decode_to_fallback_text(spark):
    ids_df = make_df(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<long>")
    assert_same_rows(
        decode_pieces(ids_df, SENTENCEPIECE_MODEL).select("text"),
        [("",), ("",), (" ⁇ " * 3,)],
    )


@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_supports_models_with_normalizer_and_no_byte_fallback(spark, tmp_path, kind):
    rng = random.Random(kind)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("abf▁", repeat=size)
    ]
    # Exclude unigram pieces with repeated letters to avoid ties between paths with the same pieces in another order.
    sampled_pieces = [
        text
        for text in rng.sample(multi_char_pieces, 150)
        if kind == BPE or len(set(text)) == len(text)
    ]
    sample_score = (
        (lambda: -rng.randrange(40)) if kind == BPE else (lambda: -rng.uniform(1, 9))
    )
    pieces = [
        (text, sample_score(), NORMAL) for text in (*"abf▁é", "ia", *sampled_pieces)
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_path = tmp_path / "small.model"
    model_path.write_bytes(
        build_model_file(kind, pieces, normalizer.serialized_normalizer_spec())
    )

    texts = [
        "".join(rng.choices([*"aabbff  Aﬁ?漢\t▁\u200b", "e\u0301"], k=n % 14))
        for n in range(600)
    ]
    processor = SentencePieceProcessor(model_file=str(model_path))
    docs_df = make_df(spark, [(t,) for t in texts], "text string")
    for text, ids in encode_pieces(docs_df.coalesce(1), str(model_path)).collect():
        expected = processor.encode(text)
        assert ids == expected or (
            kind == UNIGRAM and sorted(ids) == sorted(expected)
        ), text


@pytest.mark.parametrize(
    "content",
    [
        b"not a model",
        build_model_file(3, []),
        build_model_file(BPE, [("x", 0, USER_DEFINED)]),
    ],
)
def test_unsupported_models_raise_value_error(content):
    with pytest.raises(ValueError):
        read_model(content)
