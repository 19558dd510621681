"""Byte-level BPE encoding and decoding of a column, using a ``tiktoken``-format rank file.

Rows are processed independently, with no shuffle. Each task pre-tokenizes a few megabytes of text at a time and
applies BPE merges once per distinct match. The vocabulary, about the size of the file, ships in the task closure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from sparedock.llm.arrays import (
    as_binaries,
    limit_array_bytes,
    byte_lengths,
    flat_bytes,
    sizes_to_offsets,
    slice_by_size,
    find_true_runs,
)
from sparedock.llm.frames import column, text_or_empty, with_renamed_struct_fields
from sparedock.llm.pair_merging import Vocabulary, read_ranks
from sparedock.llm.tokenizing import resolve_tokenizer_path

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text encoded per batch. Larger batches deduplicate more matches but use more memory.
_BATCH_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20

# Approximate limit on the matches held as Python objects at once, regardless of text length.
_MATCHES_PER_CHUNK = 1 << 16

# A code point that no version of Unicode will assign.
_UNASSIGNED_CHAR = "\U0010ffff"


class PreTokenizer:
    """Split text by a pattern as ``tiktoken`` would, even if its Unicode tables are older than those of ``regex``.

    ``tiktoken`` is only used once, to probe for characters it does not recognize. These are matched as unassigned.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        all_chars = (
            np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
        )
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        probe = tiktoken.Encoding(
            "probe", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
        )
        unknown_chars = (
            probe.decode(probe.encode_ordinary(regex.sub(r"\p{Cn}+", "", all_chars)))
            + _UNASSIGNED_CHAR
        )
        char_ranges = zip(
            *find_true_runs(np.bincount(list(map(ord, unknown_chars))) > 0)
        )
        self._too_new = f"[{''.join(f'{chr(start)}-{chr(stop - 1)}' for start, stop in char_ranges)}]"

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Return all matches in order, dictionary-encoded, and the offsets that delimit each text's matches."""
        chunks = []
        pending = []
        offsets = [0]
        match_count = 0
        for text, has_unknown_chars in zip(
            texts, pc.match_substring_regex(texts, self._too_new).to_pylist()
        ):
            for matches in self._matches(text.as_py(), has_unknown_chars):
                pending += matches
                match_count += len(matches)
                if len(pending) >= _MATCHES_PER_CHUNK:
                    chunks.append(pa.array(pending, pa.large_string()))
                    pending = []
            offsets.append(match_count)
        return (
            pc.dictionary_encode(
                pa.concat_arrays([*chunks, pa.array(pending, pa.large_string())])
            ),
            offsets,
        )

    def _matches(self, text: str, has_unknown_chars: bool) -> Iterator[list[str]]:
        if len(text) <= _MATCHES_PER_CHUNK and not has_unknown_chars:
            return iter([self._pattern.findall(text, concurrent=False)])
        masked_text = (
            regex.sub(self._too_new, _UNASSIGNED_CHAR, text)
            if has_unknown_chars
            else text
        )
        matches = (
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text, concurrent=False)
        )
        return iter(lambda: list(islice(matches, _MATCHES_PER_CHUNK)), [])


def encode_byte_pairs(
    docs: DataFrame,
    ranks: str,
    *,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each full text and, if ``decoded_col`` is set, their decoded bytes in the same pass.

    ``ranks`` is the path of a rank file, or its name in ``TOKENIZER_DIR``. BPE merges apply to each match of
    ``pattern`` separately, and text between matches is dropped. Special tokens are not recognized and are encoded
    as ordinary text. Invalid UTF-8 is replaced with U+FFFD. Null or empty text yields an empty list of ids.
    All rows are preserved, so empty input returns no rows.
    """
    vocabulary = _load_vocabulary(ranks)
    pre_tokenizer = PreTokenizer(pattern)
    field_to_column = (
        {"ids": ids_col, "decoded": decoded_col} if decoded_col else {"ids": ids_col}
    )

    @arrow_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in limit_array_bytes(batches, _BATCH_BYTES):
            ids = encode_texts(texts, vocabulary, pre_tokenizer)
            decoded = vocabulary.join(ids) if decoded_col else pa.nulls(len(ids))
            yield pa.StructArray.from_arrays(
                [ids, decoded.cast(pa.binary())], ["ids", "decoded"]
            )

    return with_renamed_struct_fields(
        docs, encode(make_valid_utf8(text_or_empty(text_col))), field_to_column
    )


def decode_byte_pairs(
    encoded_df: DataFrame,
    ranks: str,
    *,
    ids_col: str = "ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each list of token ids. A slice of a longer list may decode to invalid UTF-8.

    An empty list decodes to empty bytes. The result is null if the list is null, or contains a null or an
    out-of-vocabulary id. All rows are preserved, so empty input returns no rows.
    """
    vocabulary = _load_vocabulary(ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                yield vocabulary.join(id_lists[row_slice]).cast(pa.binary())

    return encoded_df.withColumn(decoded_col, decode(column(ids_col)))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pre_tokenizer: PreTokenizer
) -> pa.ListArray:
    """Return the list of token ids for each text. Texts must not be null."""
    matches, match_offsets = pre_tokenizer.split(texts)
    ids_per_match = as_binaries(
        *vocabulary.merge(matches.dictionary.cast(pa.large_binary()))
    ).take(matches.indices)
    id_offsets = sizes_to_offsets(byte_lengths(ids_per_match))[match_offsets] // 4
    return pa.ListArray.from_arrays(
        id_offsets.astype(np.int32), flat_bytes(ids_per_match).view(np.int32)
    )


def _load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary(read_ranks(resolve_tokenizer_path(name).read_bytes()))
