"""Encode batches of texts as token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import os
import string
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparedock.llm.arrays import (
    as_binaries,
    byte_lengths,
    sizes_to_offsets,
    slice_by_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limit the bytes of text encoded at a time, because ``tokenizers`` uses about 100 bytes of memory per token.
_BYTES_PER_CALL = 1 << 16

# Approximate number of words per output batch.
_WORDS_PER_RESULT = 1 << 19

# Synthetic text covering the edge cases where word-by-word encoding could differ from full-text encoding.
_PROBE_TEXT = "It's  a TEST,\tisn't it?!\r\n\nCafé ́Éé. 12ab3 x--y (ΟΔΟΣ) İß... <|endoftext|> 漢字。 end "


def resolve_tokenizer_path(name: str) -> Path:
    """Return ``name`` as a path if that file exists, otherwise resolve it against ``TOKENIZER_DIR``."""
    return (
        Path(name)
        if Path(name).is_file()
        else Path(os.environ.get("TOKENIZER_DIR", ""), name)
    )


class TextEncoder:
    """Encodes each text as a binary value of little-endian 32-bit token IDs, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word independently of its context,
    so each distinct word in a batch is encoded only once. All other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.by_words = bool(
            suffix and self._tokenizer.normalizer and self._tokenizer.pre_tokenizer
        )
        if self.by_words:
            self._spellings = dict(self._plain_letters())
            probe = pa.array([_PROBE_TEXT])
            self.by_words = next(self._encode_by_words(probe)) == self._encode_whole(
                probe
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield token IDs in input order, in batches of bounded size. The texts must be non-null."""
        return (
            self._encode_by_words(texts)
            if self.by_words
            else self._encode_in_calls(texts)
        )

    def _encode_in_calls(self, texts: pa.Array) -> Iterator[pa.Array]:
        for row_slice in slice_by_size(byte_lengths(texts), _BYTES_PER_CALL):
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts[row_slice].to_pylist()
            ]
            yield as_binaries(
                np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
                sizes_to_offsets(list(map(len, ids))),
            )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            self._encode_in_calls(texts), pa.large_binary()
        ).combine_chunks()

    def _encode_by_words(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = pc.ascii_split_whitespace(texts)
        offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary)
        for row_slice in slice_by_size(np.diff(offsets), _WORDS_PER_RESULT):
            batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
            ids_per_text = pa.ListArray.from_arrays(
                batch_offsets - batch_offsets[0],
                ids.take(words.indices[batch_offsets[0] : batch_offsets[-1]]),
            )
            yield pc.binary_join(ids_per_text, pa.scalar(b"", pa.large_binary()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word's stem of plain letters separately from its trailing punctuation.

        Most words have this form, and there are far fewer distinct stems and suffixes than distinct words.
        """
        letters = "".join(map(chr, self._spellings))
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.match_substring_regex(stems, f"^[{letters}]+$")
        stems = pc.if_else(is_plain, stems, None).dictionary_encode()
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words, letters), words
        ).dictionary_encode()
        return pc.binary_join_element_wise(
            self._encode_stems(stems.dictionary).take(stems.indices),
            self._encode_whole(remainders.dictionary).take(remainders.indices),
            pa.scalar(b"", pa.large_binary()),
            null_handling="replace",
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems directly with the model, bypassing the much slower normalizer and pre-tokenizer."""
        ids, offsets = array("I"), array("q", [0])
        for row_slice in slice_by_size(byte_lengths(stems), _BYTES_PER_CALL):
            normalized = " ".join(
                stems[row_slice].to_numpy(zero_copy_only=False)
            ).translate(self._spellings)
            for tokens in map(self._tokenizer.model.tokenize, normalized.split(" ")):
                ids.fromlist([token.id for token in tokens])
                offsets.append(len(ids))
        return as_binaries(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _plain_letters(self) -> Iterator[tuple[int, str]]:
        """Yield (code point, normalized form) for cased Latin, Greek and Cyrillic letters that never split a word."""
        for code_point in range(0x530):
            if unicodedata.category(chr(code_point)) in ("Lu", "Ll"):
                normalized = self._tokenizer.normalizer.normalize_str(
                    f"x{chr(code_point)}x"
                )
                (word, _), *extra_words = (
                    self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                )
                if not extra_words:
                    yield code_point, word[1:-1]
