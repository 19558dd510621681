"""TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

from sparedock.llm.arrays import run_start_mask, chunk_at_whitespace

MAX_NGRAM_LENGTH = 4

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramCounter:
    """Counts character n-grams within words, where a word is a lowercased run of Unicode letters and marks.

    Words are padded with a space on both sides, so n-grams distinguish word boundaries from the middle of a word.
    """

    def __init__(self, feature_bits: int):
        self._shift = np.uint32(32 - feature_bits)
        # Lazily populated lookup table from code point to normalised symbol.
        self._symbols = np.zeros(sys.maxunicode + 1, np.uint32)

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices of a UTF-8 text and their counts. Both are empty if it has no letters."""
        features, counts, has_letter = None, None, False
        for chunk in chunk_at_whitespace(text):
            decoded = chunk.decode(errors="replace")
            has_letter = has_letter or any(map(str.isalpha, decoded))
            hashes = np.sort(self._features(decoded))
            run_starts = np.flatnonzero(run_start_mask(hashes))
            chunk_features = hashes[run_starts]
            chunk_counts = np.append(run_starts, len(hashes))[1:] - run_starts
            if features is None:
                features, counts = chunk_features, chunk_counts
            else:
                features, inverse = np.unique(
                    np.append(features, chunk_features), return_inverse=True
                )
                counts = np.bincount(inverse, np.append(counts, chunk_counts))
        return (features, counts) if has_letter else (features[:0], counts[:0])

    def vector(self, text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and values: sublinear term frequency times ``idf``, L2-normalised."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        return features, values / (np.linalg.norm(values) or 1)

    def _features(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        symbols = self._symbols.take(code_points)
        if not symbols.all():
            for code_point in np.unique(code_points[symbols == 0]).tolist():
                in_word = unicodedata.category(chr(code_point))[0] in "LM"
                self._symbols[code_point] = (
                    ord(chr(code_point).lower()[0]) if in_word else _SPACE
                )
            symbols = self._symbols.take(code_points)

        is_letter = symbols != _SPACE
        hashes = symbols * _HASH_MULTIPLIER
        ngram_hashes = [hashes[is_letter]]
        in_word = is_letter[:-1] | is_letter[1:]
        for length in range(2, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + symbols[length - 1 :]) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes[in_word])
            in_word = in_word[:-1] & is_letter[length - 1 : -1]
        return np.concatenate(ngram_hashes) >> self._shift
