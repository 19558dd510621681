"""SentencePiece tokenization as a weighted finite-state transducer (WFST) from characters to piece ids.

The transducer composes three components. The *normalizer* is deterministic. The *lexicon* is a trie that
returns to its root after each piece, with a fallback arc for out-of-vocabulary characters. The *grammar*
tracks the previous piece. For a unigram model it accepts every sequence, so piece scores determine the
result. For a BPE model it accepts only pairs of pieces that remain adjacent after merging, so the only
accepted sequence is the BPE tokenization (Berglund and van der Merwe, 2023).

An input is encoded by composing it with all three and finding the shortest path in the tropical semiring.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparedock.llm.arrays import (
    as_binaries,
    byte_lengths,
    flat_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from sparedock.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)

# Extra cost of a fallback arc relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0

# Approximate batch size, in bytes, for lattice construction.
_LATTICE_BYTES = 1 << 18
_SEGMENTS_PER_RESULT = 1 << 18

# Batched search takes one vectorized step per character, so segments longer than this are processed individually.
MOST_BYTES_IN_STEP = 256
_LONG_SEGMENT_WINDOW = 1 << 14

_CODE_POINT_BITS = 21


class Normalizer:
    """Apply the model's rewrite rules (longest match first) and whitespace rules. Space markers become spaces."""

    def __init__(self, model: PieceModel):
        self._rules = model.rewrites
        self._prefix = " " * model.adds_prefix
        self._trims = model.trims_spaces
        self._longest = max(map(len, self._rules), default=0)
        single_chars = _build_char_class(
            source for source in self._rules if len(source) == 1
        )
        continuation_chars = _build_char_class(
            char for source in self._rules for char in source[1:]
        )
        self._affected = re.compile(f".{continuation_chars}+|{single_chars}", re.DOTALL)

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._rules:
            text = self._affected.sub(self._rewrite, text)
        if self._trims:
            return (
                (self._prefix + re.sub("  +", " ", text).lstrip(" "))
                .replace(SPACE_MARKER, " ")
                .rstrip(" ")
            )
        return self._prefix + text.replace(SPACE_MARKER, " ")

    def _rewrite(self, match: re.Match) -> str:
        text, pos, parts = match.group(), 0, []
        while pos < len(text):
            prefixes = (
                text[pos : pos + size]
                for size in range(min(self._longest, len(text) - pos), 0, -1)
            )
            source = next(filter(self._rules.__contains__, prefixes), text[pos])
            parts.append(self._rules.get(source, source))
            pos += len(source)
        return "".join(parts)


class MergeGrammar:
    """Check which pieces can be adjacent under BPE. Arcs are computed on demand, as there are too many to store.

    Each piece has a merge history: the merges that build it from its characters, with the leftmost and rightmost
    symbols before each merge. A pair is accepted if no merge across its boundary takes priority over the merges
    in the two histories.
    """

    def __init__(self, texts: Sequence[str], scores: Mapping[str, float]):
        labels = {text: label for label, text in enumerate(texts)}
        splits = (
            (labels.get(text[:i]), labels.get(text[i:]), text)
            for text in scores
            for i in range(1, len(text))
        )
        merges = sorted(
            (left << 32 | right, scores[text])
            for left, right, text in splits
            if None not in (left, right)
        )
        self._pairs, self._scores = map(np.array, zip(*merges, (1 << 62, -inf)))

        steps, first_steps, complete = [], [], []
        for text in texts:
            first_steps.append(len(steps))
            symbols = list(text)
            while True:
                pair_scores = [
                    scores.get(left + right, -inf) for left, right in pairwise(symbols)
                ]
                steps.append(
                    (
                        best_score := max(pair_scores, default=-inf),
                        labels[symbols[0]],
                        labels[symbols[-1]],
                    )
                )
                if best_score == -inf:
                    break
                symbols[pair_scores.index(best_score)] += symbols.pop(
                    pair_scores.index(best_score) + 1
                )
            complete.append(len(symbols) == 1)
        # The sentinel label len(texts) represents the start of input and characters that never merge.
        self._first_step = np.array([*first_steps, len(steps)])
        self._complete = np.array([*complete, True])
        self._next_score, self._leftmost, self._rightmost = map(
            np.array, zip(*steps, (-inf, len(texts), len(texts)))
        )

    def accepts(self, prev_labels: np.ndarray, labels: np.ndarray) -> np.ndarray:
        pairs = pa.array(prev_labels << 32 | labels).dictionary_encode()
        left, right = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
        accepted = self._complete[right]
        pending = np.argsort(left)
        left = self._first_step[left[pending]]
        right = self._first_step[right[pending]]
        while len(pending):
            boundary_keys = self._rightmost[left] << 32 | self._leftmost[right]
            indices = self._pairs.searchsorted(boundary_keys)
            cross_score = np.where(
                self._pairs[indices] == boundary_keys, self._scores[indices], -inf
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # Break score ties in favor of the leftmost merge.
            merged = (cross_score > left_score) & (cross_score >= right_score)
            left_first = left_score >= right_score
            accepted[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_score, right_score) > -inf)
            )
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return accepted[pairs.indices.to_numpy()]

    def accepts_one(self, prev_label: int, label: int) -> bool:
        """Check a single pair. This scalar version of ``accepts`` avoids the array overhead."""
        merges, steps = self._plain_tables
        left = int(self._first_step[prev_label])
        right = int(self._first_step[label])
        while True:
            (left_score, _, rightmost), (right_score, leftmost, _) = (
                steps[left],
                steps[right],
            )
            cross_score = merges.get(rightmost << 32 | leftmost, -inf)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return bool(self._complete[label])
            left, right = (
                (left + 1, right) if left_score >= right_score else (left, right + 1)
            )

    @cached_property
    def _plain_tables(self) -> tuple[dict[int, float], list[tuple[float, int, int]]]:
        steps = zip(
            self._next_score.tolist(), self._leftmost.tolist(), self._rightmost.tolist()
        )
        return dict(zip(self._pairs.tolist(), self._scores.tolist())), list(steps)


class Encoder:
    """Compiled transducer that encodes text as piece ids.

    There is one label per piece, one per character that occurs only within longer pieces, and a catch-all label
    for all other characters.
    """

    def __init__(self, model: PieceModel):
        self._normalize = Normalizer(model)
        vocab = {
            p.text.replace(SPACE_MARKER, " "): i
            for i, p in enumerate(model.pieces)
            if p.kind == NORMAL
        }
        scores = {
            text: model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        texts = [*vocab, *sorted(set("".join(vocab)) - vocab.keys())]
        self._other = len(texts)
        self._longest = max(map(len, texts), default=1)
        self._ids = np.array([vocab.get(text, -1) for text in texts] + [-1], np.int32)
        fallback_score = min(scores.values(), default=0) - _FALLBACK_PENALTY
        self._costs = -np.array(
            [scores.get(text, fallback_score) for text in texts] + [fallback_score]
        )

        byte_vocab = {
            piece.text: i for i, piece in enumerate(model.pieces) if piece.kind == BYTE
        }
        self._byte_ids = (
            np.array([byte_vocab[f"<0x{b:02X}>"] for b in range(256)], np.int32)
            if byte_vocab
            else None
        )
        self._unknown_id = next(
            i for i, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
        )
        self._grammar = MergeGrammar(texts, scores) if model.kind == BPE else None

        # Arc n of the lexicon leads to state n + 1.
        arcs, final_labels = {}, {}
        self._inside_piece = np.zeros(1 << 16, bool)
        self._inside_piece.reshape(256, 256)[:, 0x80:0xC0] = True
        for label, text in enumerate(texts):
            state, encoded = 0, text.encode()
            for char in text:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(char), len(arcs) + 1
                )
            final_labels[state] = label
            for first, second in zip(encoded, encoded[1:]):
                self._inside_piece[first << 8 | second] = True
        self._arcs = pa.array(list(arcs), pa.int64())
        self._labels = np.array(
            [final_labels.get(state, -1) for state in range(len(arcs) + 1)]
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode non-null texts, yielding bounded batches of id lists in input order."""
        segments, bounds = self._segments(
            pa.array((self._normalize(text.as_py()) for text in texts), pa.string())
        )
        size_order = np.argsort(byte_lengths(segments.dictionary))
        distinct = segments.dictionary.take(size_order)
        sizes = byte_lengths(distinct)
        batches = slice_by_size(
            np.where(sizes > MOST_BYTES_IN_STEP, _LATTICE_BYTES, sizes), _LATTICE_BYTES
        )
        paths = pa.chunked_array(
            [self._transduce(distinct[rows]) for rows in batches], pa.large_binary()
        )
        paths = paths.combine_chunks().take(np.argsort(size_order))
        for rows in slice_by_size(np.diff(bounds), _SEGMENTS_PER_RESULT):
            batch_bounds = bounds[rows.start : rows.stop + 1]
            batch_paths = paths.take(
                segments.indices[batch_bounds[0] : batch_bounds[-1]]
            )
            offsets = (
                sizes_to_offsets(byte_lengths(batch_paths))[
                    batch_bounds - batch_bounds[0]
                ]
                // 4
            )
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), flat_bytes(batch_paths).view(np.int32)
            )

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts between bytes that are never adjacent in a piece. Return the segments and per-text offsets.

        Every path passes through these split points, so each distinct segment only needs to be encoded once.
        """
        data = flat_bytes(texts)
        offsets = sizes_to_offsets(byte_lengths(texts))
        splits = np.ones(len(data) + 1, bool)
        for pos in range(1, len(data), _LATTICE_BYTES):
            chunk = data[pos - 1 : pos + _LATTICE_BYTES]
            splits[pos : pos + len(chunk) - 1] = ~self._inside_piece.take(
                chunk[:-1].astype(np.uint16) << 8 | chunk[1:]
            )
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        return as_binaries(data, splits).dictionary_encode(), np.searchsorted(
            splits, offsets
        )

    def _transduce(self, segments: pa.Array) -> pa.Array:
        """Return the piece ids on each segment's shortest path, packed as int32 values in a binary array."""
        data = flat_bytes(segments)
        offsets = sizes_to_offsets(byte_lengths(segments))
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        if len(segments) == 1:
            starts, labels = self._shortest_path(code_points)
        else:
            starts, labels = self._shortest_paths(
                code_points, np.searchsorted(char_offsets, offsets)
            )

        # Store each id at the offset of the first byte it covers.
        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets[starts]] = self._ids[labels]
        is_fallback = np.zeros(len(code_points), bool)
        is_fallback[starts] = self._ids[labels] < 0
        if self._byte_ids is None:
            ids[char_offsets[is_fallback]] = self._unknown_id
        else:
            is_fallback_byte = np.repeat(
                is_fallback, np.diff(char_offsets, append=len(data))
            )
            ids[is_fallback_byte] = self._byte_ids[data[is_fallback_byte]]
        token_positions = np.flatnonzero(ids >= 0)
        return as_binaries(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _lattice(
        self, code_points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compose the input with the lexicon and return the start, end and label of every arc.

        An arc starting at position ``i`` never extends past ``limits[i]``.
        """
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        size = 0
        arcs = []
        while len(starts):
            transitions = pc.index_in(
                states << _CODE_POINT_BITS | code_points[starts + size], self._arcs
            )
            states = transitions.fill_null(-1).to_numpy().astype(np.int64) + 1
            size = size + 1
            labels = self._labels[states]
            if size == 1:
                labels[labels < 0] = self._other
            matched = np.flatnonzero(labels >= 0)
            arcs.append((starts[matched], starts[matched] + size, labels[matched]))
            active = np.flatnonzero((states > 0) & (starts + size < limits[starts]))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*arcs)))

    def _shortest_paths(
        self, code_points: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a Viterbi search vectorized across segments. Return the arc starts and labels of each best path.

        One state per position is sufficient because the BPE grammar allows only one piece to end at each position.
        """
        sizes = np.diff(bounds)
        starts, ends, labels = self._lattice(code_points, np.repeat(bounds[1:], sizes))
        depths = (starts - np.repeat(bounds[:-1], sizes)[starts]).astype(
            np.min_scalar_type(sizes.max())
        )
        arcs_by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        distances = np.full(len(code_points) + 1, inf)
        best_arcs = np.zeros(len(code_points) + 1, np.int64)
        for depth, arcs in enumerate(arcs_by_depth):
            sources, arc_labels = starts[arcs], labels[arcs]
            path_costs = self._costs[arc_labels] + (distances[sources] if depth else 0)
            if self._grammar:
                prev_labels = (
                    labels[best_arcs[sources]]
                    if depth
                    else np.full(len(arc_labels), self._other)
                )
                path_costs[~self._grammar.accepts(prev_labels, arc_labels)] = inf
            improved = np.flatnonzero(path_costs < distances[ends[arcs]])
            targets = ends[arcs[improved]]
            distances[targets], best_arcs[targets] = (
                path_costs[improved],
                arcs[improved],
            )

        path = []
        pos = bounds[1:]
        segment_starts = bounds[:-1]
        while len(pos):
            path.append(best_arcs[pos])
            pos = starts[path[-1]]
            pos, segment_starts = (
                pos[pos > segment_starts],
                segment_starts[pos > segment_starts],
            )
        path = np.concatenate(path)
        return starts[path], labels[path]

    def _shortest_path(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run a scalar Viterbi search over one segment of any length, building its lattice one window at a time."""
        accepts = self._grammar and lru_cache(_LONG_SEGMENT_WINDOW)(
            self._grammar.accepts_one
        )
        distances = np.full(len(code_points) + 1, inf).data
        sources = np.zeros(len(code_points) + 1, np.int32).data
        best_labels, distances[0] = (
            np.full(len(code_points) + 1, self._other, np.int32).data,
            0,
        )
        for offset in range(0, len(code_points), _LONG_SEGMENT_WINDOW):
            window = code_points[offset : offset + _LONG_SEGMENT_WINDOW + self._longest]
            starts, ends, labels = self._lattice(
                window, np.full(len(window), len(window))
            )
            arc_ids = np.argsort(starts)[
                : np.count_nonzero(starts < _LONG_SEGMENT_WINDOW)
            ]
            arcs = (
                offset + starts[arc_ids],
                offset + ends[arc_ids],
                labels[arc_ids],
                self._costs[labels[arc_ids]],
            )
            for start, end, label, cost in zip(*(values.tolist() for values in arcs)):
                path_cost = distances[start] + cost
                if path_cost < distances[end] and (
                    not accepts or accepts(best_labels[start], label)
                ):
                    distances[end], sources[end], best_labels[end] = (
                        path_cost,
                        start,
                        label,
                    )
        path = [len(code_points)]
        while path[-1]:
            path.append(sources[path[-1]])
        return np.array(path[1:]), np.asarray(best_labels)[path[:-1]]


class Decoder:
    """Inverse transducer that decodes piece ids to text. It is deterministic: each id has exactly one output."""

    def __init__(self, model: PieceModel):
        decoders = {
            NORMAL: lambda text: text.replace(SPACE_MARKER, " ").encode(),
            BYTE: lambda text: bytes([int(text[3:5], 16)]),
            UNKNOWN: lambda text: model.unknown_surface.encode(),
        }
        outputs = [
            decoders[piece.kind](piece.text) if piece.kind in decoders else b""
            for piece in model.pieces
        ]
        self._outputs = pa.array(outputs, pa.large_binary())
        self._silent = np.array([not output for output in outputs])
        strip_prefix = model.adds_prefix or model.trims_spaces
        self._has_prefix = [
            strip_prefix and p.kind == NORMAL and p.text[0] == SPACE_MARKER
            for p in model.pieces
        ]
        self._unknown_id = next(
            i for i, piece in enumerate(model.pieces) if piece.kind == UNKNOWN
        )

    def decode(self, ids: pa.Array) -> str:
        piece_ids = ids.fill_null(-1).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._outputs)),
            piece_ids,
            self._unknown_id,
        )
        content = flat_bytes(self._outputs.take(piece_ids)).tobytes()
        if (
            content
            and self._has_prefix[
                next(piece_id for piece_id in piece_ids if not self._silent[piece_id])
            ]
        ):
            content = content[1:]
        try:
            return content.decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcff]", "�", content.decode(errors="surrogateescape")
            )


def _build_char_class(chars: Iterable[str]) -> str:
    escaped = "".join(map(re.escape, sorted(set(chars))))
    return f"[{escaped}]" if escaped else r"[^\s\S]"
