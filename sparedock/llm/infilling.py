"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse, using piece tables.

Each document is split into prefix, middle and suffix, and the middle is moved to the end, with a sentinel before
each segment. All random choices derive from a hash of the seed and the document id, so task retries are
deterministic. Rows are processed independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate, permutations, product
from struct import unpack_from

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from sparedock.llm.arrays import (
    byte_lengths,
    flat_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from sparedock.llm.frames import column, text_or_empty, with_renamed_struct_fields
from sparedock.llm.piece_table import PieceTable, invert_permutation

PLAIN, PSM, SPM = "plain", "psm", "spm"

# A split document's piece table holds its three segments, then their sentinels. Each layout permutes these six pieces.
PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FIM_LAYOUTS = {
    PSM: (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    SPM: (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}

_BATCH_BYTES = 1 << 20

_RESULT_TYPE = pa.struct(
    {
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
        "output_sha256": pa.string(),
        "restored_sha256": pa.string(),
    }
)


@dataclass(frozen=True)
class Sentinels:
    """The tokens that precede each segment. To avoid ambiguity, none may contain another, or overlap another or itself."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        overlaps = (
            a.endswith(b[:size])
            for a, b in product(self.marks, repeat=2)
            for size in range(1, len(b))
        )
        if any(a in b for a, b in permutations(self.marks, 2)) or any(overlaps):
            raise ValueError("Sentinels must not hold or overlap each other.")

    @cached_property
    def marks(self) -> tuple[bytes, ...]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()

    @cached_property
    def table(self) -> PieceTable:
        """A piece table with one piece per sentinel, over a buffer shared by all documents."""
        return PieceTable.of(b"".join(self.marks)).split(
            0, list(accumulate(map(len, self.marks[:-1])))
        )


def move_middle(
    docs: DataFrame,
    *,
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    verify: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "output",
) -> DataFrame:
    """Apply FIM to about ``percent`` of the texts: ``spm_percent`` of those suffix-first, the rest prefix-first.

    Texts are split between *units*: runs of ASCII letters, or any other single character. Adds ``n_units``, ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), the output column and
    ``output_sha256``. ``verify`` adds ``restored_sha256``, the digest of the text restored from output and form alone.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Equal split points yield
    an empty middle. A null id is hashed as the empty string, and rows with the same id and text get the same result.
    All rows are preserved, so empty input returns no rows.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("Percentages lie between 0 and 100.")

    def transform_rows(doc_ids: pa.Array, texts: pa.Array) -> Iterator[tuple]:
        for doc_id, (content, unit_starts) in zip(
            doc_ids.to_pylist(), _iter_unit_offsets(texts)
        ):
            *split_draws, fim_draw, spm_draw = unpack_from(
                ">4I", sha256(f"{seed}:{doc_id}".encode()).digest()
            )
            table = PieceTable.of(content)
            form = PLAIN
            char_lengths = (None, None)
            if (
                content
                and fim_draw % 100 < percent
                and not any(sentinel in content for sentinel in sentinels.marks)
            ):
                middle_start, middle_end = sorted(
                    int(unit_starts[draw % len(unit_starts)] - unit_starts[0])
                    for draw in split_draws
                )
                form = SPM if spm_draw % 100 < spm_percent else PSM
                table = (
                    table.split(0, (middle_start, middle_end))
                    .followed_by(sentinels.table)
                    .permuted(FIM_LAYOUTS[form])
                )
                char_lengths = len(content[:middle_start].decode()), len(
                    content[middle_start:middle_end].decode()
                )
            output = bytes(table)
            restored_sha256 = (
                _restore_original(output, form, sentinels).sha256() if verify else None
            )
            yield len(
                unit_starts
            ) - 1, form, *char_lengths, output, table.sha256(), restored_sha256

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def apply_fim(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for doc_ids, texts in batches:
            for row_slice in slice_by_size(byte_lengths(texts), _BATCH_BYTES):
                yield pa.array(
                    transform_rows(doc_ids[row_slice], texts[row_slice]), _RESULT_TYPE
                )

    field_to_column = {
        name: name for name in _RESULT_TYPE.names if verify or name != "restored_sha256"
    } | {"output": output_col}
    return with_renamed_struct_fields(
        docs,
        apply_fim(text_or_empty(id_col), make_valid_utf8(text_or_empty(text_col))),
        field_to_column,
    )


def restore_middle(
    fim_df: DataFrame,
    *,
    sentinels: Sentinels = Sentinels(),
    output_col: str = "output",
    form_col: str = "form",
    text_col: str = "text",
) -> DataFrame:
    """Add the original text, restored from each FIM output and its form alone.

    Null output is treated as empty. The text is null if the form is null or unknown, or if the output does not
    start with the form's first sentinel and contain the others in order. All rows are preserved, so empty input
    returns no rows.
    """

    @arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        tables = (
            _restore_original(output.as_py(), form, sentinels)
            for output, form in zip(outputs, forms.to_pylist())
        )
        return pa.array((table and bytes(table) for table in tables), pa.string())

    content = make_valid_utf8(text_or_empty(output_col)).cast("binary")
    return fim_df.withColumn(text_col, restore(content, column(form_col)))


def _iter_unit_offsets(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield each text's bytes and its unit boundaries, including the end, as offsets into the concatenated texts."""
    data = flat_bytes(texts)
    text_offsets = sizes_to_offsets(byte_lengths(texts))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[text_offsets] = True
    unit_starts = np.flatnonzero(is_start)
    first_unit_indices = np.searchsorted(unit_starts, text_offsets).tolist()
    for row in range(len(texts)):
        yield data[text_offsets[row] : text_offsets[row + 1]].tobytes(), unit_starts[
            first_unit_indices[row] : first_unit_indices[row + 1] + 1
        ]


def _restore_original(
    output: bytes, form: str | None, sentinels: Sentinels
) -> PieceTable | None:
    """Split the output at its sentinels, invert the form's permutation and drop the sentinels."""
    if form not in FIM_LAYOUTS:
        return PieceTable.of(output) if form == PLAIN else None
    layout, offsets = FIM_LAYOUTS[form], []
    for sentinel in (sentinels.marks[piece - PREFIX_MARK] for piece in layout[::2]):
        position = (
            output.find(sentinel, offsets[-1])
            if offsets
            else output.find(sentinel, 0, len(sentinel))
        )
        if position < 0:
            return None
        offsets += (position, position + len(sentinel))
    return (
        PieceTable.of(output)
        .split(0, offsets[1:])
        .permuted(invert_permutation(layout))
        .first(PREFIX_MARK)
    )
