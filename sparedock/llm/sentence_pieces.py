"""SentencePiece encoding and decoding of a column, with the model compiled to a transducer.

Rows are processed independently, with no shuffle. The compiled model is shipped in the UDF closure; its size
is bounded by the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from sparedock.llm.arrays import limit_array_bytes, run_start_mask, sizes_to_offsets
from sparedock.llm.frames import column, text_or_empty, with_renamed_struct_fields
from sparedock.llm.piece_model import BYTE, UNKNOWN, read_model
from sparedock.llm.piece_transducer import Decoder, Encoder
from sparedock.llm.tokenizing import resolve_tokenizer_path

# Text bytes encoded per batch. Larger batches reuse more segments but need more memory.
_BATCH_BYTES = 4 << 20


def encode_pieces(
    docs: DataFrame,
    model: str,
    *,
    text_col: str = "text",
    ids_col: str = "ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the piece ids for each full text and, if ``decoded_col`` is set, the decoded text in the same pass.

    ``model`` is the path of a unigram or BPE model file, or its name in ``TOKENIZER_DIR``. No BOS or EOS ids
    are added. Out-of-vocabulary characters use byte fallback; if the model has no byte pieces, each run of them
    becomes a single unknown id. Ties between unigram paths are broken in favour of the longer last piece. Null
    or empty text produces no ids. All rows are preserved, and empty input returns no rows.
    """
    parsed_model = read_model(resolve_tokenizer_path(model).read_bytes())
    encoder = Encoder(parsed_model)
    piece_types = [piece.kind for piece in parsed_model.pieces]
    decoder = Decoder(parsed_model) if decoded_col else None
    unknown_id = None if BYTE in piece_types else piece_types.index(UNKNOWN)
    output_cols = (
        {"ids": ids_col, "decoded": decoded_col} if decoded_col else {"ids": ids_col}
    )

    @arrow_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in (
            chunk
            for texts in limit_array_bytes(batches, _BATCH_BYTES)
            for chunk in encoder.encode(texts)
        ):
            ids = ids if unknown_id is None else _collapse_repeated_ids(ids, unknown_id)
            decoded = (
                _decode_ids(ids, decoder)
                if decoder
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return with_renamed_struct_fields(
        docs, encode(make_valid_utf8(text_or_empty(text_col))), output_cols
    )


def decode_pieces(
    encoded: DataFrame, model: str, *, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add the decoded text for each list of piece ids.

    The result is the original text after model normalisation, with any whitespace marker decoded as a space.
    Control ids produce no output, null or out-of-vocabulary ids are treated as unknown, and invalid UTF-8
    bytes become U+FFFD. A null or empty list decodes to an empty string. All rows are preserved, and empty
    input returns no rows.
    """
    decoder = Decoder(read_model(resolve_tokenizer_path(model).read_bytes()))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(id_lists, decoder)

    return encoded.withColumn(text_col, decode(column(ids_col)))


def _decode_ids(id_lists: pa.Array, decoder: Decoder) -> pa.Array:
    return pa.array(
        (decoder.decode(ids.values) if ids.is_valid else "" for ids in id_lists),
        pa.string(),
    )


def _collapse_repeated_ids(id_lists: pa.ListArray, target_id: int) -> pa.ListArray:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    keep_mask = (ids != target_id) | run_start_mask(ids)
    keep_mask[offsets[offsets < len(ids)]] = True
    return pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets].astype(np.int32), ids[keep_mask]
    )
