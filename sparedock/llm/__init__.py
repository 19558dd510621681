"""Turn raw pages and documents into training data for language models.

The operators take DataFrames and the names of their id and text columns. They share these rules:

- Null text is treated as empty. Text is never truncated on read.
- A null id is a valid id and sorts after all numbers.
- Rows with the same id and text are duplicates. Reports keep them all; deduplication filters keep one.
- Other columns never affect a result. An output column overwrites an existing column of the same name.
"""

import sys

from pyspark import cloudpickle

from sparedock.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from sparedock.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from sparedock.llm.html_extraction import extract_main_text, induce_wrappers
from sparedock.llm.infilling import Sentinels, move_middle, restore_middle
from sparedock.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
    keep_identified,
)
from sparedock.llm.packing import assemble_sequences, cut_into_pieces, pack_pieces
from sparedock.llm.search import SearchIndex, build_index, top_matches
from sparedock.llm.sentence_pieces import decode_pieces, encode_pieces
from sparedock.llm.sharding import assign_shards, content_key, write_shards
from sparedock.llm.simhash import drop_near_duplicates, near_duplicates
from sparedock.llm.substring_dedup import (
    mark_repeats,
    mark_repeats_by_length,
    remove_repeats,
)
from sparedock.llm.url_filter import UrlRule, judge_urls
from sparedock.llm.whitening import Whitening, fit_whitening, whiten

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "LanguageModel",
    "SearchIndex",
    "Sentinels",
    "UrlRule",
    "Whitening",
    "assemble_sequences",
    "assign_shards",
    "build_index",
    "content_key",
    "cut_into_pieces",
    "decode_byte_pairs",
    "decode_pieces",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "encode_byte_pairs",
    "encode_pieces",
    "exact_duplicates",
    "extract_main_text",
    "fit_language_model",
    "fit_whitening",
    "identify_language",
    "induce_wrappers",
    "judge_urls",
    "keep_identified",
    "mark_repeats",
    "mark_repeats_by_length",
    "move_middle",
    "near_duplicates",
    "pack_pieces",
    "remove_repeats",
    "restore_middle",
    "top_matches",
    "whiten",
    "write_shards",
]
