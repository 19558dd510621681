import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, expr, lit

from sparedock.llm import mark_repeats, remove_repeats
from sparedock.llm.burrows_wheeler import (
    find_duplicate_windows,
    encode_with_terminators,
)
from sparedock.llm.substring_dedup import (
    _find_candidate_snippets,
    remove_spans_from_bytes,
)
from sparedock.runtime.scratch import materialize
from tests.builders import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    odd_rows,
    generate_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab" * 9, b"\x00", b"\xff" * 7]), max_size=25
).map(b"".join)


def assert_spans_match_brute_force(spark, rows, length, **options):
    marked_df = mark_repeats(
        documents(spark, rows), min_length=length, spans_col="spans", **options
    )
    actual = marked_df.withColumn(
        "rest", remove_spans_from_bytes(coalesce("text", lit("")), col("spans"))
    ).collect()
    spans_per_doc = brute_force.find_repeated_spans([text for _, text in rows], length)
    expected = [
        (doc_id, spans, b"".join(brute_force.split_around_spans(text, spans)))
        for (doc_id, text), spans in zip(rows, spans_per_doc)
    ]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.spans)), bytes(row.rest)) for row in actual],
        expected,
    )
    assert_extra_columns_preserved(actual)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(max_size=40), min_size=1, max_size=5),
    st.integers(1, 45),
)
def test_interval_expansion_finds_exactly_the_duplicate_windows(strings, length):
    symbols = encode_with_terminators(
        np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings)))
    )
    is_duplicate, is_first = find_duplicate_windows(symbols, length)
    windows = [
        text[offset : offset + length]
        for text in strings
        for offset in range(len(text) + 1)
    ]
    counts = Counter(windows)
    assert is_duplicate.tolist() == [
        len(window) == length and counts[window] > 1 for window in windows
    ]
    assert is_first.tolist() == [
        len(window) < length or windows.index(window) == i
        for i, window in enumerate(windows)
    ]


def test_spans_match_brute_force_for_edge_cases_and_min_length_boundary(spark):
    passage = generate_text("passage", 400).replace("ä", "b").replace("é", "c")
    texts = [
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
        f"{passage[1000:1450]}|{passage[1000:1450]}",
        # This text is not repeated in full: only its two halves occur elsewhere, in adjacent rows.
        passage[1500:2100],
        passage[1500:1800],
        passage[1800:2100],
        "x" * 400,
        "y" * 401,
        "héhé" * 20_000,
        generate_text("long", 180_000)[32_000:34_000],
    ]
    assert_spans_match_brute_force(spark, [*odd_rows(), *enumerate(texts, 100)], 400)


@pytest.mark.parametrize("length", [2, 30])
def test_spans_match_brute_force_for_random_periodic_texts(spark, length):
    rng = random.Random(length)

    def generate_periodic_segment():
        pattern = "".join(
            map(chr, rng.choices(range(48, rng.choice([50, 300])), k=rng.randint(1, 9)))
        )
        return (pattern * 40)[: rng.randint(1, 40)]

    rows = [
        (n, "".join(generate_periodic_segment() for _ in range(rng.randint(0, 5))))
        for n in range(400)
    ]
    assert_spans_match_brute_force(spark, rows, length, group_limit=64)


def test_skewed_anchors_are_split_without_losing_matches(spark, as_large, configure):
    """The line shared by all texts is below the minimum length, so it matches only if adjacent bytes also match."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    line = generate_text("line", 20)[:17]
    passage = generate_text("passage", 8)
    rows = [
        (n, f"{n * 37 % 400:03}{line}{n * 11 % 250:03} {n} {passage * (n % 3 == 0)}{n}")
        for n in range(300)
    ]
    assert_spans_match_brute_force(spark, rows, len(line.encode()) + 3, group_limit=24)


def test_heavily_duplicated_row_yields_two_snippets_per_offset_and_text_is_shuffled_once(
    spark, as_large, tmp_path, capsys
):
    content = lit(generate_text("hot", 100).encode()).alias("content")
    fragments_df = materialize(
        spark.range(500).select(expr("struct(7L AS id, 0L AS digest) AS doc"), content)
    )
    snippets_df = _find_candidate_snippets(
        fragments_df.withColumn("base", lit(0)),
        400,
        134,
        512,
        str(tmp_path / "anchors"),
    )
    snippets_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput .*content#", capsys.readouterr().out)) == 1
    assert set(Counter(row.start for row in snippets_df.collect()).values()) == {2}


def test_remove_repeats_keeps_valid_utf8_and_drops_only_rows_it_empties(spark):
    shared_text = "0123456789"
    rows = [
        (1, f"aä{shared_text}é!"),
        (2, f"bŤ{shared_text}è?"),
        (3, f"{shared_text}\n"),
    ]
    rows += [(4, "clean"), (5, None), (6, ""), (None, " ")]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeats(docs_df, min_length=10)
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(actual := deduplicated_df.collect())
    assert_same_rows([row[:2] for row in actual], [(1, "a!"), (2, "b?"), *rows[3:]])
