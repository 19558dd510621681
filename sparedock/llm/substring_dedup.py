"""Exact substring deduplication: remove every long passage that occurs more than once in the corpus.

A *window* is ``min_length`` consecutive bytes of a text, and its *anchor* (minimizer) is the minimum hash of
its shorter substrings. Equal windows have equal anchors, so the suffix index can be partitioned by anchor
without losing a match. Consecutive windows with the same anchor are shuffled as one *snippet*, and only if that
anchor occurs again. Each task then finds duplicate windows using the Burrows-Wheeler transform of its snippets.
Hashes are only used for partitioning; matches are always based on byte equality.

A skewed anchor with too many snippets is salted across tasks. Each salted group forwards one copy of every
distinct window to the next pass, which uses longer and therefore more selective anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sparedock.llm.arrays import (
    limit_batch_bytes,
    byte_lengths,
    run_start_mask,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)
from sparedock.llm.burrows_wheeler import (
    find_duplicate_windows,
    encode_with_terminators,
)
from sparedock.llm.frames import (
    DOC_KEY_TYPE,
    column,
    document_key,
    salt_skewed_keys,
    repartition_if_small,
    text_or_empty,
    unique_column_name,
)
from sparedock.operators.joins import union_all
from sparedock.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
    work_folder,
)
from sparedock.runtime.sizing import shuffle_partitions

MIN_LENGTH = 400

# Words per passage. Passages rarely average fewer than four bytes per word (three letters and a space).
PASSAGE_WORDS = 50
PASSAGE_LENGTH = 4 * PASSAGE_WORDS

# Approximate maximum number of snippets with the same anchor in one task.
GROUP_LIMIT = 128

# Approximate maximum input size of one Burrows-Wheeler transform, which needs about 80 times as much memory.
_BLOCK_BYTES = 1 << 20

# Number of windows hashed per chunk, small enough to stay in the CPU cache.
_HASHED_WINDOWS = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_BATCH_BYTES = 16 << 20

_DOC_FIELD = f"doc {DOC_KEY_TYPE}"
_SPANS_SCHEMA = f"{_DOC_FIELD}, start int, stop int, content binary"


def mark_repeats(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "repeats",
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Add each text's maximal repeated spans as a sorted array of ``start`` and ``stop`` UTF-8 byte offsets.

    A byte is repeated if it is in a window of ``min_length`` bytes that also occurs at another position, in
    another row or in the same text, overlapping or not. All occurrences are marked, including the first, and
    duplicate rows match each other. Matches never cross text boundaries. Null, empty and short texts have no
    spans. All rows are preserved regardless of their ID; empty input returns an empty DataFrame.
    """
    options = {"id_col": id_col, "text_col": text_col, "group_limit": group_limit}
    return mark_repeats_by_length(docs, {spans_col: min_length}, **options)


def mark_repeats_by_length(
    docs: DataFrame,
    min_lengths: Mapping[str, int],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Apply ``mark_repeats`` for several minimum lengths, keyed by output column name.

    Every occurrence of a repeat lies within a span of shorter repeats, so only the shortest length searches
    the full texts. Each longer length searches just the spans found for the previous one.
    """
    if min(min_lengths.values()) < 1 or group_limit < 2:
        raise ValueError(
            "A repeat has at least one byte, and a group at least two snippets."
        )
    content = text_or_empty(text_col).cast("binary")
    texts = docs.select(document_key(id_col, text_col), lit(0), content).toDF(
        "doc", "base", "content"
    )
    doc_key_col, matches_col = (
        unique_column_name(docs, name, *min_lengths) for name in ("doc", "found")
    )
    marked_df = docs.withColumn(doc_key_col, document_key(id_col, text_col))
    spans = None
    for name, length in sorted(min_lengths.items(), key=lambda item: item[1]):
        with work_folder(docs.sparkSession) as work_dir, eager_shuffle_cleanup(
            docs.sparkSession
        ):
            fragments = texts.where(F.length("content") >= length)
            if spans is not None:
                fragments = materialize(
                    _spans_to_fragments(fragments, spans, length),
                    f"{work_dir}/fragments",
                )
            spans = _find_repeated_spans(
                repartition_if_small(fragments), length, group_limit, work_dir
            )
        marked_df = marked_df.join(
            spans.toDF(doc_key_col, matches_col).hint("merge"), doc_key_col, "left"
        )
        marked_df = marked_df.withColumn(name, coalesce(matches_col, array())).drop(
            matches_col
        )
    return marked_df.drop(doc_key_col)


def remove_repeats(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_words: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each text, and drop rows that become blank.

    If ``min_words`` is set, only spans that pass ``filter_spans_by_word_count`` are removed. Rows without repeats
    are unchanged, even if their text is null or empty. Empty input returns an empty DataFrame.
    """
    spans_col = unique_column_name(docs, "repeats")
    marked_df = mark_repeats(
        docs,
        min_length=min_length,
        id_col=id_col,
        text_col=text_col,
        spans_col=spans_col,
    )
    if min_words:
        marked_df = marked_df.withColumn(
            spans_col,
            filter_spans_by_word_count(column(text_col), col(spans_col), min_words),
        )
    deduped_df = marked_df.withColumn(
        text_col, remove_spans_from_text(column(text_col), col(spans_col))
    )
    return deduped_df.where(
        (F.size(spans_col) == 0) | column(text_col).rlike(r"\S")
    ).drop(spans_col)


def filter_spans_by_word_count(text: Column, spans: Column, min_words: int) -> Column:
    """Keep spans with at least ``min_words`` words or, since some scripts have no spaces, ``MIN_LENGTH`` bytes."""

    def filter_spans(content: Column) -> Column:
        def is_long_enough(span: Column) -> Column:
            size = span["stop"] - span["start"]
            passage = make_valid_utf8(
                substring(content, span["start"] + 1, size).cast("string")
            )
            return (size >= MIN_LENGTH) | (
                regexp_count(passage, lit(r"(\S+)")) >= min_words
            )

        return F.filter(spans, is_long_enough)

    return transform(array(text.cast("binary")), filter_spans)[0]


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Return the text with the spans removed. Partially covered characters are removed entirely."""

    @arrow_udf("string")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped_texts = (
            _strip_spans(text.as_py(), row_spans.as_py()) if text.is_valid else None
            for text, row_spans in zip(texts, spans)
        )
        return pa.array(stripped_texts, pa.string())

    has_spans = F.size(spans) > 0
    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it a second time.
    stripped_text = strip_spans_udf.asNondeterministic()(
        when(has_spans, text.cast("binary")), spans
    )
    return when(has_spans, stripped_text).otherwise(text)


def remove_spans_from_bytes(text: Column, spans: Column) -> Column:
    """Return exactly the bytes of the text outside the spans. The result may not be valid UTF-8."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], octet_length(text))

    def extract_segments(content: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(content, start + 1, stop - start),
        )

    # Pass the text as a lambda argument so that it is cast to binary once rather than once per segment.
    segments = transform(array(text.cast("binary")), extract_segments)[0]
    return array_join(segments.cast("array<string>"), "").cast("binary")


def _strip_spans(content: bytes, spans: list[dict]) -> str:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), None]
    return "".join(
        content[start:stop].decode(errors="ignore")
        for start, stop in zip(starts, stops)
    )


def _spans_to_fragments(texts: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Extract each span of at least ``length`` bytes from the full texts as a fragment."""
    exploded_df = texts.join(spans.hint("merge"), "doc").selectExpr(
        "doc", "content", "inline(spans)"
    )
    content_expr = "substring(content, start + 1, stop - start) AS content"
    return exploded_df.where(f"stop - start >= {length}").selectExpr(
        "doc", "start AS base", content_expr
    )


def _find_repeated_spans(
    fragments: DataFrame, length: int, group_limit: int, work_dir: str
) -> DataFrame:
    """Return the merged repeated spans per ``doc``. Each fragment is a doc's ``content`` at offset ``base``."""
    span_dfs, anchor_slack = [], 2 * length // 3
    while True:
        pass_dir = f"{work_dir}/pass-{len(span_dfs)}"
        snippets = _find_candidate_snippets(
            fragments, length, length - anchor_slack, group_limit, f"{pass_dir}/cuts"
        )
        partitioned_df = snippets.repartition(
            shuffle_partitions(snippets), "group"
        ).sortWithinPartitions("group")
        matches_df = partitioned_df.mapInArrow(
            partial(_search_snippets, length=length), _SPANS_SCHEMA
        )
        results, metrics = materialize_with_metrics(
            matches_df, "count(content) AS open", path=f"{pass_dir}/spans"
        )
        span_dfs.append(results.where("content IS NULL").drop("content"))
        if not metrics["open"]:
            return materialize(_merge_spans(union_all(span_dfs)))
        fragments = results.where("content IS NOT NULL").selectExpr(
            "doc", "start AS base", "content"
        )
        anchor_slack //= 8


def _find_candidate_snippets(
    fragments: DataFrame, length: int, anchor_length: int, group_limit: int, path: str
) -> DataFrame:
    """Return the snippets whose anchor occurs more than once, each with its ``group`` partition key."""
    compute_runs = partial(
        _compute_anchor_runs, length=length, anchor_length=anchor_length
    )
    anchors = fragments.mapInArrow(
        compute_runs, f"{_DOC_FIELD}, base int, at int, size int, anchor long"
    )
    range_expr = (
        "struct(at, size, xxhash64(anchor, part) AS group, parts > 1 AS is_split)"
    )
    source_key = (
        struct("doc", "base").cast(f"struct<{_DOC_FIELD}, base int>").alias("source")
    )
    # Materialize the snippet ranges first, so the anchors and their shuffle files are freed before any text is shuffled.
    with work_folder(fragments.sparkSession) as work_dir:
        salted_df = salt_skewed_keys(
            materialize(anchors, work_dir),
            "anchor",
            group_limit,
            expr("(doc, base + at)"),
            min_rows=2,
        )
        ranges_df = materialize(
            salted_df.groupBy(source_key).agg(
                expr(f"collect_set({range_expr}) AS cuts")
            ),
            path,
        )
    # Duplicate rows have the same spans, so two copies are enough to detect every repeat.
    copy_no = row_number().over(Window.partitionBy("source").orderBy("source"))
    capped_df = (
        fragments.select(source_key, "content")
        .withColumn("copy_no", copy_no)
        .where("copy_no <= 2")
    )
    exploded_df = capped_df.join(ranges_df.hint("merge"), "source").selectExpr(
        "source.*", "content", "inline(cuts)"
    )
    return exploded_df.selectExpr(
        "group",
        "is_split",
        "doc",
        "base + at AS start",
        "substring(content, at + 1, size) AS content",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_spans = spans.groupBy("doc", "start").agg(F.max("stop").alias("stop"))
    numbered_spans = longest_spans.withColumn(
        "gap", col("start") > prev_max_stop
    ).withColumn("run", count_if("gap").over(doc_window))
    merged_spans = numbered_spans.groupBy("doc", "run").agg(
        expr("struct(min(start) AS start, max(stop) AS stop) AS span")
    )
    return merged_spans.groupBy("doc").agg(
        sort_array(collect_list("span")).alias("spans")
    )


def _compute_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each fragment's windows into runs with the same anchor, covering ``size`` bytes from offset ``at``.

    A run that may contain duplicate windows is emitted twice, so it is searched even if no other run has its anchor.
    """
    powers, inverse_powers = (
        np.cumprod(
            np.full(_HASHED_WINDOWS + length, pow(_HASH_BASE, sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    # Multiply by the base once more so that a substring's first byte also affects the high bits of its hash.
    powers *= np.uint64(_HASH_BASE)
    for batch in limit_batch_bytes(batches, "content", _BATCH_BYTES):
        row_indices, runs = [], []
        for row_idx, content in enumerate(batch["content"]):
            data = np.frombuffer(content.as_buffer(), np.uint8)
            for offset in range(0, len(data) - length + 1, _HASHED_WINDOWS):
                chunk = data[offset : offset + _HASHED_WINDOWS + length - 1]
                prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
                np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
                hashes = (
                    prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
                ) * inverse_powers[: len(prefix_sums) - anchor_length]
                anchors = _sliding_minimum(hashes, length - anchor_length + 1)
                starts, window_counts = _split_runs(anchors, length)
                if self_repeating := _find_self_repeating_runs(
                    chunk.tobytes(), starts, window_counts, length
                ):
                    starts = np.append(starts, starts[self_repeating])
                    window_counts = np.append(
                        window_counts, window_counts[self_repeating]
                    )
                runs.append(
                    (
                        offset + starts,
                        window_counts + length - 1,
                        anchors[starts].view(np.int64),
                    )
                )
                row_indices.extend([row_idx] * len(starts))
        at, size, anchor = map(np.concatenate, zip(*runs))
        key_columns = {name: batch[name].take(row_indices) for name in ("doc", "base")}
        yield pa.record_batch(
            {
                **key_columns,
                "at": at.astype(np.int32),
                "size": size.astype(np.int32),
                "anchor": anchor,
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _split_runs(values: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of runs of equal values. Long runs, as in periodic text, are split at ``max_size``."""
    starts = np.flatnonzero(run_start_mask(values))
    sizes = np.append(starts[1:], len(values)) - starts
    if sizes.max() > max_size:
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % max_size == 0
        )
        sizes = np.append(starts[1:], len(values)) - starts
    return starts, sizes


def _find_self_repeating_runs(
    data: bytes, starts: np.ndarray, window_counts: np.ndarray, length: int
) -> list[int]:
    """Return the indices of runs that may contain duplicate windows.

    If two windows of a run are equal, the bytes where all its windows overlap must occur again within the run.
    """
    run_bounds = enumerate(zip(starts.tolist(), (starts + window_counts - 1).tolist()))
    return [
        run_idx
        for run_idx, (first, last) in run_bounds
        if data[last : first + length] in data[last + 1 : last + length]
    ]


def _search_snippets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in snippets sorted by group. Rows with ``content`` are fragments for the next pass."""
    for block in _blocks(batches):
        # Deduplicate snippets before the transform; their windows still count once per occurrence.
        encoded = block["content"].dictionary_encode()
        unique_snippets = encoded.dictionary
        snippet_ids = encoded.indices.to_numpy()
        _, first_row, copy_counts = np.unique(
            snippet_ids, return_index=True, return_counts=True
        )
        sizes = byte_lengths(unique_snippets)
        offsets = sizes_to_offsets(sizes + 1)
        is_window = np.arange(offsets[-1]) < np.repeat(offsets[1:] - length, sizes + 1)
        is_repeated = is_window & np.repeat(copy_counts > 1, sizes + 1)
        is_first = is_window.copy()

        # Skip the transform for groups in which every snippet has a duplicate, since all their windows repeat.
        group_ids = np.cumsum(run_start_mask(block["group"].to_numpy()))
        needs_search = (
            np.bincount(
                snippet_ids,
                np.bincount(group_ids, copy_counts[snippet_ids] == 1)[group_ids],
            )
            > 0
        )
        if needs_search.any():
            search_mask = np.repeat(needs_search, sizes + 1)
            is_duplicate, is_earliest = find_duplicate_windows(
                encode_with_terminators(
                    flat_bytes(unique_snippets.filter(needs_search)),
                    sizes[needs_search],
                ),
                length,
            )
            is_repeated[search_mask] |= is_duplicate
            is_first[search_mask] &= is_earliest

        starts, stops = find_true_runs(is_repeated)
        first_run = np.searchsorted(starts, offsets)
        run_counts = np.diff(first_run)[snippet_ids]
        row_indices = np.repeat(np.arange(len(block)), run_counts)
        run_indices = concat_ranges(first_run[snippet_ids], run_counts)
        base = offsets[snippet_ids[row_indices]]
        yield _to_document_spans(
            block,
            row_indices,
            starts[run_indices] - base,
            stops[run_indices] - base + length - 1,
            with_content=False,
        )

        is_split = (
            np.bincount(snippet_ids, block["is_split"].to_numpy(zero_copy_only=False))
            > 0
        )
        starts, stops = find_true_runs(is_first & np.repeat(is_split, sizes + 1))
        run_snippet_ids = np.searchsorted(offsets, starts, "right") - 1
        base = offsets[run_snippet_ids]
        yield _to_document_spans(
            block,
            first_row[run_snippet_ids],
            starts - base,
            stops - base + length - 1,
            with_content=True,
        )


def _to_document_spans(
    block: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    *,
    with_content: bool,
) -> pa.RecordBatch:
    """Convert snippet-relative spans to document-relative spans."""
    content = pa.nulls(len(row_indices), pa.binary())
    if with_content:
        snippets = block["content"].take(row_indices).to_pylist()
        content = pa.array(
            [
                snippet[start:stop]
                for snippet, start, stop in zip(snippets, starts, stops)
            ],
            pa.binary(),
        )
    snippet_starts = block["start"].to_numpy()[row_indices]
    bounds = {
        "start": (snippet_starts + starts).astype(np.int32),
        "stop": (snippet_starts + stops).astype(np.int32),
    }
    return pa.record_batch(
        {"doc": block["doc"].take(row_indices), **bounds, "content": content}
    )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by group into blocks that never split a group."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.append(
            np.flatnonzero(run_start_mask(rows["group"].to_numpy())), len(rows)
        )
        sizes = np.add.reduceat(byte_lengths(rows["content"]), bounds[:-1])
        *complete, pending = (
            rows[bounds[groups.start] : bounds[groups.stop]]
            for groups in slice_by_size(sizes, _BLOCK_BYTES)
        )
        yield from complete
    if pending is not None:
        yield pending
