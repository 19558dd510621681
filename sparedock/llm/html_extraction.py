"""Main text extraction from web pages, using wrappers induced from all pages of each host.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are shuffled, so even a
host with a third of all pages causes no skew. A second pass applies each host's wrapper.
Wrapper size grows with the number of distinct page structures on a host, not with the number of pages.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
)

from sparedock.llm.frames import repartition_if_small, text_or_empty, unique_column_name
from sparedock.llm.main_text import main_text, page_wrapper
from sparedock.llm.wrappers import Slot
from sparedock.runtime.scratch import materialize_with_metrics

# Wrappers are broadcast up to this total size. Above it, they are joined to the pages with a sort-merge join.
MAX_BROADCAST_BYTES = 32 << 20

# Partial wrappers are merged in two stages: first within groups of this many adjacent partitions, then across groups.
_FAN_IN = 1024

# A task flushes its wrappers once it has buffered this many.
_OPEN_WRAPPERS = 512


def induce_wrappers(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``host``, ``pages`` and the JSON ``wrapper`` for each host with at least two non-empty pages."""

    def induce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"].to_pylist(), batch["html"])
        )
        yield from _merge_wrappers(
            (host, partition_id, page_wrapper(html.as_py())) for host, html in rows
        )

    def combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"], batch["group"], batch["wrapper"])
        )
        yield from _merge_wrappers(
            (host.as_py(), group.as_py(), _deserialize_wrapper(wrapper.as_py()))
            for host, group, wrapper in rows
        )

    schema = "host string, source int, pages long, wrapper string"
    host_pages_df = pages.select(
        _extract_host(url_col).alias("host"), _sanitize_utf8(html_col).alias("html")
    ).where("host <> ''")
    wrappers = repartition_if_small(host_pages_df).mapInArrow(induce, schema)
    for group in (floor(col("source") / _FAN_IN), lit(0)):
        grouped_df = wrappers.withColumn("group", group).repartition("host", "group")
        wrappers = grouped_df.sortWithinPartitions(
            "host", "group", "source", "wrapper"
        ).mapInArrow(combine, schema)
    return wrappers.where("pages > 1").drop("source")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each page's main text: its blocks in document order, with entities decoded and whitespace collapsed.

    Nodes that are constant across a host's pages are treated as template. Of the variable slots, the article is
    kept; boilerplate such as menus, ads and comments is removed even if it varies. Wrappers are induced from
    ``pages`` unless precomputed ``wrappers`` are passed. Extraction falls back to a page's own markup if it has no
    host, is its host's only page, or all of its host's pages are duplicates. Null or empty HTML yields empty text,
    and malformed markup is parsed on a best-effort basis. All rows are preserved, so empty input returns no rows.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(_OPEN_WRAPPERS)(_deserialize_wrapper)
        texts = (
            main_text(html.as_py(), load_wrapper(wrapper.as_py()))
            for html, wrapper in zip(htmls, serialized_wrappers)
        )
        return pa.array(texts, pa.string())

    if wrappers is None:
        wrappers = induce_wrappers(pages, url_col=url_col, html_col=html_col)
    wrappers, metrics = materialize_with_metrics(
        wrappers, "sum(octet_length(host) + octet_length(wrapper)) AS bytes"
    )
    host_col = unique_column_name(pages, "wrapper_host")
    wrapper_col = unique_column_name(pages, "wrapper")
    lookup_df = wrappers.select(
        col("host").alias(host_col), col("wrapper").alias(wrapper_col)
    )
    # In the sort-merge join, adaptive query execution splits the skewed partition of a hot host.
    lookup_df = lookup_df.hint(
        "broadcast" if (metrics.get("bytes") or 0) <= broadcast_bytes else "merge"
    )
    joined_df = repartition_if_small(pages).join(
        lookup_df, _extract_host(url_col) == col(host_col), "left"
    )
    return joined_df.withColumn(
        text_col, extract(_sanitize_utf8(html_col), col(wrapper_col))
    ).drop(host_col, wrapper_col)


def _extract_host(url_col: str) -> Column:
    return lower(regexp_extract(text_or_empty(url_col), "://([^/?#]*)", 1))


def _sanitize_utf8(html_col: str) -> Column:
    return make_valid_utf8(text_or_empty(html_col))


def _deserialize_wrapper(wrapper: str | None) -> Slot | None:
    return Slot.of_json(json.loads(wrapper)) if wrapper else None


def _merge_wrappers(
    wrappers: Iterable[tuple[str, int, Slot]],
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host and source. If the input is sorted by that key, each key is emitted only once."""
    buffer: dict[tuple[str, int], Slot] = {}
    for host, source, wrapper in wrappers:
        if not wrapper.children:
            continue
        for slot in wrapper.walk():
            slot.nodes = ()
        if (host, source) in buffer:
            buffer[host, source].absorb(wrapper)
            continue
        if len(buffer) == _OPEN_WRAPPERS:
            yield _wrappers_to_batch(buffer)
            buffer = {}
        buffer[host, source] = wrapper
    yield _wrappers_to_batch(buffer)


def _wrappers_to_batch(wrappers: dict[tuple[str, int], Slot]) -> pa.RecordBatch:
    serialized_wrappers = [
        json.dumps(wrapper.as_json(), separators=(",", ":"))
        for wrapper in wrappers.values()
    ]
    return pa.record_batch(
        {
            "host": pa.array([host for host, _ in wrappers], pa.string()),
            "source": pa.array([source for _, source in wrappers], pa.int32()),
            "pages": pa.array(
                [wrapper.pages for wrapper in wrappers.values()], pa.int64()
            ),
            "wrapper": pa.array(serialized_wrappers, pa.string()),
        }
    )
