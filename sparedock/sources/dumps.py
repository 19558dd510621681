"""Extract the data lines of plain-text SQL dumps, tagged with their COPY block. No SQL in a dump is executed.

Whether a line is data depends only on the preceding COPY headers and end-of-data markers. These few lines are
sorted to derive each block's range of line numbers, and the remaining lines are range-joined to the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparedock.functions.dump_format import END_OF_DATA_MARKER, is_copy_header
from sparedock.functions.sql import literal, map_lookup
from sparedock.operators.joins import with_join_hint
from sparedock.operators.ordering import aggregate
from sparedock.runtime.files import glob_escaped
from sparedock.runtime.scratch import materialize_with_metrics
from sparedock.runtime.sizing import collect_bounded
from sparedock.sources.listing import get_folder_name

# COPY headers vary only by table and column order, so few distinct ones are expected.
MAX_BLOCK_HEADERS = 10_000


class DumpRefused(RuntimeError):
    """Raised when a dump is incomplete or contains data that cannot be loaded into the tables."""


class DumpLines(NamedTuple):
    """The data lines of a dump and its distinct COPY headers.

    ``lines`` has ``file``, ``line_no``, ``line`` and ``opening``, the index of the block's header in ``openings``.
    """

    lines: DataFrame
    openings: list[str]


def read_dump(spark: SparkSession, paths: Sequence[str], work_dir: str) -> DumpLines:
    """Eagerly read dump files, or folders of them, into the scratch folder ``work_dir``.

    Uncompressed files are split across tasks. A ``.gz`` file is not splittable, but is decompressed only once.
    Raises DumpRefused if a file ends inside a block or if no files are found.
    """
    lines_df, line_count = _read_numbered_lines(spark, paths, work_dir)
    is_end = f"line = {literal(END_OF_DATA_MARKER)}"
    prior_end_count = f"count_if({is_end}) OVER (PARTITION BY file ORDER BY line_no) - int({is_end}) AS ended"
    markers_df = lines_df.where(f"{is_end} OR {is_copy_header('line')}").selectExpr(
        "*", prior_end_count
    )
    # Only the first COPY header after an end marker starts a block. Later ones in that block are data.
    block_aggs = (
        "min(line_no) AS start",
        "min_by(line, line_no) AS opening",
        f"max(IF({is_end}, line_no, NULL)) AS stop",
    )
    blocks_df, metrics = materialize_with_metrics(
        aggregate(markers_df, ["file", "ended"], *block_aggs).where(
            "NOT start <=> stop"
        ),
        "count(*) AS blocks",
        "min(IF(stop IS NULL, concat(file, ' ends within the block from line ', start), NULL)) AS cut_off",
        path=f"{work_dir}/blocks",
    )
    if metrics.get("cut_off"):
        raise DumpRefused(f"The dump is cut off: {metrics['cut_off']}.")
    header_rows = collect_bounded(
        blocks_df.select("opening").distinct(),
        MAX_BLOCK_HEADERS,
        "different COPY lines",
    )
    headers = sorted(row.opening for row in header_rows)

    # Use the average block size as the range join's bin size, so a block overlaps two bins on average.
    bin_size = line_count // max(metrics.get("blocks", 0), 1) + 1
    header_indexes = {line: i for i, line in enumerate(headers)}
    bin_expr = f"explode(sequence(start DIV {bin_size}, stop DIV {bin_size})) AS bin"
    binned_df = blocks_df.selectExpr(
        "file",
        bin_expr,
        "start",
        "stop",
        f"{map_lookup(header_indexes, 'opening', -1)} AS opening",
    )
    ranges_df = with_join_hint(binned_df, 3 * metrics.get("blocks", 0))
    joined_df = lines_df.selectExpr("*", f"line_no DIV {bin_size} AS bin").join(
        ranges_df, ["file", "bin"]
    )
    data_df = joined_df.where("line_no > start AND line_no < stop")
    return DumpLines(data_df.select("file", "line_no", "line", "opening"), headers)


def _read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], work_dir: str
) -> tuple[DataFrame, int]:
    """Return all lines, numbered per file, and the total line count. Only per-split counts are shuffled."""
    if hidden_paths := [
        path for path in paths if get_folder_name(path).startswith(("_", "."))
    ]:
        raise DumpRefused(
            f"Spark would pass over {hidden_paths[0]}, because its name starts with _ or a dot."
        )
    text_df = spark.read.text(list(map(glob_escaped, paths)))
    if not text_df.inputFiles():
        raise DumpRefused("There is no dump file.")
    split_cols = ("_metadata.file_path AS file", "_metadata.file_block_start AS split")
    sequenced_df = text_df.selectExpr(
        *split_cols, "monotonically_increasing_id() AS seq", "value"
    )
    lines_df, line_metrics = materialize_with_metrics(
        sequenced_df, "count(*) AS n", path=f"{work_dir}/lines"
    )
    split_counts_df = aggregate(
        lines_df, ["file", "split"], "min(seq) AS first", "count(*) AS lines"
    )
    offsets_df = split_counts_df.selectExpr(
        "*",
        "sum(lines) OVER (PARTITION BY file ORDER BY split) - lines - first + 1 AS shift",
    )
    offsets_df, split_metrics = materialize_with_metrics(
        offsets_df, "count(*) AS n", path=f"{work_dir}/splits"
    )
    joined_df = lines_df.join(
        with_join_hint(offsets_df, split_metrics.get("n", 0)), ["file", "split"]
    )
    return joined_df.selectExpr(
        "file", "seq + shift AS line_no", "value AS line"
    ), line_metrics.get("n", 0)
