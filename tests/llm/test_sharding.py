import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, octet_length

from sparedock.llm import assign_shards, content_key, write_shards
from tests.builders import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents, odd_rows

SIZED_DOCS_SCHEMA = "doc_id long, sort_by long, bytes long"


def shard_by_content(docs_df, num_shards):
    return assign_shards(
        docs_df,
        num_shards,
        key=content_key(),
        size=octet_length("text"),
        ties=["doc_id"],
    )


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert_same_rows(
        [(r.shard, r.slot) for r in rows],
        [(shard, n) for shard in counts for n in range(counts[shard])],
    )


def test_shards_are_balanced_by_bytes_despite_duplicate_skew(spark, configure):
    rows = [
        (n, "one hot text" * 5 if n % 3 == 0 else str(n) * (n % 29))
        for n in range(6000)
    ]
    sharded_rows = shard_by_content(documents(spark, rows), 5).collect()
    assert_contiguous_slots(sharded_rows)
    shard_sizes = [
        sum(len(row.text) for row in sharded_rows if row.shard == shard)
        for shard in range(5)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 5] * 5, rel=0.004)

    configure({"spark.sql.shuffle.partitions": "37"})
    assert_same_rows(
        shard_by_content(documents(spark, rows[::-1], partitions=1), 5), sharded_rows
    )


def test_zero_tolerance_gives_exact_order_and_boundaries(spark):
    keys = [
        None,
        -(2**63) + 5,
        *range(-10, 10),
        *(3**power for power in range(3, 40)),
        2**63 - 1,
    ]
    docs_df = documents(
        spark, [(n, key, 10) for n, key in enumerate(keys)], SIZED_DOCS_SCHEMA
    )
    sharded_df = assign_shards(
        docs_df, 4, key=col("sort_by"), size=col("bytes"), tolerance=0
    )
    assert_same_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        [(n, *divmod(n, 15)) for n in range(60)],
    )


def test_zero_tolerance_matches_global_sort_with_cumulative_sum(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.getrandbits(64) - 2**63, int(rng.paretovariate(1.2) * 50))
        for n in range(3000)
    ]
    sorted_rows = sorted(rows, key=lambda row: row[1])
    prefix_sums = list(accumulate((size for _, _, size in sorted_rows), initial=0))
    boundaries = [
        min(
            range(len(prefix_sums)),
            key=lambda i: abs(7 * prefix_sums[i] - shard * prefix_sums[-1]),
        )
        for shard in range(8)
    ]
    shards = (sorted_rows[start:stop] for start, stop in pairwise(boundaries))
    expected = [
        (row[0], shard, slot)
        for shard, shard_rows in enumerate(shards)
        for slot, row in enumerate(shard_rows)
    ]
    sharded_df = assign_shards(
        documents(spark, rows, SIZED_DOCS_SCHEMA),
        7,
        key=col("sort_by"),
        size=col("bytes"),
        tolerance=0,
    )
    assert_same_rows(sharded_df.select("doc_id", "shard", "slot"), expected)


@pytest.mark.parametrize("rows", [odd_rows, lambda: [(1, None), (2, "")]])
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    sharded_rows = shard_by_content(
        documents(spark, rows(), replaced=["shard", "slot"]), 16
    ).collect()
    assert_same_rows([row[:2] for row in sharded_rows], rows())
    assert_extra_columns_preserved(sharded_rows)
    assert_contiguous_slots(sharded_rows)
    assert all(0 <= row.shard < 16 for row in sharded_rows)


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    shard_by_content(documents(spark, [(n, str(n)) for n in range(50)]), 2).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "rows", [lambda: odd_rows() + [(n, str(n) * 2000) for n in range(10, 400)], list]
)
def test_manifest_covers_every_slot_of_written_shards(spark, tmp_path, rows):
    sharded_df = shard_by_content(documents(spark, rows()), 3)
    actual = []
    for entry in write_shards(sharded_df, str(tmp_path / "shards")).collect():
        file_rows = pq.read_table(
            entry.file, columns=["doc_id", "text"], partitioning=None
        ).to_pylist()
        assert len(file_rows) == entry.rows
        actual += [
            (*row.values(), entry.shard, slot)
            for slot, row in enumerate(file_rows, entry.first_slot)
        ]
    assert_same_rows(actual, sharded_df.select("doc_id", "text", "shard", "slot"))
