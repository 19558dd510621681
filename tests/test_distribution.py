"""Tests that distributed algorithms return the same results regardless of partitioning."""

import random
from itertools import accumulate

import pytest

from sparedock.operators.estimates import (
    find_frequent_tokens,
    estimate_linkage_cardinalities,
)
from sparedock.operators.fitment import find_similar_fitments
from sparedock.operators.graphs import connected_components, resolve_paths
from sparedock.operators.ordering import number_lines, total_before, with_previous_value
from sparedock.runtime.sizing import collect_bounded
from tests.brute_force.deliveries import grouped
from tests.builders import assert_same_rows, make_df


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_carry_across_range_partitions(spark):
    rows = [("hot", n, n % 5) for n in range(500)] + [("cold", n, 2) for n in range(3)]
    totals_df = total_before(
        make_df(spark, rows[::-1], "name string, place int, weight int"),
        ["name"],
        ["place"],
        "weight",
    )
    groups = grouped(rows, lambda row: row[0]).values()
    assert_same_rows(
        totals_df,
        [
            (*row, total)
            for group in groups
            for row, total in zip(group, accumulate([0] + [r[2] for r in group]))
        ],
    )


def test_lines_are_numbered_across_blocks_and_files(spark):
    rows = [("t", file, line_no) for file in "ab" for line_no in range(-20, 200, 3)]
    lines_df = make_df(spark, rows[::-1], "name string, file string, line_no bigint")
    numbered_df = number_lines(lines_df, ["name"], ["file"], ["file"], block_size=10)
    assert_same_rows(
        numbered_df, [(*row, position) for position, row in enumerate(rows, 1)]
    )


def test_previous_values_carry_across_empty_blocks(spark):
    counters = [1, 2, 9, 10, 57, 58, 1000]
    df = make_df(
        spark,
        [("k", n, -n) for n in counters] + [("other", 30, 5)],
        "name string, counter int, value int",
    )
    expected = [
        ("k", n, -n, previous and -previous)
        for n, previous in zip(counters, [None, *counters])
    ]
    assert_same_rows(
        with_previous_value(df, "name", "counter", "value", block_size=10),
        [*expected, ("other", 30, 5, None)],
    )


@pytest.mark.parametrize("length", [3, 4, 16])
def test_chains_ending_on_iteration_boundary_are_not_flagged_as_cycles(spark, length):
    chain_edges = [(n + 1, n) for n in range(length)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -2)]
    paths_df = resolve_paths(
        make_df(spark, chain_edges + cycle_edges, "node int, successor int"), []
    )
    assert_same_rows(
        paths_df,
        [(*edge, 0, edge[0], False) for edge in chain_edges]
        + [(*edge, None, None, True) for edge in cycle_edges],
    )


def test_finds_connected_components_when_graph_spans_multiple_tasks(spark):
    nodes = [f"p{n}" for n in range(300)]
    random.Random(1).shuffle(nodes)
    path_edges = list(zip(nodes, nodes[1:]))
    star_edges = [("hub", f"s{n}") for n in range(200)]
    pairs = [(f"a{n}", f"b{n}") for n in range(30)]
    edges_df = make_df(
        spark,
        [*path_edges, *star_edges, *star_edges, *pairs, ("self", "self")],
        "a string, b string",
    )
    components = grouped(
        connected_components(edges_df, edges_per_task=80).collect(),
        lambda row: row.component,
    )
    actual = sorted(sorted(row.node for row in rows) for rows in components.values())
    assert actual == sorted(
        [
            sorted(nodes),
            sorted(["hub", *(leaf for _, leaf in star_edges)]),
            *map(list, pairs),
        ]
    )


def test_similarity_is_exact_for_very_large_fitments(spark):
    spans_sql = "VALUES ('1', 0, 50000), ('2', 10000, 50000), ('3', 10001, 50000) AS spans(dlnr, low, high)"
    linkages_df = spark.sql(
        "SELECT dlnr, 'A' AS artnr, 'G' AS genartnr, '002' AS vknzielart, "
        f"explode(sequence(low, high - 1)) AS vknzielnr FROM {spans_sql}"
    )
    pairs_df = find_similar_fitments(linkages_df).select(
        "dlnr_a", "dlnr_b", "similarity"
    )
    assert_same_rows(pairs_df, [("1", "2", 0.8), ("2", "3", 39999 / 40000)])


def test_sketches_stay_within_error_bounds_when_capacity_is_exceeded(spark):
    token_sql = "CASE WHEN id % 1000 = 0 THEN 'at' WHEN id % 2100 = 1 THEN 'below' WHEN id % 3 = 0 THEN 'hot' END"
    df = spark.range(600_000, numPartitions=4).selectExpr(
        "id", f"coalesce({token_sql}, concat('n', id)) AS refnr"
    )
    frequent_tokens = dict(find_frequent_tokens(df, "refnr").collect())
    assert frequent_tokens == {
        "at": pytest.approx(600, abs=300),
        "hot": pytest.approx(199_800, abs=300),
    }

    linkages_df = df.selectExpr(
        "CAST(id % 2 AS string) AS dlnr",
        "id DIV 4 AS artnr",
        "'002' AS vknzielart",
        "id DIV 2 AS vknzielnr",
    )
    total_row = (
        estimate_linkage_cardinalities(linkages_df).where("scope = 'total'").first()
    )
    assert total_row[2:] == (
        600_000,
        pytest.approx(300_000, rel=0.03),
        pytest.approx(300_000, rel=0.03),
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")
