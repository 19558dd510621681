"""Tests that compare each query with its brute-force reference implementation and, if it has one, its SQL statement."""

import math
from collections import Counter
from functools import partial
from inspect import getmembers, isfunction

import pytest

from sparedock.queries import catalogue, jobs, loads
from sparedock.queries.sql import get_statements
from tests.brute_force import deliveries as expected_deliveries
from tests.brute_force import loads as expected_loads
from tests.brute_force import reports as expected_reports
from tests.brute_force.deliveries import grouped
from tests.brute_force.reports import article
from tests.brute_force.rules import token
from tests.builders import assert_same_rows


def get_public_functions(*modules):
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REFERENCE_IMPLEMENTATIONS = get_public_functions(
    expected_deliveries, expected_loads, expected_reports
)
SQL_STATEMENTS = get_statements()
APPROXIMATE_QUERIES = {
    "approx_supplier_cardinalities",
    "approx_linkage_quantiles",
    "frequent_reference_numbers",
}


@pytest.fixture(autouse=True)
def plan_size(request):
    if request.config.getoption("--as-large", False):
        request.getfixturevalue("as_large")


def test_interchange_groups_match_reference_when_graph_spans_multiple_tasks(
    spark, given, monkeypatch
):
    monkeypatch.setattr(
        catalogue,
        "interchangeable",
        partial(catalogue.interchangeable, edges_per_task=40),
    )
    assert_same_rows(
        catalogue.interchange_groups(spark, given.folder),
        REFERENCE_IMPLEMENTATIONS["interchange_groups"](given),
    )


def test_approx_cardinalities_are_within_tolerance(spark, data):
    rows = [record.row for record in data.rows("t400", valid=True)]
    rows_by_scope = {
        ("total", ""): rows,
        **grouped(rows, lambda row: ("supplier", row["dlnr"])),
    }
    estimates = catalogue.approx_supplier_cardinalities(spark, data.folder).collect()
    assert sorted((estimate.scope, estimate.dlnr) for estimate in estimates) == sorted(
        rows_by_scope
    )
    for scope, dlnr, row_count, article_count, vehicle_count in estimates:
        scope_rows = rows_by_scope[scope, dlnr]
        assert row_count == len(scope_rows)
        assert article_count == pytest.approx(
            len(set(map(article, scope_rows))), rel=0.03
        )
        assert vehicle_count == pytest.approx(
            len({row["vknzielnr"] for row in scope_rows if row["vknzielart"] == "002"}),
            rel=0.03,
        )


def test_approx_quantiles_are_within_rank_error(spark, data):
    counts = Counter((row["genartnr"], *article(row)) for row in data.stored["t400"])
    groups = grouped((key for key in counts if None not in key), lambda key: key[0])
    estimates = catalogue.approx_linkage_quantiles(spark, data.folder).collect()
    assert sorted(estimate.genartnr for estimate in estimates) == sorted(groups)
    for group, article_count, *quantiles, max_linkages in estimates:
        values = sorted(counts[key] for key in groups[group])
        assert (article_count, max_linkages) == (len(values), values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * article_count), 1)
            assert (
                value
                in values[
                    min_rank - 1 : math.ceil((probability + 0.005) * article_count)
                ]
            )


def test_finds_all_frequent_reference_numbers(spark, data):
    counts = Counter(
        filter(None, (token(record.text["refnr"]) for record in data.rows("t203")))
    )
    estimates = dict(catalogue.frequent_reference_numbers(spark, data.folder).collect())
    total = counts.total()
    assert {
        number for number, count in counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for number, estimate in estimates.items():
        assert counts[number] >= 0.0005 * total
        assert abs(estimate - counts[number]) <= 0.0005 * total
