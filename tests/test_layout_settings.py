"""Tests for the three layout sheet and description options, in a load and in the pre-load comparison."""

import pytest

from sparedock import SPARES
from sparedock.catalog import LineForm
from sparedock.operators.layout_comparison import compare_layouts
from tests.builders import assert_same_rows, line, make_lines_df

LONG_DESCRIPTION_LINE = (
    "R" * 22 + "0042" + "030" + "000000007" + "001" + "Brake disc".ljust(60) + "0"
)


def test_compare_layouts_counts_parsed_rejected_and_changed_rows_without_a_join(
    spark, plan
):
    def make_vehicle_catalog(*field_widths):
        return SPARES.only("t120").with_forms(
            {"t120": LineForm.sequential("tried", field_widths, exact=False)}
        )

    records = [
        line("t120", name="Van"),
        line("t120", typenr="x"),
        line("t120", name="Cut")[:20],
        " ",
    ]
    catalogs_by_setting = {
        "now": SPARES.only("t120"),
        "same": make_vehicle_catalog(("typenr", 7), ("name", 20), ("lflag", 1)),
        "shifted": make_vehicle_catalog(("typenr", 8), ("name", 12)),
    }
    comparison_df = compare_layouts(
        make_lines_df(spark, {("7", "120.0001"): records, ("7", "999.0001"): ["x"]}),
        catalogs_by_setting,
    )
    expected_counts = {"now": (2, 1, 0), "same": (2, 1, 0), "shifted": (3, 3, 3)}
    assert (
        "Join" not in plan(comparison_df) and plan(comparison_df).count("Exchange") == 1
    )
    assert_same_rows(
        comparison_df,
        [
            ("7", "t120", setting, 3, *counts)
            for setting, counts in expected_counts.items()
        ],
    )
