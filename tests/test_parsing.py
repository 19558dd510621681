"""Example-based and property-based tests for record layouts and parsing."""

import csv
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparedock.catalog import (
    SPARES,
    Column,
    LineForm,
    Table,
    catalog_from_toml,
)
from sparedock.functions.numbers import to_number
from sparedock.functions.part_numbers import normalize_part_number, token
from sparedock.functions.sql import literal
from sparedock.functions.text import WHITESPACE, is_blank, to_tsv_line
from sparedock.operators.delimited import split_fields
from sparedock.operators.fixed_width import match_forms
from sparedock.operators.rows import to_text_rows, transform_rows
from sparedock.operators.slots import slots_as_text
from sparedock.sources.records import filter_records
from tests.brute_force import rules
from tests.builders import assert_same_rows, make_df, line, make_lines_df

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, texts):
    return [
        row[0]
        for row in make_df(spark, [(text,) for text in texts], "text string")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("table", "last_field", "reject"),
    [
        ("t210", ("kritnr", 2), "key_layout"),
        ("t210", ("kritnr", 3), None),
        ("t232", ("sortnr", 3), None),
        ("t232", ("sortnr", 4), "key_layout"),
        ("t211", ("sa", 3), "key_layout"),
    ],
)
def test_rejects_line_when_layout_is_too_narrow_or_wide_for_key(
    spark, table, last_field, reject
):
    form = LineForm.sequential(
        "custom", [("artnr", 22), ("dlnr", 4), last_field], exact=False
    )
    records_df = filter_records(
        make_lines_df(spark, {("7", f"{table[1:]}.0001"): ["x" * 40]})
    )
    assert (
        match_forms(records_df, SPARES.with_forms({table: form})).first().reject
        == reject
    )


def test_custom_catalog_supports_wide_tables(spark):
    column_names = [f"c{number}" for number in range(30)]
    catalog = catalog_from_toml(
        f"[t700]\ncolumns = {[f'{name} varchar(2)' for name in column_names]}\n"
        f"[t700.forms.only]\nlength = 60\nfields = {[f'{name} 2' for name in reversed(column_names)]}\n"
        "[t701]\ncolumns = ['order varchar(9)']\n[t701.forms.only]\nmin_length = 1\nfields = ['skip 1', 'order *']"
    )
    lines_df = make_lines_df(
        spark,
        {
            ("7", "700.0001"): ["".join(f"{n:2}" for n in range(30))],
            ("7", "701.0001"): ["xab"],
        },
    )
    text_df = transform_rows(
        lines_df, catalog, lambda df, tables: df.selectExpr(slots_as_text(tables))
    )
    assert_same_rows(text_df, [["\t".join(map(str, reversed(range(30))))], ["ab"]])


def test_last_character_of_short_description_is_parsed_as_flag(spark):
    prefix = "0000000420010007030"
    texts = [f"  {prefix}Brake disc0", f"{prefix}Brake disc0 ", f"{prefix}1", prefix]
    parsed_df = to_text_rows(
        make_lines_df(spark, {("7", "030.0001"): texts}), SPARES["t030"]
    )
    assert_same_rows(
        parsed_df.select("bez", "lflag"),
        [("Brake disc", "0"), ("Brake disc0", " "), (None, "1")],
    )


def test_blank_field_keeps_padding_in_trimmed_composite_key(spark):
    text = line("t203", artnr="AB1", dlnr="0007", khernr=123, refnr_raw="X-9", sort="")
    row = to_text_rows(
        make_lines_df(spark, {("7", "203.0001"): [text]}), SPARES["t203"]
    ).first()
    assert row.artnr_dlnr_khernr_refnr_sort == "AB10007000123X-9     "


def test_normalizes_and_tokenizes_part_numbers(spark):
    part_numbers = ["00A-1 2.b", "0-012", "-007", "000", "Äß1", None]
    assert evaluate_expression(spark, normalize_part_number("text"), part_numbers) == [
        "A12b",
        "012",
        "007",
        "",
        "1",
        None,
    ]
    assert evaluate_expression(spark, token("text"), part_numbers) == [
        "a12b",
        "012",
        "007",
        None,
        "1",
        None,
    ]


def test_to_number_casts_according_to_column_type(spark):
    prices = {
        " +2.535 ": "2.54",
        "-2.535": "-2.54",
        ".5": "0.5",
        "5.": "5",
        "9999999.994": "9999999.99",
    }
    invalid_prices = ["", ".", "1,5", "1e2", "\t1", "1\n", "١", "9999999.995"]
    converted = evaluate_expression(
        spark,
        to_number("text", Column.declared("price", "numeric(9,2)")),
        [*prices, *invalid_prices],
    )
    assert converted == [*map(Decimal, prices.values()), *[None] * len(invalid_prices)]
    sizes = evaluate_expression(
        spark,
        to_number("text", Column("size", "smallint")),
        ["-32768", "32768", "1.0", "0" * 40 + "7"],
    )
    assert sizes == [-32768, None, None, 7]


def test_is_blank_matches_only_unicode_whitespace(spark):
    assert len(WHITESPACE) == 29
    assert evaluate_expression(
        spark, is_blank("text"), ["", WHITESPACE, "\u200b", " x", None]
    ) == [True, True, False, False, None]


def test_tsv_line_distinguishes_null_from_literal_null_marker(spark):
    assert evaluate_expression(
        spark, to_tsv_line(["text", "''"]), [None, "\\N", "a\tb\r\n"]
    ) == ["\\N\t", "\\\\N\t", "a\\tb\\r\\n\t"]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${spark.app.name} {x} \0\n😀 --"
    assert evaluate_expression(spark, literal(text), ["any"]) == [text]


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "^", "§"])
@FEW_LARGE_EXAMPLES
@given(
    texts=st.lists(
        st.text('a "";|\t^§\\', min_size=1, max_size=12), min_size=60, max_size=60
    )
)
def test_split_fields_matches_python_csv_reader(spark, delimiter, texts):
    expected = [next(csv.reader([text], delimiter=delimiter)) for text in texts]
    assert (
        evaluate_expression(spark, split_fields("text", delimiter), texts) == expected
    )


def test_long_quoted_field_does_not_overflow_stack(spark):
    assert evaluate_expression(
        spark, split_fields("text"), ['"' + 'a""' * 100_000 + '";b']
    ) == [['a"' * 100_000, "b"]]


@FEW_LARGE_EXAMPLES
@given(
    texts=st.lists(
        st.text("A0   \t\xa0\u3000ä😀", min_size=70, max_size=72),
        min_size=10,
        max_size=10,
    )
)
def test_fixed_width_fields_are_sliced_by_character_offset(spark, texts):
    parsed_df = to_text_rows(
        make_lines_df(spark, {("7", "203.0001"): texts}), SPARES["t203"]
    )
    expected = filter(
        None, (rules.parse_fixed("t203", text) for text in texts if text.strip())
    )
    assert_same_rows(
        parsed_df.select(*SPARES["t203"].loaded_names),
        [record.values() for record in expected],
    )
