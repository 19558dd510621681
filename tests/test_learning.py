"""Tests for the ML models, evaluated on held-out data. All catalogues are synthetic."""

import random
from itertools import accumulate

import pytest

from sparedock import SPARES
from sparedock.learning.linkages import suggest_linkages
from sparedock.learning.product_groups import (
    ProductGroupModel,
    extract_article_features,
    label_articles,
)
from sparedock.runtime.scratch import materialize
from tests.builders import make_df, line, make_lines_df

LINKAGES_SCHEMA = (
    "dlnr string, artnr string, genartnr string, vknzielnr int, vknzielart string"
)
REFERENCES_SCHEMA = "dlnr string, artnr string, khernr string, refnr string"


def test_saved_model_predicts_groups_of_held_out_articles(spark, tmp_path):
    choice = random.Random(1).choice
    group_names = {1: "Bremsscheibe", 2: "Ölfilter", 3: "Zündkerze", 4: "Keilriemen"}
    files = {("42", f"{number}.0001"): [] for number in ("030", "200", "210", "211")}
    for number in range(400):
        group = choice([1, 1, 2, 3, 4])
        files["42", "200.0001"].append(
            line(
                "t200",
                artnr=f"A{number}",
                beznr=number,
                price=choice(["0", "-1", "9.99"]),
            )
        )
        files["42", "211.0001"].append(line("t211", artnr=f"A{number}", genartnr=group))
        files["42", "030.0001"].append(
            line(
                "t030",
                beznr=number,
                bez=f"{choice([group_names[group], ''])} {choice(['links', 'rechts'])}",
            )
        )
        files["42", "210.0001"].append(
            line(
                "t210", artnr=f"A{number}", kritnr=choice([group * 10, group * 10, 99])
            )
        )
    files["42", "200.0001"].append(line("t200", artnr="NOTHING KNOWN", beznr=999))
    lines_df = make_lines_df(spark, files)
    articles_df = materialize(label_articles(lines_df, SPARES))
    features_df = materialize(extract_article_features(lines_df, articles_df, SPARES))

    ProductGroupModel.train(
        articles_df.where("subset = 'train'"), features_df, str(tmp_path / "model")
    )
    predictions = (
        ProductGroupModel.load(spark, str(tmp_path / "model"))
        .predict(articles_df, features_df)
        .collect()
    )

    is_correct = [
        row.predicted == row.label for row in predictions if row.subset == "test"
    ]
    assert len(is_correct) == 80 and sum(is_correct) / len(is_correct) > 0.8
    assert [row.predicted for row in predictions if row.subset == "unlabelled"] == [
        "00001"
    ]


@pytest.mark.parametrize("broadcast", [0, 60 * 20, 10_000])
def test_model_distinguishes_groups_with_widely_shared_features(
    spark, tmp_path, broadcast
):
    """Each of the 1,200 groups is a unique combination of one of 60 colours and one of 20 shapes."""
    columns = (
        "'1' AS dlnr",
        "CAST(id AS string) AS artnr",
        "CAST(id % 1200 AS string) AS label",
    )
    articles_df = spark.range(2400).selectExpr(*columns)
    features_expr = "array(concat('colour', label % 60), concat('shape', CAST(label AS int) DIV 60))"
    features_df = articles_df.selectExpr(
        "dlnr", "artnr", f"explode({features_expr}) AS feature"
    )
    model = ProductGroupModel.train(articles_df, features_df, str(tmp_path / "model"))
    assert (
        model.predict(articles_df, features_df, broadcast)
        .where("predicted = label")
        .count()
        == 2400
    )


def test_finds_peers_sharing_one_of_many_reference_numbers(spark):
    """The held-out vehicle gets one vote from the shared reference number and eight from the other shared vehicles."""
    articles = [
        (part, supplier, f"P{part}") for part in range(40) for supplier in range(1, 5)
    ]
    vehicles = (
        (supplier, artnr, part * 100 + n * 5)
        for part, supplier, artnr in articles
        for n in range(9)
    )
    linkages = [
        (str(supplier), artnr, "G", vehicle + offset)
        for supplier, artnr, vehicle in vehicles
        for offset in (0, supplier)
    ]
    held_out = {("1", f"P{part}", "G", part * 100 + 10) for part in range(40)}
    references = [
        (str(supplier), artnr, "1", f"{artnr}x{supplier * (n > 0)}x{n}")
        for _, supplier, artnr in articles
        for n in range(40)
    ]
    suggestions_df = suggest_linkages(
        make_df(
            spark,
            [(*link, "002") for link in linkages if link not in held_out],
            LINKAGES_SCHEMA,
        ),
        make_df(spark, references, REFERENCES_SCHEMA),
    )
    votes = {
        row[:4]: (row.number_votes, row.vehicle_votes)
        for row in suggestions_df.collect()
    }
    assert votes == dict.fromkeys(held_out, (1, 8))


def test_one_shared_reference_number_suffices_without_shared_vehicles(spark):
    articles = [
        (part, supplier, f"P{part}") for part in range(40) for supplier in range(1, 5)
    ]
    linkages = [
        (str(supplier), artnr, "G", part * 100 + offset)
        for part, supplier, artnr in articles
        for offset in (0, supplier)
    ]
    held_out = {("1", f"P{part}", "G", part * 100) for part in range(5)}
    references = [
        (str(supplier), artnr, "1", f"{artnr}x{supplier * (n > 0)}x{n}")
        for _, supplier, artnr in articles
        for n in range(40)
    ]
    suggestions_df = suggest_linkages(
        make_df(
            spark,
            [(*link, "002") for link in linkages if link not in held_out],
            LINKAGES_SCHEMA,
        ),
        make_df(spark, references, REFERENCES_SCHEMA),
    )
    votes = {
        row[:4]: (row.number_votes, row.vehicle_votes)
        for row in suggestions_df.collect()
    }
    assert votes == dict.fromkeys(held_out, (1, 0))


def test_co_occurring_vehicles_vote_despite_non_adjacent_ids(spark):
    linkages = [
        ("1", f"A{n}", "G", vehicle)
        for n in range(20)
        for vehicle in (100, 101, 200 + n, 900, 901)
    ]
    linkages += [
        ("1", f"B{n}", "G", vehicle)
        for n in range(20)
        for vehicle in (110, 300 + n, 910)
    ]
    held_out = {("1", "A0", "G", 900), ("1", "A0", "G", 901)}
    linkages_df = make_df(
        spark,
        [(*link, "002") for link in linkages if link not in held_out],
        LINKAGES_SCHEMA,
    )
    suggestions = suggest_linkages(
        linkages_df, make_df(spark, [], REFERENCES_SCHEMA)
    ).collect()
    assert {
        row[:4]: (row.vehicle_votes, row.peers) for row in suggestions
    } == dict.fromkeys(held_out, (2, 19))


def test_suggestions_are_invariant_to_vehicle_numbering(spark):
    rng = random.Random(3)
    vehicles_by_part = [rng.sample(range(300), 8) for _ in range(30)]
    linkages = [
        (str(supplier), f"P{part}", "G", v)
        for part, vehicles in enumerate(vehicles_by_part)
        for supplier in range(6)
        for v in vehicles
    ]
    sampled_linkages = rng.sample(linkages, len(linkages) * 9 // 10)

    def get_suggestions(vehicle_ids):
        linkages_df = make_df(
            spark,
            [(*link[:3], vehicle_ids[link[3]], "002") for link in sampled_linkages],
            LINKAGES_SCHEMA,
        )
        rows = suggest_linkages(
            linkages_df, make_df(spark, [], REFERENCES_SCHEMA)
        ).collect()
        return sorted(
            (*row[:3], vehicle_ids.index(row.vknzielnr), *row[4:]) for row in rows
        )

    baseline = get_suggestions(range(300))
    assert baseline and baseline == get_suggestions(rng.sample(range(300), 300))


def test_suggests_held_out_linkages(spark):
    rng = random.Random(2)
    articles = [
        (part, f"000{supplier}", f"P{part}-{supplier}")
        for part in range(40)
        for supplier in range(6)
    ]
    linkages = [
        (dlnr, artnr, "00001", part * 10 + n)
        for part, dlnr, artnr in articles
        for n in range(10)
    ]
    held_out = set(rng.sample(linkages, len(linkages) // 10))
    rows = [(*link, "002") for link in linkages if link not in held_out] + [
        (None, "X", "00001", 1, "002")
    ]
    references = [
        (dlnr, artnr, "000001", refnr)
        for part, dlnr, artnr in articles
        for refnr in (f"0{part}.x", "EVERYONE", None)
    ]

    suggestions_df = suggest_linkages(
        make_df(spark, rows * 2, LINKAGES_SCHEMA),
        make_df(spark, references, REFERENCES_SCHEMA),
    )
    suggested = {row[:4] for row in suggestions_df.collect()}
    assert suggested <= held_out
    assert len(suggested) > 0.9 * len(held_out)
