"""Small synthetic corpora for the tests."""

import random

from tests.builders import make_df

SCHEMA = "doc_id long, text string"

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMNS = (
    "doc id digest content hash head found place part sort_key rank plan bucket bucket_start count repeats wrapper "
    "wrapper_host prediction fingerprint component keep_id kept start stop base key size a.b"
).split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinrstläé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def odd_rows():
    """Return edge-case rows: nulls, empty and very long texts, duplicate texts and rows, and an id with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (None, generate_text("no id", 120)),
        (4, generate_text("twice", 120)),
        (4, generate_text("twice", 120)),
        (5, generate_text("one", 120)),
        (5, generate_text("other", 120)),
        (-6, generate_text("copied", 150)),
        (2**63 - 1, generate_text("copied", 150)),
        (None, generate_text("copied", 150)),
        (7, "漢字 😀 \x00 a b İß <|endoftext|>"),
        (8, generate_text("long", 180_000)),
    ]


def documents(spark, rows, schema=SCHEMA, partitions=3, replaced=()):
    """Build a multi-partition DataFrame, adding ``COLLIDING_COLUMNS`` and the ``replaced`` columns to be overwritten."""
    extra_columns = (f"'extra' AS `{name}`" for name in (*COLLIDING_COLUMNS, *replaced))
    return (
        make_df(spark, rows, schema)
        .coalesce(partitions)
        .selectExpr("*", *extra_columns)
    )


def assert_extra_columns_preserved(rows):
    assert all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)


def by_id(doc_id):
    """Return a sort key that orders ids ascending, with nulls last."""
    return doc_id is None, doc_id or 0
