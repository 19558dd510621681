import random

import pytest

from sparedock.llm import drop_near_duplicates, near_duplicates
from sparedock.llm.simhash import build_hamming_edges
from tests.builders import assert_same_rows, make_df
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    odd_rows,
    generate_text,
)

UINT64_MASK = (1 << 64) - 1


def flipped(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def compute_linked_components(spark, fingerprints, distance, segments, **options):
    signed_df = make_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        frozenset((a & UINT64_MASK, b & UINT64_MASK))
        for a, b in build_hamming_edges(
            signed_df, distance, segments, **options
        ).collect()
    ]
    distinct_edges = set(edges)
    return set(
        brute_force.components(
            fingerprints, lambda a, b: frozenset((a, b)) in distinct_edges
        )
    ), len(edges)


def brute_force_components(fingerprints, distance):
    return set(
        brute_force.components(
            fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
        )
    )


def test_fingerprints_and_components_match_brute_force_for_edge_cases_and_near_duplicates(
    spark,
):
    edited_texts = [
        generate_text(seed, 400) + f" ending {n}" * n
        for seed in range(5)
        for n in range(5)
    ]
    short_texts = [
        "one",
        "ONE",
        "one two three",
        "One\ttwo  three\n",
        "one two three four",
        "É",
        "é",
        "a a a a a b",
    ]
    rows = [*odd_rows(), *enumerate(edited_texts + short_texts, 100)]
    actual = [
        (doc_id, fingerprint & UINT64_MASK, component)
        for doc_id, fingerprint, component in near_duplicates(
            documents(spark, rows)
        ).collect()
    ]
    assert_same_rows(actual, brute_force.near_duplicates(rows))
    assert len({component for _, _, component in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (1, 3), (7, 4)])
def test_links_pairs_within_hamming_distance_regardless_of_bit_positions(
    spark, distance, segments
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(
            flipped(c, rng.sample(range(64), distance + n % 2))
            for n, c in enumerate(centres)
        ),
    }
    assert compute_linked_components(spark, fingerprints, distance, segments)[
        0
    ] == brute_force_components(fingerprints, distance)


def test_dense_cluster_is_split_and_yields_far_fewer_edges_than_pairs(spark, as_large):
    rng = random.Random(1)
    fingerprints = {
        flipped(UINT64_MASK // 7, rng.sample(range(0, 64, 4), rng.randint(0, 4)))
        for _ in range(2000)
    }
    fingerprints |= {flipped(0, rng.sample(range(22, 64), 4)) for _ in range(60)}
    components, edge_count = compute_linked_components(
        spark, fingerprints, 4, 3, cell_part=8
    )
    assert components == brute_force_components(fingerprints, 4)
    assert (
        edge_count
        <= 8 * len(fingerprints)
        < sum((a ^ b).bit_count() <= 4 for a in fingerprints for b in fingerprints) / 20
    )


def test_drop_near_duplicates_keeps_one_complete_row_per_component(spark):
    text = generate_text(1, 3000)
    rows = [(7, text), (2, text + " more"), (2, text + " more"), (None, text)]
    rows += [(None, "a"), (None, "b"), (4, " "), (3, None)]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(actual := deduplicated_df.collect())
    assert_same_rows(
        [row[:2] for row in actual],
        [(2, text + " more"), (None, "a"), (None, "b"), (3, None)],
    )
