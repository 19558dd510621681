"""Find articles that fit nearly the same vehicles, using an exact set-similarity join instead of comparing all pairs.

The join uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). With vehicles ordered by ascending
frequency, two sets that meet the similarity threshold must share a vehicle in their prefixes, so only
the prefixes are joined. Very common vehicles sort last and generate no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.functions.sql import literal
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.operators.ordering import aggregate, first_per_key
from sparedock.runtime.scratch import materialize

# The linkage target type for vehicles.
VEHICLE_LINKAGE = "002"
IS_VEHICLE = f"vknzielart = {literal(VEHICLE_LINKAGE)}"

OFFER_KEY = ("genartnr", "dlnr", "artnr")

# Each set is split into arrays covering 2 ** 12 vehicle numbers each, which bounds the row size.
_RANGE_BITS = 12

# The prefix cutoff is an approximate quantile. The margin is ten times its error and can only lengthen the prefix.
_QUANTILE_ACCURACY = 10_000
_QUANTILE_MARGIN = 10 / _QUANTILE_ACCURACY


def distinct_vehicle_links(linkages: DataFrame) -> DataFrame:
    """Return the distinct ``vehicle`` numbers for each article and product group."""
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in (*OFFER_KEY, "vknzielnr")
    )
    return (
        linkages.where(f"{IS_VEHICLE} AND {keys_not_null}")
        .selectExpr(*OFFER_KEY, "vknzielnr AS vehicle")
        .distinct()
    )


def find_similar_fitments(
    linkages: DataFrame, min_similarity: float = 0.8, min_vehicles: int = 5
) -> DataFrame:
    """Return all cross-supplier article pairs within a product group whose vehicle sets meet ``min_similarity``.

    Similarity is the Jaccard index: the size of the intersection divided by the size of the union.
    """
    ranges = materialize(_rank_vehicles_by_frequency(distinct_vehicle_links(linkages)))
    set_summaries = materialize(
        _summarize_vehicle_sets(ranges, min_similarity).where(f"size >= {min_vehicles}")
    )

    # Deduplicate by fingerprint so that a supplier's articles with identical sets are compared only once.
    representatives = first_per_key(set_summaries, ["fitment"], ["artnr"])
    prefix_expr = (
        "filter(ranked, member -> member.rarity <= prefix_end).vehicle AS prefix"
    )
    columns = (
        "genartnr",
        "dlnr",
        "fitment",
        "size",
        "range",
        "ranked.vehicle AS vehicles",
        prefix_expr,
    )
    distinct_ranges = materialize(
        size_aware_join(ranges, representatives, OFFER_KEY).selectExpr(*columns)
    )

    pairs = _verify_candidates(
        _candidates(distinct_ranges, min_similarity), distinct_ranges, min_similarity
    )
    for side in "ab":
        articles = set_summaries.selectExpr(
            "genartnr",
            *(f"{name} AS {name}_{side}" for name in ("fitment", "dlnr", "artnr")),
        )
        pairs = skew_safe_join(articles, pairs.drop("genartnr"), [f"fitment_{side}"])
    return pairs.selectExpr(
        "genartnr", "dlnr_a", "artnr_a", "dlnr_b", "artnr_b", "similarity"
    )


def _rank_vehicles_by_frequency(links: DataFrame) -> DataFrame:
    """Collect each set's vehicles by range, with ``rarity`` as their product group frequency plus a tie-breaker."""
    vehicle_key = ["genartnr", "vehicle"]
    frequencies = aggregate(
        links,
        vehicle_key,
        "count(*) + pmod(hash(vehicle), 1048576) / 1048576 AS rarity",
    )
    ranked = skew_safe_join(links, frequencies, vehicle_key).selectExpr(
        "*", f"shiftright(vehicle, {_RANGE_BITS}) AS range"
    )
    # Repartition first, because partial aggregation with collect_list does not reduce the shuffle size.
    repartitioned = ranked.repartition(*OFFER_KEY, "range")
    return aggregate(
        repartitioned,
        [*OFFER_KEY, "range"],
        "collect_list(struct(rarity, vehicle)) AS ranked",
    )


def _summarize_vehicle_sets(ranges: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each set's ``size``, 128-bit fingerprint (``fitment``) and rarity cutoff (``prefix_end``)."""
    hash_exprs = (
        f"xxhash64(genartnr, dlnr, count(*), bit_xor(xxhash64({seed}, vehicle))) AS h{seed}"
        for seed in (1, 2)
    )
    prefix_fraction = min(1.0, 1 - min_similarity + _QUANTILE_MARGIN)
    return aggregate(
        ranges.selectExpr(*OFFER_KEY, "inline(ranked)"),
        OFFER_KEY,
        f"struct({', '.join(hash_exprs)}) AS fitment",
        "count(*) AS size",
        f"percentile_approx(rarity, {prefix_fraction}D, {_QUANTILE_ACCURACY}) AS prefix_end",
    )


def _candidates(ranges: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate pairs of similarly sized sets that share a prefix vehicle.

    The other supplier is part of the join key, so a supplier's many similar articles are never paired with each other.
    """
    join_key = ["genartnr", "vehicle"]
    prefixes = ranges.selectExpr(
        "genartnr", "explode(prefix) AS vehicle", "dlnr", "fitment", "size"
    )
    suppliers = prefixes.selectExpr(*join_key, "dlnr AS rival").distinct()
    left = skew_safe_join(prefixes, suppliers, join_key).where("dlnr < rival")
    pairs = skew_safe_join(
        left.selectExpr(*join_key, "rival", "fitment AS fitment_a", "size AS size_a"),
        prefixes.selectExpr(
            *join_key, "dlnr AS rival", "fitment AS fitment_b", "size AS size_b"
        ),
        [*join_key, "rival"],
    )
    similar_size_pairs = pairs.where(
        f"least(size_a, size_b) >= {min_similarity} * greatest(size_a, size_b)"
    )
    return similar_size_pairs.selectExpr(
        "fitment_a", "fitment_b", "size_a + size_b AS sizes"
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, ranges: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the candidate pairs that meet ``min_similarity``, summing their intersection sizes across ranges."""
    ranges_a, ranges_b = (
        ranges.selectExpr(f"fitment AS fitment_{side}", "range", f"vehicles AS {side}")
        for side in "ab"
    )
    joined = skew_safe_join(
        skew_safe_join(candidates, ranges_a, ["fitment_a"]),
        ranges_b,
        ["fitment_b", "range"],
    )
    overlaps = aggregate(
        joined,
        ["fitment_a", "fitment_b", "sizes"],
        "sum(size(array_intersect(a, b))) AS shared",
    )
    return overlaps.where(f"shared >= {min_similarity} * (sizes - shared)").selectExpr(
        "fitment_a", "fitment_b", "shared / (sizes - shared) AS similarity"
    )
