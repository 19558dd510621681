"""Suggest vehicle linkages that are likely missing from a supplier's data.

Within its product group, an article belongs to one *cohort* per manufacturer number it references and one per
vehicle it fits. A cohort votes for all other vehicles linked to its members, regardless of vehicle numbering.

Vote confidence is calibrated from counts alone: for each vote strength, it is the fraction of cases in which
the linkage exists. Only confident votes are joined back to a cohort's members, so even a very large cohort
never needs a self-join of its members. An article's own linkages are excluded from its evidence.

Vehicles with the same set of articles form a *family*, and articles with the same set of vehicles share a
*fitment*. Each is deduplicated to one weighted representative, which does not affect the results. The cost is
quadratic in the number of families per fitment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.operators.fitment import OFFER_KEY, distinct_vehicle_links
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.operators.ordering import aggregate, first_per_key
from sparedock.operators.search import ARTICLE_KEY, with_token
from sparedock.runtime.scratch import materialize

_COHORT_COLUMNS = ("genartnr", "kind", "anchor")
_NUMBER, _VEHICLE = range(2)

# The target of a vote: a family's representative vehicle and the number of vehicles in the family.
_TARGET_COLUMNS = ("vehicle", "vehicles")

# Smoothing pseudo-count: the number of extra negative cases assumed when estimating a confidence.
_CONFIDENCE_SMOOTHING = 2

# Buckets for an article's combined evidence for a vehicle. There are at most 4 * 3 * 11 combinations.
_EVIDENCE_BUCKETS = {
    "by_number": "least(number_votes, 3)",
    "by_vehicle": "least(vehicle_votes, 2)",
    "best": "floor(trust * 10)",
}


def suggest_linkages(
    linkages: DataFrame, references: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return likely missing linkages with their ``confidence`` and supporting evidence.

    ``number_votes`` and ``vehicle_votes`` count the article's cohorts of each kind with a confident vote for
    the vehicle. ``peers`` is the maximum number of articles that fit the vehicle in any one of those cohorts.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError("The least confidence must be above 0 and at most 1.")
    all_links = materialize(distinct_vehicle_links(linkages))
    vehicle_key = ["genartnr", "vehicle"]
    vehicles = materialize(
        aggregate(
            all_links,
            vehicle_key,
            f"{_fingerprint(*ARTICLE_KEY)} AS family",
            "count(*) AS members",
        )
    )
    families = first_per_key(vehicles, ["family"], ["vehicle"], "count(*) AS vehicles")
    links = materialize(skew_safe_join(all_links, families.drop("family"), vehicle_key))
    offers = materialize(
        aggregate(links, OFFER_KEY, f"{_fingerprint('vehicle')} AS fitment")
    )
    representative_offers = first_per_key(
        offers, ["fitment"], ARTICLE_KEY, "count(*) AS articles"
    )
    fitments = materialize(
        size_aware_join(links, representative_offers, OFFER_KEY).drop(*ARTICLE_KEY)
    )
    number_cohorts = materialize(_build_number_cohorts(offers, references))
    votes = _get_confident_votes(
        _count_number_votes(links, number_cohorts).unionByName(
            _count_vehicle_votes(fitments)
        ),
        min_confidence,
    )
    evidence = materialize(
        _aggregate_evidence(
            links, offers, number_cohorts, _build_vehicle_cohorts(fitments), votes
        )
    )

    # Agreeing votes are stronger evidence than any single vote, so calibrate the combined evidence the same way.
    bucketed = evidence.selectExpr(
        "*",
        *(
            f"{bucket_expr} AS {name}"
            for name, bucket_expr in _EVIDENCE_BUCKETS.items()
        ),
    )
    confidence_expr = f"sum(IF(linked, vehicles, 0)) / (sum(vehicles) + {_CONFIDENCE_SMOOTHING}) AS confidence"
    confident_buckets = (
        aggregate(bucketed, list(_EVIDENCE_BUCKETS), confidence_expr)
        .where(f"confidence >= {min_confidence}")
        .hint("broadcast")
    )
    missing_links = bucketed.where("NOT linked").join(
        confident_buckets, list(_EVIDENCE_BUCKETS)
    )
    family_members = skew_safe_join(
        vehicles.selectExpr("family", "vehicle AS vknzielnr"), families, ["family"]
    )
    return skew_safe_join(
        missing_links, family_members.select(*vehicle_key, "vknzielnr"), vehicle_key
    ).select(
        *ARTICLE_KEY,
        "genartnr",
        "vknzielnr",
        "confidence",
        "number_votes",
        "vehicle_votes",
        "peers",
    )


def _fingerprint(*columns: str) -> str:
    """Build an aggregate expression for a 128-bit hash of a set of distinct rows within a product group."""
    column_list = ", ".join(columns)
    hashes = (
        f"xxhash64(genartnr, count(*), bit_xor(xxhash64({seed}, {column_list}))) AS h{seed}"
        for seed in (1, 2)
    )
    return f"struct({', '.join(hashes)})"


def _build_number_cohorts(offers: DataFrame, references: DataFrame) -> DataFrame:
    """Assign each linked article to one cohort per manufacturer number it references."""
    tokens = with_token(references, "refnr", *ARTICLE_KEY, "khernr")
    reference_hashes = tokens.selectExpr(
        *ARTICLE_KEY, "xxhash64(khernr, token) AS anchor"
    ).distinct()
    return size_aware_join(
        reference_hashes,
        offers.selectExpr(*OFFER_KEY, f"{_NUMBER} AS kind"),
        ARTICLE_KEY,
    )


def _build_vehicle_cohorts(fitments: DataFrame) -> DataFrame:
    """Assign each fitment to its vehicle cohorts. A family's cohorts share one row, and ``alike`` holds their count."""
    cohort_exprs = (
        "genartnr",
        f"{_VEHICLE} AS kind",
        "CAST(vehicle AS bigint) AS anchor",
    )
    return fitments.where("members > 1").selectExpr(
        "fitment", *cohort_exprs, "members", "vehicles AS alike"
    )


def _count_number_votes(links: DataFrame, number_cohorts: DataFrame) -> DataFrame:
    """Compute ``support`` per number and vehicle: the count of articles that reference the number and fit the vehicle."""
    cohort_sizes = aggregate(
        number_cohorts, _COHORT_COLUMNS, "count(*) AS members"
    ).where("members > 1")
    support_counts = aggregate(
        skew_safe_join(links, number_cohorts, OFFER_KEY),
        [*_COHORT_COLUMNS, *_TARGET_COLUMNS],
        "count(*) AS support",
    )
    return skew_safe_join(support_counts, cohort_sizes, _COHORT_COLUMNS).selectExpr(
        "*", "1L AS cohorts"
    )


def _count_vehicle_votes(fitments: DataFrame) -> DataFrame:
    """Compute ``support`` and the number of voting ``cohorts`` per co-occurring vehicle pair, excluding self-votes."""
    pairs = skew_safe_join(
        _build_vehicle_cohorts(fitments),
        fitments.select("fitment", *_TARGET_COLUMNS, "articles"),
        ["fitment"],
    )
    votes = pairs.selectExpr(
        "*", "alike - IF(anchor = vehicle, 1, 0) AS cohorts"
    ).where("cohorts > 0")
    return aggregate(
        votes,
        [*_COHORT_COLUMNS, *_TARGET_COLUMNS, "members", "cohorts"],
        "sum(articles) AS support",
    )


def _encode_vote_strength(support: str) -> str:
    """Encode a vote's kind, support ratio among the other members (in tenths) and log-scaled support as one integer."""
    return f"kind * 1000 + ceil(10 * ({support}) / (members - 1)) * 10 + least(ceil(log2({support} + 1)), 5)"


def _get_confident_votes(votes: DataFrame, min_confidence: float) -> DataFrame:
    """Return the votes that meet ``min_confidence``, with their confidence in ``if_linked`` and ``if_absent``.

    The two differ because a member that already has the linkage is excluded from the support count.
    """
    strength_exprs = (
        f"IF(support > 1, {_encode_vote_strength('support - 1')}, NULL) AS inside",
        f"{_encode_vote_strength('support')} AS outside",
    )
    votes = materialize(votes.selectExpr("*", *strength_exprs))
    unpivot_expr = "stack(2, inside, support, support, outside, 0L, members - support) AS (strength, hits, n)"
    observations = votes.selectExpr(unpivot_expr, "cohorts * vehicles AS weight").where(
        "strength IS NOT NULL"
    )
    calibration = aggregate(
        observations,
        ["strength"],
        f"sum(weight * hits) / (sum(weight * n) + {_CONFIDENCE_SMOOTHING}) AS trust",
    )
    # Safe to collect: there are at most a few hundred distinct strengths.
    confident_strengths = calibration.where(f"trust >= {min_confidence}").collect()
    confidence_map = f"CAST(map({', '.join(f'{strength}, {confidence}D' for strength, confidence in confident_strengths)}) AS map<bigint, double>)"
    confidence_exprs = (
        f"{confidence_map}[inside] AS if_linked",
        f"{confidence_map}[outside] AS if_absent",
    )
    return votes.selectExpr(
        *_COHORT_COLUMNS, *_TARGET_COLUMNS, "cohorts", "support", *confidence_exprs
    ).where("if_linked > 0 OR if_absent > 0")


def _aggregate_evidence(
    links: DataFrame,
    offers: DataFrame,
    number_cohorts: DataFrame,
    vehicle_cohorts: DataFrame,
    votes: DataFrame,
) -> DataFrame:
    """Aggregate the confident votes per article and vehicle, and flag the pairs that are already ``linked``."""

    # Whether the article itself contributes to the support is only known after a later join, so aggregate both cases.
    def aggregate_votes(members: DataFrame, *member_key: str) -> DataFrame:
        agg_exprs = (
            f"struct(sum(IF({confidence_col} IS NULL, 0, cohorts)) AS votes, max({confidence_col}) AS trust, "
            f"max(IF({confidence_col} IS NULL, NULL, support - {self_support})) AS peers) AS {confidence_col}"
            for self_support, confidence_col in enumerate(("if_absent", "if_linked"))
        )
        return aggregate(
            skew_safe_join(members, votes, _COHORT_COLUMNS),
            [*member_key, "kind", *_TARGET_COLUMNS],
            *agg_exprs,
        )

    link_key = [*OFFER_KEY, "vehicle"]
    vehicle_evidence = skew_safe_join(
        offers, aggregate_votes(vehicle_cohorts, "fitment"), ["fitment"]
    ).drop("fitment")
    evidence_by_kind = aggregate_votes(number_cohorts, *OFFER_KEY).unionByName(
        vehicle_evidence
    )
    resolved_evidence = size_aware_join(
        evidence_by_kind, links.selectExpr(*link_key, "true AS found"), link_key, "left"
    ).selectExpr(
        *OFFER_KEY,
        *_TARGET_COLUMNS,
        "kind",
        "found IS NOT NULL AS linked",
        "IF(linked, if_linked, if_absent) AS evidence",
    )
    return aggregate(
        resolved_evidence.where("evidence.trust IS NOT NULL"),
        [*OFFER_KEY, *_TARGET_COLUMNS, "linked"],
        f"sum(IF(kind = {_NUMBER}, evidence.votes, 0)) AS number_votes",
        f"sum(IF(kind = {_VEHICLE}, evidence.votes, 0)) AS vehicle_votes",
        "max(evidence.trust) AS trust",
        "max(evidence.peers) AS peers",
    )
