"""Approximate statistics from mergeable sketches. Each task shuffles a few kilobytes regardless of input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from sparedock.operators.fitment import IS_VEHICLE
from sparedock.operators.ordering import aggregate
from sparedock.operators.search import with_token
from sparedock.runtime.sizing import inline_table

# 2 ** 15 HyperLogLog registers give a standard error of 0.6 percent.
_REGISTER_BITS = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Frequency sketches are merged in two stages so that no single task has to merge all of them.
_MERGE_GROUPS = 256


def estimate_linkage_cardinalities(linkages: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct article and vehicle counts, per ``supplier`` and in ``total``."""
    sketches = aggregate(
        linkages,
        ["dlnr"],
        "count(*) AS rows",
        f"hll_sketch_agg(xxhash64(dlnr, artnr), {_REGISTER_BITS}) AS articles",
        f"hll_sketch_agg(IF({IS_VEHICLE}, vknzielnr, NULL), {_REGISTER_BITS}) AS vehicles",
    )
    scoped_sketches = sketches.selectExpr(
        "stack(2, 'supplier', dlnr, 'total', '') AS (scope, dlnr)",
        "rows",
        "articles",
        "vehicles",
    )
    default_total = inline_table(
        linkages.sparkSession,
        [("total", "", 0)],
        "scope string, dlnr string, rows bigint",
    )
    return aggregate(
        scoped_sketches.unionByName(default_total, allowMissingColumns=True),
        ["scope", "dlnr"],
        "sum(rows) AS row_count",
        "hll_sketch_estimate(hll_union_agg(articles)) AS approx_articles",
        "hll_sketch_estimate(hll_union_agg(vehicles)) AS approx_vehicles",
    )


def estimate_linkage_quantiles(linkages: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of linkages per article in each product group."""
    non_null_linkages = linkages.where(
        "genartnr IS NOT NULL AND dlnr IS NOT NULL AND artnr IS NOT NULL"
    )
    group_stats = aggregate(
        aggregate(
            non_null_linkages, ["genartnr", "dlnr", "artnr"], "count(*) AS linkages"
        ),
        ["genartnr"],
        "count(*) AS article_count",
        f"percentile_approx(linkages, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q",
        "max(linkages) AS max_linkages",
    )
    return group_stats.selectExpr(
        "genartnr",
        "article_count",
        "q[0] AS p50",
        "q[1] AS p90",
        "q[2] AS p99",
        "max_linkages",
    )


def find_frequent_tokens(
    df: DataFrame, number_column: str, min_share: float = 0.001
) -> DataFrame:
    """Return every token with a relative frequency of at least ``min_share``, along with its ``approx_rows``.

    Tokens below half of ``min_share`` are never returned. The sketch error is less than a quarter of
    ``min_share``, so the threshold is set at three quarters of it.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    tokens = with_token(df, number_column).selectExpr(
        "token", f"spark_partition_id() % {_MERGE_GROUPS} AS part"
    )
    partial_sketches = aggregate(
        tokens,
        ["part"],
        f"approx_top_k_accumulate(token, {max_tracked}) AS sketch",
        "count(*) AS rows",
    )
    # Group by a constant so that empty input yields no rows. A global merge of no sketches would fail.
    merged = aggregate(
        partial_sketches,
        ["true AS all"],
        f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        "sum(rows) AS rows",
    )
    estimates = merged.selectExpr(
        "rows",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (token, approx_rows)",
    )
    return estimates.where(f"approx_rows >= rows * {0.75 * min_share}").selectExpr(
        "token", "approx_rows"
    )
