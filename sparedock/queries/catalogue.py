"""Catalogue queries: part number search, article summaries, supersessions, interchange and fitment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparedock.catalog import SPARES
from sparedock.operators.articles import (
    build_article_summaries,
    coverage_by_vehicle,
    resolve_current_numbers,
    interchangeable,
)
from sparedock.operators.estimates import (
    find_frequent_tokens,
    estimate_linkage_cardinalities,
    estimate_linkage_quantiles,
)
from sparedock.operators.fitment import find_similar_fitments
from sparedock.operators.rows import newest, to_text_rows, to_typed_rows
from sparedock.operators.search import (
    match_searches,
    match_cited_articles,
    one_edit_suggestions,
    search_index,
    write_search_index,
)
from sparedock.queries.common import get_supplier_plan
from sparedock.runtime.scratch import materialize, scratch_path
from sparedock.sources.dataset import Dataset


def build_search_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the lookup table that maps normalised article and reference numbers to articles."""
    return write_search_index(
        _load_search_index(Dataset(spark, folder)),
        output or scratch_path(spark, "search-index"),
    )


def search_part_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Match each user's part number search against the search index."""
    data = Dataset(spark, folder)
    return match_searches(data.table("number_searches"), _load_search_index(data))


def _load_search_index(data: Dataset) -> DataFrame:
    return search_index(data.table("stored_articles"), data.table("stored_references"))


def fuzzy_number_search(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest article numbers at edit distance 1 for searches that match no article."""
    data = Dataset(spark, folder)
    return one_edit_suggestions(
        data.table("number_searches"), data.table("stored_articles")
    )


def match_references_to_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Match articles to the competitor articles they reference, ignoring differences in number formatting."""
    data = Dataset(spark, folder)
    return match_cited_articles(
        data.table("stored_references"), data.table("stored_articles")
    )


def article_sheets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return one summary row per article in the planned deliveries."""
    data = Dataset(spark, folder)
    summaries = build_article_summaries(
        get_supplier_plan(data).planned(data.lines(spread=True, arrival=True)), SPARES
    )
    return materialize(summaries, output or scratch_path(spark, "article-sheets"))


def vehicle_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and suppliers per vehicle and product group in the planned deliveries."""
    data = Dataset(spark, folder)
    lines = get_supplier_plan(data).planned(data.lines(spread=True, arrival=True))
    vehicles = newest(to_typed_rows(lines, SPARES["t120"]), ["typenr"], ["name"])
    return coverage_by_vehicle(to_typed_rows(lines, SPARES["t400"]), vehicles)


def resolve_supersession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each superseded article to its current number, flagging chains that contain a cycle."""
    return resolve_current_numbers(
        to_text_rows(Dataset(spark, folder).lines(), SPARES["t204"])
    )


def interchange_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all suppliers' articles into connected components linked by shared manufacturer numbers."""
    return interchangeable(to_text_rows(Dataset(spark, folder).lines(), SPARES["t203"]))


def similar_fitment_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles from different suppliers in the same product group that fit nearly the same vehicles."""
    return find_similar_fitments(Dataset(spark, folder).table("stored_linkages"))


def approx_supplier_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct articles and vehicles per supplier in the delivered linkages, for sizing a load."""
    return estimate_linkage_cardinalities(
        to_typed_rows(Dataset(spark, folder).lines(spread=True), SPARES["t400"])
    )


def approx_linkage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the stored linkage count per article in each product group."""
    return estimate_linkage_quantiles(Dataset(spark, folder).table("stored_linkages"))


def frequent_reference_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivered reference numbers frequent enough to skew searches and matches."""
    return find_frequent_tokens(
        to_text_rows(Dataset(spark, folder).lines(), SPARES["t203"]), "refnr"
    )
