"""Search articles by their own part numbers and by the manufacturer numbers they reference.

Searches use the raw part numbers, so stale search columns do not affect the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sparedock.catalog import Table
from sparedock.functions.part_numbers import normalize_part_number, search_vector, token
from sparedock.functions.sql import (
    pushdown_barrier,
    literal,
    quoted,
    replace_columns_when,
)
from sparedock.functions.text import trimmed
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.operators.ordering import aggregate

ARTICLE_KEY = ("dlnr", "artnr")


def with_token(df: DataFrame, number_expr: str, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the part number's ``token``, dropping rows where the token is null."""
    return df.selectExpr(*keep_cols, pushdown_barrier(token=token(number_expr))).where(
        "token IS NOT NULL"
    )


def with_search_columns(
    df: DataFrame, table: Table, condition: str = "true"
) -> DataFrame:
    """Populate a table's normalised part number and search tokens for rows that match the condition."""
    normalized_expr = normalize_part_number(quoted(table.search.number))
    replacements = {
        table.search.normal: "_normal",
        table.search.tokens: search_vector("_normal"),
    }
    normalized_df = df.selectExpr(
        "*", f"IF({condition}, {normalized_expr}, NULL) AS _normal"
    )
    return normalized_df.selectExpr(
        *replace_columns_when(df.columns, replacements, condition)
    )


def audit_search_columns(df: DataFrame, table: Table) -> DataFrame:
    """Count a table's rows with ``missing`` or ``stale`` search columns, per supplier."""
    normalized_col = quoted(table.search.normal)
    tokens_col = quoted(table.search.tokens)
    flagged_df = df.selectExpr(
        "*", f"{normalize_part_number(quoted(table.search.number))} AS _normal"
    ).selectExpr(
        "dlnr",
        f"{normalized_col} <=> _normal AND {tokens_col} <=> {search_vector('_normal')} AS is_current",
        f"_normal IS NOT NULL AND ({normalized_col} IS NULL OR {tokens_col} IS NULL) AS is_missing",
    )
    count_exprs = (
        "count(*) AS row_count",
        "count_if(is_missing) AS missing",
        "count_if(NOT is_current AND NOT is_missing) AS stale",
    )
    return aggregate(flagged_df, ["dlnr"], *count_exprs).selectExpr(
        f"{literal(table.name)} AS table_name", "*"
    )


def search_index(articles: DataFrame, references: DataFrame) -> DataFrame:
    """Build an inverted index with one row per token and article, including ``is_own`` and ``reference_count``."""
    valid_refs = size_aware_join(
        references.selectExpr(*ARTICLE_KEY, "refnr"),
        articles.selectExpr(*ARTICLE_KEY),
        ARTICLE_KEY,
        "semi",
    )
    entries = with_token(articles, "artnr", *ARTICLE_KEY, "true AS own").unionByName(
        with_token(valid_refs, "refnr", *ARTICLE_KEY, "false AS own")
    )
    return aggregate(
        entries,
        ["token", *ARTICLE_KEY],
        "bool_or(own) AS is_own",
        "count_if(NOT own) AS reference_count",
    )


def write_search_index(index_df: DataFrame, path: str) -> DataFrame:
    """Write the index to a new folder, sorted by token so that a lookup reads only a few Parquet pages."""
    index_df.orderBy("token", *ARTICLE_KEY).write.parquet(path)
    return index_df.sparkSession.read.schema(index_df.schema).parquet(path)


def lookup_term(index_df: DataFrame, term: str) -> DataFrame:
    """Return the index entries for a search term. Its token is a constant, which allows predicate pushdown."""
    return index_df.where(f"token = {token(trimmed(literal(term)))}")


def match_searches(searches: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each search's token, own and reference match counts, and best match.

    The index is pre-aggregated to one row per token, so common part numbers cause no join fan-out.
    """
    token_stats = aggregate(
        index_df,
        ["token"],
        "count_if(is_own) AS own",
        "count_if(reference_count > 0) AS cited",
        "min(struct(NOT is_own, dlnr, artnr)) AS best",
    )
    search_tokens = searches.selectExpr(
        "search_id", f"{token(trimmed('term'))} AS token"
    ).distinct()
    return skew_safe_join(search_tokens, token_stats, ["token"], "left").selectExpr(
        "search_id",
        "token",
        "coalesce(own, 0) AS own_matches",
        "coalesce(cited, 0) AS reference_matches",
        "best.dlnr AS best_dlnr",
        "best.artnr AS best_artnr",
    )


def one_edit_suggestions(searches: DataFrame, articles: DataFrame) -> DataFrame:
    """For each unmatched search token, return all article tokens at Levenshtein distance 1.

    Both sides are expanded into single-wildcard patterns, which serve as the join key. The join has no
    false positives, and a pattern matches at most 36 article tokens, one per letter or digit.
    """
    article_tokens = aggregate(
        with_token(articles, "artnr"), ["token"], "count(*) AS article_count"
    )
    search_tokens = with_token(searches, trimmed("term"), "search_id").distinct()
    unmatched = size_aware_join(
        aggregate(search_tokens, ["token"], "count(*) AS search_count"),
        article_tokens,
        ["token"],
        "anti",
    )
    # One edit changes the length by at most 1, so drop overlong tokens (such as pasted text) before exploding them.
    unmatched = unmatched.where(
        length("token") <= article_tokens.selectExpr("max(length(token)) + 1").scalar()
    )

    prefix = "substring(token, 1, i - 1)"
    substitution = f"concat({prefix}, '?', substring(token, i + 1))"
    insertion = f"concat({prefix}, '?', substring(token, i))"
    deletion = f"concat({prefix}, substring(token, i + 1))"
    search_patterns = unmatched.selectExpr(
        "*", "explode(sequence(1, length(token) + 1)) AS i"
    ).selectExpr(
        "token AS search_token",
        "search_count",
        f"explode(IF(i > length(token), array({insertion}), array({insertion}, {substitution}, {deletion}))) AS pattern",
    )
    article_patterns = article_tokens.selectExpr(
        "*", "explode(sequence(0, length(token))) AS i"
    ).selectExpr(
        "token AS article_token",
        "article_count",
        f"IF(i = 0, token, {substitution}) AS pattern",
    )
    pairs = search_patterns.join(article_patterns.hint("merge"), "pattern")
    return pairs.selectExpr(
        "search_token", "article_token", "search_count", "article_count"
    ).distinct()


def match_cited_articles(references: DataFrame, articles: DataFrame) -> DataFrame:
    """Match each article to the articles of other suppliers whose part numbers it references."""
    ref_tokens = with_token(
        references.where("artnr IS NOT NULL AND dlnr IS NOT NULL"),
        "refnr",
        *ARTICLE_KEY,
    )
    ref_counts = aggregate(
        ref_tokens, [*ARTICLE_KEY, "token"], "count(*) AS reference_count"
    )
    article_tokens = with_token(
        articles, "artnr", "dlnr AS matched_dlnr", "artnr AS matched_artnr"
    )
    matches = size_aware_join(ref_counts, article_tokens, ["token"]).where(
        "dlnr <> matched_dlnr"
    )
    return matches.selectExpr(
        *ARTICLE_KEY, "matched_dlnr", "matched_artnr", "token", "reference_count"
    )
