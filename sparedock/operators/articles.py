"""Article views that join several catalog tables or aggregate across articles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog, Table
from sparedock.functions.numbers import is_digits
from sparedock.functions.part_numbers import token
from sparedock.functions.rows import row_key_expr
from sparedock.functions.sql import literal
from sparedock.functions.text import is_blank
from sparedock.operators.fitment import IS_VEHICLE, VEHICLE_LINKAGE
from sparedock.operators.graphs import (
    EDGES_PER_TASK,
    connected_components,
    resolve_paths,
)
from sparedock.operators.joins import size_aware_join, skew_safe_join
from sparedock.operators.ordering import aggregate
from sparedock.operators.rows import newest, select_valid, to_typed_rows
from sparedock.operators.search import ARTICLE_KEY
from sparedock.operators.slots import case_by_table, slot_for_column, column_value_expr
from sparedock.operators.validation import prune_catalog
from sparedock.runtime.scratch import materialize

DEFAULT_LANGUAGE = "001"

# Maps each table whose distinct entries are counted in the summary to its output column.
_COUNT_COLUMNS_BY_TABLE = {
    "t203": "reference_count",
    "t209": "barcode_count",
    "t210": "criteria_count",
    "t400": "vehicle_count",
}
_SUMMARY_INPUT_COLUMNS = (
    *ARTICLE_KEY,
    "khernr",
    "refnr",
    "eannr",
    "kritnr",
    "genartnr",
    "vknzielart",
    "vknzielnr",
)


def description_number(beznr: str) -> str:
    """Build SQL that casts a description number to the integer type used by articles, or null if it is invalid."""
    return f"IF({is_digits(beznr)}, try_cast({beznr} AS int), NULL)"


def build_article_summaries(
    lines: DataFrame, catalog: Catalog, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Return one row per delivered article with its latest price and description, product group and entry counts.

    The five aggregated tables share one scan and one aggregation, so they need only one join.
    """
    articles = newest(
        to_typed_rows(lines, catalog["t200"]), ARTICLE_KEY, ["price", "beznr"]
    )
    descriptions = to_typed_rows(lines, catalog["t030"]).where(
        f"sprachnr = {literal(language)}"
    )
    descriptions = descriptions.selectExpr(
        "* EXCEPT (beznr)", f"{description_number('beznr')} AS beznr"
    )
    with_descriptions = skew_safe_join(
        articles,
        newest(descriptions, ["dlnr", "beznr"], ["bez"]),
        ["dlnr", "beznr"],
        "left",
    )

    def build_select_exprs(tables: Catalog) -> list[str]:
        key_exprs = (
            f"{column_value_expr(tables, name)} AS {name}" for name in ARTICLE_KEY
        )
        return [
            *key_exprs,
            "table_name",
            f"{case_by_table(tables, _summary_entry_expr)} AS entry",
        ]

    pruned_catalog = prune_catalog(
        catalog.only("t211", *_COUNT_COLUMNS_BY_TABLE), _SUMMARY_INPUT_COLUMNS
    )
    counts = aggregate(
        select_valid(
            lines.drop("received_at"), pruned_catalog, build_select_exprs
        ).distinct(),
        ARTICLE_KEY,
        "min(IF(table_name = 't211', entry, NULL)) AS genartnr",
        *(
            f"count(IF(table_name = '{table}', entry, NULL)) AS {name}"
            for table, name in _COUNT_COLUMNS_BY_TABLE.items()
        ),
    )
    return size_aware_join(with_descriptions, counts, ARTICLE_KEY, "left").selectExpr(
        *ARTICLE_KEY,
        "price",
        "beznr",
        "bez AS description",
        "genartnr",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in _COUNT_COLUMNS_BY_TABLE.values()
        ),
    )


def _summary_entry_expr(table: Table) -> str:
    """Build SQL for the value a row contributes to its article's summary, or null if the row is ignored."""
    match table.name:
        case "t203":
            return row_key_expr(
                [slot_for_column(table, "khernr"), slot_for_column(table, "refnr")]
            )
        case "t209":
            return f"IF({is_blank(slot_for_column(table, 'eannr'))}, NULL, {slot_for_column(table, 'eannr')})"
        case "t210":
            return slot_for_column(table, "kritnr")
        case "t211":
            return slot_for_column(table, "genartnr")
        case _:
            is_vehicle = (
                f"{slot_for_column(table, 'vknzielart')} = {literal(VEHICLE_LINKAGE)}"
            )
            return f"IF({is_vehicle}, {slot_for_column(table, 'vknzielnr')}, NULL)"


def coverage_by_vehicle(linkages: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count distinct articles and suppliers per vehicle and product group. ``vehicles`` must be unique by ``typenr``."""
    offers = (
        linkages.where(IS_VEHICLE)
        .selectExpr("vknzielnr AS typenr", "genartnr", *ARTICLE_KEY)
        .distinct()
    )
    counts = aggregate(
        offers,
        ["typenr", "genartnr"],
        "count(*) AS article_count",
        "count(DISTINCT dlnr) AS supplier_count",
    )
    return size_aware_join(
        counts, vehicles.selectExpr("typenr", "name"), ["typenr"], "left"
    ).selectExpr(
        "typenr", "genartnr", "name AS vehicle_name", "article_count", "supplier_count"
    )


def resolve_current_numbers(replacements: DataFrame) -> DataFrame:
    """Resolve each superseded article to its current number through a chain of any length, and flag cycles.

    If an article has several successors, use the first when ordered by ``sort`` and then article number.
    """
    valid_replacements = replacements.where(
        f"NOT {is_blank('artnr')} AND NOT {is_blank('ersatznr')}"
    )
    successors = aggregate(
        valid_replacements,
        ["dlnr", "artnr AS node"],
        "min(struct(sort, ersatznr)).ersatznr AS successor",
    )
    return resolve_paths(successors, ["dlnr"]).selectExpr(
        "dlnr", "node AS artnr", "successor", "end AS final_artnr", "hops", "loops"
    )


def interchangeable(
    references: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group articles connected by shared manufacturer part numbers, identifying each group by its smallest member.

    Each article is linked to a single hub article per part number, so the edge count grows linearly
    rather than quadratically with the number of articles that share it.
    """
    node_id_expr = row_key_expr(ARTICLE_KEY)
    token_expr = f"IF({is_blank('khernr')}, NULL, {token('refnr')}) AS token"
    tokenized = materialize(references.selectExpr(*ARTICLE_KEY, "khernr", token_expr))
    node_tokens = tokenized.where("token IS NOT NULL").selectExpr(
        "khernr", "token", f"{node_id_expr} AS a"
    )
    hubs = aggregate(
        node_tokens, ["khernr", "token"], "min(a) AS b", "max(a) AS last"
    ).where("b <> last")
    components = connected_components(
        skew_safe_join(node_tokens, hubs, ["khernr", "token"]), edges_per_task
    )

    articles = (
        tokenized.selectExpr(*ARTICLE_KEY)
        .distinct()
        .selectExpr("*", f"{node_id_expr} AS node")
    )
    with_components = size_aware_join(articles, components, ["node"], "left")
    members = materialize(
        with_components.selectExpr(
            *ARTICLE_KEY, "coalesce(component, node) AS component"
        )
    )
    groups = aggregate(
        members,
        ["component"],
        "min(struct(dlnr, artnr)) AS first",
        "count(*) AS group_size",
    )
    return skew_safe_join(members, groups, ["component"]).selectExpr(
        *ARTICLE_KEY,
        "first.dlnr AS group_dlnr",
        "first.artnr AS group_artnr",
        "group_size",
    )
