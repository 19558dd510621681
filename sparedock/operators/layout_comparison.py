"""Preview how a layout change would affect the delivered records before loading them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparedock.catalog import Catalog
from sparedock.functions.sql import literal
from sparedock.operators.fixed_width import parse_fixed_width
from sparedock.operators.ordering import aggregate
from sparedock.operators.slots import used_slots_array
from sparedock.operators.validation import validate
from sparedock.sources.records import filter_records


def compare_layouts(lines: DataFrame, settings: Mapping[str, Catalog]) -> DataFrame:
    """Count total, parsed, and parsed but invalid records per delivery, table and ``setting``.

    Each setting is a catalog of the same tables, and the first is the baseline. ``changed_count`` counts records
    that parse under only one of the setting and the baseline, or that differ in any cleaned value. Each record
    is parsed with all settings in a single pass, so there is one scan, no join, and only counts are shuffled.
    """
    baseline = next(iter(settings.values()))
    count_exprs = []
    rows = filter_records(lines, baseline.names).select(
        "delivery", "table_name", "line"
    )
    for index, catalog in enumerate(
        setting.fixed_width() for setting in settings.values()
    ):
        values_col = f"values{index}"
        invalid_col = f"invalid{index}"
        input_cols = rows.columns
        if catalog:
            cleaned_expr = f"IF(reject IS NULL, {used_slots_array({t.name: len(t.loaded) for t in catalog})}, NULL) AS {values_col}"
            validated = validate(
                parse_fixed_width(rows, catalog).selectExpr("*", cleaned_expr), catalog
            )
            rows = validated.selectExpr(
                *input_cols,
                values_col,
                f"reject IS NULL AND violation IS NOT NULL AS {invalid_col}",
            )
        else:
            rows = rows.selectExpr(
                "*",
                f"CAST(NULL AS array<string>) AS {values_col}",
                f"false AS {invalid_col}",
            )
        count_exprs.append(
            f"count({values_col}), count_if({invalid_col}), count_if(NOT {values_col} <=> values0)"
        )
    setting_structs = ", ".join(
        f"struct({literal(name)}, count(*), {exprs})"
        for name, exprs in zip(settings, count_exprs)
    )
    output_cols = "setting, record_count, parsed_count, invalid_count, changed_count"
    totals = aggregate(
        rows, ["delivery", "table_name"], f"array({setting_structs}) AS counts"
    )
    return totals.selectExpr(
        "delivery", "table_name", f"inline(counts) AS ({output_cols})"
    )
