"""Safe building blocks for expression text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\$]")


def literal(value: str | int | float | bool | None) -> str:
    """The SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda found: f"\\u{ord(found.group()):04x}", value)
            + "'"
        )
    return str(value)


def quoted(name: str) -> str:
    """A column name that is safe whatever it holds."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[str | int | None]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Whether the expression has one of the values; false if there are none."""
    listed = ", ".join(map(literal, values))
    return f"{expression} IN ({listed})" if listed else "false"


def map_lookup(values: Mapping[str, int], key: str, default: int) -> str:
    """The value that the mapping has for an expression, or else the default."""
    entries = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return f"coalesce(map({entries})[{key}], {default})" if values else str(default)


def matches(text: str, pattern: str) -> str:
    """Whether the whole text matches a Java regular expression."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored})"


def case_when(
    branches: Iterable[tuple[str, str]], default: str = "CAST(NULL AS string)"
) -> str:
    """A CASE over (condition, result) pairs, leaving out the conditions that are plainly false."""
    cases = " ".join(
        f"WHEN {condition} THEN {result}"
        for condition, result in branches
        if condition != "false"
    )
    return f"CASE {cases} ELSE {default} END" if cases else default


def case_by_value(
    selector: str,
    results: Mapping[str | int, str | None],
    default: str = "CAST(NULL AS string)",
) -> str:
    """Choose an expression by the selector's value, which must be one of the keys of ``results``.

    Keys with the same result share a branch, and a result of None stands for the default.
    """
    keys_by_result: dict[str, list] = {}
    for key, result in results.items():
        keys_by_result.setdefault(result or default, []).append(key)
    if len(keys_by_result) == 1:
        return next(iter(keys_by_result))
    keys_by_result.pop(default, None)
    return case_when(
        ((is_in(selector, keys), result) for result, keys in keys_by_result.items()),
        default,
    )


def replace_columns_when(
    columns: Iterable[str], changes: Mapping[str, str], condition: str = "true"
) -> list[str]:
    """Select items for the columns in their order, of which some get new values where the condition holds."""
    return [
        (
            f"IF({condition}, {changes[name]}, {quoted(name)}) AS {quoted(name)}"
            if name in changes
            else quoted(name)
        )
        for name in columns
    ]


def pushdown_barrier(**columns: str) -> str:
    """A select item that adds the columns and keeps later filters from recomputing them.

    Catalyst pushes a filter below a projection by pasting in the expressions of the columns that it
    uses, which would cut and check a line again for every use. It does not do so for the output of a
    generator, while filters on the other columns still reach the scan.
    """
    fields = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in columns.items()
    )
    return f"inline(array(named_struct({fields})))"
