"""SQL expressions for handling whitespace and serializing rows as TSV for database bulk loads."""

from __future__ import annotations

import re
from collections.abc import Iterable

from sparedock.functions.sql import literal, matches

# The 29 Unicode whitespace characters. The space comes first because Spark scans the list from the left.
WHITESPACE = " " + "".join(filter(str.isspace, map(chr, range(0x3001)))).replace(
    " ", ""
)

# Null marker and escape sequences of the bulk-load text format. Escapes are applied in this order.
NULL_MARKER = "\\N"
ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}

TAB = literal("\t")


def trimmed(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's plain ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def trim_leading_whitespace(text: str) -> str:
    return f"trim(LEADING {literal(WHITESPACE)} FROM {text})"


def is_blank(text: str) -> str:
    """Check for empty or whitespace-only text; null for null input. Usually short-circuits on the first character."""
    return f"(({text} < '!' OR {text} > '~') AND {trim_leading_whitespace(f'ltrim({text})')} = '')"


def escaped(text: str) -> str:
    for character, escape in ESCAPES.items():
        text = f"replace({text}, {literal(character)}, {literal(escape)})"
    return text


def to_tsv_line(values: Iterable[str], count: str | None = None) -> str:
    """Serialize the values, or the first ``count`` of them, as one line of bulk-load TSV.

    Few rows need escaping, so a single check over all values usually avoids four replacements per value.
    """

    def join_fields(fields: Iterable[str]) -> str:
        if count is None:
            return f"concat_ws({TAB}, {', '.join(f'coalesce({field}, {literal(NULL_MARKER)})' for field in fields)})"
        return f"array_join(slice(array({', '.join(fields)}), 1, {count}), {TAB}, {literal(NULL_MARKER)})"

    values = list(values)
    needs_no_escaping = matches(
        f"concat_ws('', {', '.join(values)})", f"[^{re.escape(''.join(ESCAPES))}]*"
    )
    return f"IF({needs_no_escaping}, {join_fields(values)}, {join_fields(map(escaped, values))})"
