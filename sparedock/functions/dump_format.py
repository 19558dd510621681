"""Plain-text SQL dump format: blocks of bulk-load rows between a COPY header and an end-of-data marker."""

from __future__ import annotations

import re

from sparedock.functions.sql import literal, matches
from sparedock.functions.text import NULL_MARKER

END_OF_DATA_MARKER = "\\."

# A plain or double-quoted identifier, and a COPY header. Both patterns behave the same in Python and Java.
_IDENTIFIER_PATTERN = r'(?:"(?:[^"]|"")+"|[^\s".,()]+)'
COPY_HEADER_PATTERN = rf"COPY (?:{_IDENTIFIER_PATTERN}\.)?({_IDENTIFIER_PATTERN})(?: ?\((.*)\))? FROM stdin;"

# Backslash escape letters mapped to their control characters.
_CONTROL_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

# A tsvector entry: a quoted lexeme with optional positions and weights.
_TSVECTOR_ENTRY_PATTERN = r"'((?:[^']++|'')*+)'(?::[0-9]+[A-D]?(?:,[0-9]+[A-D]?)*+)?"

_BACKSLASH = literal("\\")
_QUOTE = literal("'")
_TWO_QUOTES = literal("''")


def format_copy_header(schema: str, table: str, columns: list[str]) -> str:
    return f"COPY {_quote_identifier(schema)}.{_quote_identifier(table)} ({', '.join(map(_quote_identifier, columns))}) FROM stdin;"


def parse_copy_header(line: str) -> tuple[str, list[str]] | None:
    """Return the table name and any column names from a COPY header, or None if it cannot be parsed."""
    if not (match := re.fullmatch(COPY_HEADER_PATTERN, line)):
        return None
    return _parse_identifier(match[1]), list(
        map(_parse_identifier, re.findall(_IDENTIFIER_PATTERN, match[2] or ""))
    )


def is_copy_header(line: str) -> str:
    return f"(startswith({line}, 'COPY ') AND endswith({line}, ' FROM stdin;'))"


def has_valid_escapes(line: str) -> str:
    """Check that every backslash in a row starts a valid escape sequence or belongs to a null marker field."""
    pattern = rf"(?:[^\\]++|\\[\\{''.join(_CONTROL_ESCAPES)}]|(?<![^\t])\\N(?![^\t]))*+"
    return f"(NOT contains({line}, {_BACKSLASH}) OR {matches(line, pattern)})"


def parse_copy_fields(line: str) -> str:
    """Split a row into unescaped values. A field is null only if it exactly equals the null marker."""
    part_expr = "part"
    for letter, character in _CONTROL_ESCAPES.items():
        part_expr = (
            f"replace({part_expr}, {literal(chr(92) + letter)}, {literal(character)})"
        )
    unescaped_expr = f"array_join(transform(split(field, {literal(chr(92) * 4)}), part -> {part_expr}), {_BACKSLASH})"
    value_expr = f"IF(contains(field, {_BACKSLASH}), IF(field = {literal(NULL_MARKER)}, NULL, {unescaped_expr}), field)"
    return f"transform(split({line}, {literal(chr(9))}), field -> {value_expr})"


def format_tsvector(entries: str) -> str:
    """Format an array of strings as a tsvector, skipping nulls."""
    entry_expr = f"concat({_QUOTE}, replace(entry, {_QUOTE}, {_TWO_QUOTES}), {_QUOTE}, ':', place + 1)"
    return f"array_join(transform(array_compact({entries}), (entry, place) -> {entry_expr}), ' ')"


def is_tsvector(text: str) -> str:
    return matches(text, rf"(?:{_TSVECTOR_ENTRY_PATTERN}(?: (?!\z)|\z))*+")


def parse_tsvector(text: str) -> str:
    return f"transform(regexp_extract_all({text}, {literal(_TSVECTOR_ENTRY_PATTERN)}), entry -> replace(entry, {_TWO_QUOTES}, {_QUOTE}))"


def _quote_identifier(name: str) -> str:
    return (
        name
        if re.fullmatch("[a-z_][a-z0-9_]*", name)
        else '"' + name.replace('"', '""') + '"'
    )


def _parse_identifier(name: str) -> str:
    return name[1:-1].replace('""', '"') if name.startswith('"') else name.lower()
