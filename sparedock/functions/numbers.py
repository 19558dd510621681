"""Validate input strings and cast them to the target's numeric types."""

from __future__ import annotations

from sparedock.catalog.model import INTEGER_TYPES, UNRESTRICTED_SCALE, Column
from sparedock.functions.sql import literal, matches

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"
_FLOAT_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_EXCESS_SCALE_PATTERN = rf"\.[0-9]{{{UNRESTRICTED_SCALE}}}0*[1-9]"


def is_digits(text: str) -> str:
    return matches(text, "[0-9]+")


def is_well_formed(text: str, column: Column) -> str:
    """Check that the string matches the number format of the column's type, without checking its range."""
    if column.type in INTEGER_TYPES:
        return matches(text, _INTEGER_PATTERN)
    return matches(
        text, _DECIMAL_PATTERN if column.type == "numeric" else _FLOAT_PATTERN
    )


def to_number(text: str, column: Column) -> str:
    """Cast the string to the column's type, returning null if it is malformed or out of range.

    The format is validated first because a cast alone accepts exponents and control characters, and
    incurs the cost of an exception for every value it rejects. A numeric declared without a precision is
    never rounded: values that exceed its scale are treated as out of range.
    """
    is_valid = is_well_formed(text, column)
    cast_expr = f"try_cast({text} AS {column.spark_type})"
    if column.spark_type in ("float", "double"):
        is_valid += f" AND abs({cast_expr}) < double('Infinity')"
    elif column.type == "numeric" and not column.size:
        is_valid += f" AND NOT {text} RLIKE {literal(_EXCESS_SCALE_PATTERN)}"
    return f"IF({is_valid}, {cast_expr}, NULL)"
