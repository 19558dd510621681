"""SQL expressions for casting raw text to the target column types and formatting typed values as text."""

from __future__ import annotations

from sparedock.catalog import Column
from sparedock.functions.numbers import is_well_formed, to_number
from sparedock.functions.sql import literal, matches

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = "(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"

# Accepted input formats. Spark's casts alone would also accept a date followed by arbitrary text.
_TYPE_PATTERNS = {
    "boolean": "(?i:true|false|t|f|yes|no|y|n|on|off|1|0)",
    "date": _DATE_PATTERN,
    "timestamp": f"{_DATE_PATTERN}(?:{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?",
}


def try_cast_value(text: str, column: Column) -> str:
    """Cast the text to the column's type, or to null on failure. Timestamps without a time zone are read as UTC."""
    if column.is_number:
        return to_number(text, column)
    trimmed = f"trim({text})"
    zone_suffix = f"IF({matches(trimmed, _DATE_PATTERN + _TIME_PATTERN)}, 'Z', '')"
    casts_by_type = {
        "boolean": f"lower({trimmed}) IN ('true', 't', 'yes', 'y', 'on', '1')",
        "date": f"try_cast({trimmed} AS date)",
        "timestamp": f"try_cast(concat({trimmed}, IF(length({trimmed}) = 10, ' 00:00:00Z', {zone_suffix})) AS timestamp)",
    }
    return f"IF({matches(trimmed, _TYPE_PATTERNS[column.spark_type])}, {casts_by_type[column.spark_type]}, NULL)"


def cast_failure_reason(text: str, column: Column) -> str:
    if column.is_number:
        return f"IF({is_well_formed(text, column)}, 'out_of_range', 'not_a_number')"
    return literal(f"not_a_{column.spark_type}")


def as_text(value: str, column: Column) -> str:
    """Format a value as a canonical string that round-trips through a cast. Timestamps include their UTC offset."""
    if column.spark_type == "timestamp":
        return f"date_format({value}, 'yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx')"
    return f"CAST({value} AS string)"
