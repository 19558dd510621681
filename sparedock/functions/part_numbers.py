"""Part number normalization and barcode validation."""

from __future__ import annotations

from sparedock.functions.sql import literal, matches

# Characters removed when normalizing a part number: leading zeros and non-alphanumeric characters.
_IGNORED_CHARS_PATTERN = literal("^0+|[^a-zA-Z0-9]+")


def normalize_part_number(part_number: str) -> str:
    """Strip leading zeros and non-alphanumeric characters, e.g. ``00A-1 2.b`` becomes ``A12b``.

    Only zeros at the very start of the input are stripped, so ``0-012`` becomes ``012``.
    """
    return f"regexp_replace({part_number}, {_IGNORED_CHARS_PATTERN}, '')"


def token(part_number: str) -> str:
    """Return the search token for a part number: its lowercased normalized value, or null if that is empty."""
    return f"nullif(lower({normalize_part_number(part_number)}), '')"


def search_vector(normalized: str) -> str:
    """Return the array of search tokens for an already normalized part number."""
    return f"CASE WHEN {normalized} = '' THEN array() WHEN {normalized} <> '' THEN array(lower({normalized})) END"


def validate_barcode(barcode: str) -> str:
    """Validate an EAN-13 barcode, returning ``ok``, ``bad_format`` or ``bad_check_digit``."""
    weighted_sum = " + ".join(
        f"{1 + i % 2 * 2} * try_cast(substring({barcode}, {i + 1}, 1) AS int)"
        for i in range(13)
    )
    return (
        f"CASE WHEN NOT {matches(barcode, '[0-9]{13}')} THEN 'bad_format' "
        f"WHEN ({weighted_sum}) % 10 <> 0 THEN 'bad_check_digit' ELSE 'ok' END"
    )
