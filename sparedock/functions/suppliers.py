"""Supplier ownership rules, which determine the rows that a supplier purge deletes.

Text supplier columns are compared as strings and numeric ones by value, so id ``42`` owns the string
``0042`` and the number 42, but not the string ``42``. An *owner key*, such as ``text:0042`` or
``number:42``, covers both cases, so rows of any table can be matched to ids in a single join.
"""

from __future__ import annotations

from sparedock.catalog import Column
from sparedock.functions.numbers import is_digits

# All-digit supplier ids are zero-padded to this length.
CODE_LENGTH = 4

_TEXT, _NUMBER = "text:", "number:"


def supplier_code(supplier_id: str, *, numeric: bool = False) -> str | None:
    """Return the supplier column value, as a string, of the rows an id owns, or None if it cannot own any."""
    supplier_id = supplier_id.strip()
    if not (supplier_id.isascii() and supplier_id.isdigit()):
        return None if numeric else supplier_id
    return (
        (supplier_id.lstrip("0") or "0") if numeric else supplier_id.zfill(CODE_LENGTH)
    )


def get_owner_keys(supplier_id: str) -> list[str]:
    numeric_code = supplier_code(supplier_id, numeric=True)
    return [
        _TEXT + supplier_code(supplier_id),
        *([_NUMBER + numeric_code] if numeric_code else []),
    ]


def extract_supplier_code(value: str, column: Column) -> str:
    """Normalize a supplier column value to a string for comparison with ``supplier_code``."""
    if column.type == "numeric":
        return f"regexp_replace(CAST({value} AS string), '[.]0+$', '')"
    return f"CAST({value} AS string)" if column.is_number else f"trim({value})"


def owner(value: str, column: Column) -> str:
    """Build a row's owner key from the value of its supplier column."""
    return f"concat('{_NUMBER if column.is_number else _TEXT}', {extract_supplier_code(value, column)})"


def padded_id(supplier_id: str) -> str:
    """Zero-pad the all-digit ids in a column to match text supplier columns. Long ids are never truncated."""
    padded = f"lpad({supplier_id}, greatest(length({supplier_id}), {CODE_LENGTH}), '0')"
    return f"IF({is_digits(supplier_id)}, {padded}, {supplier_id})"


def numeric_id(supplier_id: str) -> str:
    """Cast an id column to bigint to match numeric supplier columns; null unless the id is all digits and in range."""
    return f"IF({is_digits(supplier_id)}, try_cast({supplier_id} AS bigint), NULL)"


def supplier_owns_row(supplier_id: str, row_owner: str) -> str:
    """Build a predicate that checks whether a supplier id column matches an owner key column; never null."""
    owner_keys = f"concat('{_TEXT}', {padded_id(supplier_id)}), concat('{_NUMBER}', {numeric_id(supplier_id)})"
    return f"coalesce({row_owner} IN ({owner_keys}), false)"
