"""Target table schemas and their fixed-width record layouts."""

from sparedock.catalog.definition import SPARES, catalog_from_toml
from sparedock.catalog.model import (
    SUPPLIER_COLUMN,
    Blank,
    Catalog,
    Column,
    DerivedKey,
    Field,
    LayoutError,
    LineForm,
    SearchColumns,
    Table,
)
from sparedock.catalog.precedence import catalog_from_definitions

__all__ = [
    "SPARES",
    "SUPPLIER_COLUMN",
    "Blank",
    "Catalog",
    "Column",
    "DerivedKey",
    "Field",
    "LayoutError",
    "LineForm",
    "SearchColumns",
    "Table",
    "catalog_from_definitions",
    "catalog_from_toml",
]
