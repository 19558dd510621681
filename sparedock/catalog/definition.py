"""Parse TOML catalog definitions. ``spares.toml`` defines the built-in catalog and documents the format."""

from __future__ import annotations

import tomllib
from dataclasses import replace
from importlib import resources

from sparedock.catalog.model import (
    Blank,
    Catalog,
    Column,
    DerivedKey,
    Field,
    LineForm,
    SearchColumns,
    Table,
)


def catalog_from_toml(text: str) -> Catalog:
    """Build a catalog from the contents of a TOML definition file."""
    return Catalog(
        _parse_table(name, config) for name, config in tomllib.loads(text).items()
    )


def _parse_table(name: str, config: dict) -> Table:
    columns = tuple(
        Column.declared(*column.split(maxsplit=1)) for column in config["columns"]
    )
    key = tuple(
        sorted(config.get("key", ()), key=[column.name for column in columns].index)
    )
    key_config = config.get("derived_key")
    return Table(
        name,
        columns,
        key,
        forms=tuple(
            _form(layout_name, layout)
            for layout_name, layout in config.get("forms", {}).items()
        ),
        derived_key=(
            DerivedKey(key[0], **{**key_config, "parts": tuple(key_config["parts"])})
            if key_config
            else None
        ),
        copies=config.get("copies", {}),
        absent=tuple(config.get("absent", ())),
        never_null=tuple(config.get("never_null", ())),
        repeat_key=tuple(config.get("repeat_key", ())),
        parents={
            parent: tuple(fk_columns)
            for parent, fk_columns in config.get("parents", {}).items()
        },
        search=SearchColumns(**config["search"]) if "search" in config else None,
        schema_skips=(
            tuple(config["schema_skips"]) if "schema_skips" in config else None
        ),
    )


def _form(name: str, config: dict) -> LineForm:
    widths = [
        (column, None if width == "*" else int(width))
        for column, width in map(str.split, config["fields"])
    ]
    layout = LineForm.sequential(name, widths, exact="length" in config)
    overlays = [
        Field(column, start, width)
        for column, (start, width) in config.get("overlays", {}).items()
    ]
    nullable = config.get("blank_is_null", ())
    return replace(
        layout,
        fields=tuple(
            replace(f, blank=Blank.NULL) if f.name in nullable else f
            for f in (*layout.fields, *overlays)
        ),
        length=config["length" if layout.exact else "min_length"],
        indented=config.get("indented", False),
        variant=config.get("variant", False),
    )


SPARES = catalog_from_toml(
    resources.files(__package__).joinpath("spares.toml").read_text(encoding="utf-8")
)
