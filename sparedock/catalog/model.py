"""Immutable data model for target tables and their fixed-width record layouts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

SUPPLIER_COLUMN = "dlnr"

# Database integer types mapped to Spark SQL types.
INTEGER_TYPES = {"smallint": "smallint", "integer": "int", "bigint": "bigint"}

# Other database types that can be validated, mapped to Spark SQL types. Only varchar has a fixed width.
OTHER_TYPES = {
    **dict.fromkeys(("varchar", "text", "character varying"), "string"),
    **dict.fromkeys(("boolean", "bool"), "boolean"),
    **dict.fromkeys(("real", "float4"), "float"),
    **dict.fromkeys(("double", "double precision", "float8"), "double"),
    **dict.fromkeys(("timestamp", "timestamptz"), "timestamp"),
    **dict.fromkeys(
        ("timestamp with time zone", "timestamp without time zone"), "timestamp"
    ),
    "date": "date",
    "tsvector": "array<string>",
}

# Spark's maximum decimal precision, and the scale used for a numeric declared without a precision.
MAX_PRECISION = 38
UNRESTRICTED_SCALE = 18

# Database type aliases mapped to their canonical names.
TYPE_SYNONYMS = {
    "char": "varchar",
    "decimal": "numeric",
    "int": "integer",
    "int2": "smallint",
    "int4": "integer",
    "int8": "bigint",
}

_SIZED_TYPE_PATTERN = re.compile(r"(varchar|char|numeric)\(([0-9]+)\)()")
_SCALED_TYPE_PATTERN = re.compile(r"(numeric|decimal)\(([0-9]+) *, *([0-9]+)\)")


class LayoutError(ValueError):
    """Raised when field offsets cannot be determined from a table's definition."""


@dataclass(frozen=True)
class Column:
    """A target column. ``size`` is the length of a varchar or the precision of a numeric."""

    name: str
    type: str = "varchar"
    size: int | None = None
    scale: int = 0
    required: bool = False
    ordinal: int | None = None

    @classmethod
    def declared(cls, name: str, declaration: str) -> Column:
        """Build a column from a SQL type declaration such as ``numeric(9, 2)``."""
        declaration = declaration.lower()
        match = _SIZED_TYPE_PATTERN.fullmatch(
            declaration
        ) or _SCALED_TYPE_PATTERN.fullmatch(declaration)
        type_name, size, scale = match.groups() if match else (declaration, None, None)
        return cls(
            name,
            TYPE_SYNONYMS.get(type_name, type_name),
            int(size) if size else None,
            int(scale or 0),
        )

    @property
    def is_known(self) -> bool:
        """Whether input values of this type can be validated and stored."""
        if self.type == "numeric":
            return not self.size or 0 <= self.scale <= self.size <= MAX_PRECISION
        return self.type in INTEGER_TYPES or self.type in OTHER_TYPES

    @property
    def is_number(self) -> bool:
        return (
            self.type in INTEGER_TYPES
            or self.type == "numeric"
            or self.spark_type in ("float", "double")
        )

    @property
    def is_text(self) -> bool:
        return self.spark_type == "string"

    @property
    def spark_type(self) -> str:
        if self.type == "numeric":
            precision, scale = (
                (self.size, self.scale)
                if self.size
                else (MAX_PRECISION, UNRESTRICTED_SCALE)
            )
            return f"decimal({precision},{scale})"
        return INTEGER_TYPES.get(self.type) or OTHER_TYPES.get(self.type, "string")


class Blank(Enum):
    """How to handle a whitespace-only field."""

    KEEP = "keep"
    NULL = "null"
    EMPTY = "empty"


@dataclass(frozen=True)
class Field:
    """A slice of a line. ``start`` is a zero-based offset, relative to the end of the line if negative.

    A field with no width is variable-length and spans the characters not covered by the other fields.
    """

    name: str
    start: int
    width: int | None
    blank: Blank = Blank.KEEP


@dataclass(frozen=True)
class LineForm:
    """A record layout for a table, matched by exact or minimum line length.

    A ``variant`` is a layout that suppliers use regardless of the table's schema.
    """

    name: str
    fields: tuple[Field, ...]
    length: int
    exact: bool
    indented: bool = False
    variant: bool = False

    @classmethod
    def sequential(
        cls, name: str, widths: Iterable[tuple[str, int | None]], *, exact: bool
    ) -> LineForm:
        """Build a layout of contiguous fields. Those after a variable-length field are offset from the line's end."""
        widths = list(widths)
        length = sum(width or 0 for _, width in widths)
        fields, start = [], 0
        for column, width in widths:
            fields.append(Field(column, start, width))
            start = start - length if width is None else start + width
        return cls(name, tuple(fields), length, exact)

    def field(self, name: str) -> Field | None:
        return next(
            (candidate for candidate in self.fields if candidate.name == name), None
        )


@dataclass(frozen=True)
class DerivedKey:
    """A key column that is missing from the input and built by concatenating other fields without a separator."""

    column: str
    parts: tuple[str, ...]
    trimmed: bool = False
    prefixes: Mapping[str, int] = field(default_factory=dict)
    padded_to: int | None = None

    def fits(self, layout: LineForm) -> bool:
        """Check that the layout has every key part, each wide enough for its prefix and in total within ``padded_to``."""
        widths = {part.name: part.width for part in layout.fields if part.width}
        if any(widths.get(part, 0) < self.prefixes.get(part, 1) for part in self.parts):
            return False
        return self.padded_to is None or self.width(layout) == self.padded_to

    def width(self, layout: LineForm) -> int:
        return max(sum(self._widths(layout)), self.padded_to or 0)

    def span(self, part: str, layout: LineForm) -> tuple[int, int]:
        """Return the offsets that bound a part within the key, allowing for any trimming of the preceding parts."""
        *preceding_widths, part_width = self._widths(layout)[
            : self.parts.index(part) + 1
        ]
        return 0 if self.trimmed else sum(preceding_widths), sum(
            preceding_widths
        ) + part_width

    def _widths(self, layout: LineForm) -> list[int]:
        return [
            self.prefixes.get(part) or layout.field(part).width for part in self.parts
        ]


@dataclass(frozen=True)
class SearchColumns:
    """Names of the columns holding the raw part number, its normalized value and its search tokens."""

    number: str
    normal: str
    tokens: str


@dataclass(frozen=True)
class Table:
    """A target table and the rules for parsing input lines into its rows.

    The layouts in ``forms`` are tried in order. ``copies`` populates a column from another column's field.
    ``absent`` lists columns missing from the input, and ``never_null`` those that store an empty string
    instead of null. Fixed-width rows are deduplicated on ``repeat_key`` within each file, keeping the first.
    ``parents`` maps each parent table to the foreign key columns, which have the same names in both tables.
    The schema-derived layout omits the ``schema_skips`` columns if set, otherwise the ``absent`` columns.
    """

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    forms: tuple[LineForm, ...] = ()
    derived_key: DerivedKey | None = None
    copies: Mapping[str, str] = field(default_factory=dict)
    absent: tuple[str, ...] = ()
    never_null: tuple[str, ...] = ()
    repeat_key: tuple[str, ...] = ()
    parents: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    search: SearchColumns | None = None
    schema_skips: tuple[str, ...] | None = None
    layout_problem: str | None = None

    def column(self, name: str) -> Column:
        return next(column for column in self.columns if column.name == name)

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def loaded(self) -> tuple[Column, ...]:
        """The columns populated by a load: all except the search vectors."""
        return tuple(column for column in self.columns if column.type != "tsvector")

    @property
    def loaded_names(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.loaded)

    @property
    def delivered(self) -> tuple[Column, ...]:
        """The columns that have their own field in a fixed-width line."""
        return self._carried(self.absent)

    @property
    def in_schema_line(self) -> tuple[Column, ...]:
        return self._carried(
            self.absent if self.schema_skips is None else self.schema_skips
        )

    def _carried(self, exclude: Iterable[str]) -> tuple[Column, ...]:
        skipped = {*exclude, *self.copies}
        return tuple(
            c
            for c in self.loaded
            if c.name not in skipped and not self.is_derived(c.name)
        )

    @property
    def supplier_column(self) -> Column | None:
        return next(
            (column for column in self.columns if column.name == SUPPLIER_COLUMN), None
        )

    def is_derived(self, column: str) -> bool:
        return self.derived_key is not None and self.derived_key.column == column

    def accepts(self, layout: LineForm) -> bool:
        """Return whether lines in this layout produce rows, which requires that any derived key can be built."""
        return self.derived_key is None or self.derived_key.fits(layout)

    def field_for(self, column: str, layout: LineForm) -> Field | None:
        """Return the source field for a column in the given layout."""
        return layout.field(self.copies.get(column, column))

    def unconstrained(self) -> Table:
        """Return a copy without the primary key, NOT NULL constraints or string length limits."""
        columns = (
            replace(c, required=False, size=c.size if c.is_number else None)
            for c in self.columns
        )
        return replace(self, key=(), columns=tuple(columns))


class Catalog:
    """A collection of target tables, sorted by name."""

    def __init__(self, tables: Iterable[Table]):
        self._tables = {
            table.name: table for table in sorted(tables, key=lambda table: table.name)
        }

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    @property
    def names(self) -> list[str]:
        return list(self._tables)

    @property
    def widest(self) -> int:
        """The maximum number of loaded columns in any table."""
        return max((len(table.loaded) for table in self), default=0)

    def only(self, *names: str) -> Catalog:
        return Catalog(self._tables[name] for name in names)

    def with_forms(self, layouts: Mapping[str, LineForm]) -> Catalog:
        """Return a copy in which each given layout replaces all existing layouts of its table."""
        return Catalog(
            replace(t, forms=(layouts[t.name],)) if t.name in layouts else t
            for t in self
        )

    def fixed_width(self) -> Catalog:
        """Return the catalog for fixed-width files, excluding tables with no usable layout."""
        return Catalog(table for table in self if not table.layout_problem)

    def delimited(self) -> Catalog:
        """Return the catalog for delimited files, which contain every column and use no fixed-width rules."""
        return Catalog(
            replace(t, forms=(), derived_key=None, copies={}, absent=(), repeat_key=())
            for t in self
        )
