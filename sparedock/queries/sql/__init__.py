"""Reference implementations of the queries in DuckDB SQL, used by the tests to cross-check results.

Each file is named after its query and expects the dataset's tables as views. ``_definitions.sql``
holds the shared definitions. Queries that unpack archives, decode bytes or compute estimates have no file.
"""

from __future__ import annotations

from importlib import resources


def get_statements() -> dict[str, str]:
    """Return the complete SQL statement for each query, keyed by query name."""
    files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    return {
        name: with_definitions(sql)
        for name, sql in sorted(sql_by_name.items())
        if not name.startswith("_")
    }


def with_definitions(query: str) -> str:
    definitions = (
        resources.files(__package__)
        .joinpath("_definitions.sql")
        .read_text(encoding="utf-8")
    )
    return f"{definitions}SELECT * FROM (\n{query})"
