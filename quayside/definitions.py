"""Reference SQL definitions for the tables and reports.

Each package stores them in its ``sql`` directory as DuckDB queries over the ``raw_<feed>`` tables.
They are written for clarity rather than scale. No job runs them; tests use them to verify job output.
"""

from __future__ import annotations

import re
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with its transitive dependencies prepended as CTEs."""
    files = _find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        statement = files[table].read_text(encoding="utf-8")
        for dependency in TABLE_REFERENCE_PATTERN.findall(statement):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[table] = statement

    add_cte(name)
    clauses = ",\n".join(
        f"{table} AS MATERIALIZED (\n{statement})" for table, statement in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
