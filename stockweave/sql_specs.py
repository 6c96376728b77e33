"""Reference SQL for validating query results with DuckDB.

Each package has one ``sql/NAME.sql`` file per result. A file can declare dependencies on other
files in a ``-- uses:`` comment; these are prepended as common table expressions (CTEs).
``NAME as TABLE`` substitutes a result for an input table in all dependencies listed after it.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the SQL statement for the result ``name``, including its dependencies."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for dependencies in _USES_PATTERN.findall(statement):
        for dependency in dependencies.split(", "):
            name, _, alias = dependency.partition(" as ")
            sql = _read_sql_file(name)
            ctes |= {**_resolve_dependencies(sql), alias or name: sql}
    return ctes


def _read_sql_file(name: str) -> str:
    path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL statement is called {name}")
    return path.read_text(encoding="utf-8")
