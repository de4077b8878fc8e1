"""DuckDB SQL reference implementations of the queries with exact results.

Each package keeps its statements in ``sql/<name>.sql``. They favour clarity over scalability and
are used to validate the Spark code on small datasets. A ``-- uses: a, b`` directive on the first
line declares the other statements that a statement depends on.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load a query as a single statement over views named after the dataset's tables."""
    return with_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependency_ctes(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    first_line = statement.lstrip().partition("\n")[0]
    dependencies: dict[str, str] = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for name in first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
