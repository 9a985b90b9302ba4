"""Reference SQL statements for validating job results on another engine.

Each package stores its statements in a `sql` folder. They use the DuckDB dialect and query views
named after the input tables. Dependencies are declared with a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load the named statement with all its dependencies included."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the dependencies of `sql` as common table expressions."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql`, keyed by name, in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            query = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies
