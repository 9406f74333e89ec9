"""Reference SQL for each report, used as documentation and to compute expected results in tests.

The statements live in `sql` directories next to the code they describe. They run on DuckDB against
views named after the source tables, and may reference each other by name as if they were tables.
"""

import re
from functools import cache
from pathlib import Path


def build_definition_sql(name: str) -> str:
    """Build the query for the named definition, with its dependencies prepended as CTEs."""
    statements = _load_statements()
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order."""
    statements = _load_statements()
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[name])
    deps = [
        dep
        for table in tables
        if table in statements
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*deps, name]))
