"""Reference DuckDB queries that define each job's expected output for an extract.

Each package keeps these statements in its ``spec`` directory. They favor clarity over scalability
and share no logic with the Spark code, which is tested against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/spec/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_spec_names() -> set[str]:
    """Return the names of all spec statements."""
    return set(_load_statements())


def build_spec_query(name: str) -> str:
    """Build a single query for the statement ``name``, with its dependencies as CTEs.

    Placeholders in braces are expanded inline, so they can reference CTEs in the enclosing scope.
    """
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(r"\{([a-z_]+)\}", lambda match: build_spec_query(match[1]), query)


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
