"""DuckDB reference SQL for verifying query results independently of the Spark implementation.

Each package stores its reference statements in its `sql` directory. A statement references raw tables by name
and can reference another statement's result by its file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def sql_for(name: str) -> str:
    """Return the statement in `<name>.sql` with its dependencies inlined, so it only needs the raw tables."""
    return inline_dependencies(statements()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    dependencies = dict.fromkeys(_resolve_dependencies(sql))
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statements()[name]})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [name for name in _TABLE_NAME.findall(sql) if name in statements()]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    ]
