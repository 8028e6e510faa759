"""Reference implementations of the exact jobs, in plain SQL for DuckDB.

Each package keeps these statements in its sql folder, one per file, named after the result. They reference the
archive's tables and each other's results by name. They are written for clarity rather than speed,
and the tests compare the Spark jobs' results against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Map `name` and every statement it transitively depends on to their direct dependencies."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[name])
        if table in _load_sql_statements()
    ]
    return {name: direct_deps} | {
        upstream: deps
        for table in direct_deps
        for upstream, deps in _resolve_dependencies(table).items()
    }


def build_standalone_query(name: str) -> str:
    """Build one query for `name` with its dependencies as CTEs, so that it needs only the archive's tables."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in cte_names
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
