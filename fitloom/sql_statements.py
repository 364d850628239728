"""Reference SQL queries that the tests use to validate the results of the Spark jobs.

Each query is written in DuckDB's dialect and stored in a ``sql`` folder next to its job. A query
can reference others by name if it declares them as dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_job_sql(name: str) -> str | None:
    """Build a self-contained query for a job, or return None if it has no SQL equivalent."""
    statements = _load_statements()
    if name not in statements:
        return None
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    )
    return [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ] + [name]
