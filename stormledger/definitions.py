"""Reference implementations of each query in plain DuckDB SQL.

The statements live in the ``sql`` folder next to each query's code. They are written for clarity,
not for scale, and share no code with the Spark jobs, so tests can compare the two implementations.
They read the raw tables by name and assume the default ``Study``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def build_sql_statement(name: str) -> str:
    """Build standalone SQL for the named query, with dependencies as CTEs in topological order."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [
            table for table in referenced_tables if table in statements
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
