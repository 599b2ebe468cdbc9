"""Reference SQL definitions of the expected job results.

Next to a package's jobs, ``sql/<name>.sql`` defines the output of the job with that name in DuckDB SQL,
without optimizing for scale. The tests validate each job against its definition. A definition may select
from the raw tables and from other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_definitions())


def build_query(name: str) -> str:
    """Build a self-contained query over the raw tables, with the definition and its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_definitions()[current]))
            & _load_sql_definitions().keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
