"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions live in each area's ``sql`` directory. They specify query results and are not tuned for scale.
Analysts can use them to verify numbers locally, and the tests compare the Spark jobs against them. A definition
references raw tables and other definitions by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_sql_definitions() -> list[str]:
    """Return the names of the queries and intermediate tables that have a SQL definition."""
    return list(_texts())


def build_sql_definition(name: str) -> str:
    """Build a single SQL statement over the raw tables, with the definition's dependencies as CTEs."""
    sql_by_name = _texts()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current])
            if table in sql_by_name
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
