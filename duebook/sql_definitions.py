"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They favor clarity over
scalability, and the tests compare the Spark output against them.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_definition(name: str) -> str:
    """Return the named definition as a single SQL statement over the raw tables."""
    return with_definitions(_load_definitions()[name])


def with_definitions(query: str) -> str:
    """Prepend the definitions a query depends on, directly or transitively, as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in _load_definitions() and name not in ctes:
                collect_dependencies(_load_definitions()[name])
                ctes[name] = _load_definitions()[name]

    collect_dependencies(query)
    ctes["result"] = query
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"
