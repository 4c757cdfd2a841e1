"""Load the DuckDB SQL reference implementations of the queries.

The ``sql`` directories next to the jobs contain one file per result. The SQL favors clarity over
scalability, shares no code with the jobs, and provides the expected results for the tests.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes a result from views named after the input tables.

    Other SQL files referenced in FROM or JOIN clauses are included as common table expressions.
    A ``{name}`` placeholder inlines a full definition, so it picks up any tables the enclosing file overrides.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8").strip()
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{([a-z_]+)\}", lambda match: load_sql_definition(match[1]), sql
        )

    add_cte(name)
    with_clause = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {with_clause}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether a result has a SQL definition. Approximate and model-based results have none."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
