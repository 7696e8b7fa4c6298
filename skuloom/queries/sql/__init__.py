"""Reference implementations of the queries in plain DuckDB SQL, not designed to scale.

A statement can reference the input tables and the other statements in this folder by name.
These files define the expected results for the tests; no Spark job runs them.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _texts() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained statement with its dependencies as common table expressions."""
    sql_by_name, ctes = _texts(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[cte_name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
