"""Reference SQL statements, in DuckDB's dialect, for validating job results.

Each statement is a ``.sql`` file next to its job and reads the input tables as views. It may also
reference the result of another file by that file's name.
"""

from __future__ import annotations

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named job has a reference SQL statement."""
    return name in _find_sql_files()


def load_statement(name: str, **overrides: str) -> str:
    """Return the named statement as a single query, with its dependencies as CTEs.

    ``overrides`` models job options by mapping a statement name to a variant to use in its place. The variant may
    itself reference the statement it replaces.
    """
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for original, variant in overrides.items():
            sql = (
                sql if cte_name == variant else re.sub(rf"\b{original}\b", variant, sql)
            )
        for dependency in re.findall(r"\b(?:from|join)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"with {cte_definitions}\nselect * from {name}"
