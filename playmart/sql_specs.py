"""Load this package's ``.sql`` files, which specify each job's expected output in DuckDB SQL.

They are independent reference implementations for tests and documentation; no job runs them. Each
file defines a relation of the same name and may select from other files and from the tables of a
dataset folder. A ``-- with a = b`` directive makes its dependencies read relation b instead of a.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SOURCE = re.compile(r"\b(FROM|JOIN) (\w+)")
_BINDING = re.compile(r"^-- with (\w+) = (\w+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load the named SQL file and its dependencies as a single statement."""
    return expand_ctes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_ctes(sql: str) -> str:
    """Prepend every SQL file the query depends on as a common table expression."""
    bindings = dict(_BINDING.findall(sql))
    ctes: dict[str, str] = {}

    def add_cte(name: str, renames: dict[str, str]) -> None:
        if name in _find_sql_files() and name not in ctes:
            cte_sql = _find_sql_files()[name].read_text(encoding="utf-8")
            cte_sql = _SOURCE.sub(
                lambda m: f"{m[1]} {renames.get(m[2], m[2])}", cte_sql
            )
            for _, source in _SOURCE.findall(cte_sql):
                add_cte(source, renames)
            ctes[name] = cte_sql

    for name in bindings.values():
        add_cte(name, {})
    for _, name in _SOURCE.findall(sql):
        add_cte(name, bindings)
    if not ctes:
        return sql
    cte_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_clause}\nSELECT * FROM (\n{sql}\n)"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
