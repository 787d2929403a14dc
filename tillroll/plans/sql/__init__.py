"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify results.

Each file contains one query over the data folder's tables. A query may reference another by its
file name, and :func:`build_statement` prepends those dependencies as common table expressions.
"""

import re
from functools import cache
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether a reference query exists; SQL can't cover estimates, models or binary files."""
    return name in _read_sql_sources()


def build_statement(name: str) -> str:
    """Build the complete SQL for a query, including its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_read_sql_sources()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_sources()[name])
    deps = [
        dep
        for ref in table_refs
        if ref in _read_sql_sources()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*deps, name]))


@cache
def _read_sql_sources() -> dict[str, str]:
    sql_files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
