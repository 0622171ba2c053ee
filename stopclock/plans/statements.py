"""DuckDB SQL reference implementations of the queries, run over the same input tables.

The ``sql`` directory contains one file per result. The statements favour clarity over scalability,
and the tests compare the Spark query results against them. A ``-- uses: a, b`` directive includes
statements a and b as common table expressions (CTEs) with those names.
"""

import re
from collections.abc import Iterable
from importlib.resources import files
from importlib.resources.abc import Traversable

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Each SQL file is named after its query, unless that name collides with an input table.
FILE_NAME_OVERRIDES = {"stop_delay_events": "unmerged_facts"}


def build_query_statements(query_names: Iterable[str]) -> dict[str, str]:
    """Return the SQL statement for each query that has a SQL file, keyed by query name."""
    file_names = {name: FILE_NAME_OVERRIDES.get(name, name) for name in query_names}
    return {
        name: build_statement(file_name)
        for name, file_name in file_names.items()
        if _get_sql_file(file_name).is_file()
    }


def build_statement(name: str) -> str:
    """Build a complete SQL statement with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _get_sql_file(name).read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: sql}


def _get_sql_file(name: str) -> Traversable:
    return files(__package__).joinpath("sql", f"{name}.sql")
