"""Independent reference queries in DuckDB SQL, used to verify the plans' results.

Each query reads the dataset's tables as views with the same names. An optional first line,
`-- uses: a, b`, declares dependencies on `a.sql` and `b.sql`, which the query can then read as tables.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _read_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _get_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    return (
        first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_USES_PREFIX)
        else []
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement, with all dependencies included as common table expressions."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = _get_dependencies(current)
        pending += graph[current]
    ctes = [
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in TopologicalSorter(graph).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
