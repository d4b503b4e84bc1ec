"""Assemble the ``.sql`` files that specify each job's output into runnable DuckDB queries.

The specs favour readability over performance, and the tests compare the Spark jobs against them.
A file declares the other files it depends on in a line starting with ``-- uses:``.
"""

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_spec_files() -> dict[str, Path]:
    """Return the SQL file of each job and shared step, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _parse_dependencies(sql: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    return [name.strip() for line in lines for name in line.split(",")]


def with_dependencies(sql: str) -> str:
    """Prepend a query's transitive dependencies as CTEs, so that it needs only views of the raw tables."""
    files = find_spec_files()
    sql_by_name = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in sql_by_name:
            sql_by_name[name] = files[name].read_text(encoding="utf-8")
            pending += _parse_dependencies(sql_by_name[name])
    order = TopologicalSorter(
        {name: _parse_dependencies(body) for name, body in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(f"{name} AS (\n{sql_by_name[name]})" for name in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_spec_sql(name: str) -> str:
    """Load a job's SQL spec as a runnable query."""
    return with_dependencies(find_spec_files()[name].read_text(encoding="utf-8"))
