"""Reference SQL statements, in DuckDB's dialect, that specify each job's expected output.

Each lives in a ``sql`` folder next to the code it describes. They are written for clarity and
are independent of the Spark code, so tests can compare the two. A statement references input
tables by name and other statements by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _get_dependencies(statement: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
    return [table for table in tables if table in _load_statements()]


def inline_dependencies(statement: str) -> str:
    """Build a single query with the transitive dependencies of ``statement`` inlined as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = _get_dependencies(statement)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _get_dependencies(_load_statements()[name])
            pending += dependencies[name]
    order = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS (\n{_load_statements()[name]})" for name in order]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{statement})"])
        + "\nSELECT * FROM result"
    )


def get_sql_spec(name: str) -> str:
    """Return the named SQL spec as a single query over the input tables."""
    return inline_dependencies(_load_statements()[name])


def get_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return set(_load_statements())
