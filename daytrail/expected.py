"""DuckDB reference queries that the tests use to verify job output.

Each query is stored next to its job as ``<result>.sql``. A ``-- uses: a, b`` line declares the other results
it depends on. The queries require the raw feeds to be registered as views and the time zone to be UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def build_expected_sql(result_name: str) -> str:
    """Build the full reference query for a result, including its dependencies."""
    statement = _load_statements()[result_name]
    return compose_sql(statement, _uses(statement))


def compose_sql(statement: str, dependencies: Iterable[str]) -> str:
    """Prepend the given dependencies, resolved transitively, to a statement as CTEs."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(dependencies))
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def _uses(statement: str) -> list[str]:
    lines = [
        line.removeprefix(_USES_DIRECTIVE)
        for line in statement.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    ]
    return [name.strip() for line in lines for name in line.split(",")]


def _resolve_dependencies(result_names: Iterable[str]) -> Iterator[str]:
    for name in result_names:
        yield from _resolve_dependencies(_uses(_load_statements()[name]))
        yield name
