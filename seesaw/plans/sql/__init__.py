"""Plain DuckDB SQL versions of the deterministic queries, used as a readable spec and a test reference implementation.

Each ``.sql`` file is a single SELECT over views named after the feeds. A ``-- uses: a, b`` line declares dependencies
on other files, whose results can then be referenced by name. The ``steps`` folder holds intermediate statements that
are only used as dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a SQL statement with its transitive dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (
        (_SQL_DIR if name in names() else _SQL_DIR / "steps") / f"{name}.sql"
    ).read_text()
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
