"""Reference SQL queries for validating job output with DuckDB.

Each ``.sql`` file sits next to the code it validates, and refers to the tables of a data directory
by their file names. A line such as ``-- uses: current_grades, folded_users`` declares dependencies
on other files, whose results it can then query as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_duckdb_sql(name: str, extra_dir: Path | None = None) -> str:
    """Load the query in ``name.sql`` with its dependencies as CTEs, also searching ``extra_dir`` if given."""
    search_dirs = [Path(__file__).parent, *([extra_dir] if extra_dir else [])]
    paths_by_name = {
        path.stem: path
        for search_dir in search_dirs
        for path in search_dir.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = paths_by_name[query_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
