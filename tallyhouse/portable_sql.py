"""Reference SQL for the reports, written independently of their Spark implementations.

Each subject area keeps its queries in a ``sql`` directory. They use the DuckDB dialect, expect the feeds as tables,
and assume the default business date. A ``-- reads: a, b`` line declares a query's dependencies on other queries.
"""

import re
from collections.abc import Iterable
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def find_sql_files(search_dirs: Iterable[Path] = (SQL_LIBRARY_DIR,)) -> dict[str, Path]:
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def build_standalone_sql(
    name: str, search_dirs: Iterable[Path] = (SQL_LIBRARY_DIR,)
) -> str:
    """Return the named query with all its transitive dependencies included as CTEs."""
    sql_files, ctes = find_sql_files(search_dirs), {}

    def add_cte(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- reads: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, f"{query_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
