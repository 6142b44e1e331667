"""Load the jobs' reference SQL definitions as runnable DuckDB queries.

A file declares its dependencies on other files with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*extra_folders: Path) -> dict[str, str]:
    """Return a standalone query for each definition name, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *(
                resolved
                for dep in direct_deps
                for resolved in resolve_dependencies(dep)
            ),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
