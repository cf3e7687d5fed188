"""Reference DuckDB SQL for the queries and jobs, used as documentation and as a test oracle.

Each statement is stored in an ``sql`` folder next to the code it describes. A ``-- uses: a, b`` line declares
its dependencies, which are prepended as common table expressions. The placeholder ``<<a>>`` inlines the full
statement a, whose raw input names then resolve to the tables in scope at that point.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INLINE_PATTERN = re.compile(r"<<(\w+)>>")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dependency in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the raw inputs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _INLINE_PATTERN.sub(
        lambda match: build_statement(match[1]), f"WITH {ctes}\nSELECT * FROM {name}"
    )
