"""Reference SQL definitions of job results, in DuckDB's dialect.

Most jobs have an adjacent ``.sql`` file of the same name that defines the expected result as simply as possible,
without optimising for scale. Tests compare each job's output against it. A file's ``-- uses:`` line lists the
definitions it depends on; the input tables must be registered under their own names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    lines = re.findall(
        r"^-- uses: (.+)$", _files()[name].read_text(), flags=re.MULTILINE
    )
    direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_files()[cte_name].read_text()})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
