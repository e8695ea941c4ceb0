"""Reference SQL implementations of the reports and jobs.

Each query lives in the `sql` directory of the package it describes, and is written for DuckDB
against views named after the tables. The queries favour readability over speed, and the tests
compare the Spark results against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's transitive `-- uses:` dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def load_spec(name: str) -> str:
    """Return the named query as runnable SQL, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})"
        for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )
