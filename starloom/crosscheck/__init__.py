"""Reference implementations of the jobs in DuckDB SQL, used to cross-check the Spark results.

A job's SQL file is named after the job and stored in its package's `sql` folder. Shared CTEs are
stored in this package's `sql` folder; a file declares the ones it depends on with a line such as
`-- uses: a, b as c`. Type coercion rules are defined once, against whichever input is aliased `as raw`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def crosscheck_sql(job: Callable) -> str | None:
    """Return a self-contained reference query for the job, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_shared_definitions(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_shared_definitions(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a query uses, in dependency order."""
    ctes: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for dependency in dependencies.split(", "):
            name, _, alias = dependency.partition(" as ")
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _resolve_shared_definitions(sql) | {alias or name: sql}
    return ctes
