"""Reference SQL implementations of the jobs, for cross-checking their results with DuckDB.

A job's reference query is ``sql/<job name>.sql`` in the job's package. It reads the warehouse tables
as views with the same names, and may use the shared definitions in ``operators/sql``.
"""

import re
from collections.abc import Callable
from importlib import resources

_SQL_DEFINITIONS_DIR = resources.files("cyclewatch.operators") / "sql"


def build_crosscheck_sql(job: Callable) -> str | None:
    """Return a self-contained reference query for the job, or None if it has no SQL equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        prepend_sql_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_sql_definitions(query: str) -> str:
    """Prepend a CTE for each shared definition that the query references."""
    files = {
        file.name.removesuffix(".sql"): file for file in _SQL_DEFINITIONS_DIR.iterdir()
    }
    ctes = [
        f"{name} AS (\n{prepend_sql_definitions(files[name].read_text(encoding='utf-8'))}\n)"
        for name in sorted(files)
        if re.search(rf"\b{name}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query
