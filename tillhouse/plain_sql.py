"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored next to its module as ``<job>.sql``. The queries favour readability over
scalability and serve as both documentation and test oracles. They read the input tables by name and
can use the shared definitions in ``plans/definitions.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def render_job_sql(job: Callable) -> str | None:
    """Return the job's executable reference query, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return (
        with_shared_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(query: str) -> str:
    """Wrap the query so that the shared SQL definitions are in scope."""
    definitions_file = resources.files("tillhouse.plans") / "definitions.sql"
    return f"{definitions_file.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
