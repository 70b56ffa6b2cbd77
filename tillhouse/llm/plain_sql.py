"""Reference implementations of selected jobs in plain DuckDB SQL, not designed to scale."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_reference_sql(job: Callable) -> str | None:
    """Return the query in ``<job>.sql``, or None if there is none. Queries read the corpus tables by name."""
    sql_file = resources.files(__package__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
