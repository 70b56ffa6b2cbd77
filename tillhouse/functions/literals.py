"""Render Python values as SQL literals."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping


def literal(value: str | int | float | bool | None) -> str:
    """Render ``value`` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to an unescaped ${name}, even inside a string literal.
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return str(value)


def to_sql_array(values: Iterable[str]) -> str:
    """Render strings as a SQL array expression."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def to_sql_map(entries: Mapping[str, str]) -> str:
    """Render a string-to-string mapping as a SQL map expression."""
    return f"map_from_arrays({to_sql_array(entries)}, {to_sql_array(entries.values())})"
