"""SQL predicate builders with explicit null semantics.

Checks are declared as SQL strings so that they can be listed, inspected and stored in configuration.
A condition that evaluates to null never counts as a violation. When a null must count, use one of
the builders whose docstring mentions nulls.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from tillhouse.functions.literals import literal

EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"
PHONE_PATTERN = r"[0-9]{10,15}"

UPDATED_BEFORE_CREATED = "updated_at < created_at"


def trim_upper_ascii(expr: str) -> str:
    """Trim spaces and uppercase ASCII letters, leaving non-ASCII letters unchanged."""
    return f"translate(trim({expr}), '{ascii_lowercase}', '{ascii_uppercase}')"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build a predicate that is true if the column is in ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else f"({column} <> {column})"


def not_in(column: str, values: Iterable[str]) -> str:
    """Build a predicate that is true if the column is not in ``values``."""
    return f"(NOT {is_in(column, values)})"


def null_or_not_in(column: str, values: Iterable[str]) -> str:
    """Build a predicate that is true if the column is null or not in ``values``."""
    return f"({is_in(column, values)} IS NOT TRUE)"


def null_or_not_equal(left: str, right: str) -> str:
    """Build a predicate that is true if the operands differ or either is null."""
    return f"(({left} = {right}) IS NOT TRUE)"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true if any of the columns is null."""
    return any_of(f"{column} IS NULL" for column in columns)


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; the predicate is false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def matches(column: str, pattern: str) -> str:
    """Build a full-match regex predicate. Unlike ``$``, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({column} RLIKE {literal(anchored)})"
