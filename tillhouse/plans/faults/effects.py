"""Fault effects, each a mapping from column names to SQL expressions for their new values.

``RANDOM_COLUMN`` holds a large, uniformly distributed number that is deterministic per row and
fault, so every random choice is reproducible.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from tillhouse.functions.literals import literal

RANDOM_COLUMN = "_draw"

_MAX_MONEY = "9999999999999999.99"

ColumnUpdates = Mapping[str, str]


def _random_int_expr(low: int, high: int) -> str:
    return f"({low} + {RANDOM_COLUMN} % {high - low + 1})"


def _random_choice_expr(values: Iterable[str | int]) -> str:
    choices = [literal(value) for value in values]
    return (
        f"get(array({', '.join(choices)}), int({RANDOM_COLUMN} % {len(choices)}))"
        if choices
        else "NULL"
    )


def set_null(column: str) -> ColumnUpdates:
    return {column: "NULL"}


def set_one_of(column: str, *values: str | int) -> ColumnUpdates:
    return {column: _random_choice_expr(values)}


def set_number(column: str, low: int, high: int) -> ColumnUpdates:
    """Set ``column`` to a random integer from ``low`` to ``high``, inclusive."""
    return {column: _random_int_expr(low, high)}


def set_amount(column: str, low: int, high: int) -> ColumnUpdates:
    """Set ``column`` to a random amount with two decimal places from ``low`` to ``high``, inclusive."""
    return {column: f"{_random_int_expr(100 * low, 100 * high)} * 0.01"}


def set_id(column: str, pattern: str, low: int, high: int) -> ColumnUpdates:
    """Set ``column`` to a random ID from ``low`` to ``high``, inclusive, using a pattern such as ``P%06d``."""
    return {column: f"format_string({literal(pattern)}, {_random_int_expr(low, high)})"}


def scale(column: str, low: float, high: float) -> ColumnUpdates:
    """Multiply ``column`` by a random factor from ``low`` to ``high`` and round to cents.

    A result that would overflow the money type is clamped to its range. The effective factor falls below
    ``low`` only if every factor in the range would overflow.
    """
    factor_millionths = _random_int_expr(round(low * 1e6), round(high * 1e6))
    scaled_expr = (
        f"round({column} * CAST({factor_millionths} * 0.000001 AS decimal(12,6)), 2)"
    )
    return {
        column: f"nvl2({column}, least(greatest({scaled_expr}, -{_MAX_MONEY}), {_MAX_MONEY}), NULL)"
    }


def shift_days(column: str, base_column: str, low: int, high: int) -> ColumnUpdates:
    """Set ``column`` to ``base_column`` plus a random offset of ``low`` to ``high`` days, inclusive."""
    return {
        column: f"timestampadd(DAY, {_random_int_expr(low, high)}, CAST({base_column} AS timestamp_ntz))"
    }


def swap(first: str, second: str) -> ColumnUpdates:
    return {first: second, second: first}


def set_mismatched_child(
    column: str, parent_column: str, parent_by_child: Mapping[str, str]
) -> ColumnUpdates:
    """Set ``column`` to a random child whose parent in ``parent_by_child`` differs from ``parent_column``."""
    choice_expr = _random_choice_expr(parent_by_child)
    for row_parent in sorted(set(parent_by_child.values())):
        mismatch_expr = _random_choice_expr(
            child for child, parent in parent_by_child.items() if parent != row_parent
        )
        choice_expr = f"IF({parent_column} = {literal(row_parent)}, {mismatch_expr}, {choice_expr})"
    return {column: choice_expr}
