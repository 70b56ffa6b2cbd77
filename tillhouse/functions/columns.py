"""Column helpers for strings, monetary amounts, ratios and calendar periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dense_rank, desc, expr, lit, trunc

from tillhouse.datasets import MONEY_TOTAL, UNKNOWN
from tillhouse.functions.literals import literal


def coalesce_unknown(column: Column | str) -> Column:
    return coalesce(column, lit(UNKNOWN))


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 if the group has no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions in double precision, returning null on division by zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(date_column, "month").alias("month_start")


def concat_true_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the sorted, comma-separated names of the true SQL conditions, or '' if none is true."""
    name_exprs = [
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    ]
    return expr(f"concat_ws({', '.join([literal(','), *name_exprs])})")


def rank_descending(metric: str, dense: bool = False) -> Column:
    """Rank all rows by ``metric`` in descending order, with ties sharing a rank.

    The unpartitioned window runs in one task, so use it only on small reports (a row per region or campaign).
    """
    rank = dense_rank() if dense else F.rank()
    return rank.over(Window.orderBy(desc(metric)))
