"""Row-level validation against declarative rules, evaluated in a single projection."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.datasets import Dataset
from tillhouse.functions.columns import concat_true_condition_names
from tillhouse.functions.predicates import any_null
from tillhouse.operators.joins import join_lookup


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint against a parent table.

    Rules can read the boolean column ``name``, which indicates whether a parent row exists and is
    null if any foreign key column is null. ``on`` maps child columns to parent columns. ``facts``
    defines additional SQL aggregates over the matching parent rows, which rules can use by name.
    """

    name: str
    parent: Dataset
    on: Mapping[str, str]
    facts: Mapping[str, str] = field(default_factory=dict)


def validate(
    df: DataFrame,
    rules: Mapping[str, str],
    foreign_keys: tuple[ForeignKey, ...],
    read_parent: Callable[[Dataset], DataFrame],
) -> DataFrame:
    """Add a ``reasons`` column listing the rules each row violates, sorted and comma-separated.

    A rule is a SQL condition that is true for a violation; a null result passes. Rows are never
    dropped or duplicated.
    """
    checked_df = df
    for fk in foreign_keys:
        checked_df = _check_foreign_key(checked_df, fk, read_parent(fk.parent))
    return checked_df.withColumn(
        "reasons", concat_true_condition_names(rules)
    ).selectExpr(*df.columns, "reasons")


def get_referential_rules(
    rules: Mapping[str, str], foreign_keys: tuple[ForeignKey, ...]
) -> list[str]:
    """Return the names of rules that depend on a parent table, which an unchanged row may later pass."""
    lookup_cols = [name for fk in foreign_keys for name in (fk.name, *fk.facts)]
    return [
        rule
        for rule, condition in rules.items()
        if any(name in condition for name in lookup_cols)
    ]


def _check_foreign_key(
    df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    join_keys = [
        expr(f"{parent_col} AS {child_col}") for child_col, parent_col in fk.on.items()
    ]
    aggs = {fk.name: "true", **fk.facts}
    lookup_df = parent_df.groupBy(*join_keys).agg(
        *(expr(f"{agg} AS {name}") for name, agg in aggs.items())
    )
    parent_exists = f"IF({any_null(fk.on)}, NULL, {fk.name} IS NOT NULL)"
    return join_lookup(df, lookup_df, list(fk.on)).withColumn(
        fk.name, expr(parent_exists)
    )
