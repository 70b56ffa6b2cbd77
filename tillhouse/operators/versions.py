"""Deduplication and upsert logic for rows that share a business key.

The latest version is selected with an aggregation rather than a window. Map-side partial aggregation
reduces each task's rows to one per key, so keys with many versions do not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.datasets import Dataset
from tillhouse.functions.predicates import any_null


def latest_row_expr(order_by: Sequence[str]) -> str:
    """Return SQL for a group's latest row as a struct, ordered by the given columns with nulls lowest."""
    return f"max(struct({', '.join(order_by)}))"


def get_latest_rows(
    df: DataFrame, dataset: Dataset, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per non-null key by dataset precedence, optionally selecting ``columns``.

    Columns with lower precedence than all requested ones cannot affect the result and are not read.
    """
    output_cols = list(columns) or dataset.columns
    order_by = dataset.precedence
    prefix_len = max(
        (order_by.index(name) + 1 for name in output_cols if name not in dataset.key),
        default=0,
    )
    keyed_df = df.filter(f"NOT {any_null(dataset.key)}")
    if prefix_len == 0:
        return keyed_df.selectExpr(*dataset.key).distinct().selectExpr(*output_cols)
    latest_df = keyed_df.groupBy(*dataset.key).agg(
        expr(f"{latest_row_expr(order_by[:prefix_len])} AS latest")
    )
    return latest_df.selectExpr(
        *(name if name in dataset.key else f"latest.{name}" for name in output_cols)
    )


def merge_versions(
    stored_df: DataFrame, incoming_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Determine the upsert action for each incoming key.

    Returns one row per incoming key, with the columns of its latest incoming row, the stored row as
    the ``previous`` struct, and an ``action``: inserted, updated, or unchanged if the stored row has
    equal or higher precedence.
    """
    version_expr = f"struct({', '.join(dataset.precedence)})"
    old_df = stored_df.selectExpr(*dataset.key, f"{version_expr} AS previous")
    new_df = incoming_df.selectExpr(*dataset.key, f"{version_expr} AS offered")
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*dataset.key)
        .agg(expr("max(previous) AS previous"), expr("max(offered) AS offered"))
        .filter("offered IS NOT NULL")
        .selectExpr(
            *dataset.key,
            "offered.*",
            "previous",
            """CASE WHEN previous IS NULL THEN 'inserted'
                    WHEN offered > previous THEN 'updated'
                    ELSE 'unchanged' END AS action""",
        )
    )
