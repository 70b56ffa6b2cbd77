"""Exact quantiles of monetary amounts for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.joins import broadcast_if_small, join_lookup

# Buckets per factor of e. The decimal(18,2) range fits in under 80,000 buckets, each 0.1% wide.
BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, group_col: str, amount_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact nearest-rank quantiles per group, with one column per named quantile.

    Quantile q is the ceil(q * n)-th smallest of a group's n amounts. To avoid sorting entire groups,
    a log-scale histogram locates the bucket containing each target rank, and only the distinct
    amounts in those buckets are sorted. ``df`` is scanned twice. ``group_col`` and ``amount_col``
    must not contain nulls.
    """
    bucket_expr = f"floor(signum({amount_col}) * log1p(abs({amount_col})) * {BUCKETS_PER_LOG_UNIT})"
    bucketed_df = df.selectExpr(
        group_col, f"{amount_col} AS amount", f"{bucket_expr} AS band"
    )
    target_ranks = {
        name: f"(total * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}"
        for name, q in quantiles.items()
    }
    target_buckets_df = (
        bucketed_df.groupBy(group_col, "band")
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {group_col}) AS total",
            f"sum(n) OVER (PARTITION BY {group_col} ORDER BY band) - n AS below",
        )
        .selectExpr(
            group_col,
            "band",
            "n",
            *(f"{rank} - below AS {name}" for name, rank in target_ranks.items()),
        )
        .filter(" OR ".join(f"{name} BETWEEN 1 AND n" for name in quantiles))
        .drop("n")
    )
    return (
        join_lookup(
            bucketed_df,
            broadcast_if_small(target_buckets_df),
            [group_col, "band"],
            "inner",
        )
        .groupBy(group_col, "band", "amount", *quantiles)
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {group_col}, band ORDER BY amount) AS reached",
        )
        .groupBy(group_col)
        .agg(
            *(
                expr(
                    f"max(IF({name} BETWEEN reached - n + 1 AND reached, amount, NULL)) AS {name}"
                )
                for name in quantiles
            )
        )
    )
