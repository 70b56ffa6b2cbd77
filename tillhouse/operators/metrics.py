"""Row, key and join cardinality metrics, computed without row-level joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal
from tillhouse.operators.joins import union_all


class MetricsCollector:
    """Collects named counts from multiple DataFrames into one ``(metric, metric_value)`` table.

    Each call costs one scan of its DataFrame, regardless of how many metrics it defines. Values
    recorded under the same metric name are summed.
    """

    def __init__(self) -> None:
        self._parts: list[DataFrame] = []
        self.names: list[str] = []

    def count(
        self,
        df: DataFrame,
        conditions: Mapping[str, str],
        by: Mapping[str, str] | None = None,
    ) -> None:
        """Count the rows matching each SQL condition. See :meth:`add` for ``by``."""
        self.add(
            df,
            {name: f"IF({condition}, 1, 0)" for name, condition in conditions.items()},
            by,
        )

    def add(
        self,
        df: DataFrame,
        metric_exprs: Mapping[str, str],
        by: Mapping[str, str] | None = None,
    ) -> None:
        """Sum each SQL expression over all rows.

        ``by`` maps a prefix to a grouping expression. Each distinct non-null value of that
        expression adds a row count metric named ``<prefix>:<value>``.
        """
        by = by or {}
        group_cols = [F.expr(f"{expr} AS by_{prefix}") for prefix, expr in by.items()]
        aggs = [(literal(name), f"sum({expr})") for name, expr in metric_exprs.items()]
        aggs += [
            (f"concat('{prefix}:', string(by_{prefix}))", "count(*)") for prefix in by
        ]
        structs = ", ".join(
            f"struct({name} AS metric, {agg} AS metric_value)" for name, agg in aggs
        )
        aggregated_df = df.groupBy(*group_cols).agg(
            F.expr(f"array({structs}) AS metrics")
        )
        self.include(aggregated_df.selectExpr("inline(metrics)"))
        self.names += [name for name in metric_exprs if name not in self.names]

    def include(self, metrics_df: DataFrame) -> None:
        """Add precomputed ``(metric, metric_value)`` rows."""
        self._parts.append(metrics_df)

    def result(self) -> DataFrame:
        """Return all metrics. Explicitly named metrics default to 0 when their input is empty."""
        name_literals = ", ".join(map(literal, self.names))
        spark = self._parts[0].sparkSession
        defaults_df = spark.sql(
            f"SELECT explode(array({name_literals})) AS metric, 0L AS metric_value"
        )
        return (
            union_all([*self._parts, defaults_df])
            .filter("metric IS NOT NULL")
            .groupBy("metric")
            .agg(F.sum("metric_value").alias("metric_value"))
        )


def count_rows_by_key(
    key_cols: Sequence[str], *inputs: tuple[DataFrame, Mapping[str, str]]
) -> DataFrame:
    """Return one row per key in any input, including null keys, with row counts from each input.

    Each input pairs a DataFrame with a mapping of output column names to SQL conditions to count.
    Uniqueness, orphan counts and join cardinality can all be derived from the result, at the cost
    of one shuffle of pre-aggregated data.
    """
    flagged_df = union_all(
        df.selectExpr(
            *key_cols,
            *(f"{condition} AS {name}" for name, condition in conditions.items()),
        )
        for df, conditions in inputs
    )
    count_cols = [name for _, conditions in inputs for name in conditions]
    return flagged_df.groupBy(*key_cols).agg(
        *(F.expr(f"count_if({name}) AS {name}") for name in count_cols)
    )


def duplicate_rows(row_count: str) -> str:
    """Return SQL for a key's duplicate row count, excluding the first occurrence."""
    return f"greatest({row_count} - 1, 0)"


def unmatched_rows(key: str, row_count: str, other_count: str) -> str:
    """Return SQL counting a key's rows that have no match in the other table. Null keys never match."""
    return f"IF({key} IS NULL OR {other_count} = 0, {row_count}, 0)"


def unmatched_keys(key: str, row_count: str, other_count: str) -> str:
    """Return SQL that is 1 for a key in this table with no match in the other, and 0 otherwise."""
    return unmatched_rows(key, f"least({row_count}, 1)", other_count)


def matched_pairs(key: str, row_count: str, other_count: str) -> str:
    """Return SQL for the number of rows an inner join would produce for a key."""
    return f"IF({key} IS NULL, 0, {row_count} * {other_count})"


def count_date_ordered_pairs(
    key: str, earlier: tuple[DataFrame, str], later: tuple[DataFrame, str]
) -> DataFrame:
    """Count row pairs with the same key and strictly increasing dates. Sum ``pairs`` for the total.

    ``earlier`` and ``later`` are ``(DataFrame, date expression)`` tuples. Rows are pre-aggregated
    by key and day, so each window partition holds at most one row per calendar day.
    """
    inputs = [
        (df.selectExpr(key, f"{date_expr} AS day").dropna(), {name: "true"})
        for name, (df, date_expr) in {"earlier": earlier, "later": later}.items()
    ]
    window_spec = f"PARTITION BY {key} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return count_rows_by_key([key, "day"], *inputs).selectExpr(
        f"later * coalesce(sum(earlier) OVER ({window_spec}), 0) AS pairs"
    )
