"""Skew-aware window aggregates that split hot keys across multiple tasks.

A standard window sorts all rows for a key in one task. This module uses a small sample to detect
hot keys and range-partitions each one into chunks. The window runs per chunk, and each row's result
is combined with the partial aggregates of the key's other chunks, joined from a table with one row
per chunk. Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

MIN_CHUNK_ROWS_SETTING = "spark.tillhouse.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 32_768

# Chunk size scales with the input, which bounds the sample at about MAX_CHUNKS * SAMPLES_PER_CHUNK
# rows and the broadcast tables below at about MAX_CHUNKS rows.
MAX_CHUNKS = 8192
SAMPLES_PER_CHUNK = 16

# An input of at most this many chunks is too small for skew to matter.
_SMALL_INPUT_CHUNKS = 4

AggregateFunction = Literal["count", "min", "max", "nearest"]

# SQL templates per function: (aggregate rows, aggregate per-chunk partials, combine both results).
_AGGREGATE_TEMPLATES = {
    "count": ("count({})", "sum({})", "{} + coalesce({}, 0)"),
    "min": ("min({})", "min({})", "least({}, {})"),
    "max": ("max({})", "max({})", "greatest({}, {})"),
    "nearest": ("last({}, true)", "last({}, true)", "coalesce({}, {})"),
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the preceding or following rows, ignoring nulls."""

    function: AggregateFunction
    value: str
    looks_ahead: bool

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the OVER clause for the preceding or following rows, excluding the current row."""
        direction = "DESC" if self.looks_ahead else "ASC"
        return (
            f"OVER (PARTITION BY {', '.join(partition_by)}"
            f" ORDER BY {', '.join(f'{name} {direction}' for name in order_by)}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    def over_rows(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return SQL for the aggregate within the current row's window partition."""
        return f"{_AGGREGATE_TEMPLATES[self.function][0].format(self.value)} {self.frame(partition_by, order_by)}"

    def chunk_total(self, sort_key: str) -> str:
        """Return SQL for the partial aggregate of an entire chunk."""
        if self.function != "nearest":
            return _AGGREGATE_TEMPLATES[self.function][0].format(self.value)
        agg_func = "min_by" if self.looks_ahead else "max_by"
        return f"{agg_func}({self.value}, IF({self.value} IS NULL, NULL, {sort_key}))"

    def over_chunks(self, partial_col: str) -> str:
        """Return SQL that merges the partial aggregates of the preceding or following chunks."""
        return f"{_AGGREGATE_TEMPLATES[self.function][1].format(partial_col)} {self.frame(['_key'], ['_chunk'])}"

    def combine(self, within_chunk: str, cross_chunk: str) -> str:
        """Return SQL that combines a row's within-chunk and cross-chunk aggregates."""
        return _AGGREGATE_TEMPLATES[self.function][2].format(within_chunk, cross_chunk)


def agg_preceding(
    function: AggregateFunction, value_expr: str = "1"
) -> RunningAggregate:
    """Define a count, min, max or nearest non-null aggregate over a key's preceding rows."""
    return RunningAggregate(function, value_expr, looks_ahead=False)


def agg_following(
    function: AggregateFunction, value_expr: str = "1"
) -> RunningAggregate:
    """Define a count, min, max or nearest non-null aggregate over a key's following rows."""
    return RunningAggregate(function, value_expr, looks_ahead=True)


class OrderedGroups:
    """A window partitioned by ``key`` and sorted by ``order``, nulls first. Null keys form a group.

    ``like`` is sampled once, on construction. It only needs the same distribution as the data to
    be processed, so pass a cheap scan rather than a join result. ``order`` should be unique within
    each key, because rows with equal sort keys are never split across chunks.
    """

    def __init__(self, key: Sequence[str], order: Sequence[str], like: DataFrame):
        self.key = list(key)
        self.order = list(order)
        self._group = f"struct({', '.join(key)})"
        self._position = f"struct({', '.join(order)})"
        self._cuts: DataFrame | None = None
        self._most_cuts = 0
        self._find_cuts(like)

    @property
    def has_hot_keys(self) -> bool:
        return self._cuts is not None

    def annotate(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per named aggregate."""
        if not self.has_hot_keys:
            window_exprs = (
                f"{agg.over_rows(self.key, self.order)} AS {name}"
                for name, agg in aggregates.items()
            )
            return df.selectExpr("*", *window_exprs)
        cross_chunk_df = broadcast(self._carried_into_chunks(df, aggregates))
        chunk_key = [*self.key, "_chunk"]
        within_chunk_df = self._with_chunks(df, "left").selectExpr(
            "*",
            *(
                f"{agg.over_rows(chunk_key, self.order)} AS _own_{name}"
                for name, agg in aggregates.items()
            ),
        )
        return within_chunk_df.join(
            cross_chunk_df, ["_key", "_chunk"], "left"
        ).selectExpr(
            *df.columns,
            *(
                f"{agg.combine(f'_own_{name}', f'_other_{name}')} AS {name}"
                for name, agg in aggregates.items()
            ),
        )

    def _find_cuts(self, like: DataFrame) -> None:
        spark = like.sparkSession
        total_rows = like.count()
        min_chunk_rows = int(
            spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))
        )
        chunk_rows = max(min_chunk_rows, SAMPLES_PER_CHUNK, total_rows // MAX_CHUNKS)
        if total_rows <= _SMALL_INPUT_CHUNKS * chunk_rows:
            return
        sample_df = like.selectExpr(*self.key, *self.order).sample(
            SAMPLES_PER_CHUNK / chunk_rows, seed=0
        )
        # Most inputs have no hot keys, so check first using only the key columns.
        if (
            sample_df.groupBy(*self.key)
            .count()
            .filter(f"count > {SAMPLES_PER_CHUNK}")
            .isEmpty()
        ):
            return
        boundaries_df = (
            sample_df.groupBy(expr(f"{self._group} AS _key"))
            .agg(expr(f"sort_array(collect_list({self._position})) AS sampled"))
            .filter(f"size(sampled) > {SAMPLES_PER_CHUNK}")
            .selectExpr(
                "_key",
                f"filter(sampled, (p, i) -> i > 0 AND i % {SAMPLES_PER_CHUNK} = 0) AS _cuts",
            )
        )
        boundaries_table = boundaries_df.toArrow()
        if boundaries_table.num_rows:
            self._cuts = spark.createDataFrame(boundaries_table, boundaries_df.schema)
            self._most_cuts = max(
                len(boundaries) for boundaries in boundaries_table["_cuts"]
            )

    def _with_chunks(self, df: DataFrame, how: Literal["left", "inner"]) -> DataFrame:
        """Add the ``_chunk`` index, keeping all rows (left join) or only hot keys (inner join).

        The index is the number of the key's chunk boundaries at or before the row. It is found by
        binary search, unrolled into projections to stay within codegen. The single-element
        ``explode`` acts as an optimization barrier: it stops the optimizer from pushing filters or
        join keys through the projections, which would triple the expression size at each step.
        """
        passthrough_cols = [*df.columns, "_key", "_cuts"]
        keyed_df = df.selectExpr("*", f"{self._group} AS _key")
        chunked_df = keyed_df.join(broadcast(self._cuts), "_key", how).selectExpr(
            *passthrough_cols, "0 AS _chunk"
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = f"_chunk + {1 << bit}"
            chunk_expr = f"IF(get(_cuts, {candidate} - 1) <= {self._position}, {candidate}, _chunk)"
            chunked_df = chunked_df.selectExpr(
                *passthrough_cols, f"{chunk_expr} AS _chunk"
            )
        return chunked_df.selectExpr(
            *df.columns, "_key", "explode(array(_chunk)) AS _chunk"
        )

    def _carried_into_chunks(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per hot-key chunk, with aggregates over the preceding or following chunks."""
        partials = (
            expr(f"{agg.chunk_total(self._position)} AS {name}")
            for name, agg in aggregates.items()
        )
        cross_chunk_exprs = (
            f"{agg.over_chunks(name)} AS _other_{name}"
            for name, agg in aggregates.items()
        )
        by_chunk = self._with_chunks(df, "inner").groupBy("_key", "_chunk")
        return by_chunk.agg(*partials).selectExpr("_key", "_chunk", *cross_chunk_exprs)
