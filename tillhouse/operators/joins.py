"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.session import enable_skew_join_splitting


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A table that was just
    aggregated by the join key does not qualify, so a hot key would end up in one task. Adding a hash
    of the key to the join condition forces dedicated shuffles, so the join always qualifies.

    No broadcast hint is set: Spark broadcasts the lookup table only if it finds it small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    mismatched_keys = [key for key in join_keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"join keys {mismatched_keys} must have the same type on both sides"
        )
    enable_skew_join_splitting(df.sparkSession)
    prefix = "_their_"
    while any(name.lower().startswith(prefix) for name in left_types):
        prefix = f"_{prefix}"
    key_aliases = {key: prefix + key for key in join_keys}
    hash_condition = (
        f"hash({', '.join(join_keys)}) = hash({', '.join(key_aliases.values())})"
    )
    condition = " AND ".join(
        [
            hash_condition,
            *(
                f"{left_key} = {right_key}"
                for left_key, right_key in key_aliases.items()
            ),
        ]
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Eagerly evaluate ``df`` and mark it for broadcast, or return it unchanged if it exceeds ``max_rows``.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would shuffle
    the other side of a join before learning the actual size.
    """
    first_rows = df.limit(max_rows + 1).toArrow()
    if first_rows.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(first_rows, df.schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
