"""Key range filters for predicate pushdown, so Parquet scans can skip data that cannot match a set of keys."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.functions.literals import literal
from tillhouse.functions.predicates import any_of

MAX_RANGES = 48
_PREFIX_LENGTHS = 12


def build_key_range_filter(keys_df: DataFrame, key_col: str) -> str:
    """Build a SQL predicate of at most ``MAX_RANGES`` ranges covering all non-null values of a string column.

    Keys are grouped by the longest prefix that stays within the limit. Ids increase over time, so a load's
    keys usually form one recent range plus a few narrow ranges for updates to older rows.
    """
    prefix = expr(f"left(key, least({_PREFIX_LENGTHS}, length(key) - 2)) AS prefix")
    min_max_aggs = F.min("key").alias("low"), F.max("key").alias("high")
    finest_ranges = (
        keys_df.selectExpr(f"{key_col} AS key")
        .dropna()
        .groupBy(prefix)
        .agg(*min_max_aggs)
    )
    prefixes = finest_ranges.selectExpr(
        "*", f"explode(sequence(0, {_PREFIX_LENGTHS})) AS length"
    )
    groups = prefixes.groupBy("length", expr("left(prefix, length)"))
    limit = (_PREFIX_LENGTHS + 1) * MAX_RANGES + 1
    predicates: list[str] = []
    range_rows = groups.agg(F.min("low"), F.max("high")).orderBy("length").take(limit)
    for _, rows_for_length in groupby(range_rows, lambda row: row.length):
        candidate_predicates = [
            f"{key_col} BETWEEN {literal(low)} AND {literal(high)}"
            for *_, low, high in rows_for_length
        ]
        if len(candidate_predicates) > MAX_RANGES:
            break
        predicates = candidate_predicates
    return any_of(predicates)
