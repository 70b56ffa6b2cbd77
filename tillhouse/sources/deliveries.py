"""Filter and split tables by batch date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame


def filter_by_batch_date(
    df: DataFrame, after: date | None = None, until: date | None = None
) -> DataFrame:
    """Return rows where ``after < batch_date <= until``. Both bounds are optional."""
    if after:
        df = df.filter(f"batch_date > DATE '{after}'")
    if until:
        df = df.filter(f"batch_date <= DATE '{until}'")
    return df


def split_by_batch_date(df: DataFrame, cutoff_dates: Sequence[date]) -> list[DataFrame]:
    """Split a DataFrame into consecutive batch date ranges, starting a new range after each cutoff date."""
    return [
        filter_by_batch_date(df, *bounds)
        for bounds in pairwise([None, *sorted(cutoff_dates), None])
    ]
