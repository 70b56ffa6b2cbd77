"""Top-N rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rank_top_n(
    df: DataFrame, measures: Mapping[str, str], tiebreaker: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per measure, with its name in ``ranking`` and the rank in ``place``.

    Ties are broken by ``tiebreaker`` ascending. All rankings are computed in one pass: Spark rewrites
    the row number filter as a limit that each task applies before the shuffle, so the window
    receives at most ``n`` rows per ranking from each task.
    """
    map_entries = ", ".join(
        f"'{name}', {measure}" for name, measure in measures.items()
    )
    window_spec = f"PARTITION BY ranking ORDER BY _score DESC, {tiebreaker}"
    return (
        df.selectExpr("*", f"explode(map({map_entries})) AS (ranking, _score)")
        .selectExpr(
            "ranking", f"row_number() OVER ({window_spec}) AS place", *df.columns
        )
        .filter(f"place <= {n}")
    )
