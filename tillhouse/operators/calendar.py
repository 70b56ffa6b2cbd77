"""Gap filling for time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame


def fill_gaps(
    df: DataFrame,
    period_col: str,
    unit: Literal["day", "month"],
    by: Sequence[str] = (),
    common_span: bool = False,
) -> DataFrame:
    """Add a row with null measures for each missing period between a series' first and last periods.

    ``df`` must already be aggregated to one row per ``by`` group and period, so window sizes scale
    with the number of periods rather than the raw data volume. With ``common_span``, every series
    spans the earliest to the latest period across all series, and a row with a null period is enough
    to generate a series for its group.
    """
    step = f"INTERVAL 1 {unit}"
    series_window = (
        f"OVER ({'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY {period_col})"
    )
    first_period = f"min({period_col}) OVER ()" if common_span else period_col
    last_period = f"max({period_col}) OVER ()" if common_span else period_col
    measure_cols = [name for name in df.columns if name not in (*by, period_col)]
    return (
        df.selectExpr(
            "*",
            f"IF(row_number() {series_window} = 1, {first_period}, {period_col}) AS _from",
            f"coalesce(lead({period_col}) {series_window} - {step}, {last_period}) AS _to",
        )
        .filter("_from <= _to")
        .selectExpr("*", f"explode(sequence(_from, _to, {step})) AS _period")
        .selectExpr(
            *by,
            *(
                f"IF(_period = {period_col}, {name}, NULL) AS {name}"
                for name in measure_cols
            ),
            f"_period AS {period_col}",
        )
        .selectExpr(*df.columns)
    )
