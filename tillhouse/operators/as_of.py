"""As-of (point-in-time) join of each row to the version of its key that was valid at the row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import OrderedGroups, agg_preceding


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    valid_from: str,
    row_id: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the value columns of the latest version whose ``valid_from`` is at or before ``at``.

    ``versions`` must have one row per non-null key and timestamp, and ``row_id`` must not be null. The
    added columns are null for rows with no matching version. ``like`` is a cheaper DataFrame with the
    same distribution as ``df``, used to detect hot keys.

    Rows and versions are unioned into one timeline per key, and the versions are forward-filled.
    This costs a sort of both inputs and avoids pairing every row with every version.
    """
    value_cols = [name for name in versions.columns if name not in (key, valid_from)]
    changes = versions.selectExpr(
        key, f"{valid_from} AS {at}", f"struct({', '.join(value_cols)}) AS _version"
    )
    # Versions have a null row id, so they sort before rows with the same timestamp.
    order_cols = [at, row_id]
    sampling_df = union_all(
        [(like or df).selectExpr(key, *order_cols), changes.drop("_version")]
    )
    timeline = OrderedGroups([key], order_cols, like=sampling_df)
    return (
        timeline.annotate(
            union_all([df, changes]), _in_force=agg_preceding("nearest", "_version")
        )
        .filter(f"{row_id} IS NOT NULL")
        .selectExpr(*df.columns, "_in_force.*")
    )
