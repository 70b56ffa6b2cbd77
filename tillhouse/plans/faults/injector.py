"""Inject faults into a table, applying each to a deterministic, exact-size sample of rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.literals import literal
from tillhouse.operators.copies import with_content_ids
from tillhouse.operators.sampling import SampleSpec, find_sample_thresholds, ticket
from tillhouse.plans.faults.effects import RANDOM_COLUMN, ColumnUpdates

DEFAULT_SEED = 141


@dataclass(frozen=True)
class Fault:
    """A known defect, injected into a fraction ``rate`` of the eligible rows (at least one row).

    A fault without ``changes`` duplicates each sampled row. ``among`` is a ``(column, value)``
    filter that restricts the eligible rows, evaluated when the fault is applied.
    """

    name: str
    rate: float
    changes: ColumnUpdates = field(default_factory=dict)
    among: tuple[str, str | bool] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.rate <= 1:
            raise ValueError(f"the rate of {self.name} must be above 0 and at most 1")

    def hits(self, eligible_count: int) -> int:
        """Return the sample size. Exact arithmetic avoids floating-point error: 0.29 of 100 is 29."""
        return max(1, int(Fraction(str(self.rate)) * eligible_count))


def inject_faults(
    df: DataFrame, faults: Sequence[Fault], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply the faults in order, each to the output of the previous one.

    Returns all rows with two extra columns: ``is_copy`` and ``faults``, the comma-separated names of
    the faults applied to the row or inherited from its original. Sampling depends only on the seed
    and row content, so it is unaffected by row order, partitioning or task retries.
    """
    dirty_df = with_content_ids(df).selectExpr(
        "*", "false AS is_copy", "string(NULL) AS faults"
    )
    for group in _group_independent_faults(faults):
        sample_specs = [
            SampleSpec(_sample_hash_expr(fault, seed), fault.hits) for fault in group
        ]
        for fault, threshold in zip(
            group, find_sample_thresholds(dirty_df, sample_specs), strict=True
        ):
            is_sampled = f"{_sample_hash_expr(fault, seed)} <= {threshold}"
            dirty_df = (
                _apply_update_fault(dirty_df, fault, is_sampled, seed)
                if fault.changes
                else _apply_duplicate_fault(dirty_df, fault, is_sampled)
            )
    return dirty_df.selectExpr(*df.columns, "is_copy", "coalesce(faults, '') AS faults")


def _group_independent_faults(faults: Sequence[Fault]) -> Iterator[list[Fault]]:
    """Split faults into consecutive groups in which no fault changes the eligible rows of a later one."""
    group: list[Fault] = []
    for fault in faults:
        filter_column = fault.among[0] if fault.among else None
        if any(
            not earlier.changes or filter_column in earlier.changes for earlier in group
        ):
            yield group
            group = []
        group.append(fault)
    if group:
        yield group


def _sample_hash_expr(fault: Fault, seed: int) -> str:
    is_eligible = (
        f"{fault.among[0]} = {literal(fault.among[1])}" if fault.among else "true"
    )
    return f"IF({is_eligible}, {ticket('_id', seed, fault.name, 'row')}, NULL)"


def _append_fault_name(fault: Fault) -> ColumnUpdates:
    return {"faults": f"concat_ws(',', faults, {literal(fault.name)})"}


def _apply_update_fault(
    df: DataFrame, fault: Fault, is_sampled: str, seed: int
) -> DataFrame:
    random_expr = ticket("_id", seed, fault.name, "value")
    marked_df = df.selectExpr(
        "*", f"{is_sampled} AS _hit", f"{random_expr} AS {RANDOM_COLUMN}"
    )
    return _update_marked_rows(
        marked_df, {**fault.changes, **_append_fault_name(fault)}
    ).drop(RANDOM_COLUMN)


def _apply_duplicate_fault(df: DataFrame, fault: Fault, is_sampled: str) -> DataFrame:
    exploded_df = df.selectExpr(
        "*", f"explode(IF({is_sampled}, array(false, true), array(false))) AS _hit"
    )
    duplicate_updates = {
        "_id": f"xxhash64(_id, {literal(fault.name)})",
        "is_copy": "true",
    }
    return _update_marked_rows(
        exploded_df, {**duplicate_updates, **_append_fault_name(fault)}
    )


def _update_marked_rows(marked_df: DataFrame, updates: ColumnUpdates) -> DataFrame:
    """Apply all updates in one projection, so each reads the original values. Column types are preserved."""
    dtypes = dict(marked_df.dtypes)
    updated_columns = {
        name: expr(f"IF(_hit, try_cast({value} AS {dtypes[name]}), {name})")
        for name, value in updates.items()
    }
    return marked_df.withColumns(updated_columns).drop("_hit")
