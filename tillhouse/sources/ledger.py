"""Detect unprocessed source rows for incremental loads.

A batch date is never considered final. Jobs store a fingerprint for each batch date they process and
reread that date when its fingerprint changes, for example after late-arriving rows or a backdated file.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.datasets import Dataset
from tillhouse.execution import collect_bounded
from tillhouse.functions.predicates import any_of
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.joins import union_all
from tillhouse.sources.deliveries import filter_by_batch_date
from tillhouse.sources.exports import Source

MAX_DAYS = 100_000

Fingerprints = Mapping[str, str]


class PendingRows:
    """A dataset's unprocessed rows up to ``until``, detected by comparison with the ``processed`` fingerprints.

    ``stamps`` maps new and changed batch dates to their fingerprints. Jobs store it with the rows they load.
    """

    def __init__(
        self,
        source: Source,
        dataset: Dataset,
        processed: Fingerprints,
        until: date | None = None,
    ):
        self._dataset, self._taken = dataset, processed
        self._is_dated = source.is_dated(dataset)
        self._rows = filter_by_batch_date(source.with_origin(dataset), until=until)
        fingerprint_expr = expr("string(sum(CAST(_stamp AS decimal(20, 0))))")
        fingerprints = dict(
            collect_bounded(
                self._rows.groupBy(expr("string(batch_date)")).agg(fingerprint_expr),
                MAX_DAYS,
            )
        )
        if None in fingerprints:
            raise ValueError(f"{dataset.name} has rows without a batch_date")
        self._calendar = sorted(fingerprints)
        self.stamps = {
            day: fingerprints[day]
            for day in self._calendar
            if processed.get(day) != fingerprints[day]
        }

    def rows(
        self, target_df: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return pending rows, optionally limited to ``days``, with the ``Source.with_origin`` columns except ``_stamp``.

        ``target_df`` holds the rows already loaded; only its changed batch dates are read. Duplicates count
        individually. An export without batch dates is compared in full, ignoring ``batch_date``.
        """
        days = set(self.stamps).intersection(self.stamps if days is None else days)
        changed_days = (
            days.intersection(self._taken)
            if self._is_dated or not self._taken
            else days
        )
        new_df = self._rows.filter(self._on(days - changed_days)).drop("_stamp")
        if not changed_days:
            return new_df
        existing_df = (
            target_df.filter(self._on(changed_days)) if self._is_dated else target_df
        )
        return new_df.unionByName(
            self._surplus(
                self._rows.filter(self._on(changed_days)).drop("_stamp"), existing_df
            )
        )

    def _on(self, days: Collection[str]) -> str:
        date_ranges = (
            list(dates)
            for is_selected, dates in groupby(self._calendar, days.__contains__)
            if is_selected
        )
        return any_of(
            f"batch_date BETWEEN DATE '{dates[0]}' AND DATE '{dates[-1]}'"
            for dates in date_ranges
        )

    def _surplus(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        match_columns = (
            self._dataset.columns if self._is_dated else self._dataset.content
        )
        other_columns = ", ".join(
            name for name in incoming_df.columns if name not in match_columns
        )
        signed_df = union_all(
            [
                incoming_df.selectExpr("*", "1L AS _sign"),
                existing_df.selectExpr("*", "-1L AS _sign"),
            ]
        )
        net_counts = signed_df.groupBy(
            *match_columns, expr("nvl2(read_fault, raw_record, NULL)")
        ).agg(
            expr("sum(_sign) AS _copies"),
            expr(f"max(IF(_sign > 0, struct({other_columns}), NULL)) AS _others"),
        )
        unmatched_df = net_counts.filter("_copies > 0").select(
            *match_columns, "_others.*", "_copies"
        )
        return repeat_rows(unmatched_df, "_copies")
