"""Incremental extraction of rows changed since the last run, using a persisted watermark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDER_HEADERS, Dataset
from tillhouse.execution import observe_metrics, run_concurrently
from tillhouse.functions.literals import literal
from tillhouse.operators.metrics import count_rows_by_key
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.deliveries import filter_by_batch_date
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

# Inclusive batch date cutoff for each backfill run; None means no cutoff.
BACKFILL_RUNS = (date(2024, 9, 30), date(2024, 10, 31), date(2024, 11, 30), None)


class WatermarkExtract:
    """Extracts the rows of an export whose ``updated_at`` is later than the watermark minus an overlap.

    The watermark is the maximum ``updated_at`` extracted so far; without one, a run does a full
    extract. Rows that arrive too late for the overlap window are written to ``missed`` so they
    are not silently lost. The watermark is stored in the run's log entry, which is committed
    last, so an interrupted run does not advance it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        dataset: Dataset,
        overlap: timedelta = timedelta(days=1),
    ):
        self.dataset = dataset
        self.overlap = overlap
        folder = f"extracts/{dataset.name}"
        key_schema = ", ".join(f"{name} {dataset.types[name]}" for name in dataset.key)
        self.taken = warehouse.append_table(f"{folder}/taken", dataset.schema)
        self.missed = warehouse.append_table(f"{folder}/missed", dataset.schema)
        self.keys = warehouse.append_table(f"{folder}/keys", key_schema)
        self.log = warehouse.log(f"extract_{dataset.name}")

    def run(self, source_df: DataFrame) -> dict[str, Any]:
        """Extract changed rows from the current source snapshot and log the run."""
        run_no = self.log.next_number()
        last_run = self.log.last()
        watermark = f"CAST({literal(last_run.get('watermark_after'))} AS timestamp_ntz)"
        last_batch_date = f"date({literal(last_run.get('seen_until'))})"
        overlap = f"INTERVAL {self.overlap.total_seconds()} SECONDS"
        is_in_window = f"({watermark} IS NULL OR updated_at > {watermark} - {overlap})"
        is_new_batch = f"({last_batch_date} IS NULL OR batch_date > {last_batch_date})"
        extracted_df = source_df.filter(is_in_window)
        late_df = source_df.filter(f"{is_new_batch} AND {is_in_window} IS NOT TRUE")
        watermark_exprs = {
            "newest": f"greatest(max(updated_at), {watermark})",
            "seen_until": f"greatest(max(batch_date), {last_batch_date})",
        }
        extract_metrics, late_metrics, key_counts = run_concurrently(
            source_df.sparkSession,
            partial(self.taken.write, run_no, extracted_df, **watermark_exprs),
            partial(self.missed.write, run_no, late_df, **watermark_exprs),
            partial(self._register_keys, run_no, extracted_df),
        )
        return self.log.commit(
            run_no,
            watermark_before=last_run.get("watermark_after"),
            watermark_after=extract_metrics["newest"],
            seen_until=max(
                filter(
                    None, [extract_metrics["seen_until"], late_metrics["seen_until"]]
                ),
                default=None,
            ),
            taken_rows=extract_metrics["rows"],
            missed_rows=late_metrics["rows"],
            **key_counts,
        )

    def _register_keys(self, run_no: int, extracted_df: DataFrame) -> dict[str, int]:
        """Store the keys that no earlier run extracted, and return the counts of new and known keys."""
        key_counts_df = count_rows_by_key(
            self.dataset.key,
            (extracted_df.dropna(subset=self.dataset.key), {"now": "true"}),
            (self.keys.read(before=run_no), {"earlier": "true"}),
        )
        key_counts_df, observation = observe_metrics(
            key_counts_df, known_keys="count_if(now > 0 AND earlier > 0)"
        )
        return {
            "new_keys": self.keys.write(run_no, key_counts_df.filter("earlier = 0"))[
                "rows"
            ],
            **observation.get,
        }


def incremental_order_extract(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    runs: Sequence[date | None] = BACKFILL_RUNS,
) -> DataFrame:
    """Run the order extract once per cutoff date in ``runs`` and return the full run history."""
    orders_df = open_source(spark, source).read(ORDER_HEADERS)
    extract = WatermarkExtract(open_warehouse(spark, warehouse), ORDER_HEADERS)
    for cutoff_date in runs:
        extract.run(filter_by_batch_date(orders_df, until=cutoff_date))
    report_df = extract.log.read(
        "entry_no int, watermark_before timestamp_ntz, watermark_after timestamp_ntz,"
        " taken_rows bigint, missed_rows bigint, new_keys bigint, known_keys bigint"
    )
    column_renames = {
        "entry_no": "run_no",
        "new_keys": "new_orders",
        "known_keys": "known_orders",
    }
    return report_df.withColumnsRenamed(column_renames)
