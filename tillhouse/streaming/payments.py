"""Streaming jobs on payment events."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tillhouse.datasets import ONLINE_PAYMENT_METHODS, PAYMENTS
from tillhouse.execution import cached, run_concurrently
from tillhouse.functions.columns import safe_divide
from tillhouse.functions.predicates import any_null, is_in
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob

_HAS_NULL_REQUIRED_FIELD = any_null(["payment_id", "updated_at"])


class PaymentDedup(StreamJob):
    """Deduplicates payment events across all batch dates.

    New versions and conflicting rows of a payment are distinct events and are all kept. Rows with
    a null ``payment_id`` or ``updated_at`` are quarantined.
    """

    name = "payment_dedup"
    inputs = (PAYMENTS,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        event_schema = ", ".join(
            f"{name} {PAYMENTS.types[name]}" for name in PAYMENTS.content
        )
        self.events = self.home.append_table("events", event_schema)
        self.quarantine = self.home.append_table("quarantine", PAYMENTS.schema)

    def transform(self, payments: DataFrame) -> DataFrame:
        events = self.first_arrivals(
            payments.filter(f"NOT {_HAS_NULL_REQUIRED_FIELD}"), PAYMENTS.content
        )
        return events.unionByName(
            payments.filter(_HAS_NULL_REQUIRED_FIELD), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, Any]:
        with cached(batch_df):
            event_stats, quarantine_stats = run_concurrently(
                self.spark,
                partial(
                    self.events.write,
                    batch_id,
                    batch_df.filter(f"NOT {_HAS_NULL_REQUIRED_FIELD}"),
                ),
                partial(
                    self.quarantine.write,
                    batch_id,
                    batch_df.filter(_HAS_NULL_REQUIRED_FIELD),
                ),
            )
        return {
            "new_events": event_stats["rows"],
            "quarantined": quarantine_stats["rows"],
        }

    def result(self) -> DataFrame:
        return self.events.read()


class PaymentFailureWindows(StreamJob):
    """Counts finished online payment attempts and failures in windows that slide by one day."""

    name = "payment_failure_windows"
    inputs = (PAYMENTS,)

    def __init__(self, warehouse: Warehouse, window_days: int = 3):
        super().__init__(warehouse)
        self.window_days = window_days
        self.windows = self.home.keyed_table(
            "windows",
            "payment_method string, window_start date, attempts bigint, failures bigint",
            ["payment_method", "window_start"],
        )

    def transform(self, payments: DataFrame) -> DataFrame:
        finished = payments.filter(
            f"NOT {_HAS_NULL_REQUIRED_FIELD} AND payment_status IN ('COMPLETED', 'FAILED')"
        )
        online = finished.filter(is_in("payment_method", ONLINE_PAYMENT_METHODS))
        return self.first_arrivals(
            online, ["payment_id", "payment_method", "payment_status", "updated_at"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, Any]:
        windowed = batch_df.withColumn(
            "span", window("updated_at", f"{self.window_days} days", "1 day")
        )
        increments = windowed.selectExpr(
            "payment_method",
            "date(span.start) AS window_start",
            "1L AS attempts",
            "IF(payment_status = 'FAILED', 1L, 0L) AS failures",
        )
        return self.windows.add(batch_id, increments)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "failure_rate", safe_divide("failures", "attempts")
        )


def stream_payment_dedup(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream payments and return the deduplicated events."""
    job = PaymentDedup(open_warehouse(spark, warehouse))
    return job.backfill(open_source(spark, source), slices)


def stream_payment_failure_windows(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream payments and return each online method's failure rate per three-day sliding window."""
    job = PaymentFailureWindows(open_warehouse(spark, warehouse))
    return job.backfill(open_source(spark, source), slices)
