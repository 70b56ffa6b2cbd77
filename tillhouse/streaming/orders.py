"""Streaming jobs for order validation and late-arrival detection."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.contracts import exports as contracts
from tillhouse.datasets import ORDER_HEADERS
from tillhouse.execution import run_concurrently
from tillhouse.operators.joins import broadcast_if_small, join_lookup, union_all
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob


class OrderValidation(StreamJob):
    """Validates incoming orders against the batch data contract, accepting or quarantining each row."""

    name = "order_validation"
    inputs = (ORDER_HEADERS,)

    def __init__(self, warehouse: Warehouse, parents: Source):
        super().__init__(warehouse)
        self.parents = parents
        self.accepted = self.home.append_table("accepted", ORDER_HEADERS.schema)
        self.quarantine = self.home.append_table(
            "quarantine", f"{ORDER_HEADERS.schema}, reasons string"
        )

    def store(self, batch_df: DataFrame, load_id: int) -> dict[str, Any]:
        checked_df = contracts.ORDER_HEADERS.check(batch_df, self.parents)
        accepted_metrics, quarantine_metrics = run_concurrently(
            self.spark,
            partial(self.accepted.write, load_id, checked_df.filter("reasons = ''")),
            partial(self.quarantine.write, load_id, checked_df.filter("reasons <> ''")),
        )
        return {
            "accepted": accepted_metrics["rows"],
            "quarantined": quarantine_metrics["rows"],
        }

    def result(self) -> DataFrame:
        accepted_df = self.accepted.read().selectExpr(
            "*", "'accepted' AS outcome", "'' AS reasons"
        )
        return accepted_df.unionByName(
            self.quarantine.read().selectExpr("*", "'quarantined' AS outcome")
        )


class LateOrders(StreamJob):
    """Routes order rows to a late table when ``updated_at`` lags the high-water mark by more than ``tolerance``.

    The high-water mark (the ``frontier`` column) is the maximum ``updated_at`` of earlier batch dates. Unlike
    a Spark watermark, it advances per batch date rather than per micro-batch, so results do not depend on
    how many days a micro-batch contains. Rows added to a past date can only raise the high-water marks of
    later dates, so the on-time rows of those dates are re-evaluated.
    """

    name = "late_orders"
    inputs = (ORDER_HEADERS,)

    def __init__(self, warehouse: Warehouse, tolerance: timedelta = timedelta(days=1)):
        super().__init__(warehouse)
        self.tolerance = f"INTERVAL {tolerance.total_seconds()} SECONDS"
        self.late = self.home.append_table(
            "late", f"{ORDER_HEADERS.schema}, frontier timestamp_ntz"
        )
        self.timely_on_arrival = self.home.append_table(
            "timely", ORDER_HEADERS.schema, sort_by=["batch_date"]
        )
        self.days = self.home.append_table(
            "days", "batch_date date, newest timestamp_ntz"
        )
        self.counts = self.home.append_table(
            "counts",
            "event_date date, timely_rows bigint, late_rows bigint, max_delay_days int",
        )

    def transform(self, orders_df: DataFrame) -> DataFrame:
        return orders_df.filter("updated_at IS NOT NULL")

    def store(self, batch_df: DataFrame, load_id: int) -> dict[str, Any]:
        watermarks_df = broadcast_if_small(self._advance(batch_df, load_id))
        classified_df = join_lookup(batch_df, watermarks_df, "batch_date").selectExpr(
            "*", f"{self._is_behind('frontier')} AS is_late", "false AS was_timely"
        )
        on_time_df = classified_df.filter("NOT is_late")
        advanced_watermarks_df = watermarks_df.filter(
            "was_known AND NOT frontier <=> old_frontier"
        )
        min_date, max_date = advanced_watermarks_df.selectExpr(
            "min(batch_date)", "max(batch_date)"
        ).first()
        if min_date:
            history_df = self.timely_on_arrival.read(before=load_id).filter(
                col("batch_date").between(min_date, max_date)
            )
            newly_late_df = join_lookup(history_df, watermarks_df, "batch_date").filter(
                f"{self._is_behind('frontier')} AND NOT {self._is_behind('old_frontier')}"
            )
            classified_df = classified_df.unionByName(
                newly_late_df.selectExpr("*", "true AS is_late", "true AS was_timely")
            )
        counts_df = classified_df.groupBy(expr("date(updated_at) AS event_date")).agg(
            expr("count_if(NOT is_late) - count_if(was_timely) AS timely_rows"),
            expr("count_if(is_late) AS late_rows"),
            expr(
                "max(IF(is_late, datediff(batch_date, date(updated_at)), NULL)) AS max_delay_days"
            ),
        )
        late_metrics, *_ = run_concurrently(
            self.spark,
            partial(self.late.write, load_id, classified_df.filter("is_late")),
            partial(self.timely_on_arrival.write, load_id, on_time_df),
            partial(self.counts.write, load_id, counts_df),
        )
        return {"late_rows": late_metrics["rows"]}

    def _advance(self, batch_df: DataFrame, load_id: int) -> DataFrame:
        """Update the high-water marks and return each batch date's value before and after this micro-batch.

        The unpartitioned window processes only one row per day.
        """
        self.days.write(
            load_id,
            batch_df.groupBy("batch_date").agg(F.max("updated_at").alias("newest")),
        )
        existing_days_df = self.days.read(before=load_id).selectExpr(
            "*", "newest AS old_newest"
        )
        prior_days_window = "OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            union_all([existing_days_df, self.days.read_loads([load_id])])
            .groupBy("batch_date")
            .agg(
                F.max("newest").alias("newest"), F.max("old_newest").alias("old_newest")
            )
            .selectExpr(
                "batch_date",
                "old_newest IS NOT NULL AS was_known",
                f"max(newest) {prior_days_window} AS frontier",
                f"max(old_newest) {prior_days_window} AS old_frontier",
            )
        )

    def _is_behind(self, watermark_col: str) -> str:
        return f"((updated_at < {watermark_col} - {self.tolerance}) IS TRUE)"

    def result(self) -> DataFrame:
        return (
            self.counts.read()
            .groupBy("event_date")
            .agg(
                F.sum("timely_rows").alias("timely_rows"),
                F.sum("late_rows").alias("late_rows"),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )


def stream_order_validation(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Validate the order stream against its data contract and return each row as accepted or quarantined."""
    source = open_source(spark, source)
    return OrderValidation(open_warehouse(spark, warehouse), source).backfill(
        source, slices
    )


def stream_late_orders(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream the orders and return on-time and late row counts per event date."""
    return LateOrders(open_warehouse(spark, warehouse)).backfill(
        open_source(spark, source), slices
    )
