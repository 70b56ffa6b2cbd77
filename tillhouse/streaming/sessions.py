"""Streaming sessionization of orders by customer."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import ORDER_HEADERS
from tillhouse.execution import cached
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob


class OrderSessions(StreamJob):
    """Groups each customer's orders into sessions, splitting on inactivity longer than ``gap``.

    ``session_window`` can emit a session only once a watermark has closed it, and would then drop
    late rows. This job keeps sessions open in a table, so a late order can still merge two of them.
    """

    name = "order_sessions"
    inputs = (ORDER_HEADERS,)

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        super().__init__(warehouse)
        self.gap = f"INTERVAL {gap.total_seconds()} SECONDS"
        self.sessions = self.home.keyed_table(
            "sessions",
            "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
            " order_count bigint",
            ["customer_id", "session_start"],
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        dedup_columns = ["order_id", "customer_id", "created_at"]
        return self.first_arrivals(orders.dropna(subset=dedup_columns), dedup_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, Any]:
        with cached(self._bursts(batch_df)) as partial_sessions:
            existing = self.sessions.read(
                before=batch_id, only=partial_sessions.select("customer_id").distinct()
            )
            return self.sessions.replace(
                batch_id, existing, self._merge(existing.unionByName(partial_sessions))
            )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _bursts(self, orders: DataFrame) -> DataFrame:
        """Pre-aggregate orders into partial sessions using time buckets of width ``gap``.

        A customer's orders in one bucket always share a session. The number of rows left to sort
        per customer is therefore bounded by the time range, regardless of order volume.
        """
        time_bucket = expr(
            f"(created_at - TIMESTAMP_NTZ '0001-01-01') DIV {self.gap} AS slot"
        )
        return (
            orders.groupBy("customer_id", time_bucket)
            .agg(
                F.min("created_at").alias("session_start"),
                F.max("created_at").alias("session_end"),
                expr("count(*) AS order_count"),
            )
            .drop("slot")
        )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        """Merge each customer's sessions that overlap or are at most ``gap`` apart."""
        window_spec = "PARTITION BY customer_id ORDER BY session_start, session_end"
        max_prev_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            sessions.selectExpr(
                "*", f"session_start > {max_prev_end} + {self.gap} AS follows_pause"
            )
            .selectExpr(
                "*", f"count_if(follows_pause) OVER ({window_spec}) AS session_no"
            )
            .groupBy("customer_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("order_count").alias("order_count"),
            )
            .drop("session_no")
        )


def stream_order_sessions(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream orders and return each customer's sessions, using a 30-minute inactivity gap."""
    job = OrderSessions(open_warehouse(spark, warehouse))
    return job.backfill(open_source(spark, source), slices)
