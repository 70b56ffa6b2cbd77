"""Streaming job that matches orders to payments."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, expr

from tillhouse.datasets import ORDER_HEADERS, PAYMENTS
from tillhouse.execution import cached, run_concurrently
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob

_EVENT_COLUMNS = ("order_id", "day", "payment_id")


class OrderPaymentMatch(StreamJob):
    """Matches orders to payments made up to ``within_days`` days later, and reports unpaid orders.

    A stream-stream outer join requires a watermark, beyond which a late payment could no longer match
    its order. Instead, this job emits an unmatched order as unpaid immediately and retracts that row
    when its payment arrives.
    """

    name = "order_payment_match"
    inputs = (ORDER_HEADERS, PAYMENTS)

    def __init__(self, warehouse: Warehouse, within_days: int = 3):
        super().__init__(warehouse)
        self.within_days = within_days
        # Events with a null payment_id are orders.
        self.events = self.home.append_table(
            "events",
            "order_id string, day date, payment_id string",
            sort_by=["order_id"],
        )
        self.matches = self.home.keyed_table(
            "matches",
            "order_id string, order_date date, payment_id string, payment_date date, days_to_pay int",
            ["order_id", "order_date", "payment_id", "payment_date"],
        )

    def transform(self, orders_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        order_events_df = orders_df.selectExpr("order_id", "order_date AS day")
        payment_events_df = payments_df.filter(
            "payment_id IS NOT NULL"
        ).withColumnRenamed("payment_date", "day")
        return (
            union_all([order_events_df, payment_events_df])
            .dropna(subset=["order_id", "day"])
            .select(*_EVENT_COLUMNS)
        )

    def store(self, batch_df: DataFrame, load_id: int) -> dict[str, Any]:
        """Deduplicate the batch against the affected orders' stored events, then write new events and matches."""
        history_df = self.events.read(
            before=load_id, only=batch_df.select("order_id").distinct()
        )
        flagged_df = history_df.selectExpr("*", "false AS is_new").unionByName(
            batch_df.selectExpr("*", "true AS is_new")
        )
        with cached(
            flagged_df.groupBy(*_EVENT_COLUMNS).agg(bool_and("is_new").alias("is_new"))
        ) as events_df:
            _, match_metrics = run_concurrently(
                self.spark,
                partial(self.events.write, load_id, events_df.filter("is_new")),
                partial(
                    self.matches.write,
                    load_id,
                    self._changes(events_df),
                    delete_if="withdrawn IS TRUE",
                ),
            )
        return match_metrics

    def result(self) -> DataFrame:
        return self.matches.read()

    def _changes(self, events_df: DataFrame) -> DataFrame:
        """Return new matches, new unpaid orders, and retractions of unpaid rows that now have a match.

        Each payment is exploded into its candidate order dates, which turns the range join into an
        equi-join with at most one order per payment and date.
        """
        candidates_df = events_df.selectExpr(
            "*",
            f"explode(IF(payment_id IS NULL, array(0), sequence(0, {self.within_days}))) AS lag",
        ).selectExpr("*", "day - lag AS order_date", "payment_id IS NULL AS is_order")
        orders_df = (
            candidates_df.groupBy("order_id", "order_date")
            .agg(
                expr("bool_or(is_new) FILTER (WHERE is_order) AS order_is_new"),
                expr("bool_or(NOT is_order) AS is_paid"),
                expr("bool_or(NOT is_order AND NOT is_new) AS was_paid"),
            )
            .filter("order_is_new IS NOT NULL")
        )
        matches_df = (
            join_lookup(
                candidates_df.filter("NOT is_order"),
                orders_df,
                ["order_id", "order_date"],
                "inner",
            )
            .filter("is_new OR order_is_new")
            .selectExpr(
                "order_id",
                "order_date",
                "payment_id",
                "day AS payment_date",
                "lag AS days_to_pay",
            )
        )
        unpaid_changes_df = orders_df.filter(
            "IF(order_is_new, NOT is_paid, is_paid AND NOT was_paid)"
        )
        return union_all(
            [
                matches_df,
                unpaid_changes_df.selectExpr(
                    "order_id", "order_date", "is_paid AS withdrawn"
                ),
            ]
        )


def stream_order_payment_match(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream orders and payments, and return payments matched within three days plus unmatched orders."""
    job = OrderPaymentMatch(open_warehouse(spark, warehouse))
    return job.backfill(open_source(spark, source), slices)
