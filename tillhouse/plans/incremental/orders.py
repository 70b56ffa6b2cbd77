"""Order tables that are updated incrementally with each load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import MONEY_TOTAL, ORDER_HEADERS, ORDER_STATUSES
from tillhouse.execution import cached, run_concurrently
from tillhouse.functions.columns import concat_true_condition_names
from tillhouse.functions.predicates import any_null, not_in
from tillhouse.operators.copies import count_duplicate_rows
from tillhouse.plans.definitions import IS_SALE
from tillhouse.plans.incremental.upsert import apply_upsert, planned_upsert, upsert
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.deliveries import filter_by_batch_date
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse

# Batch date range (after, until) for each backfill load; None means unbounded. The historical
# load runs first, followed by monthly loads and finally a replay of October.
BACKFILL_LOADS = (
    (None, date(2024, 9, 30)),
    (date(2024, 9, 30), date(2024, 10, 31)),
    (date(2024, 10, 31), date(2024, 11, 30)),
    (date(2024, 11, 30), None),
    (date(2024, 9, 30), date(2024, 10, 31)),
)

# Minimum validation before storing an order. Rows matching any condition are quarantined.
STORAGE_RULES = {
    "missing": any_null(
        ["order_id", "order_date", "order_status", "total_amount", "updated_at"]
    ),
    "nonpositive_total": "total_amount <= 0",
    "bad_status": not_in("order_status", ORDER_STATUSES),
}

LoadWindows = Sequence[tuple[date | None, date | None]]


class OrderStore:
    """Stores the latest valid version of each order and quarantines invalid rows."""

    def __init__(self, warehouse: Warehouse):
        schema = ORDER_HEADERS.schema
        self.orders = warehouse.keyed_table(
            "order_store/orders", schema, ORDER_HEADERS.key
        )
        self.quarantine = warehouse.append_table(
            "order_store/quarantine", f"{schema}, reasons string, copies bigint"
        )
        self.log = warehouse.log("order_store")

    def load(self, df: DataFrame) -> dict[str, Any]:
        """Upsert one load and log the counts of inserted, updated and unchanged orders."""
        load_id = self.log.next_number()
        validated = df.withColumn("reasons", concat_true_condition_names(STORAGE_RULES))
        upsert_metrics, quarantine_metrics = run_concurrently(
            df.sparkSession,
            partial(
                upsert,
                self.orders,
                load_id,
                validated.filter("reasons = ''"),
                ORDER_HEADERS,
            ),
            partial(self._quarantine, load_id, validated.filter("reasons <> ''")),
        )
        return self.log.commit(
            load_id, **upsert_metrics, quarantined=quarantine_metrics["copies"]
        )

    def _quarantine(self, load_id: int, invalid: DataFrame) -> dict[str, Any]:
        """Write each distinct invalid row with its occurrence count, skipping rows already quarantined."""
        row_struct = f"struct({', '.join(ORDER_HEADERS.columns)}) AS whole_row"
        existing = self.quarantine.read(before=load_id).selectExpr(row_struct)
        new_rows = (
            count_duplicate_rows(invalid)
            .selectExpr("*", row_struct)
            .join(existing, "whole_row", "left_anti")
        )
        return self.quarantine.write(
            load_id, new_rows, copies="coalesce(sum(copies), 0)"
        )


class DailyRevenue:
    """Maintains daily sales counts and revenue by applying the deltas from each load."""

    def __init__(self, warehouse: Warehouse):
        self.orders = warehouse.keyed_table(
            "daily_revenue/orders", ORDER_HEADERS.schema, ORDER_HEADERS.key
        )
        self.days = warehouse.keyed_table(
            "daily_revenue/days",
            f"order_date date, order_count bigint, revenue {MONEY_TOTAL}",
            ["order_date"],
        )
        self.log = warehouse.log("daily_revenue")

    def load(self, df: DataFrame) -> dict[str, Any]:
        """Subtract each changed order's previous version from the daily totals and add its new version.

        Only affected dates are written, and dates with no remaining sales are deleted.
        """
        load_id = self.log.next_number()
        keyed_rows = df.filter("order_id IS NOT NULL")
        with planned_upsert(
            self.orders, load_id, keyed_rows, ORDER_HEADERS
        ) as upsert_plan, cached(upsert_plan):
            upsert_metrics, daily_metrics = run_concurrently(
                df.sparkSession,
                partial(apply_upsert, self.orders, load_id, upsert_plan),
                partial(
                    self.days.add,
                    load_id,
                    _compute_daily_deltas(upsert_plan),
                    delete_if="order_count = 0",
                ),
            )
        return self.log.commit(
            load_id,
            **upsert_metrics,
            days_written=daily_metrics["rows"],
            days_removed=daily_metrics["deleted"],
        )


def _compute_daily_deltas(upsert_plan: DataFrame) -> DataFrame:
    """Return count and revenue deltas that add new order versions and subtract previous ones."""
    signed_versions_expr = """
        stack(2, 1L, order_date, order_status, total_amount,
                -1L, previous.order_date, previous.order_status, previous.total_amount)
        AS (sign, order_date, order_status, total_amount)"""
    return (
        upsert_plan.filter("action <> 'unchanged'")
        .selectExpr(signed_versions_expr)
        .filter(IS_SALE)
        .selectExpr(
            "order_date",
            "sign AS order_count",
            "IF(sign > 0, total_amount, -total_amount) AS revenue",
        )
    )


def upsert_orders(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    loads: LoadWindows = BACKFILL_LOADS,
) -> DataFrame:
    """Upsert each load's orders into the :class:`OrderStore` and return the stored orders."""
    orders = open_source(spark, source).read(ORDER_HEADERS)
    store = OrderStore(open_warehouse(spark, warehouse))
    for after, until in loads:
        store.load(filter_by_batch_date(orders, after, until))
    return store.orders.read()


def incremental_revenue_refresh(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    loads: LoadWindows = BACKFILL_LOADS,
) -> DataFrame:
    """Apply each load's orders to :class:`DailyRevenue` and return the stored daily totals."""
    orders = open_source(spark, source).read(ORDER_HEADERS)
    revenue = DailyRevenue(open_warehouse(spark, warehouse))
    for after, until in loads:
        revenue.load(filter_by_batch_date(orders, after, until))
    return revenue.days.read()
