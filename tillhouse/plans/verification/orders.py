"""Verification of order headers and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import (
    CUSTOMERS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    PRODUCTS,
)
from tillhouse.functions.columns import money_sum, coalesce_zero
from tillhouse.functions.predicates import (
    UPDATED_BEFORE_CREATED,
    null_or_not_equal,
    null_or_not_in,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.metrics import (
    MetricsCollector,
    count_rows_by_key,
    matched_pairs,
    duplicate_rows,
    unmatched_keys,
    unmatched_rows,
)
from tillhouse.plans.verification.report import (
    count_duplicates,
    build_null_checks,
    publish_report,
)
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import WarehouseLike


def verify_orders(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Check orders and line items for duplicates, nulls, orphaned foreign keys and incorrect totals.

    The report also includes the distributions of order status and items per order. The average
    number of items per order is written to the run log.
    """
    source = open_source(spark, source)
    orders = source.read(ORDER_HEADERS)
    items = source.read(ORDER_ITEMS)
    metrics = MetricsCollector()
    _check_headers(metrics, orders, source.read(CUSTOMERS))
    _check_lines(metrics, items, source.read(PRODUCTS))
    _check_headers_against_lines(metrics, orders, items)
    return publish_report(
        metrics,
        "orders",
        warehouse,
        items_per_order="try_divide({item_rows}, {order_rows})",
        order_ids_unique="{duplicate_order_ids} = 0",
        item_ids_unique="{duplicate_item_ids} = 0",
    )


def _check_headers(
    metrics: MetricsCollector, orders: DataFrame, customers: DataFrame
) -> None:
    metrics.count(
        orders,
        {
            "order_rows": "true",
            "bad_status": null_or_not_in("order_status", ORDER_STATUSES),
            "nonpositive_total": "total_amount <= 0",
            "reversed_orders": UPDATED_BEFORE_CREATED,
            **build_null_checks(ORDER_HEADERS, qualified=True),
        },
        by={"status": "order_status"},
    )
    metrics.add(
        count_rows_by_key(
            ["customer_id"],
            (orders, {"orders": "true"}),
            (customers, {"known": "true"}),
        ),
        {"unknown_customers": unmatched_keys("customer_id", "orders", "known")},
    )


def _check_lines(
    metrics: MetricsCollector, items: DataFrame, products: DataFrame
) -> None:
    metrics.count(
        items,
        {
            "item_rows": "true",
            "line_mismatch": null_or_not_equal("total_price", "quantity * unit_price"),
            "nonpositive_quantity": "quantity <= 0",
            "nonpositive_unit_price": "unit_price <= 0",
            "reversed_items": UPDATED_BEFORE_CREATED,
            **build_null_checks(ORDER_ITEMS, qualified=True),
        },
    )
    count_duplicates(metrics, "duplicate_item_ids", items, ORDER_ITEMS.key)
    metrics.add(
        count_rows_by_key(
            ["product_id"], (items, {"items": "true"}), (products, {"known": "true"})
        ),
        {"unknown_product_rows": unmatched_rows("product_id", "items", "known")},
    )


def _check_headers_against_lines(
    metrics: MetricsCollector, orders: DataFrame, items: DataFrame
) -> None:
    """Reconcile both tables in one scan each, aggregating by (order, product), (order, amount), then order."""
    item_totals = (
        items.groupBy("order_id", "product_id")
        .agg(expr("count(*) AS items"), F.sum("total_price").alias("amount"))
        .groupBy("order_id")
        .agg(
            expr("sum(items) AS items"),
            expr("count(*) AS products"),
            money_sum("amount").alias("amount"),
        )
    )
    header_totals = orders.selectExpr(
        "order_id", "total_amount AS amount", "1L AS orders"
    )
    count_aggs = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("orders", "items", "products")
    ]
    by_amount = (
        union_all([item_totals, header_totals])
        .groupBy("order_id", "amount")
        .agg(*count_aggs)
    )
    by_order = by_amount.groupBy("order_id").agg(
        *count_aggs, expr("sum(IF(items = 0, orders, 0)) AS other_totals")
    )
    metrics.add(
        by_order,
        {
            "duplicate_order_ids": duplicate_rows("orders"),
            "duplicate_products": "items - products",
            "unknown_orders": unmatched_keys("order_id", "items", "orders"),
            "total_mismatch": matched_pairs(
                "order_id", "other_totals", "least(items, 1)"
            ),
        },
        by={"items": "IF(order_id IS NOT NULL AND items > 0, items, NULL)"},
    )
