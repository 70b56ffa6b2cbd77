"""Verification of payments against their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    ORDER_HEADERS,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PAYMENTS,
)
from tillhouse.functions.predicates import UPDATED_BEFORE_CREATED, null_or_not_in
from tillhouse.operators.metrics import (
    MetricsCollector,
    count_rows_by_key,
    matched_pairs,
    count_date_ordered_pairs,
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


def verify_payments(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Check payments for duplicates, invalid codes, and amounts, refunds or dates inconsistent with the order.

    Checks against orders count (payment, order) row pairs that share an order ID. Pair counts are
    derived from per-key row counts without materializing the join, so a key that is skewed on both
    sides stays cheap. The run log records whether the two tables have the same row count.
    """
    source = open_source(spark, source)
    payments = source.read(PAYMENTS)
    orders = source.read(ORDER_HEADERS)
    metrics = MetricsCollector()
    metrics.count(
        payments,
        {
            "payment_rows": "true",
            "bad_status": null_or_not_in("payment_status", PAYMENT_STATUSES),
            "bad_method": null_or_not_in("payment_method", PAYMENT_METHODS),
            "cod_retried": "payment_method = 'COD' AND payment_retried",
            "reversed": UPDATED_BEFORE_CREATED,
            **build_null_checks(PAYMENTS),
        },
        by={
            "method": "payment_method",
            "status": "payment_status",
            "retried": "payment_retried",
        },
    )
    count_duplicates(metrics, "duplicate_payment_ids", payments, PAYMENTS.key)
    _check_against_orders(metrics, payments, orders)
    return publish_report(
        metrics,
        "payments",
        warehouse,
        row_counts_match="{payment_rows} = {order_rows}",
        payment_ids_unique="{duplicate_payment_ids} = 0",
        order_ids_unique="{duplicate_order_ids} = 0",
    )


def _check_against_orders(
    metrics: MetricsCollector, payments: DataFrame, orders: DataFrame
) -> None:
    counts_by_order = count_rows_by_key(
        ["order_id"],
        (orders, {"orders": "true", "cancelled": "order_status = 'CANCELLED'"}),
        (
            payments,
            {
                "payments": "true",
                "prepaid_kept": "NOT (payment_method <=> 'COD' OR payment_status <=> 'REFUNDED')",
                "cash_due": "payment_method = 'COD' AND NOT payment_status <=> 'CANCELLED'",
            },
        ),
    )
    pair_count_expr = matched_pairs("order_id", "payments", "orders")
    metrics.add(
        counts_by_order,
        {
            "order_rows": "orders",
            "duplicate_order_ids": duplicate_rows("payments"),
            "unknown_orders": unmatched_keys("order_id", "payments", "orders"),
            "unpaid_order_rows": unmatched_rows("order_id", "orders", "payments"),
            "not_refunded": matched_pairs("order_id", "prepaid_kept", "cancelled"),
            "cod_not_cancelled": matched_pairs("order_id", "cash_due", "cancelled"),
            "amount_mismatch": pair_count_expr,
        },
    )
    # Subtract pairs with equal amounts from the total pair count above to get the mismatches.
    payment_amounts = payments.selectExpr(
        "order_id", "payment_amount AS amount"
    ).dropna()
    order_amounts = orders.selectExpr("order_id", "total_amount AS amount").dropna()
    metrics.add(
        count_rows_by_key(
            ["order_id", "amount"],
            (payment_amounts, {"payments": "true"}),
            (order_amounts, {"orders": "true"}),
        ),
        {"amount_mismatch": f"-{pair_count_expr}"},
    )
    metrics.add(
        count_date_ordered_pairs(
            "order_id", (payments, "payment_date"), (orders, "order_date")
        ),
        {"paid_before_order": "pairs"},
    )
