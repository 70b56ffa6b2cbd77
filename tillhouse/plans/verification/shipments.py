"""Verification of shipments against their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    OPEN_SHIPMENT_STATUSES,
    ORDER_HEADERS,
    ORDER_STATUSES,
    ORDER_TO_SHIPMENT_STATUS,
    SHIPMENTS,
)
from tillhouse.functions.predicates import UPDATED_BEFORE_CREATED, is_in, null_or_not_in
from tillhouse.operators.metrics import (
    MetricsCollector,
    count_rows_by_key,
    matched_pairs,
    count_date_ordered_pairs,
    duplicate_rows,
    unmatched_keys,
)
from tillhouse.plans.verification.report import (
    count_duplicates,
    build_null_checks,
    publish_report,
)
from tillhouse.sources import SourceLike, open_source
from tillhouse.sources.lookups import load_code_lists
from tillhouse.storage import WarehouseLike


def verify_shipments(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Check shipments for duplicates, invalid codes or dates, and statuses inconsistent with the order.

    The report also includes the distributions of status, carrier and expected days to delivery. The
    run log records whether the shipment count matches the number of orders eligible for shipping.
    """
    source = open_source(spark, source)
    shipments = source.read(SHIPMENTS)
    code_lists = load_code_lists(source)
    is_delivered = "shipment_status = 'DELIVERED'"
    is_open = is_in("shipment_status", OPEN_SHIPMENT_STATUSES)
    metrics = MetricsCollector()
    metrics.count(
        shipments,
        {
            "shipment_rows": "true",
            "bad_status": null_or_not_in(
                "shipment_status", code_lists.accepted("shipment_status")
            ),
            "bad_carrier": null_or_not_in("carrier", code_lists.accepted("carrier")),
            "delivered_without_date": f"{is_delivered} AND actual_delivery_date IS NULL",
            "undelivered_with_date": f"{is_open} AND actual_delivery_date IS NOT NULL",
            "expected_before_shipped": "expected_delivery_date < shipment_date",
            "delivered_before_shipped": f"{is_delivered} AND actual_delivery_date < shipment_date",
            "reversed": UPDATED_BEFORE_CREATED,
            **build_null_checks(SHIPMENTS),
        },
        by={
            "status": "shipment_status",
            "carrier": "carrier",
            "window": "datediff(expected_delivery_date, shipment_date)",
        },
    )
    count_duplicates(metrics, "duplicate_shipment_ids", shipments, SHIPMENTS.key)
    _check_against_orders(metrics, shipments, source.read(ORDER_HEADERS))
    return publish_report(
        metrics,
        "shipments",
        warehouse,
        counts_match="{shipment_rows} = {eligible_order_rows}",
        shipment_ids_unique="{duplicate_shipment_ids} = 0",
        order_ids_unique="{duplicate_order_ids} = 0",
    )


def _check_against_orders(
    metrics: MetricsCollector, shipments: DataFrame, orders: DataFrame
) -> None:
    ineligible_statuses = [
        status for status in ORDER_STATUSES if status not in ORDER_TO_SHIPMENT_STATUS
    ]
    order_predicates = {
        "orders": "true",
        "eligible": is_in("order_status", ORDER_TO_SHIPMENT_STATUS),
        "ineligible": is_in("order_status", ineligible_statuses),
    }
    shipment_predicates = {"shipments": "true"}
    mismatch_expr = matched_pairs("order_id", "shipments", "orders")
    for i, (order_status, shipment_status) in enumerate(
        ORDER_TO_SHIPMENT_STATUS.items()
    ):
        order_predicates[f"orders_{i}"] = is_in("order_status", [order_status])
        shipment_predicates[f"shipments_{i}"] = is_in(
            "shipment_status", [shipment_status]
        )
        mismatch_expr += " - " + matched_pairs(
            "order_id", f"shipments_{i}", f"orders_{i}"
        )
    metrics.add(
        count_rows_by_key(
            ["order_id"], (orders, order_predicates), (shipments, shipment_predicates)
        ),
        {
            "eligible_order_rows": "eligible",
            "ineligible_shipped": matched_pairs(
                "order_id", "ineligible", "least(shipments, 1)"
            ),
            "duplicate_order_ids": duplicate_rows("shipments"),
            "unknown_orders": unmatched_keys("order_id", "shipments", "orders"),
            "status_mismatch": mismatch_expr,
        },
    )
    metrics.add(
        count_date_ordered_pairs(
            "order_id", (shipments, "shipment_date"), (orders, "order_date")
        ),
        {"shipped_before_order": "pairs"},
    )
