"""Consistency checks across source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse import datasets as d
from tillhouse.functions.columns import concat_true_condition_names
from tillhouse.functions.literals import to_sql_map
from tillhouse.functions.predicates import null_or_not_equal, is_in
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources import Source, SourceLike, open_source

# A cash-on-delivery payment is still due while the order has one of these statuses.
_UNDELIVERED_ORDER_STATUSES = ("PENDING", "CONFIRMED", "SHIPPED")

_BROKEN_REFERENCE_REASON = """CASE WHEN parent_id IS NULL THEN 'missing'
                        WHEN parent_sound IS NULL THEN 'orphan'
                        WHEN NOT parent_sound THEN 'parent_quarantined' END AS reason"""


def reference_cascade(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report referential integrity violations, from customers and products down to payments and shipments.

    ``reason`` is ``missing`` for a null foreign key, ``orphan`` if the parent does not exist, and
    ``parent_quarantined`` if the parent exists but is invalid. A valid customer has an email, a
    valid product has a non-negative price, and a valid order has a positive total and a valid
    customer. An invalid customer therefore cascades to its orders and all their child records.
    """
    source = open_source(spark, source)
    customers_df = _read_parent_keys(source, d.CUSTOMERS, "email", "email IS NOT NULL")
    products_df = _read_parent_keys(source, d.PRODUCTS, "unit_price", "unit_price >= 0")
    orders_df = _resolve_references(
        _read_foreign_keys(source, d.ORDER_HEADERS, ["customer_id"], "total_amount"),
        customers_df,
    )
    order_keys_df = orders_df.selectExpr(
        "'order_id' AS field_name",
        "record_id AS parent_id",
        "(total_amount > 0 AND reason IS NULL) IS TRUE AS parent_sound",
    )
    children_df = union_all(
        [
            _read_foreign_keys(source, d.ORDER_ITEMS, ["order_id", "product_id"]),
            _read_foreign_keys(source, d.PAYMENTS, ["order_id"]),
            _read_foreign_keys(source, d.SHIPMENTS, ["order_id"]),
        ]
    )
    resolved_children_df = _resolve_references(
        children_df, products_df.unionByName(order_keys_df)
    )
    return (
        union_all([orders_df, resolved_children_df])
        .filter("reason IS NOT NULL")
        .selectExpr("dataset", "record_id", "field_name", "parent_id", "reason")
    )


def _read_parent_keys(
    source: Source, dataset: d.Dataset, column: str, is_valid: str
) -> DataFrame:
    (key,) = dataset.key
    return source.current(dataset, key, column).selectExpr(
        f"'{key}' AS field_name",
        f"{key} AS parent_id",
        f"({is_valid}) IS TRUE AS parent_sound",
    )


def _read_foreign_keys(
    source: Source, dataset: d.Dataset, fk_cols: list[str], *extra_cols: str
) -> DataFrame:
    (key,) = dataset.key
    return (
        source.current(dataset, key, *fk_cols, *extra_cols)
        .selectExpr(
            f"'{dataset.name}' AS dataset", f"{key} AS record_id", *fk_cols, *extra_cols
        )
        .unpivot(
            ["dataset", "record_id", *extra_cols], fk_cols, "field_name", "parent_id"
        )
    )


def _resolve_references(references_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    resolved_df = join_lookup(references_df, parents_df, ["field_name", "parent_id"])
    return resolved_df.selectExpr(*references_df.columns, _BROKEN_REFERENCE_REASON)


def order_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders whose header, lines or payments are missing or have mismatched totals."""
    source = open_source(spark, source)
    amount_dfs = [
        source.current(d.ORDER_HEADERS, "order_id", "total_amount").selectExpr(
            "*", "1 AS header"
        ),
        source.current(d.ORDER_ITEMS, "order_id", "total_price").fillna(0),
        source.current(d.PAYMENTS, "order_id", "payment_amount").fillna(0),
    ]
    checks = {
        "no_header": "NOT has_header",
        "no_items": "items_total IS NULL",
        "no_payment": "payments_total IS NULL",
    }
    for side in ("items", "payments"):
        both_present = f"has_header AND {side}_total IS NOT NULL"
        checks[f"{side}_differ"] = (
            f"{both_present} AND {null_or_not_equal('header_total', f'{side}_total')}"
        )
    return (
        union_all(amount_dfs)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr("count(header) > 0 AS has_header"),
            F.max("total_amount").alias("header_total"),
            F.sum("total_price").alias("items_total"),
            F.sum("payment_amount").alias("payments_total"),
        )
        .withColumn("findings", concat_true_condition_names(checks))
        .filter("findings <> ''")
        .drop("has_header")
    )


def payment_status_matrix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count payments by order status, method, retry flag and status, and compare to the expected status.

    Payments for cancelled orders should be REFUNDED, or CANCELLED for cash on delivery (COD). COD
    payments are PENDING until delivery. All others should be COMPLETED, although FAILED is also
    valid for an online payment that was not retried.
    """
    source = open_source(spark, source)
    payments_df = source.current(
        d.PAYMENTS, "order_id", "payment_method", "payment_status", "payment_retried"
    ).filter(is_in("payment_method", d.PAYMENT_METHODS))
    orders_df = source.current(d.ORDER_HEADERS, "order_id", "order_status").filter(
        is_in("order_status", d.ORDER_STATUSES)
    )
    is_cod = "payment_method = 'COD'"
    is_cancelled = "order_status = 'CANCELLED'"
    expected_status = f"""CASE WHEN {is_cancelled} THEN IF({is_cod}, 'CANCELLED', 'REFUNDED')
                        WHEN {is_cod} AND {is_in("order_status", _UNDELIVERED_ORDER_STATUSES)} THEN 'PENDING'
                        ELSE 'COMPLETED' END"""
    is_allowed_failure = (
        f"payment_status <=> 'FAILED' AND NOT ({is_cod} OR {is_cancelled} OR retried)"
    )
    group_cols = ("order_status", "payment_method", "retried", "payment_status")
    return (
        join_lookup(payments_df, orders_df, "order_id", "inner")
        .selectExpr("*", "payment_retried IS TRUE AS retried")
        .groupBy(*group_cols)
        .count()
        .selectExpr(
            *group_cols,
            f"{expected_status} AS expected_status",
            f"payment_status <=> {expected_status} OR {is_allowed_failure} AS conforms",
            "count AS payment_count",
        )
    )


def shipment_status_matrix(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count shipments by order status, shipment status and whether they have a delivery date.

    A shipment ``conforms`` if it has the status expected for its order, and has a delivery date if
    and only if that status is DELIVERED. Pending and cancelled orders should have no shipment.
    """
    source = open_source(spark, source)
    shipments_df = source.current(
        d.SHIPMENTS, "order_id", "shipment_status", "actual_delivery_date"
    )
    orders_df = source.current(d.ORDER_HEADERS, "order_id", "order_status").filter(
        is_in("order_status", d.ORDER_STATUSES)
    )
    group_cols = ("order_status", "shipment_status", "has_delivery_date")
    expected_status = (
        f"try_element_at({to_sql_map(d.ORDER_TO_SHIPMENT_STATUS)}, order_status)"
    )
    conforms = "shipment_status = expected_status AND has_delivery_date = (shipment_status = 'DELIVERED')"
    return (
        join_lookup(shipments_df, orders_df, "order_id", "inner")
        .selectExpr("*", "actual_delivery_date IS NOT NULL AS has_delivery_date")
        .groupBy(*group_cols)
        .count()
        .selectExpr("*", f"{expected_status} AS expected_status")
        .selectExpr(
            *group_cols,
            "expected_status",
            f"({conforms}) IS TRUE AS conforms",
            "count AS shipment_count",
        )
    )


def product_price_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return products whose current list price is outside the catalog range for their category."""
    source = open_source(spark, source)
    products_df = source.current(
        d.PRODUCTS, "product_id", "category", "product_status", "unit_price"
    )
    price_ranges_df = (
        source.read(d.PRODUCT_CATALOG)
        .groupBy("category")
        .agg(
            F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price")
        )
    )
    return (
        join_lookup(products_df, price_ranges_df, "category", "inner")
        .filter("unit_price NOT BETWEEN min_price AND max_price")
        .selectExpr("*", "IF(unit_price < min_price, 'low', 'high') AS side")
    )
