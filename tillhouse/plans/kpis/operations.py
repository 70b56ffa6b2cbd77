"""Order processing and delivery KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, count_if, expr

from tillhouse.datasets import (
    DELIVERY_EVENTS,
    ORDER_HEADERS,
    ORDER_STATUSES,
    PAYMENTS,
    ORDER_TO_SHIPMENT_STATUS,
    SHIPMENTS,
)
from tillhouse.functions.columns import (
    month_start,
    coalesce_unknown,
    coalesce_zero,
    rank_descending,
    safe_divide,
)
from tillhouse.functions.predicates import is_in, null_or_not_in
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.definitions import (
    IS_DELIVERED,
    IS_LATE,
    IS_OPEN_SHIPMENT,
    REPORTING_DATE,
    is_overdue,
    with_customer_state,
)
from tillhouse.sources import Source, SourceLike, open_source


def delivery_performance(
    spark: SparkSession, source: SourceLike, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute on-time, late and overdue shipment counts and average transit days per carrier and month."""
    on_time_count = f"count_if({IS_DELIVERED} AND NOT {IS_LATE})"
    transit_days = "datediff(actual_delivery_date, shipment_date)"
    return (
        _read_measurable_shipments(open_source(spark, source))
        .groupBy(
            coalesce_unknown("carrier").alias("carrier"), month_start("shipment_date")
        )
        .agg(
            expr("count(*) AS shipment_count"),
            expr(f"{on_time_count} AS on_time"),
            expr(f"count_if({IS_LATE}) AS late"),
            expr(f"count_if({is_overdue(as_of)}) AS overdue"),
            safe_divide(on_time_count, f"count_if({IS_DELIVERED})").alias(
                "on_time_rate"
            ),
            expr(f"avg(IF({IS_DELIVERED}, {transit_days}, NULL)) AS average_days"),
        )
    )


def failed_deliveries(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarise delivery results and the most common failure reason per carrier and month.

    A shipment's result is its latest DELIVERED, FAILED or RETURNED scan. It is ``recovered`` if it was
    delivered despite a failed attempt. ``failure_rate`` is the share of failed and returned shipments
    among those with a result. Ties for ``top_reason`` go to the reason that sorts first.
    """
    source = open_source(spark, source)
    group_cols = ["carrier", "month_start"]
    shipments = source.current(
        SHIPMENTS, "shipment_id", "carrier", "shipment_date"
    ).dropna(subset="shipment_date")
    shipments = shipments.select(
        "shipment_id",
        coalesce_unknown("carrier").alias("carrier"),
        month_start("shipment_date"),
    )
    scans = source.current(DELIVERY_EVENTS).filter(
        "event_time IS NOT NULL AND event_status IN ('DELIVERED', 'FAILED', 'RETURNED')"
    )
    # Pre-aggregate scans before the join to avoid skew: one unreadable label can have very many scans.
    failure_reason = expr(
        "IF(event_status = 'FAILED', nullif(failure_reason, ''), NULL) AS reason"
    )
    scan_stats = scans.groupBy("shipment_id", failure_reason).agg(
        expr("max(struct(event_time, event_id, event_status)) AS last_scan"),
        expr("count_if(event_status = 'FAILED') AS attempts"),
    )
    shipment_results = scan_stats.groupBy("shipment_id").agg(
        expr("max(last_scan).event_status AS result"), expr("sum(attempts) AS attempts")
    )
    top_reasons = (
        join_lookup(
            scan_stats.filter("reason IS NOT NULL"), shipments, "shipment_id", "inner"
        )
        .groupBy(*group_cols, "reason")
        .agg(expr("-sum(attempts) AS rarity"))
        .groupBy(*group_cols)
        .agg(expr("min(struct(rarity, reason)).reason AS top_reason"))
    )
    totals = (
        shipments.join(shipment_results, "shipment_id", "left")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS shipment_count"),
            *(
                expr(f"count_if(result = '{name.upper()}') AS {name}")
                for name in ("delivered", "failed", "returned")
            ),
            coalesce_zero(F.sum("attempts")).alias("failed_attempts"),
            expr("count_if(result = 'DELIVERED' AND attempts > 0) AS recovered"),
            safe_divide("count_if(result <> 'DELIVERED')", "count(result)").alias(
                "failure_rate"
            ),
        )
    )
    return totals.join(top_reasons, group_cols, "left")


def delivery_delays_by_region(
    spark: SparkSession, source: SourceLike, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank regions by their share of late or overdue shipments, highest first."""
    source = open_source(spark, source)
    order_customers = source.current(ORDER_HEADERS, "order_id", "customer_id")
    days_late = "datediff(actual_delivery_date, expected_delivery_date)"
    delays = _read_measurable_shipments(source).selectExpr(
        "order_id",
        f"IF({IS_LATE}, {days_late}, NULL) AS days_late",
        f"{is_overdue(as_of)} AS overdue",
    )
    return (
        with_customer_state(join_lookup(delays, order_customers, "order_id"), source)
        .groupBy("state")
        .agg(
            expr("count(*) AS shipment_count"),
            count("days_late").alias("late"),
            count_if("overdue").alias("overdue"),
            safe_divide("count(days_late) + count_if(overdue)", "count(*)").alias(
                "delay_rate"
            ),
            avg("days_late").alias("average_days_late"),
        )
        .withColumn("delay_rank", rank_descending("delay_rate"))
    )


def refund_cancellation_delay_rates(
    spark: SparkSession, source: SourceLike, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cancellation, refund and delay rates per order month.

    The delay rate covers shipped orders only. Each order counts once, regardless of how many
    payments or shipments it has.
    """
    source = open_source(spark, source)
    refunded_orders = (
        source.current(PAYMENTS, "order_id", "payment_status")
        .filter("payment_status = 'REFUNDED'")
        .selectExpr("order_id", "true AS refunded")
        .distinct()
    )
    shipped_orders = (
        _read_current_shipments(source)
        .groupBy("order_id")
        .agg(expr(f"count_if({IS_LATE} OR {is_overdue(as_of)}) > 0 AS delayed"))
    )
    return (
        _read_dated_orders(source)
        .filter(is_in("order_status", ORDER_STATUSES))
        .join(refunded_orders, "order_id", "left")
        .join(shipped_orders, "order_id", "left")
        .groupBy(month_start("order_date"))
        .agg(
            expr("count(*) AS order_count"),
            safe_divide("count_if(order_status = 'CANCELLED')", "count(*)").alias(
                "cancellation_rate"
            ),
            safe_divide("count(refunded)", "count(*)").alias("refund_rate"),
            count("delayed").alias("shipped_orders"),
            safe_divide("count_if(delayed)", "count(delayed)").alias("delay_rate"),
        )
    )


def order_processing_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute status counts, orders missing a shipment and average days to ship per order month.

    Days to ship are measured to the order's earliest shipment on or after the order date.
    """
    source = open_source(spark, source)
    # collect_set keeps distinct dates, so the array stays bounded even for orders with many shipments.
    shipment_dates = (
        source.current(SHIPMENTS, "order_id", "shipment_date")
        .groupBy("order_id")
        .agg(collect_set("shipment_date").alias("days"))
    )
    needs_shipment = is_in("order_status", ORDER_TO_SHIPMENT_STATUS)
    first_shipment_date = "array_min(filter(days, day -> day >= order_date))"
    return (
        _read_dated_orders(source)
        .join(shipment_dates, "order_id", "left")
        .groupBy(month_start("order_date"))
        .agg(
            *(
                expr(f"count_if(order_status = '{status}') AS {status.lower()}")
                for status in ORDER_STATUSES
            ),
            expr(
                f"count_if({null_or_not_in('order_status', ORDER_STATUSES)}) AS other_status"
            ),
            expr(f"count_if({needs_shipment} AND days IS NULL) AS unshipped"),
            expr(
                f"avg(datediff({first_shipment_date}, order_date)) AS average_days_to_ship"
            ),
        )
    )


def _read_dated_orders(source: Source) -> DataFrame:
    orders = source.current(ORDER_HEADERS, "order_id", "order_date", "order_status")
    return orders.filter("order_date IS NOT NULL")


def _read_current_shipments(source: Source) -> DataFrame:
    date_cols = ("shipment_date", "expected_delivery_date", "actual_delivery_date")
    return source.current(
        SHIPMENTS, "order_id", "shipment_status", "carrier", *date_cols
    )


def _read_measurable_shipments(source: Source) -> DataFrame:
    """Read delivered or open shipments whose dates are chronologically consistent."""
    return _read_current_shipments(source).filter(
        "expected_delivery_date >= shipment_date"
        f" AND ({IS_OPEN_SHIPMENT} OR {IS_DELIVERED} AND actual_delivery_date >= shipment_date)"
    )
