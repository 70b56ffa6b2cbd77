"""Customer KPIs: top customers, new customers and customers with no purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tillhouse.datasets import CAMPAIGN_CUSTOMERS, CUSTOMERS
from tillhouse.functions.columns import money_sum, month_start
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.ranking import rank_top_n
from tillhouse.plans.definitions import IS_SALE, read_current_orders, read_sales
from tillhouse.sources import SourceLike, open_source


def top_customers(spark: SparkSession, source: SourceLike, top: int = 10) -> DataFrame:
    """Return the top customers by sales count and by revenue, excluding unknown customers."""
    source = open_source(spark, source)
    totals = (
        read_sales(source)
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS order_count"),
            money_sum("total_amount").alias("revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    buyers = source.current(CUSTOMERS, "customer_id", "customer_name").join(
        totals, "customer_id"
    )
    return rank_top_n(
        buyers, {"orders": "order_count", "revenue": "revenue"}, "customer_id", top
    )


def new_customers_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count sign-ups, first-time buyers and cumulative sign-ups by month, filling in missing months."""
    source = open_source(spark, source)
    first_sales = (
        read_sales(source)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_sale"))
    )
    monthly = (
        source.current(CUSTOMERS, "customer_id", "signup_date")
        .join(first_sales, "customer_id", "left")
        .selectExpr(
            "stack(2, true, signup_date, false, first_sale) AS (is_signup, day)"
        )
        .filter("day IS NOT NULL")
        .groupBy(month_start("day"))
        .agg(
            expr("count_if(is_signup) AS signups"),
            expr("count_if(NOT is_signup) AS first_buyers"),
        )
    )
    return (
        fill_gaps(monthly, "month_start", "month")
        .fillna(0)
        .selectExpr("*", "sum(signups) OVER (ORDER BY month_start) AS total_signups")
    )


def customers_never_purchased(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customers with no sales, with counts of cancelled orders and campaigns that targeted them."""
    source = open_source(spark, source)
    order_stats = (
        read_current_orders(source)
        .groupBy("customer_id")
        .agg(
            expr(f"bool_or({IS_SALE}) AS has_bought"),
            expr("count_if(order_status = 'CANCELLED') AS cancelled_orders"),
        )
    )
    campaign_counts = (
        source.current(CAMPAIGN_CUSTOMERS, "customer_id", "campaign_id")
        .groupBy("customer_id")
        .agg(count_distinct("campaign_id").alias("campaign_count"))
    )
    return (
        source.current(CUSTOMERS, "customer_id", "signup_date", "customer_status")
        .join(order_stats, "customer_id", "left")
        .filter("has_bought IS NOT TRUE")
        .drop("has_bought")
        .join(campaign_counts, "customer_id", "left")
        .fillna(0)
    )
