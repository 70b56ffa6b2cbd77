"""Last-touch attribution of sales to marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tillhouse.datasets import CAMPAIGN_CUSTOMERS, CAMPAIGNS
from tillhouse.functions.columns import (
    money_sum,
    coalesce_unknown,
    coalesce_zero,
    safe_divide,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.definitions import read_sales
from tillhouse.sources import Source, SourceLike, open_source

ATTRIBUTION_WINDOW_DAYS = 14


def attribute_last_touch(
    orders: DataFrame, source: Source, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Attribute each order to its customer's last touch in the ``window_days`` up to ``order_date``.

    Adds ``campaign_id`` (the smallest on a tie), ``targeted_date`` and ``competing_campaigns``.
    Touches from unknown campaigns are ignored.

    Both sides are deduplicated to daily grain per customer, then range-joined using date buckets
    the size of the window. This limits skew: a customer with many orders and touches costs no more
    to join than one who orders and is targeted every day.
    """
    touches = source.current(
        CAMPAIGN_CUSTOMERS, "customer_id", "targeted_date", "campaign_id"
    )
    valid_touches = join_lookup(
        touches.dropna(),
        source.current(CAMPAIGNS, "campaign_id"),
        "campaign_id",
        "inner",
    )

    def bucket_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {window_days + 1})"

    window_buckets = f"sequence({bucket_expr('targeted_date')}, {bucket_expr(f'targeted_date + {window_days}')})"
    touch_days = valid_touches.distinct().selectExpr(
        "*", f"explode({window_buckets}) AS block"
    )
    order_days = orders.selectExpr(
        "customer_id", "order_date", f"{bucket_expr('order_date')} AS block"
    )
    last_touches = (
        order_days.distinct()
        .join(touch_days, ["customer_id", "block"])
        .selectExpr("*", "datediff(order_date, targeted_date) AS age")
        .filter(f"age BETWEEN 0 AND {window_days}")
        .groupBy("customer_id", "order_date")
        .agg(
            expr("min(struct(age, campaign_id, targeted_date)) AS touch"),
            count_distinct("campaign_id").alias("campaigns"),
        )
    )
    return join_lookup(orders, last_touches, ["customer_id", "order_date"]).selectExpr(
        *orders.columns,
        "touch.campaign_id",
        "touch.targeted_date",
        "coalesce(campaigns, 0) AS competing_campaigns",
    )


def order_attribution(
    spark: SparkSession, source: SourceLike, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Return one row per sale with its last-touch campaign, if any."""
    source = open_source(spark, source)
    return attribute_last_touch(read_sales(source), source, window_days)


def campaign_and_channel_roi(
    spark: SparkSession, source: SourceLike, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Compute attributed revenue and ROI by campaign and by channel, for campaigns with a positive budget.

    ``roi`` is ``(revenue - budget) / budget``. Channel ROI sums its campaigns' amounts before dividing.
    """
    source = open_source(spark, source)
    return (
        source.current(CAMPAIGNS, "campaign_id", "channel", "budget")
        .filter("budget > 0")
        .withColumn("channel", coalesce_unknown("channel"))
        .join(
            _aggregate_attributed_orders(read_sales(source), source, window_days),
            "campaign_id",
            "left",
        )
        .selectExpr(
            "*",
            "stack(2, 'campaign', campaign_id, 'channel', channel) AS (scope, name)",
        )
        .groupBy("scope", "name")
        .agg(
            money_sum("budget").alias("budget"),
            coalesce_zero(F.sum("orders")).alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("roi", safe_divide("revenue - budget", "budget"))
    )


def campaign_customer_acquisition(
    spark: SparkSession, source: SourceLike, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Count customers whose first sale is attributed to each campaign, and compute budget per acquisition."""
    source = open_source(spark, source)
    first_sales = (
        read_sales(source)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(expr("min(struct(order_date, order_id, total_amount)) AS sale"))
        .selectExpr("customer_id", "sale.*")
    )
    return (
        source.current(CAMPAIGNS, "campaign_id", "budget")
        .join(
            _aggregate_attributed_orders(first_sales, source, window_days),
            "campaign_id",
            "left",
        )
        .select(
            "campaign_id",
            coalesce_zero("orders").alias("acquired"),
            coalesce_zero("revenue").alias("first_order_revenue"),
            safe_divide("IF(budget > 0, budget, NULL)", "orders").alias(
                "cost_per_customer"
            ),
        )
    )


def _aggregate_attributed_orders(
    orders: DataFrame, source: Source, window_days: int
) -> DataFrame:
    return (
        attribute_last_touch(orders, source, window_days)
        .groupBy("campaign_id")
        .agg(expr("count(*) AS orders"), money_sum("total_amount").alias("revenue"))
    )
