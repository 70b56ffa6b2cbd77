"""Marketing KPIs: campaign conversion, spend and ad performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, when

from tillhouse.datasets import CAMPAIGN_CUSTOMERS, CAMPAIGN_PERFORMANCE, CAMPAIGNS
from tillhouse.functions.columns import (
    money_sum,
    month_start,
    coalesce_unknown,
    rank_descending,
    safe_divide,
)
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.versions import get_latest_rows
from tillhouse.sources import SourceLike, open_source


def campaign_conversion_ranking(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank campaigns by the conversion rate of their targeted customers.

    Each customer is counted once per campaign. Campaigns with no targeted customers have a null rate and rank.
    """
    source = open_source(spark, source)
    conversion_counts = (
        source.current(CAMPAIGN_CUSTOMERS, "campaign_id", "customer_id", "converted")
        .filter("customer_id IS NOT NULL")
        .groupBy("campaign_id", "customer_id")
        .agg(bool_or("converted").alias("converted"))
        .groupBy("campaign_id")
        .agg(expr("count(*) AS targeted"), count_if("converted").alias("converters"))
    )
    rank = when(expr("targeted > 0"), rank_descending("conversion_rate", dense=True))
    return (
        source.current(CAMPAIGNS, "campaign_id", "channel")
        .join(conversion_counts, "campaign_id", "left")
        .fillna(0)
        .withColumn("conversion_rate", safe_divide("converters", "targeted"))
        .withColumn("rate_rank", rank)
    )


def marketing_spend_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute spend and cost per touch by channel and month, prorating campaign budgets by day.

    Includes only campaigns with a positive budget and a valid date range, and only touches within
    their campaign's date range.
    """
    source = open_source(spark, source)
    campaigns = (
        source.current(
            CAMPAIGNS, "campaign_id", "channel", "start_date", "end_date", "budget"
        )
        .filter("budget > 0 AND start_date <= end_date")
        .withColumn("channel", coalesce_unknown("channel"))
    )
    months = "sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)"
    active_days = (
        "datediff(least(end_date, last_day(day)), greatest(start_date, day)) + 1"
    )
    monthly_spend = campaigns.selectExpr("*", f"explode({months}) AS day").selectExpr(
        "channel",
        "day",
        f"double(budget) * ({active_days}) / (datediff(end_date, start_date) + 1) AS spend",
    )
    touches = source.current(CAMPAIGN_CUSTOMERS, "campaign_id", "targeted_date")
    valid_touches = (
        join_lookup(touches, campaigns, "campaign_id", "inner")
        .filter("targeted_date BETWEEN start_date AND end_date")
        .selectExpr("channel", "targeted_date AS day", "true AS is_touch")
    )
    return (
        union_all([monthly_spend, valid_touches])
        .groupBy("channel", month_start("day"))
        .agg(
            count("spend").alias("campaign_count"),
            F.sum("spend").alias("spend"),
            count("is_touch").alias("touch_count"),
        )
        .withColumn("cost_per_touch", safe_divide("spend", "touch_count"))
    )


def ad_performance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute ad platform totals and rates by campaign and month.

    Invalid rows are filtered out before the latest restatement of each day is selected.
    """
    is_valid = (
        "spend >= 0 AND conversions BETWEEN 0 AND clicks AND clicks <= impressions"
    )
    valid_rows = open_source(spark, source).read(CAMPAIGN_PERFORMANCE).filter(is_valid)
    return (
        get_latest_rows(valid_rows, CAMPAIGN_PERFORMANCE)
        .groupBy("campaign_id", month_start("campaign_date"))
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("impressions", "clicks", "conversions")
            ),
            *(
                money_sum(column).alias(column)
                for column in ("spend", "attributed_revenue")
            ),
        )
        .select(
            "*",
            safe_divide("clicks", "impressions").alias("click_rate"),
            safe_divide("conversions", "clicks").alias("conversion_rate"),
            safe_divide("spend", "conversions").alias("cost_per_conversion"),
            safe_divide("attributed_revenue", "spend").alias("return_on_spend"),
        )
    )
