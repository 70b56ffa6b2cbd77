"""Data quality checks for campaigns and campaign touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc

from tillhouse.datasets import CAMPAIGN_CUSTOMERS, CAMPAIGNS, CUSTOMERS
from tillhouse.functions.predicates import UPDATED_BEFORE_CREATED, null_or_not_in
from tillhouse.operators.metrics import (
    MetricsCollector,
    count_rows_by_key,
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
from tillhouse.sources.lookups import CodeLists, load_code_lists
from tillhouse.storage import WarehouseLike


def verify_marketing(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    top: int = 5,
) -> DataFrame:
    """Check campaigns and touches for duplicates, orphaned foreign keys and inconsistent conversions.

    The report also includes counts by channel and status, and the ``top`` campaigns by converted rows.
    Touches per campaign and the overall conversion percentage are written to the run log.
    """
    source = open_source(spark, source)
    campaigns = source.read(CAMPAIGNS)
    touches = source.read(CAMPAIGN_CUSTOMERS)
    metrics = MetricsCollector()
    _check_campaigns(metrics, campaigns, load_code_lists(source))
    _check_touches(metrics, touches, source.read(CUSTOMERS))
    _check_touches_against_campaigns(metrics, touches, campaigns)
    metrics.include(_get_top_campaigns(touches, top))
    return publish_report(
        metrics,
        "marketing",
        warehouse,
        touches_per_campaign="try_divide({touch_rows}, {campaign_rows})",
        conversion_percentage="100 * try_divide({converted_rows}, {touch_rows})",
        campaign_ids_unique="{duplicate_campaign_ids} = 0",
        touch_ids_unique="{duplicate_touch_ids} = 0",
    )


def _check_campaigns(
    metrics: MetricsCollector, campaigns: DataFrame, code_lists: CodeLists
) -> None:
    metrics.count(
        campaigns,
        {
            "campaign_rows": "true",
            "bad_channel": null_or_not_in("channel", code_lists.accepted("channel")),
            "bad_status": null_or_not_in(
                "campaign_status", code_lists.accepted("campaign_status")
            ),
            "nonpositive_budget": "budget <= 0",
            "end_before_start": "end_date < start_date",
            "reversed_campaigns": UPDATED_BEFORE_CREATED,
            **build_null_checks(CAMPAIGNS, qualified=True),
        },
        by={"channel": "channel", "status": "campaign_status"},
    )


def _check_touches(
    metrics: MetricsCollector, touches: DataFrame, customers: DataFrame
) -> None:
    metrics.count(
        touches,
        {
            "touch_rows": "true",
            "converted_rows": "converted",
            "converted_without_date": "converted AND conversion_date IS NULL",
            "unconverted_with_date": "NOT converted AND conversion_date IS NOT NULL",
            "converted_before_target": "converted AND conversion_date < targeted_date",
            "reversed_touches": UPDATED_BEFORE_CREATED,
            **build_null_checks(CAMPAIGN_CUSTOMERS, qualified=True),
        },
    )
    count_duplicates(metrics, "duplicate_touch_ids", touches, CAMPAIGN_CUSTOMERS.key)
    count_duplicates(
        metrics, "duplicate_pairs", touches, ["campaign_id", "customer_id"]
    )
    metrics.add(
        count_rows_by_key(
            ["customer_id"],
            (touches, {"touches": "true"}),
            (customers, {"known": "true"}),
        ),
        {"unknown_customers": unmatched_keys("customer_id", "touches", "known")},
    )


def _check_touches_against_campaigns(
    metrics: MetricsCollector, touches: DataFrame, campaigns: DataFrame
) -> None:
    metrics.add(
        count_rows_by_key(
            ["campaign_id"],
            (touches, {"touches": "true"}),
            (campaigns, {"known": "true"}),
        ),
        {
            "duplicate_campaign_ids": duplicate_rows("known"),
            "unknown_campaigns": unmatched_keys("campaign_id", "touches", "known"),
        },
    )
    # If a campaign ends before it starts, clamp its end date to the day before the start, so that
    # no touch is double-counted as both too early and too late.
    effective_end_date = "IF(end_date < start_date, start_date - 1, end_date)"
    touch_dates = (touches, "targeted_date")
    before_start = count_date_ordered_pairs(
        "campaign_id", touch_dates, (campaigns, "start_date")
    )
    after_end = count_date_ordered_pairs(
        "campaign_id", (campaigns, effective_end_date), touch_dates
    )
    metrics.add(before_start.unionByName(after_end), {"outside_window": "pairs"})


def _get_top_campaigns(touches: DataFrame, top: int) -> DataFrame:
    return (
        touches.filter("campaign_id IS NOT NULL")
        .groupBy("campaign_id")
        .agg(count_if("converted").alias("metric_value"))
        .orderBy(desc("metric_value"), "campaign_id")
        .limit(top)
        .selectExpr("concat('top:', campaign_id) AS metric", "metric_value")
    )
