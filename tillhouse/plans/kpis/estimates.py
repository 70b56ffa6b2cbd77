"""Approximate aggregates using mergeable sketches, which scan once and shuffle sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, kll_sketch_agg_bigint, xxhash64

from tillhouse.datasets import (
    CAMPAIGN_CUSTOMERS,
    MONEY,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PAYMENTS,
)
from tillhouse.functions.columns import month_start
from tillhouse.operators.joins import union_all
from tillhouse.sources import SourceLike, open_source

# 2^15 HyperLogLog registers give a standard error near 0.6 percent.
HLL_BITS = 15
# A KLL sketch of this size has a normalized rank error below 0.15 percent at 99 percent confidence.
KLL_SIZE = 2048


def approx_active_customers(
    spark: SparkSession, source: SourceLike, rolling_months: int = 3
) -> DataFrame:
    """Estimate monthly and rolling distinct customer counts for each activity (ordered, targeted).

    The rolling count merges the monthly sketches, so a returning customer is counted once.
    """
    source = open_source(spark, source)
    activities = {
        "ordered": (ORDER_HEADERS, "order_date"),
        "targeted": (CAMPAIGN_CUSTOMERS, "targeted_date"),
    }
    events = union_all(
        source.read(dataset).selectExpr(
            f"'{activity}' AS activity", "customer_id", f"{date_column} AS day"
        )
        for activity, (dataset, date_column) in activities.items()
    )
    rolling_window = (
        "PARTITION BY activity ORDER BY 12 * year(month_start) + month(month_start)"
        f" RANGE {rolling_months - 1} PRECEDING"
    )
    return (
        events.dropna()
        .groupBy("activity", month_start("day"))
        .agg(
            expr("count(*) AS row_count"),
            # Hash the IDs first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), HLL_BITS).alias("sketch"),
        )
        .selectExpr(
            "activity",
            "month_start",
            "row_count",
            "hll_sketch_estimate(sketch) AS month_customers",
            f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({rolling_window})) AS rolling_customers",
        )
    )


def approx_amount_quantiles(
    spark: SparkSession,
    source: SourceLike,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of order line and payment amounts by month of ``batch_date``.

    The sketch stores integer cents, so every estimate is an amount present in the data. Compaction
    is randomized, so results for large groups may differ slightly between runs.
    """
    source = open_source(spark, source)
    amounts = union_all(
        source.read(dataset).selectExpr(
            f"'{dataset.name}' AS dataset",
            "batch_date",
            f"bigint({amount_column} * 100) AS cents",
        )
        for dataset, amount_column in [
            (ORDER_ITEMS, "total_price"),
            (PAYMENTS, "payment_amount"),
        ]
    )
    ranks = ", ".join(f"{percent / 100}D" for percent in percents)
    quantiles = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percents))}), {quantiles})"
    )
    return (
        amounts.filter("cents IS NOT NULL")
        .groupBy("dataset", month_start("batch_date"))
        .agg(
            expr("count(*) AS row_count"),
            kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"),
        )
        .selectExpr("*", f"explode({percentile_map}) AS (pct, cents)")
        .selectExpr(
            "dataset",
            "month_start",
            "pct",
            "row_count",
            f"CAST(cents * 0.01 AS {MONEY}) AS amount",
        )
    )
