"""Product and category sales KPIs, including trends and seasonality."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, trim, upper, year

from tillhouse.datasets import PRODUCTS
from tillhouse.functions.columns import (
    money_sum,
    month_start,
    coalesce_unknown,
    safe_divide,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import rank_top_n
from tillhouse.plans.definitions import read_sales_lines
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import stage


def top_products(spark: SparkSession, source: SourceLike, top: int = 10) -> DataFrame:
    """Return the top products by revenue and by units sold, excluding unknown products."""
    source = open_source(spark, source)
    totals = (
        read_sales_lines(source)
        .groupBy("product_id")
        .agg(
            money_sum("total_price").alias("revenue"), F.sum("quantity").alias("units")
        )
    )
    products = source.current(PRODUCTS, "product_id", "product_name").join(
        totals, "product_id"
    )
    return rank_top_n(
        products, {"revenue": "revenue", "units": "units"}, "product_id", top
    )


def category_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Roll up revenue, units, distinct orders and revenue share by subcategory, category and overall.

    Names are trimmed and upper-cased so that case and padding variants are grouped together.
    """
    source = open_source(spark, source)
    levels = ("category", "subcategory")
    products = source.current(PRODUCTS, "product_id", *levels)
    normalized_products = products.withColumns(
        {level: upper(trim(level)) for level in levels}
    )
    totals = (
        join_lookup(read_sales_lines(source), normalized_products, "product_id")
        .withColumns({level: coalesce_unknown(level) for level in levels})
        .rollup(*levels)
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'subcategory', 'category', 'overall') AS scope"
            ),
            money_sum("total_price").alias("revenue"),
            F.sum("quantity").alias("units"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    overall_revenue = "max(IF(scope = 'overall', revenue, NULL)) OVER ()"
    return totals.fillna("ALL", levels).select(
        "scope",
        *levels,
        "revenue",
        "units",
        "order_count",
        safe_divide("revenue", overall_revenue).alias("revenue_share"),
    )


def declining_products(
    spark: SparkSession, source: SourceLike, falls: int = 3
) -> DataFrame:
    """Return each product and month that completes ``falls`` consecutive strict declines in revenue.

    A month without sales counts as 0. ``earlier_revenue`` is the revenue before the declines began,
    and ``is_latest`` flags declines that extend to the latest month with any sales.
    """
    monthly_revenue = stage(
        read_sales_lines(open_source(spark, source))
        .groupBy("product_id", month_start("order_date"))
        .agg(F.sum("total_price").alias("revenue"))
    )
    # Build lag columns by exploding each month forward, which also adds rows for months without sales.
    lag_cols = [f"revenue_{lag}" for lag in range(falls + 1)]
    lagged_revenue = (
        monthly_revenue.filter("product_id IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {falls})) AS lag")
        .groupBy("product_id", expr("add_months(month_start, lag) AS month_start"))
        .agg(
            *(
                money_sum(expr(f"IF(lag = {lag}, revenue, NULL)")).alias(name)
                for lag, name in enumerate(lag_cols)
            )
        )
    )
    return (
        lagged_revenue.filter(
            " AND ".join(
                f"{later} < {earlier}" for later, earlier in pairwise(lag_cols)
            )
        )
        .withColumn("last_month", monthly_revenue.agg(F.max("month_start")).scalar())
        .filter("month_start <= last_month")
        .selectExpr(
            "product_id",
            "month_start",
            f"{lag_cols[0]} AS revenue",
            f"{lag_cols[-1]} AS earlier_revenue",
            "month_start = last_month AS is_latest",
        )
    )


def seasonal_products(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute quarterly revenue, the best quarter and its revenue share per product and year."""
    quarter_cols = [f"q{quarter}_revenue" for quarter in range(1, 5)]
    quarter_cols_sql = ", ".join(quarter_cols)
    return (
        read_sales_lines(open_source(spark, source))
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", year("order_date").alias("sales_year"))
        .agg(
            *(
                money_sum(
                    expr(f"IF(quarter(order_date) = {quarter}, total_price, NULL)")
                ).alias(name)
                for quarter, name in enumerate(quarter_cols, start=1)
            )
        )
        .select(
            "*",
            expr(
                f"int(array_position(array({quarter_cols_sql}), greatest({quarter_cols_sql}))) AS best_quarter"
            ),
            safe_divide(
                f"greatest({quarter_cols_sql})", " + ".join(quarter_cols)
            ).alias("best_share"),
        )
    )
