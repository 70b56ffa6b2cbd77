"""Trace revenue back to its source batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.datasets import ORDER_HEADERS
from tillhouse.functions.columns import money_sum, month_start
from tillhouse.plans.definitions import IS_SALE
from tillhouse.sources import SourceLike, open_source


def revenue_lineage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return counts and amounts for all order rows by order month, batch date and disposition.

    A current row is ``counted`` as revenue, ``cancelled`` or ``invalid``; an order's other rows are
    ``replaced``, and rows without an order ID are ``no_id``.

    To avoid joining rows to their order's current row, every row with an ID is first counted as
    replaced. Offsetting entries (weights -1 and +1) then move each current row to its actual disposition.
    """
    source = open_source(spark, source)
    base_df = source.read(ORDER_HEADERS).selectExpr(
        "*", "IF(order_id IS NULL, 'no_id', 'replaced') AS disposition", "1 AS weight"
    )
    disposition_expr = f"""CASE WHEN {IS_SALE} THEN 'counted'
                       WHEN order_status = 'CANCELLED' THEN 'cancelled'
                       ELSE 'invalid' END"""
    adjustments_df = source.current(ORDER_HEADERS).selectExpr(
        "*", f"stack(2, 'replaced', -1, {disposition_expr}, 1) AS (disposition, weight)"
    )
    return (
        base_df.unionByName(adjustments_df)
        .groupBy(month_start("order_date"), "batch_date", "disposition")
        .agg(
            F.sum("weight").alias("row_count"),
            money_sum(expr("IF(weight > 0, total_amount, -total_amount)")).alias(
                "amount"
            ),
        )
        .filter("row_count > 0")
    )
