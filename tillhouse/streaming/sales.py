"""Streaming aggregation of booked sales from newly placed order lines."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import MONEY_TOTAL, ORDER_ITEMS, PRODUCTS, UNKNOWN
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.definitions import IS_VALID_LINE
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.storage import Warehouse, WarehouseLike, open_warehouse
from tillhouse.streaming.job import DEFAULT_SLICES, StreamJob


class DailyCategorySales(StreamJob):
    """Deduplicates new order lines and adds them to the daily totals for each product category.

    A line is new if it has never been updated. Late-arriving lines count on their creation date.
    """

    name = "daily_category_sales"
    inputs = (ORDER_ITEMS,)

    def __init__(self, warehouse: Warehouse, parents: Source):
        super().__init__(warehouse)
        self.parents = parents
        self.totals = self.home.keyed_table(
            "totals",
            f"sales_date date, category string, line_count bigint, units bigint, booked {MONEY_TOTAL}",
            ["sales_date", "category"],
        )

    def transform(self, items: DataFrame) -> DataFrame:
        is_new_line = (
            f"order_item_id IS NOT NULL AND updated_at = created_at AND {IS_VALID_LINE}"
        )
        # A new line's other two columns can be derived from these, so omit them from the state store.
        dedup_columns = [
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "total_price",
            "created_at",
        ]
        return self.first_arrivals(items.filter(is_new_line), dedup_columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> dict[str, Any]:
        categories = self.parents.current(PRODUCTS, "product_id", "category")
        increments = join_lookup(batch_df, categories, "product_id").selectExpr(
            "date(created_at) AS sales_date",
            f"coalesce(category, '{UNKNOWN}') AS category",
            "1L AS line_count",
            "quantity AS units",
            "total_price AS booked",
        )
        return self.totals.add(batch_id, increments)

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_daily_category_sales(
    spark: SparkSession,
    source: SourceLike,
    warehouse: WarehouseLike = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Stream order lines and return line count, units and booked amount per day and category."""
    source = open_source(spark, source)
    return DailyCategorySales(open_warehouse(spark, warehouse), source).backfill(
        source, slices
    )
