"""Price checks and outlier detection for order lines."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDER_ITEMS, PRODUCT_CATALOG, PRODUCTS
from tillhouse.functions.columns import concat_true_condition_names, coalesce_unknown
from tillhouse.operators.as_of import join_as_of
from tillhouse.operators.joins import broadcast_if_small, join_lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.versions import get_latest_rows
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import stage


def order_line_catalog_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return order lines that fail checks against the product version as of their creation time.

    Findings are ``no_version`` (the product did not exist yet), ``discontinued``, ``price_differs``
    (the unit price differs from the list price at that time) and ``outside_range`` (that list price
    is outside the catalog range).
    """
    source = open_source(spark, source)
    item_cols = ("order_item_id", "product_id", "unit_price", "created_at")
    versions_df = get_latest_rows(
        source.read(PRODUCTS),
        PRODUCTS.keyed_by("product_id", "updated_at"),
        ["product_id", "updated_at", "subcategory", "unit_price", "product_status"],
    )
    product_history_df = join_lookup(
        versions_df, source.read(PRODUCT_CATALOG), "subcategory"
    ).selectExpr(
        "product_id",
        "updated_at",
        "unit_price AS list_price",
        "product_status <=> 'DISCONTINUED' AS discontinued",
        "unit_price NOT BETWEEN min_price AND max_price AS outside_range",
    )
    enriched_df = join_as_of(
        source.current(ORDER_ITEMS, *item_cols),
        product_history_df,
        key="product_id",
        at="created_at",
        valid_from="updated_at",
        row_id="order_item_id",
        like=source.read(ORDER_ITEMS),
    )
    checks = {
        "no_version": "discontinued IS NULL",
        "discontinued": "discontinued",
        "price_differs": "unit_price <> list_price",
        "outside_range": "outside_range",
    }
    return (
        enriched_df.withColumn("findings", concat_true_condition_names(checks))
        .filter("findings <> ''")
        .selectExpr(
            "order_item_id", "product_id", "unit_price", "list_price", "findings"
        )
    )


def line_amount_outliers(
    spark: SparkSession, source: SourceLike, fence: Decimal = Decimal("1.5")
) -> DataFrame:
    """Return order lines whose total is more than ``fence`` * IQR below Q1 or above Q3 for their category.

    Quartiles are exact. Results are warnings only, since valid bulk orders can also be outliers.
    """
    source = open_source(spark, source)
    items_df = source.current(ORDER_ITEMS, "order_item_id", "product_id", "total_price")
    products_df = source.current(PRODUCTS, "product_id", "category")
    lines_df = stage(
        join_lookup(
            items_df.filter("total_price IS NOT NULL"), products_df, "product_id"
        ).select(
            "order_item_id",
            coalesce_unknown("category").alias("category"),
            "total_price",
        )
    )
    quartiles_df = exact_quantiles(
        lines_df,
        "category",
        "total_price",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    side_expr = f"""CASE WHEN q1 - total_price > {fence} * (q3 - q1) THEN 'low'
                    WHEN total_price - q3 > {fence} * (q3 - q1) THEN 'high' END AS side"""
    return (
        join_lookup(lines_df, broadcast_if_small(quartiles_df), "category", "inner")
        .selectExpr(*lines_df.columns, "q1", "q3", side_expr)
        .filter("side IS NOT NULL")
    )
