"""Data quality checks for customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMERS,
    HOME_COUNTRY,
    PRODUCT_CATALOG,
    PRODUCT_STATUSES,
    PRODUCTS,
)
from tillhouse.functions.predicates import (
    UPDATED_BEFORE_CREATED,
    any_null,
    null_or_not_in,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.metrics import MetricsCollector
from tillhouse.plans.verification.report import (
    count_duplicates,
    build_null_checks,
    publish_report,
)
from tillhouse.sources import SourceLike, open_source
from tillhouse.storage import WarehouseLike


def verify_customers(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Count duplicate ids, nulls, out-of-order timestamps, foreign countries and customers per status."""
    customers = open_source(spark, source).read(CUSTOMERS)
    metrics = MetricsCollector()
    metrics.count(
        customers,
        {
            "rows": "true",
            "rows_with_null": any_null(CUSTOMERS.columns),
            "reversed": UPDATED_BEFORE_CREATED,
            "foreign_country": null_or_not_in("country", [HOME_COUNTRY]),
        },
        by={"status": "customer_status"},
    )
    count_duplicates(metrics, "duplicate_ids", customers, CUSTOMERS.key)
    return publish_report(
        metrics,
        "customers",
        warehouse,
        ids_unique="{duplicate_ids} = 0",
        has_nulls="{rows_with_null} > 0",
    )


def verify_products(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Check products for duplicate ids, nulls and invalid prices, discounts, statuses and categories."""
    source = open_source(spark, source)
    products = source.read(PRODUCTS)
    catalog = source.read(PRODUCT_CATALOG).selectExpr(
        "category", "subcategory", "true AS listed"
    )
    metrics = MetricsCollector()
    metrics.count(
        join_lookup(products, catalog, ["category", "subcategory"]),
        {
            "rows": "true",
            "nonpositive_price": "unit_price <= 0",
            "bad_discount": "discount_percentage NOT BETWEEN 0 AND 100",
            "reversed": UPDATED_BEFORE_CREATED,
            "bad_status": null_or_not_in("product_status", PRODUCT_STATUSES),
            "bad_pair": "listed IS NULL",
            **build_null_checks(PRODUCTS),
        },
        by={"status": "product_status", "category": "category"},
    )
    count_duplicates(metrics, "duplicate_ids", products, PRODUCTS.key)
    return publish_report(
        metrics,
        "products",
        warehouse,
        ids_unique="{duplicate_ids} = 0",
        has_nulls="bool_or(metric LIKE 'nulls:%' AND metric_value > 0)",
    )
