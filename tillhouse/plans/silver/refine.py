"""Validate and deduplicate source tables into silver, with row count reconciliation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.contracts import exports as contracts
from tillhouse.contracts.exports import Contract
from tillhouse.execution import cached, run_concurrently
from tillhouse.operators.joins import union_all
from tillhouse.operators.ordered import OrderedGroups, agg_following
from tillhouse.sources import Source, SourceLike, open_source
from tillhouse.storage import WarehouseLike, open_warehouse


def assign_row_outcomes(source: Source, contract: Contract) -> DataFrame:
    """Return every source row unchanged, with ``outcome`` and ``reasons`` columns added.

    Rows that fail validation are ``quarantined``. For each key, the valid row with the highest
    precedence is ``kept``. Other valid rows are ``duplicate`` if they match it apart from
    ``batch_date``, and ``superseded`` otherwise. Validation runs before deduplication, so an invalid
    latest version does not supersede a valid older one.
    """
    dataset = contract.dataset
    df = source.with_row_ids(dataset)
    content_cols = [name for name in dataset.precedence if name in dataset.content]
    valid_version = f"IF(reasons = '', struct({', '.join(dataset.precedence)}), NULL)"
    matches_latest = " AND ".join(f"{name} <=> winner.{name}" for name in content_cols)
    version_groups = OrderedGroups(
        dataset.key, [*dataset.precedence, "_row_id"], like=df
    )
    annotated_df = version_groups.annotate(
        contract.check(df, source), winner=agg_following("max", valid_version)
    )
    return annotated_df.selectExpr(
        *dataset.columns,
        f"""CASE WHEN reasons <> '' THEN 'quarantined'
                 WHEN winner IS NULL THEN 'kept'
                 WHEN {matches_latest} THEN 'duplicate'
                 ELSE 'superseded' END AS outcome""",
        "reasons",
        *(name for name in df.columns if name == "raw_record"),
    )


def refine_to_silver(
    spark: SparkSession,
    source: SourceLike,
    contract: Contract,
    warehouse: WarehouseLike = None,
) -> DataFrame:
    """Validate and deduplicate a table, write its rows by outcome, and return all written rows.

    Overwrites ``silver/<table>`` (kept rows), ``quarantine/<table>`` (invalid rows with reasons and, for
    CSV sources, their raw text) and ``replaced/<table>`` (duplicate and superseded rows), and logs the
    row count for each outcome.
    """
    source = open_source(spark, source)
    warehouse = open_warehouse(spark, warehouse)
    table_name = contract.dataset.name
    silver = warehouse.table(f"silver/{table_name}")
    quarantine = warehouse.table(f"quarantine/{table_name}")
    replaced = warehouse.table(f"replaced/{table_name}")
    with warehouse.log(f"silver_{table_name}").step() as metrics, cached(
        assign_row_outcomes(source, contract)
    ) as df:
        replaced_df = df.filter("outcome IN ('duplicate', 'superseded')").drop(
            "reasons", "raw_record"
        )
        source_count, silver_counts, quarantine_counts, replaced_counts = (
            run_concurrently(
                spark,
                source.read(contract.dataset).count,
                partial(
                    silver.write,
                    df.filter("outcome = 'kept'").select(*contract.dataset.columns),
                ),
                partial(
                    quarantine.write,
                    df.filter("outcome = 'quarantined'").drop("outcome"),
                ),
                partial(
                    replaced.write,
                    replaced_df,
                    duplicate="count_if(outcome = 'duplicate')",
                ),
            )
        )
        metrics.update(
            rows=source_count,
            kept=silver_counts["rows"],
            quarantined=quarantine_counts["rows"],
            duplicate=replaced_counts["duplicate"],
            superseded=replaced_counts["rows"] - replaced_counts["duplicate"],
        )
        if (
            silver_counts["rows"] + quarantine_counts["rows"] + replaced_counts["rows"]
            != source_count
        ):
            raise RuntimeError(
                f"the outcomes of {table_name} do not add up to its {source_count} rows"
            )
    return union_all(
        [
            silver.read().selectExpr("*", "'kept' AS outcome", "'' AS reasons"),
            quarantine.read()
            .selectExpr("*", "'quarantined' AS outcome")
            .drop("raw_record"),
            replaced.read().selectExpr("*", "'' AS reasons"),
        ]
    )


def silver_customers(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per customer, requiring a valid email and, if present, a valid phone."""
    return refine_to_silver(spark, source, contracts.CUSTOMERS, warehouse)


def silver_products(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per product, requiring a valid price, discount and catalogue category."""
    return refine_to_silver(spark, source, contracts.PRODUCTS, warehouse)


def silver_orders(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver header row per order, requiring a positive total and a known customer."""
    return refine_to_silver(spark, source, contracts.ORDER_HEADERS, warehouse)


def silver_order_items(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per order and product, requiring the total to equal quantity times price."""
    return refine_to_silver(spark, source, contracts.ORDER_ITEMS, warehouse)


def silver_payments(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per payment, requiring its amount to match some version of a known order."""
    return refine_to_silver(spark, source, contracts.PAYMENTS, warehouse)


def silver_shipments(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per shipment, requiring a delivery date if and only if it was delivered."""
    return refine_to_silver(spark, source, contracts.SHIPMENTS, warehouse)


def silver_campaigns(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per campaign, requiring a positive budget and a valid date range."""
    return refine_to_silver(spark, source, contracts.CAMPAIGNS, warehouse)


def silver_campaign_customers(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write one silver row per campaign and customer, requiring a consistent conversion flag and date."""
    return refine_to_silver(spark, source, contracts.CAMPAIGN_CUSTOMERS, warehouse)


def silver_campaign_performance(
    spark: SparkSession, source: SourceLike, warehouse: WarehouseLike = None
) -> DataFrame:
    """Write the latest valid version of the ad platform's metrics per campaign and day to silver."""
    return refine_to_silver(spark, source, contracts.CAMPAIGN_PERFORMANCE, warehouse)
