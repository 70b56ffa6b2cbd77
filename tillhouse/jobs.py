"""Registry of all jobs by name. Each takes ``(spark, source)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import daily_run, verification
from tillhouse.plans.audits import consistency, order_lines, profiles, timeliness
from tillhouse.plans.faults import dirty_copies, scoring
from tillhouse.plans.gold import fulfilment, lineage, sales_star, touches
from tillhouse.plans.incremental import extract, history
from tillhouse.plans.incremental import orders as stored_orders
from tillhouse.plans.ingestion import (
    bronze,
    delivery_audit,
    drift,
    drift_gate,
    file_layers,
    ingest,
    order_revenue,
)
from tillhouse.plans.kpis import (
    attribution,
    customers,
    estimates,
    marketing,
    operations,
    products,
    revenue,
)
from tillhouse.plans.models import risk_scores
from tillhouse.plans.silver import duplicates, refine, replay, reprocess, standardize
from tillhouse.streaming import matching, orders, payments, sales, sessions, shipments

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Verification": [
        verification.verify_customers,
        verification.verify_products,
        verification.verify_orders,
        verification.verify_payments,
        verification.verify_shipments,
        verification.verify_marketing,
    ],
    "Fault injection": [
        dirty_copies.inject_all_faults,
        dirty_copies.inject_customer_faults,
        dirty_copies.inject_product_faults,
        dirty_copies.inject_order_faults,
        dirty_copies.inject_order_item_faults,
        dirty_copies.inject_payment_faults,
        dirty_copies.inject_shipment_faults,
        dirty_copies.inject_campaign_faults,
        dirty_copies.inject_campaign_customer_faults,
        scoring.score_checks_against_faults,
        scoring.fault_detection_recall,
    ],
    "Ingestion": [
        delivery_audit.source_delivery_audit,
        drift.schema_drift_csv,
        drift.schema_drift_json,
        bronze.bronze_load,
        ingest.ingest_master_data_csv,
        ingest.ingest_order_lines_csv,
        ingest.ingest_payments_json,
        ingest.ingest_shipments_csv,
        ingest.ingest_marketing_api,
        drift_gate.enforce_drift_policy,
        order_revenue.order_files_to_revenue,
        file_layers.landed_files_to_gold,
    ],
    "Silver": [
        refine.silver_customers,
        refine.silver_products,
        refine.silver_orders,
        refine.silver_order_items,
        refine.silver_payments,
        refine.silver_shipments,
        refine.silver_campaigns,
        refine.silver_campaign_customers,
        refine.silver_campaign_performance,
        standardize.standardize_values,
        replay.quarantine_replay,
        reprocess.reprocess_contract_change,
        duplicates.classify_duplicates,
        duplicates.duplicate_customer_clusters,
    ],
    "Incremental loads": [
        daily_run.platform_daily_run,
        extract.incremental_order_extract,
        stored_orders.upsert_orders,
        stored_orders.incremental_revenue_refresh,
        history.customer_history,
    ],
    "Gold": [
        sales_star.gold_sales_star,
        fulfilment.gold_order_fulfilment,
        touches.gold_campaign_touches,
        lineage.revenue_lineage,
    ],
    "Audits": [
        profiles.column_profile,
        profiles.value_distribution_check,
        profiles.quality_scorecard,
        profiles.contract_violations,
        timeliness.dataset_freshness,
        timeliness.batch_volume_anomalies,
        consistency.reference_cascade,
        consistency.order_reconciliation,
        consistency.payment_status_matrix,
        consistency.shipment_status_matrix,
        consistency.product_price_audit,
        order_lines.order_line_catalog_audit,
        order_lines.line_amount_outliers,
    ],
    "KPIs": [
        revenue.revenue_by_period,
        revenue.sales_trend,
        revenue.regional_performance,
        products.top_products,
        products.category_revenue,
        products.declining_products,
        products.seasonal_products,
        customers.top_customers,
        customers.new_customers_by_month,
        customers.customers_never_purchased,
        attribution.order_attribution,
        attribution.campaign_and_channel_roi,
        attribution.campaign_customer_acquisition,
        marketing.campaign_conversion_ranking,
        marketing.marketing_spend_by_month,
        marketing.ad_performance,
        operations.delivery_performance,
        operations.failed_deliveries,
        operations.delivery_delays_by_region,
        operations.refund_cancellation_delay_rates,
        operations.order_processing_by_month,
        estimates.approx_active_customers,
        estimates.approx_amount_quantiles,
    ],
    "Models": [
        risk_scores.conversion_propensity,
        risk_scores.late_delivery_risk,
    ],
    "Streaming": [
        orders.stream_order_validation,
        orders.stream_late_orders,
        sessions.stream_order_sessions,
        payments.stream_payment_dedup,
        payments.stream_payment_failure_windows,
        matching.stream_order_payment_match,
        shipments.stream_shipment_state,
        sales.stream_daily_category_sales,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
