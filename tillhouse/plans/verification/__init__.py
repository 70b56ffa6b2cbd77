"""Data quality reports for raw source exports.

Each report has one ``(metric, metric_value)`` row per count. All rows are counted, including
duplicates and old versions, and string comparisons are exact. Nulls fail membership checks, are
treated as unequal to every value, fail ordering comparisons and never match in joins. In distinct
counts, null counts as one value.
"""

from tillhouse.plans.verification.marketing import verify_marketing
from tillhouse.plans.verification.master_data import verify_customers, verify_products
from tillhouse.plans.verification.orders import verify_orders
from tillhouse.plans.verification.payments import verify_payments
from tillhouse.plans.verification.shipments import verify_shipments

__all__ = [
    "verify_customers",
    "verify_products",
    "verify_orders",
    "verify_payments",
    "verify_shipments",
    "verify_marketing",
]
