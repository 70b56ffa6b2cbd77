"""The retail data model: every table's columns, business key and accepted codes.

Exports are change logs, not snapshots. A key may have many rows (versions, resends, conflicting
duplicates), every column except ``batch_date`` is nullable, and foreign keys may be orphaned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

TEXT = "string"
INT = "int"
LONG = "bigint"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
PERCENT = "decimal(5,2)"

# Accepted values, as agreed with the source systems.
CUSTOMER_STATUSES = ("ACTIVE", "INACTIVE")
PRODUCT_STATUSES = ("ACTIVE", "DISCONTINUED")
ORDER_STATUSES = ("PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
SALES_CHANNELS = ("ONLINE", "MOBILE_APP", "RETAIL_STORE")
PAYMENT_METHODS = ("UPI", "NET_BANKING", "CARD", "COD")
PAYMENT_STATUSES = ("COMPLETED", "FAILED", "REFUNDED", "PENDING", "CANCELLED")
SHIPMENT_STATUSES = ("PROCESSING", "IN_TRANSIT", "DELIVERED")
CAMPAIGN_CHANNELS = ("EMAIL", "SMS", "SOCIAL_MEDIA", "PUSH_NOTIFICATION")
CAMPAIGN_STATUSES = ("ACTIVE", "COMPLETED", "PAUSED")
HOME_COUNTRY = "India"

# Maps each order status that requires a shipment to the expected shipment status.
ORDER_TO_SHIPMENT_STATUS = {
    "CONFIRMED": "PROCESSING",
    "SHIPPED": "IN_TRANSIT",
    "DELIVERED": "DELIVERED",
}

SALE_STATUSES = tuple(status for status in ORDER_STATUSES if status != "CANCELLED")
ONLINE_PAYMENT_METHODS = tuple(method for method in PAYMENT_METHODS if method != "COD")
OPEN_SHIPMENT_STATUSES = tuple(
    status for status in SHIPMENT_STATUSES if status != "DELIVERED"
)

# Placeholder in reports and dimensions for an attribute that is null or has no lookup match.
UNKNOWN = "UNKNOWN"

# The source file and load batch of each stored row.
LINEAGE_COLUMNS = {"source_file": TEXT, "batch_id": TEXT}
LINEAGE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LINEAGE_COLUMNS.items())


@dataclass(frozen=True)
class Dataset:
    """A table's declared schema, business key and version column."""

    name: str
    types: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...]
    version: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def content(self) -> list[str]:
        """The columns provided by the source system: all except ``batch_date``."""
        return [name for name in self.types if name != "batch_date"]

    @property
    def precedence(self) -> list[str]:
        """Sort columns for rows with the same key: the version, then the rest as tiebreakers."""
        tiebreakers = [
            name for name in self.types if name not in (*self.key, self.version)
        ]
        return [self.version, *tiebreakers] if self.version else tiebreakers

    def keyed_by(self, *key: str) -> Dataset:
        """Return a copy of the dataset with a different business key."""
        return replace(self, key=key)

    def with_lineage(self) -> Dataset:
        """Return a copy of the dataset with the lineage columns added, matching the stored table."""
        return replace(self, types={**self.types, **LINEAGE_COLUMNS})


def _define_export(name: str, **types: str) -> Dataset:
    """Define an operational export keyed by its first column, with three audit columns appended."""
    audit_columns = {
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
        "batch_date": DATE,
    }
    return Dataset(
        name, {**types, **audit_columns}, key=(next(iter(types)),), version="updated_at"
    )


CUSTOMERS = _define_export(
    "customers",
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    phone=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    signup_date=DATE,
    customer_status=TEXT,
)
PRODUCTS = _define_export(
    "products",
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    brand=TEXT,
    unit=TEXT,
    unit_price=MONEY,
    discount_percentage=PERCENT,
    product_status=TEXT,
)
ORDER_HEADERS = _define_export(
    "order_headers",
    order_id=TEXT,
    customer_id=TEXT,
    order_date=DATE,
    order_status=TEXT,
    total_amount=MONEY,
)
ORDER_ITEMS = _define_export(
    "order_items",
    order_item_id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    unit_price=MONEY,
    total_price=MONEY,
)
PAYMENTS = _define_export(
    "payments",
    payment_id=TEXT,
    order_id=TEXT,
    payment_method=TEXT,
    payment_status=TEXT,
    payment_amount=MONEY,
    payment_date=DATE,
    payment_retried=BOOLEAN,
)
SHIPMENTS = _define_export(
    "shipments",
    shipment_id=TEXT,
    order_id=TEXT,
    shipment_status=TEXT,
    carrier=TEXT,
    shipment_date=DATE,
    expected_delivery_date=DATE,
    actual_delivery_date=DATE,
)
CAMPAIGNS = _define_export(
    "campaigns",
    campaign_id=TEXT,
    campaign_name=TEXT,
    channel=TEXT,
    start_date=DATE,
    end_date=DATE,
    budget=MONEY,
    campaign_status=TEXT,
)
CAMPAIGN_CUSTOMERS = _define_export(
    "campaign_customers",
    id=TEXT,
    campaign_id=TEXT,
    customer_id=TEXT,
    targeted_date=DATE,
    converted=BOOLEAN,
    conversion_date=DATE,
)
EXPORTS = (
    CUSTOMERS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    CAMPAIGNS,
    CAMPAIGN_CUSTOMERS,
)

# Daily metrics from the external ad platform; later batches restate earlier ones.
CAMPAIGN_PERFORMANCE = Dataset(
    "campaign_performance",
    {
        "campaign_id": TEXT,
        "campaign_name": TEXT,
        "marketing_channel": TEXT,
        "campaign_date": DATE,
        "impressions": INT,
        "clicks": INT,
        "conversions": INT,
        "spend": MONEY,
        "attributed_revenue": MONEY,
        "batch_date": DATE,
    },
    key=("campaign_id", "campaign_date"),
    version="batch_date",
)
INGESTED_TABLES = (*EXPORTS, CAMPAIGN_PERFORMANCE)

# Carrier tracking events; later batches may resend or correct an event.
DELIVERY_EVENTS = Dataset(
    "delivery_events",
    {
        "event_id": LONG,
        "shipment_id": TEXT,
        "event_status": TEXT,
        "failure_reason": TEXT,
        "event_time": TIMESTAMP,
        "batch_date": DATE,
    },
    key=("event_id",),
    version="batch_date",
)

# One row per raw landed file; ``content`` is null if the file could not be read.
SOURCE_FILES = Dataset(
    "source_files",
    {
        "file_id": LONG,
        "dataset": TEXT,
        "batch_date": DATE,
        "file_name": TEXT,
        "declared_records": INT,
        "content": TEXT,
    },
    key=("file_id",),
)

# Datasets delivered as JSON. Files of all other datasets, even unknown ones, are assumed to have a header.
HEADERLESS_DATASETS = ("payments", "marketing")

# Lookup tables maintained by the data team.
PRODUCT_CATALOG = Dataset(
    "product_catalog",
    {"subcategory": TEXT, "category": TEXT, "min_price": MONEY, "max_price": MONEY},
    key=("subcategory",),
)
ACCEPTED_VALUES = Dataset(
    "accepted_values",
    {
        "field_name": TEXT,
        "accepted_value": TEXT,
        "declared_share": PERCENT,
        "aliases": "array<string>",
    },
    key=("field_name", "accepted_value"),
)

ALL_DATASETS = (
    *INGESTED_TABLES,
    DELIVERY_EVENTS,
    SOURCE_FILES,
    PRODUCT_CATALOG,
    ACCEPTED_VALUES,
)
