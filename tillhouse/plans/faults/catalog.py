"""Standard faults for each export: names, rates and invalid values, in injection order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from tillhouse.datasets import PRODUCTS, Dataset
from tillhouse.plans.faults.effects import (
    scale,
    set_amount,
    set_mismatched_child,
    set_id,
    set_null,
    set_number,
    set_one_of,
    shift_days,
    swap,
)
from tillhouse.plans.faults.injector import Fault
from tillhouse.sources import Source
from tillhouse.sources.lookups import load_catalog

# Invalid values to inject.
BAD_EMAILS = ("notanemail", "missing@", "@nodomain", "plaintext", "bad@@email.com")
BAD_PHONES = ("000", "ABCDE12345", "99999", "N/A", "")
BAD_DISCOUNTS = (-10, -5, 101, 150, 200)
BAD_PRODUCT_STATUSES = ("unknown", "INVALID", "N/A", "pending_review", "ERROR")
BAD_ORDER_STATUSES = ("PROCESSING", "UNKNOWN", "IN_REVIEW", "ERROR")
BAD_PAYMENT_STATUSES = ("PROCESSING", "UNKNOWN", "RETRY", "ERROR")
BAD_SHIPMENT_STATUSES = ("UNKNOWN", "IN_PROGRESS", "PENDING", "ERROR")
BAD_CAMPAIGN_STATUSES = ("RUNNING", "UNKNOWN", "DRAFT", "ERROR")

_TIMESTAMP_REVERSAL_FAULT = Fault(
    "timestamp_reversal", 0.005, shift_days("updated_at", "created_at", -29, -1)
)
_UNKNOWN_ORDER_FAULT = Fault(
    "invalid_order_id", 0.005, set_id("order_id", "O%07d", 9_900_000, 9_999_998)
)

CUSTOMER_FAULTS = (
    Fault("null_email", 0.03, set_null("email")),
    Fault("invalid_email_format", 0.01, set_one_of("email", *BAD_EMAILS)),
    Fault("duplicate_record", 0.01),
    Fault("invalid_phone", 0.01, set_one_of("phone", *BAD_PHONES)),
    _TIMESTAMP_REVERSAL_FAULT,
)

ORDER_FAULTS = (
    Fault("null_customer_id", 0.01, set_null("customer_id")),
    Fault("duplicate_record", 0.01),
    Fault(
        "invalid_order_status", 0.01, set_one_of("order_status", *BAD_ORDER_STATUSES)
    ),
    Fault("negative_total_amount", 0.005, set_amount("total_amount", -5000, 0)),
    _TIMESTAMP_REVERSAL_FAULT,
)

ORDER_ITEM_FAULTS = (
    Fault("invalid_product_id", 0.01, set_id("product_id", "P%06d", 99_000, 99_998)),
    _UNKNOWN_ORDER_FAULT,
    Fault("zero_negative_quantity", 0.01, set_number("quantity", -5, 0)),
    Fault("incorrect_total_price", 0.01, scale("total_price", 1.5, 5)),
    Fault("duplicate_record", 0.005),
)

PAYMENT_FAULTS = (
    _UNKNOWN_ORDER_FAULT,
    Fault("amount_mismatch", 0.01, scale("payment_amount", 0.1, 0.8)),
    Fault(
        "invalid_payment_status",
        0.01,
        set_one_of("payment_status", *BAD_PAYMENT_STATUSES),
    ),
    Fault("duplicate_record", 0.005),
    Fault("null_payment_method", 0.01, set_null("payment_method")),
)

SHIPMENT_FAULTS = (
    _UNKNOWN_ORDER_FAULT,
    Fault(
        "invalid_date_sequence",
        0.01,
        shift_days("shipment_date", "expected_delivery_date", 1, 9),
    ),
    Fault(
        "invalid_shipment_status",
        0.01,
        set_one_of("shipment_status", *BAD_SHIPMENT_STATUSES),
    ),
    Fault(
        "missing_delivered_date",
        0.01,
        set_null("actual_delivery_date"),
        among=("shipment_status", "DELIVERED"),
    ),
)

CAMPAIGN_FAULTS = (
    Fault("invalid_date_range", 0.01, swap("start_date", "end_date")),
    Fault("invalid_budget", 0.01, set_amount("budget", -50_000, 0)),
    Fault(
        "invalid_status", 0.01, set_one_of("campaign_status", *BAD_CAMPAIGN_STATUSES)
    ),
    Fault("duplicate_record", 0.005),
)

CAMPAIGN_CUSTOMER_FAULTS = (
    Fault("invalid_campaign_id", 0.005, set_id("campaign_id", "CAM%04d", 9000, 9998)),
    Fault(
        "invalid_customer_id", 0.01, set_id("customer_id", "C%06d", 900_000, 999_998)
    ),
    Fault("duplicate_pair", 0.02),
    Fault(
        "invalid_conversion_date",
        0.01,
        shift_days("conversion_date", "targeted_date", -9, -1),
        among=("converted", True),
    ),
    Fault(
        "false_converted_with_date",
        0.01,
        shift_days("conversion_date", "targeted_date", 1, 9),
        among=("converted", False),
    ),
)

_FAULTS_BY_DATASET = {
    "customers": CUSTOMER_FAULTS,
    "order_headers": ORDER_FAULTS,
    "order_items": ORDER_ITEM_FAULTS,
    "payments": PAYMENT_FAULTS,
    "shipments": SHIPMENT_FAULTS,
    "campaigns": CAMPAIGN_FAULTS,
    "campaign_customers": CAMPAIGN_CUSTOMER_FAULTS,
}


def build_product_faults(
    category_by_subcategory: Mapping[str, str],
) -> tuple[Fault, ...]:
    """Build the product faults from the catalog's subcategory-to-category mapping."""
    mismatched_subcategory = set_mismatched_child(
        "subcategory", "category", category_by_subcategory
    )
    return (
        Fault("null_unit_price", 0.01, set_null("unit_price")),
        Fault(
            "invalid_discount", 0.01, set_one_of("discount_percentage", *BAD_DISCOUNTS)
        ),
        Fault("invalid_category_combo", 0.01, mismatched_subcategory),
        Fault("duplicate_record", 0.005),
        Fault(
            "invalid_status", 0.005, set_one_of("product_status", *BAD_PRODUCT_STATUSES)
        ),
    )


FaultConfig = Sequence[Fault] | Mapping[str, float] | None


def resolve_faults(
    dataset: Dataset, source: Source, config: FaultConfig
) -> Sequence[Fault]:
    """Resolve ``config`` to all standard faults (None), a subset (name-to-rate mapping) or a custom list."""
    if config is not None and not isinstance(config, Mapping):
        return config
    if dataset == PRODUCTS:
        standard_faults = build_product_faults(load_catalog(source))
    else:
        standard_faults = _FAULTS_BY_DATASET[dataset.name]
    if config is None:
        return standard_faults
    faults_by_name = {fault.name: fault for fault in standard_faults}
    if unknown := sorted(set(config) - set(faults_by_name)):
        raise ValueError(
            f"{dataset.name} has no faults {unknown}; choose from {list(faults_by_name)}"
        )
    return [replace(faults_by_name[name], rate=rate) for name, rate in config.items()]
