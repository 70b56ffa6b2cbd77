"""Data contracts for the ingested tables, shared by batch, incremental and streaming jobs.

Each rule maps a reason code to a SQL condition that is true for invalid rows. A condition that evaluates
to null passes, so a null value is reported once, as ``missing``, rather than by every rule that uses it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import datasets as d
from tillhouse.functions.predicates import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    UPDATED_BEFORE_CREATED,
    any_null,
    matches,
    not_in,
    is_in,
)
from tillhouse.operators.validation import ForeignKey, get_referential_rules, validate
from tillhouse.sources import Source
from tillhouse.sources.lookups import load_code_lists

CUSTOMER_FK = ForeignKey("known_customer", d.CUSTOMERS, {"customer_id": "customer_id"})
PRODUCT_FK = ForeignKey("known_product", d.PRODUCTS, {"product_id": "product_id"})
ORDER_FK = ForeignKey("known_order", d.ORDER_HEADERS, {"order_id": "order_id"})
CAMPAIGN_FK = ForeignKey("known_campaign", d.CAMPAIGNS, {"campaign_id": "campaign_id"})

AD_METRIC_RULES = {
    "negative": "least(impressions, clicks, conversions, spend) < 0",
    "clicks_over_impressions": "clicks > impressions",
    "conversions_over_clicks": "conversions > clicks",
}


@dataclass(frozen=True)
class Contract:
    """Validation rules for one table. Rows are deduplicated on the dataset's key.

    Every column not in ``optional`` is required. ``coded`` maps a reason code to a column whose
    values must be listed for that column in the ``accepted_values`` lookup. ``repairs`` maps columns
    to SQL expressions that overwrite them before any rule is evaluated.
    """

    dataset: d.Dataset
    rules: Mapping[str, str]
    optional: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()
    coded: Mapping[str, str] = field(default_factory=dict)
    repairs: Mapping[str, str] = field(default_factory=dict)
    version: int = 1

    @property
    def reasons(self) -> list[str]:
        """All reason codes that :meth:`check` can assign to a successfully parsed row."""
        return sorted(["missing", *self.rules, *self.coded])

    @property
    def parent_rules(self) -> list[str]:
        return get_referential_rules(self.rules, self.references)

    def differences(self, other: Contract) -> dict[str, list[str | None]]:
        """Return each clause that differs between the two contracts, with both definitions."""
        self_clauses = self._clauses()
        other_clauses = other._clauses()
        pairs = {
            name: [self_clauses.get(name), other_clauses.get(name)]
            for name in self_clauses | other_clauses
        }
        return {name: pair for name, pair in pairs.items() if pair[0] != pair[1]}

    def _clauses(self) -> dict[str, str]:
        by_kind = {"rule": self.rules, "code list": self.coded, "repair": self.repairs}
        clauses = {
            f"{kind} {name}": text
            for kind, entries in by_kind.items()
            for name, text in entries.items()
        }
        return clauses | {"optional columns": ", ".join(self.optional)}

    def check(self, df: DataFrame, source: Source) -> DataFrame:
        """Validate ``df`` and add a ``reasons`` column; ``source`` supplies parent tables and code lists.

        Rows read from CSV are also checked for a ``read_fault``, so an unparseable value is never
        accepted as a null.
        """
        required_columns = [
            name for name in self.dataset.columns if name not in self.optional
        ]
        rules = {"missing": any_null(required_columns), **self.rules}
        if self.coded:
            code_lists = load_code_lists(source)
            for reason, column in self.coded.items():
                rules[reason] = not_in(column, code_lists.accepted(column))
        if "read_fault" in df.columns:
            rules |= {
                fault: f"read_fault = '{fault}'" for fault in ("malformed", "bad_type")
            }
        repaired_df = df.withColumns(
            {name: F.expr(expr) for name, expr in self.repairs.items()}
        )
        return validate(repaired_df, rules, self.references, source.read)


CUSTOMERS = Contract(
    d.CUSTOMERS,
    optional=("phone", "city", "state", "country"),
    rules={
        "bad_email": f"NOT {matches('email', EMAIL_PATTERN)}",
        "bad_phone": f"NOT {matches('phone', PHONE_PATTERN)}",
        "bad_status": not_in("customer_status", d.CUSTOMER_STATUSES),
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

PRODUCTS = Contract(
    d.PRODUCTS,
    optional=("subcategory", "brand", "discount_percentage"),
    references=(
        ForeignKey(
            "in_catalog",
            d.PRODUCT_CATALOG,
            {"category": "category", "subcategory": "subcategory"},
        ),
    ),
    rules={
        "negative_price": "unit_price < 0",
        "bad_discount": "discount_percentage NOT BETWEEN 0 AND 100",
        "bad_status": not_in("product_status", d.PRODUCT_STATUSES),
        "bad_pair": "NOT in_catalog",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

ORDER_HEADERS = Contract(
    d.ORDER_HEADERS,
    references=(CUSTOMER_FK,),
    rules={
        "bad_status": not_in("order_status", d.ORDER_STATUSES),
        "nonpositive_total": "total_amount <= 0",
        "orphan_customer": "NOT known_customer",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

ORDER_ITEMS = Contract(
    d.ORDER_ITEMS.keyed_by("order_id", "product_id"),
    references=(ORDER_FK, PRODUCT_FK),
    rules={
        "nonpositive_quantity": "quantity <= 0",
        "negative_price": "unit_price < 0",
        "line_mismatch": "total_price <> quantity * unit_price",
        "orphan_order": "NOT known_order",
        "orphan_product": "NOT known_product",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

# A stricter version that rejects zero-price lines and recalculates totals instead of trusting the source.
ORDER_ITEMS_RECALCULATED = replace(
    ORDER_ITEMS,
    version=2,
    rules={**ORDER_ITEMS.rules, "zero_price": "unit_price = 0"},
    repairs={
        "total_price": f"nvl2(total_price, nvl(try_cast(quantity * unit_price AS {d.MONEY}), total_price), NULL)"
    },
)

PAYMENTS = Contract(
    d.PAYMENTS,
    references=(
        ForeignKey(
            "known_order",
            d.ORDER_HEADERS,
            {"order_id": "order_id"},
            facts={"order_has_total": "bool_or(total_amount IS NOT NULL)"},
        ),
        # The payment amount may match the total of any version of the order.
        ForeignKey(
            "known_amount",
            d.ORDER_HEADERS,
            {"order_id": "order_id", "payment_amount": "total_amount"},
        ),
    ),
    rules={
        "negative_amount": "payment_amount < 0",
        "bad_status": not_in("payment_status", d.PAYMENT_STATUSES),
        "bad_method": not_in("payment_method", d.PAYMENT_METHODS),
        "cod_retried": "payment_method = 'COD' AND payment_retried",
        "orphan_order": "NOT known_order",
        "amount_mismatch": "order_has_total AND NOT known_amount",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

SHIPMENTS = Contract(
    d.SHIPMENTS,
    optional=("expected_delivery_date", "actual_delivery_date"),
    references=(ORDER_FK,),
    coded={"bad_status": "shipment_status", "bad_carrier": "carrier"},
    rules={
        "date_order": "least(expected_delivery_date, actual_delivery_date) < shipment_date",
        "delivered_without_date": "shipment_status = 'DELIVERED' AND actual_delivery_date IS NULL",
        "undelivered_with_date": (
            f"{is_in('shipment_status', d.OPEN_SHIPMENT_STATUSES)}"
            " AND actual_delivery_date IS NOT NULL"
        ),
        "orphan_order": "NOT known_order",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

CAMPAIGNS = Contract(
    d.CAMPAIGNS,
    rules={
        "bad_channel": not_in("channel", d.CAMPAIGN_CHANNELS),
        "bad_status": not_in("campaign_status", d.CAMPAIGN_STATUSES),
        "nonpositive_budget": "budget <= 0",
        "end_before_start": "end_date < start_date",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

CAMPAIGN_CUSTOMERS = Contract(
    d.CAMPAIGN_CUSTOMERS.keyed_by("campaign_id", "customer_id"),
    optional=("conversion_date",),
    references=(CAMPAIGN_FK, CUSTOMER_FK),
    rules={
        "orphan_campaign": "NOT known_campaign",
        "orphan_customer": "NOT known_customer",
        "converted_without_date": "converted AND conversion_date IS NULL",
        "unconverted_with_date": "NOT converted AND conversion_date IS NOT NULL",
        "converted_before_target": "converted AND conversion_date < targeted_date",
        "reversed": UPDATED_BEFORE_CREATED,
    },
)

CAMPAIGN_PERFORMANCE = Contract(
    d.CAMPAIGN_PERFORMANCE, optional=("attributed_revenue",), rules=AD_METRIC_RULES
)

ALL_CONTRACTS = (
    CUSTOMERS,
    PRODUCTS,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    CAMPAIGNS,
    CAMPAIGN_CUSTOMERS,
    CAMPAIGN_PERFORMANCE,
)
