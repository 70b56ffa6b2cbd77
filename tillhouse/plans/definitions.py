"""Business definitions shared by all fact tables and KPIs.

Metrics use the current row for each key, so older versions and resent rows are never double-counted.

- A *sale* is an order with a date and a positive total that has an accepted status other than
  CANCELLED. *Revenue* is the total of sales; refunds belong to cancelled orders and are therefore
  never subtracted again.
- A *valid line* has a positive quantity and a total equal to quantity times price. It is a *sales line*
  if its order has a date and an accepted status other than CANCELLED.
- A shipment is *late* if it was delivered after the expected date, and *overdue* if it is still
  open and was expected before the reporting date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.datasets import (
    CUSTOMERS,
    OPEN_SHIPMENT_STATUSES,
    ORDER_HEADERS,
    ORDER_ITEMS,
    SALE_STATUSES,
)
from tillhouse.functions.columns import coalesce_unknown
from tillhouse.functions.predicates import is_in
from tillhouse.operators.joins import join_lookup
from tillhouse.sources import Source

# Default reporting date. Reports never use the system clock, which keeps them reproducible.
REPORTING_DATE = date(2025, 1, 1)

IS_ACTIVE_ORDER = f"(order_date IS NOT NULL AND {is_in('order_status', SALE_STATUSES)})"
IS_SALE = f"({IS_ACTIVE_ORDER} AND total_amount > 0)"
IS_VALID_LINE = "(quantity > 0 AND total_price = quantity * unit_price)"
IS_DELIVERED = "(shipment_status = 'DELIVERED')"
IS_OPEN_SHIPMENT = is_in("shipment_status", OPEN_SHIPMENT_STATUSES)
IS_LATE = f"({IS_DELIVERED} AND actual_delivery_date > expected_delivery_date)"


def is_overdue(as_of: date) -> str:
    """Return a SQL predicate matching open shipments that were expected before ``as_of``."""
    return f"({IS_OPEN_SHIPMENT} AND expected_delivery_date < DATE '{as_of}')"


def read_current_orders(source: Source) -> DataFrame:
    """Return each order's current header, valid or not, without its audit columns."""
    columns = ("order_id", "customer_id", "order_date", "order_status", "total_amount")
    return source.current(ORDER_HEADERS, *columns)


def read_sales(source: Source) -> DataFrame:
    """Return ``order_id, customer_id, order_date, total_amount`` for every sale."""
    return read_current_orders(source).filter(IS_SALE).drop("order_status")


def read_sales_lines(source: Source) -> DataFrame:
    """Return ``order_id, order_date, product_id, quantity, total_price`` for every sales line."""
    columns = ("order_id", "product_id", "quantity", "unit_price", "total_price")
    lines_df = source.current(ORDER_ITEMS, *columns).filter(IS_VALID_LINE)
    orders_df = source.current(ORDER_HEADERS, "order_id", "order_date", "order_status")
    sales_lines_df = join_lookup(
        lines_df, orders_df.filter(IS_ACTIVE_ORDER), "order_id", "inner"
    )
    return sales_lines_df.drop("unit_price", "order_status")


def with_customer_state(df: DataFrame, source: Source) -> DataFrame:
    """Add the customer's ``state`` (the sales region) by joining on ``customer_id``."""
    customers_df = source.current(CUSTOMERS, "customer_id", "state")
    return join_lookup(df, customers_df, "customer_id").withColumn(
        "state", coalesce_unknown("state")
    )
