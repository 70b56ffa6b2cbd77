"""Unoptimized reference parsing of landing files, using the standard library's CSV, JSON and date parsers."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal

from tests.helpers import read_table
from tillhouse import datasets as d


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


def split(file: dict) -> list[str]:
    lines = (file["content"] or "").removeprefix("\ufeff").split("\n")
    return [line.removesuffix("\r") for line in lines]


def parse_csv_line(line: str) -> list[str]:
    # Mask embedded carriage returns, which the csv module would treat as line terminators.
    fields = next(csv.reader([line.replace("\r", "\ufffe")])) or [""]
    return [field.replace("\ufffe", "\r") for field in fields]


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            line,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed(raw_value: object, dtype: str, day_first: bool) -> object:
    text = str(raw_value) if isinstance(raw_value, str) else json.dumps(raw_value)
    try:
        if dtype == d.TEXT:
            return text
        if (
            dtype == d.INT
            and re.fullmatch(r"-?[0-9]+", text)
            and -(2**31) <= int(text) < 2**31
        ):
            return int(text)
        if dtype == d.MONEY and re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text):
            return Decimal(text)
        digit_mask = re.sub("[0-9]", "9", text)
        if dtype == d.DATE and digit_mask == "9999-99-99":
            return date.fromisoformat(text)
        if dtype == d.DATE and day_first and digit_mask == "99/99/9999":
            return datetime.strptime(text, "%d/%m/%Y").date()
        if dtype == d.TIMESTAMP and digit_mask == "9999-99-99 99:99:99":
            return datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        pass
    return None


def get_violated_rules(dataset: str, row: dict, parent_ids: dict[str, set]) -> set[str]:
    def less_than(left, right) -> bool:
        left, right = (
            row[operand] if isinstance(operand, str) else operand
            for operand in (left, right)
        )
        return left is not None and right is not None and left < right

    def not_in(column: str, allowed) -> bool:
        return row[column] is not None and row[column] not in allowed

    if dataset == "customers":
        rules = {
            "bad_email": row["email"]
            and not re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", row["email"]),
            "bad_status": not_in("customer_status", d.CUSTOMER_STATUSES),
        }
    elif dataset == "products":
        discount_col = "discount_percentage"
        rules = {
            "out_of_range": less_than("unit_price", 0)
            or less_than(discount_col, 0)
            or less_than(100, discount_col),
            "bad_status": not_in("product_status", d.PRODUCT_STATUSES),
        }
    elif dataset == "orders":
        rules = {
            "out_of_range": less_than("quantity", 1)
            or less_than("unit_price", 0)
            or less_than("discount_amount", 0),
            "bad_status": not_in("order_status", d.ORDER_STATUSES),
            "bad_channel": not_in("sales_channel", d.SALES_CHANNELS),
            "reversed": less_than("updated_at", "created_at"),
            "orphan_customer": not_in("customer_id", parent_ids["customer_id"]),
            "orphan_product": not_in("product_id", parent_ids["product_id"]),
        }
    elif dataset == "shipments":
        rules = {
            "delivered_without_date": row["shipment_status"] == "DELIVERED"
            and not row["delivered_date"],
            "delivered_before_shipped": less_than("delivered_date", "shipped_date"),
            "bad_status": not_in("shipment_status", d.SHIPMENT_STATUSES),
            "orphan_order": not_in("order_id", parent_ids["order_id"]),
        }
    elif dataset == "payments":
        rules = {
            "negative_amount": less_than("payment_amount", 0),
            "bad_status": not_in("payment_status", d.PAYMENT_STATUSES),
            "orphan_order": not_in("order_id", parent_ids["order_id"]),
        }
    else:
        rules = {
            "negative": any(
                less_than(column, 0)
                for column in ("impressions", "clicks", "conversions", "spend")
            ),
            "clicks_over_impressions": less_than("impressions", "clicks"),
            "conversions_over_clicks": less_than("clicks", "conversions"),
        }
    return {name for name, is_violated in rules.items() if is_violated}


def load_parent_ids(input_dir: str) -> dict[str, set]:
    parents = (d.CUSTOMERS, d.PRODUCTS, d.ORDER_HEADERS)
    return {
        parent.key[0]: {row[parent.key[0]] for row in read_table(input_dir, parent)}
        for parent in parents
    }
