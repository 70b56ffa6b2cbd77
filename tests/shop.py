"""Synthetic retail data covering ties and boundary values, small enough to verify every report by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests import hostile
from tillhouse import datasets as d

_AUDIT_VALUES = {
    "created_at": datetime(2024, 1, 1),
    "updated_at": datetime(2024, 5, 1),
    "batch_date": date(2024, 5, 2),
}
_SCAN_TIMESTAMP = datetime(2024, 2, 3)


def on(month: int, day: int = 1) -> date:
    return date(2024, month, day)


def _rows(dataset: d.Dataset, *rows: tuple, **defaults: object) -> list[dict]:
    def cast_value(name: str, value: object) -> object:
        return (
            Decimal(value)
            if dataset.types[name] == d.MONEY and value is not None
            else value
        )

    return [
        _AUDIT_VALUES
        | defaults
        | {name: cast_value(name, value) for name, value in zip(dataset.columns, row)}
        for row in rows
    ]


TABLES = hostile.LOOKUP_TABLES | {
    d.SOURCE_FILES: [],
    d.CUSTOMERS: _rows(
        d.CUSTOMERS,
        ("a", "Ann", "a@x.test", None, None, "North", None, on(1, 10), "ACTIVE"),
        ("b", "Bo", None, None, None, None, None, on(4), "ACTIVE"),
        ("c", "Cy", "c@x.test", None, None, "North", None, None, "INACTIVE"),
    ),
    d.PRODUCTS: _rows(
        d.PRODUCTS,
        ("p", "Oar", " rowing ", "Oars", None, None, 20, None, "ACTIVE"),
        ("q", "Seat", None, "Seats", None, None, "20.01", None, "DISCONTINUED"),
        updated_at=_AUDIT_VALUES["created_at"],
    ),
    d.ORDER_HEADERS: _rows(
        d.ORDER_HEADERS,
        ("o1", "a", on(1, 31), "DELIVERED", 40),
        ("o2", "b", on(3, 31), "SHIPPED", 40),
        ("o3", "c", on(3, 31), "CANCELLED", 20),
        ("o3", "c", on(3, 31), "PENDING", 20, None, None),
        ("o4", None, on(4), "CONFIRMED", 20),
    ),
    d.ORDER_ITEMS: _rows(
        d.ORDER_ITEMS,
        ("i1", "o1", "p", 1, 20, 20),
        ("i2", "o1", "q", 1, 20, 20),
        ("i3", "o2", "q", 2, 10, 20),
        ("i4", "o3", "p", 1, 20, 20),
        ("i5", "o4", "p", 1, 20, 20),
    ),
    d.PAYMENTS: _rows(
        d.PAYMENTS,
        ("y1", "o1", "CARD", "COMPLETED", 30),
        ("y1", "o1", "CARD", "COMPLETED", 29),
        ("y2", "o1", "UPI", "FAILED", 10),
        ("y3", "o3", "CARD", "REFUNDED", 20),
        ("y4", "o2", "COD", "FAILED", 40),
    ),
    d.SHIPMENTS: _rows(
        d.SHIPMENTS,
        ("s1", "o1", "DELIVERED", "Kite", on(2, 1), on(2, 3), on(2, 3)),
        ("s2", "o1", "DELIVERED", "Kite", on(2, 2), on(2, 3), on(2, 6)),
        ("s3", "o2", "IN_TRANSIT", None, on(3, 30), date(2025, 1, 1)),
        (None, "o4", "IN_TRANSIT", "Kite", on(4), on(4)),
    ),
    d.DELIVERY_EVENTS: _rows(
        d.DELIVERY_EVENTS,
        (1, "s1", "FAILED", "REFUSED", _SCAN_TIMESTAMP),
        (2, "s1", "DELIVERED", None, _SCAN_TIMESTAMP),
        (3, "s2", "FAILED", "ABSENT", _SCAN_TIMESTAMP),
        (4, "s2", "RETURNED", None, None),
    ),
    d.CAMPAIGNS: _rows(
        d.CAMPAIGNS,
        ("k1", "Winter", "EMAIL", on(1, 30), on(2, 2), 80),
        ("k1", "Winter", "EMAIL", on(1, 30), on(2, 2), None),
        ("k2", "One day", None, on(3, 17), on(3, 17), 10),
        ("k3", "Unfunded", "SMS", None, None, 0),
    ),
    d.CAMPAIGN_CUSTOMERS: _rows(
        d.CAMPAIGN_CUSTOMERS,
        ("t1", "k1", "a", on(1, 30), True, on(2, 9)),
        ("t2", "k1", "a", on(1, 31), False),
        ("t3", "k2", "b", on(3, 17), True, on(3, 25)),
        ("t4", "k2", "c", on(3, 18)),
    ),
    d.CAMPAIGN_PERFORMANCE: _rows(
        d.CAMPAIGN_PERFORMANCE,
        ("ad", None, None, on(5), 10, 5, 0, 4, None),
        ("ad", None, None, on(5), 10, 11, 0, 9, 9, on(5, 3)),
    ),
}
