"""Edge-case test tables. All names, addresses and numbers are synthetic.

Values are drawn from small pools, so duplicate keys, timestamps and rows are common. The data includes
nulls across columns, key skew (a third of each table shares one key) and boundary values for the rules.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from tillhouse import datasets as d

CARRIERS = ("Velo Post", "Kite")

_CATEGORICAL_VALUES = {
    "customer_status": d.CUSTOMER_STATUSES,
    "product_status": d.PRODUCT_STATUSES,
    "category": ("Rowing", "Sailing"),
    "order_status": d.ORDER_STATUSES,
    "payment_method": d.PAYMENT_METHODS,
    "payment_status": d.PAYMENT_STATUSES,
    "shipment_status": d.SHIPMENT_STATUSES,
    "carrier": CARRIERS,
    "channel": d.CAMPAIGN_CHANNELS,
    "campaign_status": d.CAMPAIGN_STATUSES,
}

LOOKUP_TABLES = {
    d.PRODUCT_CATALOG: [
        {
            "subcategory": name,
            "category": category,
            "min_price": Decimal(5),
            "max_price": Decimal(20),
        }
        for name, category in {
            "Oars": "Rowing",
            "Seats": "Rowing",
            "Ropes": "Sailing",
        }.items()
    ],
    d.ACCEPTED_VALUES: [
        {
            "field_name": field,
            "accepted_value": value,
            "declared_share": (
                None if field == "channel" else round(Decimal(1) / len(values), 2)
            ),
            "aliases": [f"{value.upper()} TOO", "ANY"],
        }
        for field, values in _CATEGORICAL_VALUES.items()
        for value in values
    ],
}

_ID_PREFIXES = {
    "customer_id": "C",
    "product_id": "P",
    "order_id": "O",
    "order_item_id": "OI",
    "payment_id": "PY",
    "shipment_id": "SH",
    "campaign_id": "CAM",
    "id": "CC",
}
_ID_COUNTS = {"customer_id": 30, "product_id": 12, "order_id": 150, "campaign_id": 10}
_ROW_COUNTS = {d.CUSTOMERS: 150, d.PRODUCTS: 90, d.CAMPAIGNS: 30, d.ORDER_ITEMS: 900}

_AMOUNTS = [
    Decimal(text) for text in "5 5 10 10 10 20 20 20.01 4.99 0 -5 0.01 1000.50".split()
]
_LARGE_AMOUNT = Decimal("999999999999999.99")
_DATES = [
    date(2024, 12, 20) + timedelta(days=n) for n in (0, 1, 3, 4, 7, 8, 11, 12, 14, 15)
]
_DATES += [date(2024, month, 28) for month in (2, 8, 9, 10, 11)] + [date(2023, 12, 31)]
_BATCH_DATES = [
    date(2023, 12, 31),
    date(2024, 9, 30),
    date(2024, 10, 1),
    date(2024, 10, 31),
]
_BATCH_DATES += [
    date(2024, 11, 2),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 2),
]
# The first timestamp falls in the daylight saving time gap of the test session's time zone.
_TIMESTAMPS = [
    datetime(2024, 3, 31, 2, 30)
    + timedelta(days=days, minutes=minutes, microseconds=micros)
    for days in (0, 1, 215)
    for minutes, micros in ((0, 0), (30, 0), (60, 1), (89, 0))
]
_STRING_VALUES = {
    "email": [
        "a@x.test",
        " A@X.test ",
        "b@x.test",
        "é@x.test",
        "É@x.test",
        "a@x.test\n",
        "a@x",
        "",
    ],
    "phone": [
        "0000000001",
        "0000000002",
        "000000001",
        "0" * 15,
        "0" * 16,
        "\u0660" * 10,
        "",
    ],
    "state": ["North", "South", "north", "UNKNOWN", "ALL", ""],
    "event_status": [
        "FAILED",
        "FAILED",
        "DELIVERED",
        "RETURNED",
        "PICKED_UP",
        "failed",
        "",
    ],
    "failure_reason": ["ABSENT", "REFUSED", "absent", ""],
    "country": ["India", "India", "india"],
    "subcategory": ["Oars", "Seats", "Ropes", " oars", "ALL"],
}
_NAMES = [
    "Ada",
    "ada",
    "",
    ' Lee, "Jr" ',
    "two\r\nlines",
    "back\\slash",
    "\U0001f3c5",
    "\uff21",
]


def _rows(rng: random.Random, dataset: d.Dataset) -> list[dict]:
    rows: list[dict] = []
    for _ in range(_ROW_COUNTS.get(dataset, 500)):
        if rows and rng.random() < 0.3:
            row = dict(rng.choice(rows))
            for column in rng.sample(
                [*dataset.columns, *["batch_date"] * 4], rng.randint(0, 2)
            ):
                row[column] = _random_value(rng, column, dataset.types[column])
        else:
            row = {
                column: _random_value(rng, column, dtype)
                for column, dtype in dataset.types.items()
            }
            if (
                row.get("quantity")
                and row["unit_price"] is not None
                and rng.random() < 0.85
            ):
                row["total_price"] = row["quantity"] * row["unit_price"]
        rows.append(row)
    return rows


def _random_value(rng: random.Random, column: str, dtype: str) -> object:
    if column == "batch_date":
        return rng.choice(_BATCH_DATES)
    if column == "event_id":
        return rng.randint(1, 900)
    if rng.random() < (
        0.4 if column in ("actual_delivery_date", "conversion_date") else 0.04
    ):
        return None
    if column in _ID_PREFIXES:
        if rng.random() < 0.03:
            return rng.choice(["", "UNKNOWN"])
        number = (
            1 if rng.random() < 1 / 3 else rng.randint(2, _ID_COUNTS.get(column, 600))
        )
        return f"{_ID_PREFIXES[column]}{number}"
    if column in _CATEGORICAL_VALUES:
        code = rng.choice(_CATEGORICAL_VALUES[column])
        dirty_values = [
            code.lower(),
            f" {code} ",
            f"{code} too",
            "any",
            f"\t{code}",
            "",
            "paıd",
            "it's",
        ]
        return code if rng.random() < 0.85 else rng.choice(dirty_values)
    if column in ("email", "phone") and rng.random() < 0.5:
        number = rng.randint(1, 25)
        return f"user{number}@x.test" if column == "email" else f"{number:011d}"
    if dtype == d.MONEY and rng.random() < 0.01:
        return _LARGE_AMOUNT
    values_by_type = {
        d.TEXT: _STRING_VALUES.get(column, _NAMES),
        d.INT: [1, 1, 2, 2, 3, 0, -1],
        d.BOOLEAN: [True, False],
        d.DATE: _DATES,
        d.TIMESTAMP: _TIMESTAMPS[:6] if column == "created_at" else _TIMESTAMPS,
        d.MONEY: _AMOUNTS,
        d.PERCENT: [Decimal(text) for text in ("0", "10", "100", "100.01", "-0.01")],
    }
    return rng.choice(values_by_type[dtype])
