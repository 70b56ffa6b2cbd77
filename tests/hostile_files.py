"""Landing file test data covering all known defects. All content is synthetic and deliberately corrupted."""

from __future__ import annotations

import json
import random
from datetime import date

from tillhouse import datasets as d

_VALID_VALUES = {
    "customer_id": ["C1", "C2"],
    "product_id": ["P1", "P2"],
    "order_id": ["O1", "O2", "O3"],
    "email": ["a@x.test"],
    "customer_status": d.CUSTOMER_STATUSES,
    "product_status": d.PRODUCT_STATUSES,
    "order_status": d.ORDER_STATUSES,
    "sales_channel": d.SALES_CHANNELS,
    "payment_status": d.PAYMENT_STATUSES,
    "shipment_status": d.SHIPMENT_STATUSES,
    d.TEXT: ["plain", 'Lee, "Jr"', "é 12", "back\\slash"],
    d.INT: ["1", "2", "7"],
    d.MONEY: ["10", "10.5", "99.99", "0", "10000000.10"],
    d.DATE: ["2024-02-29", "2025-01-02", "2025-01-03"],
    d.TIMESTAMP: ["2024-03-31 02:30:00", "2024-03-31 02:30:00", "2025-01-02 23:59:59"],
}
_EDGE_CASE_VALUES = {
    d.TEXT: ["", " ", "007", "active", "C999", "a@b", '"', "x" * 5000, 'q"' * 3000],
    d.INT: [
        "",
        "0",
        "-1",
        "007",
        "+1",
        " 1",
        "1.0",
        "1e1",
        "2147483647",
        "2147483648",
        "two",
        "\u0663",
    ],
    d.MONEY: [
        "",
        "-1",
        "100.01",
        "1.500",
        ".5",
        "1e2",
        "1,5",
        "NaN",
        "9" * 16 + ".99",
        "9" * 17,
    ],
    d.DATE: [
        "",
        "2023-02-29",
        "2025-1-2",
        "02/01/2025",
        "31/02/2025",
        "0000-01-01",
        "2025-01-02 ",
    ],
    d.TIMESTAMP: [
        "",
        "2025-01-02",
        "2025-01-02T10:00:00",
        "2025-01-02 24:00:00",
        "2025-01-02 23:59:60",
    ],
}
_MALFORMED_CSV_LINES = [
    "",
    " ",
    ",",
    'a,"never closed, b',
    '"a"b,c',
    "\ufffd\x01",
    "one\rtwo",
]
_MALFORMED_JSON_LINES = [
    *(
        "",
        " ",
        "7",
        "null",
        "[]",
        '[{"a": 1}]',
        "{}",
        "{'status': 'ok'}",
        '{"a": NaN}',
        "{1: 2}",
    ),
    *(
        '{"a": 01}',
        '{"a": 1} trailing',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}]}',
        "\ufffd{",
    ),
    *('{"status": "error", "message": "try later"}', '{"status": "ok", "data": {}}'),
    *('{"status": "ok", "data": "[]"}', '{"status": "ok", "data": [1, null, "x", []]}'),
    '{"status": "OK", "data": [{"clicks": "3", "clicks": 4, "Spend": 1}]}',
]


def _format_csv_field(rng: random.Random, text: str) -> str:
    needs_quotes = "," in text or '"' in text
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.05
        else text
    )


def _format_json_value(rng: random.Random, text: str) -> str:
    if rng.random() < 0.02:
        return rng.choice(["null", "true"])
    try:
        is_number = text != "NaN" and isinstance(json.loads(text), int | float)
    except ValueError:
        is_number = False
    return text if is_number and rng.random() < 0.9 else json.dumps(text)
