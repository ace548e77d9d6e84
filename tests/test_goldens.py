"""Ten hand-worked invoices: notifications, flattened rows and reward totals with known values.

The identifiers and addresses are made up for the test; the item amounts and
the expected totals, points and rewards were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tillflow.plans.rewards import customer_rewards_from_invoices, invoice_line_items, notifications_from_records
from tillflow.schemas import TOPIC_RECORD
from tests.conftest import rows

# (customer type, has address, item TotalValues, TotalAmount, EarnedLoyaltyPoints, AggregatedRewards or None)
GOLDEN = [
    ("PRIME", False, [3288, 2236, 2848, 2742], 11114, 2222.8, 2221),
    ("PRIME", True, [1896, 1781, 1329, 3266], 8272, 1654.4, 1653),
    ("NONPRIME", False, [3374], 3374, 674.8, None),
    ("PRIME", True, [3624, 1633, 567], 5824, 1164.8, 1163),
    ("NONPRIME", True, [508, 1242], 1750, 350.0, None),
    ("NONPRIME", True, [3170, 2154, 1242], 6566, 1313.2, None),
    ("PRIME", False, [513, 1467, 1998, 1582], 5560, 1112.0, 1110),
    ("PRIME", True, [375, 3436, 1424], 5235, 1047.0, 1046),
    ("NONPRIME", False, [1755, 4730, 3624, 3372], 13481, 2696.2, None),
    ("NONPRIME", True, [3302, 1301, 1940], 6543, 1308.6, None),
]


def _payload(i: int, ctype: str, has_address: bool, values: list[int], total: int) -> bytes:
    body = {
        "InvoiceNumber": f"9100{i:04d}",
        "CreatedTime": 1595688900000 + i * 1000,
        "StoreID": "STR0001",
        "PosID": f"POS{i:03d}",
        "CashierID": f"OAS{i:03d}",
        "CustomerType": ctype,
        "CustomerCardNo": f"70000000{i:02d}",
        "TotalAmount": float(total),
        "NumberOfItems": len(values),
        "PaymentMethod": "CARD",
        "TaxableAmount": float(total),
        "DeliveryType": "HOME-DELIVERY" if has_address else "TAKEAWAY",
        "InvoiceLineItems": [
            {"ItemCode": f"{i}{n}", "ItemDescription": "made-up item", "ItemPrice": float(v), "ItemQty": 1, "TotalValue": float(v)}
            for n, v in enumerate(values)
        ],
    }
    if has_address:
        body["DeliveryAddress"] = {"AddressLine": "1 Made-up Road", "City": "Sampletown", "State": "Testland", "PinCode": "100001", "ContactNumber": "9000000000"}
    return json.dumps(body).encode()


def _records(spark, extra=()):
    t = dt.datetime(2020, 7, 25, 12, 0)
    payloads = [_payload(i, c, a, v, tot) for i, (c, a, v, tot, _, _) in enumerate(GOLDEN)] + list(extra)
    data = [(None, p, "invoices", 0, i, t, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, TOPIC_RECORD)


def test_item_values_add_up_to_the_totals():
    assert all(sum(values) == total for _, _, values, total, _, _ in GOLDEN)


def test_golden_notifications(spark):
    notes = rows(notifications_from_records(_records(spark)).orderBy("key"))
    assert len(notes) == 10
    for note, (_, _, _, total, points, _) in zip(notes, GOLDEN):
        value = json.loads(note["value"])
        assert list(value) == ["CustomerCardNo", "TotalAmount", "EarnedLoyaltyPoints"]
        assert value["TotalAmount"] == total and math.isclose(value["EarnedLoyaltyPoints"], points, rel_tol=1e-12)


def test_golden_flattened_rows(spark):
    items = invoice_line_items(_records(spark), "files")
    assert items.count() == 31
    assert items.filter(F.col("City").isNull()).count() == 13


def test_golden_rewards(spark):
    got = {r["CustomerCardNo"]: r for r in rows(customer_rewards_from_invoices(_records(spark)))}
    want = {f"70000000{i:02d}": (total, rewards) for i, (_, _, _, total, _, rewards) in enumerate(GOLDEN) if rewards is not None}
    assert set(got) == set(want) and len(got) == 5
    for card, (total, rewards) in want.items():
        assert got[card]["TotalPurchase"] == total and got[card]["AggregatedRewards"] == rewards


def test_undecodable_records_still_notify_with_null_key(spark):
    # Made-up broken payloads: truncated text and an empty value.
    records = _records(spark, extra=[b'{"InvoiceNumber":"91', b""])
    notes = rows(notifications_from_records(records))
    assert len(notes) == 12
    assert sorted(n["value"] for n in notes if n["key"] is None) == ["{}", "{}"]
    assert invoice_line_items(records, "files").count() == 31
