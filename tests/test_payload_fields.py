"""Fields and types found in payloads, against Python's own JSON reader."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows
from tillflow import queries as Q
from tillflow.plans.payload_fields import payload_schema_drift
from tillflow.schemas import TOPIC_RECORD


class Whole(str):
    """A number written without fraction or exponent."""


class Other(str):
    """Any other number."""


def kind(value) -> str:
    names = {Whole: "integer", Other: "decimal", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names[type(value)]


def pairs_of(payload: bytes | None) -> set[tuple[str, str]]:
    try:
        body = json.loads((payload or b"").decode(), parse_int=Whole, parse_float=Other, parse_constant=Other)
    except ValueError:
        return set()
    if not isinstance(body, dict):
        return set()
    found = {(k, kind(v)) for k, v in body.items()}
    address, items = body.get("DeliveryAddress"), body.get("InvoiceLineItems")
    inner = [("DeliveryAddress", address)] + [("InvoiceLineItems", i) for i in (items if isinstance(items, list) else [])]
    return found | {(f"{name}.{k}", kind(v)) for name, part in inner if isinstance(part, dict) for k, v in part.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_payload_fields_of_a_topic(spark, data_root, folder):
    want: dict = {}
    for r in pq.read_table(f"{data_root}/{folder}/invoice_records.parquet").to_pylist():
        for pair in pairs_of(r["value"]):
            want.setdefault(pair, []).append(r["timestamp"].replace(tzinfo=None))
    got = {(r["path"], r["json_type"]): (r["records"], r["first_seen"], r["last_seen"]) for r in rows(Q.payload_schema_drift(spark, f"{data_root}/{folder}"))}
    assert got == {pair: (len(times), min(times), max(times)) for pair, times in want.items()}


def test_status_of_made_up_payloads(spark):
    payloads = [
        b'{"StoreID": 5, "TotalAmount": NaN, "CreatedTime": 1.0, "storeid": "x", "CGST": 1, "InvoiceLineItems": [3, {"ItemQty": 2.5}, {"ItemQty": 1e2}]}',
        b'{"StoreID": null, "DeliveryAddress": "here", "InvoiceLineItems": {"ItemQty": 1}, "NumberOfItems": 12345678901234567890, "": true}',
        b'{"DeliveryAddress": {"City": {}, "Floor": []}}',
        b"{}",
        b'{"StoreID": "cut',
        None,
    ]
    at = dt.datetime(2026, 3, 2)
    records = spark.createDataFrame([(None, p, "t", 0, i, at, 0) for i, p in enumerate(payloads)], TOPIC_RECORD)
    got = {(r["path"], r["json_type"]): (r["records"], r["status"]) for r in rows(payload_schema_drift(records))}
    assert got == {
        ("StoreID", "integer"): (1, "mistyped"),
        ("StoreID", "null"): (1, "expected"),
        ("TotalAmount", "decimal"): (1, "expected"),
        ("CreatedTime", "decimal"): (1, "mistyped"),
        ("storeid", "string"): (1, "unknown"),
        ("CGST", "integer"): (1, "expected"),
        ("InvoiceLineItems", "array"): (1, "expected"),
        ("InvoiceLineItems.ItemQty", "decimal"): (1, "mistyped"),
        ("InvoiceLineItems", "object"): (1, "mistyped"),
        ("NumberOfItems", "integer"): (1, "expected"),
        ("", "boolean"): (1, "unknown"),
        ("DeliveryAddress", "string"): (1, "mistyped"),
        ("DeliveryAddress", "object"): (1, "expected"),
        ("DeliveryAddress.City", "object"): (1, "mistyped"),
        ("DeliveryAddress.Floor", "array"): (1, "unknown"),
    }
