"""Types found in payloads, against a plain loop over Python's JSON reader. Payloads are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows
from tests.test_payload_fields import Other, Whole, kind
from tests.test_streaming import Topic
from tillflow import queries as Q
from tillflow.streaming import jobs


def values_of(payload):
    try:
        body = json.loads((payload or b"").decode(), parse_int=Whole, parse_float=Other, parse_constant=Other)
    except ValueError:
        return []
    if not isinstance(body, dict):
        return []
    address, items = body.get("DeliveryAddress"), body.get("InvoiceLineItems")
    parts = [("", None, body), ("DeliveryAddress.", None, address)]
    parts += [("InvoiceLineItems.", k, item) for k, item in enumerate(items if isinstance(items, list) else [])]
    return [(prefix + k, at, kind(v)) for prefix, at, part in parts if isinstance(part, dict) for k, v in part.items() if v is not None]


def strays_of(records):
    seen = defaultdict(Counter)
    for r in records:
        for path, _, held in values_of(r["value"]):
            seen[path][held] += 1
    fits = lambda held, found: held == found or (held, found) == ("integer", "decimal")
    order = ["boolean", "integer", "decimal", "string", "object", "array"]
    types = {
        path: next((t for t in order if sum(n for held, n in counts.items() if fits(held, t)) >= 0.99 * counts.total()), None) for path, counts in seen.items()
    }
    return {
        (r["partition"], r["offset"], path, at): (held, types[path])
        for r in records
        for path, at, held in values_of(r["value"])
        if types[path] and not fits(held, types[path])
    }


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_strays_of_a_topic(spark, data_root, folder):
    records = pq.read_table(f"{data_root}/{folder}/invoice_records.parquet").to_pylist()
    got = rows(Q.load_invoices_inferred(spark, f"{data_root}/{folder}"))
    found = {(r["partition"], r["offset"], r["path"], r["position"]): (r["json_type"], r["found_type"]) for r in got}
    assert found == strays_of(records)


def test_a_stray_value_costs_one_cell(spark, workdir):
    body = lambda k, **more: json.dumps(
        {"InvoiceNumber": str(k), "CreatedTime": k, "InvoiceLineItems": [{"ItemQty": 1}, {"ItemQty": 2}], "Mixed": k if k % 2 else "x", **more}
    ).encode()
    topic = Topic(f"{workdir}/t")
    twice = b'{"InvoiceNumber": "a", "CreatedTime": 1, "CreatedTime": "2", "customertype": true, "DeliveryAddress": {"City": 1, "City": "P"}}'
    odd = [body(0, InvoiceLineItems=[{"ItemQty": 2.5}, {"ItemQty": 7}], CustomerType="PRIME"), twice, b"{", b"{}", None]
    topic.add([*odd, *(body(k) for k in range(1, 300))])
    jobs.load_invoices_inferred(spark, topic.folder, f"{workdir}/out")
    table, strays = spark.read.parquet(f"{workdir}/out/invoices"), rows(spark.read.parquet(f"{workdir}/out/strays"))
    assert sorted((r["offset"], r["path"], r["position"], r["found_type"], r["value"]) for r in strays) == [
        (0, "InvoiceLineItems.ItemQty", 0, "integer", "2.5"),
        (1, "CreatedTime", None, "integer", '"2"'),
    ]
    assert table.count() == 302
    first, second = (rows(table.where(f"record.offset = {k}"))[0] for k in (0, 1))
    assert first["InvoiceLineItems"] == [{"ItemQty": None}, {"ItemQty": 7}] and first["Mixed"] == "x" and first["CreatedTime"] == 0
    assert (second["InvoiceNumber"], second["CreatedTime"], second["customertype_2"], second["DeliveryAddress"]) == ("a", None, True, {"City": "P"})
    assert rows(table.where("record.offset = 7"))[0]["Mixed"] == "3"
