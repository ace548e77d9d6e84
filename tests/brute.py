"""Plain-Python versions of the library's rules, used as brute-force references in tests.

They work on small row lists (dicts) and follow the documented rules one row
at a time, with no Spark involved.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

STRING, LONG, INT, DOUBLE = "string", "long", "int", "double"

ADDRESS = {"AddressLine": STRING, "City": STRING, "State": STRING, "PinCode": STRING, "ContactNumber": STRING}
ITEM = {"ItemCode": STRING, "ItemDescription": STRING, "ItemPrice": DOUBLE, "ItemQty": INT, "TotalValue": DOUBLE}
INVOICE = {
    "InvoiceNumber": STRING,
    "CreatedTime": LONG,
    "StoreID": STRING,
    "PosID": STRING,
    "CashierID": STRING,
    "CustomerType": STRING,
    "CustomerCardNo": STRING,
    "TotalAmount": DOUBLE,
    "NumberOfItems": INT,
    "PaymentMethod": STRING,
    "CGST": DOUBLE,
    "SGST": DOUBLE,
    "CESS": DOUBLE,
    "DeliveryType": STRING,
    "DeliveryAddress": ADDRESS,
    "InvoiceLineItems": [ITEM],
}


def _convert(value, kind):
    if value is None:
        return None
    if isinstance(kind, dict):
        if not isinstance(value, dict):
            return None
        return {name: _convert(value.get(name), k) for name, k in kind.items()}
    if isinstance(kind, list):
        if not isinstance(value, list):
            return None
        return [_convert(v, kind[0]) for v in value]
    if kind == STRING:
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if kind in (LONG, INT):
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        if kind == INT and not -(2**31) <= value < 2**31:
            return None
        return value
    if kind == DOUBLE:
        if isinstance(value, bool):
            return None
        if isinstance(value, (int, float)):
            return float(value)
        if value in ("NaN", "Infinity", "-Infinity"):
            return float(value.replace("Infinity", "inf"))
        return None
    raise ValueError(kind)


def parse_object(text: str | None):
    """The JSON object in ``text``, or None when it is not one well-formed object."""
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode_invoice(value: bytes | None) -> dict:
    """Every declared field of an invoice payload, null where absent, mistyped or undecodable."""
    text = None if value is None else value.decode("utf-8", errors="replace")
    obj = parse_object(text)
    decoded = _convert(obj, INVOICE) if obj is not None else None
    return decoded or {name: None for name in INVOICE}


def bad_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    return None if parse_object(value.decode("utf-8", errors="replace")) is not None else "malformed"


def first_deliveries(records: list[dict]) -> dict[str, dict]:
    """Per InvoiceNumber, the decoded record that arrived first (timestamp, partition, offset)."""
    best: dict[str, tuple] = {}
    for r in records:
        inv = decode_invoice(r["value"])
        number = inv["InvoiceNumber"]
        if number is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if number not in best or order < best[number][0]:
            best[number] = (order, {**inv, "partition": r["partition"], "offset": r["offset"], "arrival": r["timestamp"]})
    return {k: v[1] for k, v in best.items()}


def line_points(total_value, rate=0.2):
    if total_value is None:
        return None
    p = total_value * rate
    if math.isnan(p) or not (-2147483649.0 < p < 2147483648.0):
        return None
    return int(p)


def reward_totals(items: list[dict]) -> dict:
    """Per card over PRIME items: (TotalPurchase, AggregatedRewards) by the reward rules."""
    purchase: dict = defaultdict(list)
    points: dict = defaultdict(list)
    for it in items:
        if it["CustomerType"] != "PRIME":
            continue
        card = it["CustomerCardNo"]
        purchase[card].append(it["TotalValue"])
        points[card].append(line_points(it["TotalValue"]))
    out = {}
    for card in purchase:
        vals = [v for v in purchase[card] if v is not None]
        pts = [p for p in points[card] if p is not None]
        out[card] = (sum(vals) if vals else None, sum(pts) if pts else None)
    return out


def flatten(inv: dict, columns: list[str]) -> list[dict]:
    items = inv.get("InvoiceLineItems")
    if not items:
        return []
    address = inv.get("DeliveryAddress") or {}
    rows = []
    for item in items:
        item = item or {}
        row = {}
        for c in columns:
            if c in ("City", "State", "PinCode"):
                row[c] = address.get(c)
            elif c in ITEM:
                row[c] = item.get(c)
            else:
                row[c] = inv.get(c)
        rows.append(row)
    return rows


def split_words(line: str) -> list[str]:
    return line.split(" ")


def spells(events: list[tuple], gap_ms: int) -> list[tuple]:
    """(key, start, end, count, amount) per run of a key's (key, time, amount) events with gaps <= gap_ms."""
    by_key: dict = defaultdict(list)
    for key, t, amount in events:
        by_key[key].append((t, amount))
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: e[0])
        cur = None
        for t, a in evs:
            if cur is not None and t - cur[2] <= gap_ms:
                cur[2] = t
                cur[3] += 1
                if a is not None:
                    cur[4] = (cur[4] or 0.0) + a
            else:
                if cur is not None:
                    out.append(tuple(cur))
                cur = [key, t, t, 1, a]
        out.append(tuple(cur))
    return out


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    """Equality for values that may be floats summed in another order."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b
