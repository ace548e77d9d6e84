"""Item pairs and reward drift against plain Python over the small tables."""

from __future__ import annotations

import itertools
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.brute import decode_invoice
from tests.conftest import rows
from tillflow import queries as Q


def test_items_bought_together(spark, odd_dir):
    first = {}
    for r in sorted(pq.read_table(f"{odd_dir}/invoice_records.parquet").to_pylist(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        invoice = decode_invoice(r["value"])
        if invoice["InvoiceNumber"] is not None:
            first.setdefault(invoice["InvoiceNumber"], invoice["InvoiceLineItems"] or [])
    held = [sorted({i["ItemCode"] for i in items if i and i["ItemCode"] is not None and (i["ItemQty"] or 0) > 0}) for items in first.values()]
    held = [h for h in held if h]
    single, pairs = Counter(i for h in held for i in h), Counter(p for h in held for p in itertools.combinations(h, 2))
    want = {p: (n, single[p[0]], single[p[1]], pytest.approx(n * len(held) / single[p[0]] / single[p[1]])) for p, n in pairs.items()}
    assert {(r["item_a"], r["item_b"]): (r["together"], r["invoices_a"], r["invoices_b"], r["lift"]) for r in rows(Q.items_bought_together(spark, odd_dir))} == want


def test_reward_drift(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["CustomerCardNo"]: r for r in rows(Q.reward_drift(spark, folder))}
    from tillflow.plans.changelog import latest_rewards
    from tillflow.plans.rewards import customer_rewards

    published = {r["CustomerCardNo"]: r for r in rows(latest_rewards(Q.table(spark, folder, "linked_reward_records")))}
    recomputed = {r["CustomerCardNo"]: r for r in rows(customer_rewards(spark, Q.table(spark, folder, "linked_item_records")))}
    assert got.keys() == published.keys() | recomputed.keys() and len({r["status"] for r in got.values()}) >= 2
    for card, r in got.items():
        a, b = published.get(card), recomputed.get(card)
        if a is None or b is None:
            assert r["status"] == ("unpublished" if a is None else "unbacked")
            continue
        close = abs((a["TotalPurchase"] or 0) - (b["TotalPurchase"] or 0)) <= 0.005 and (a["TotalPurchase"] is None) == (b["TotalPurchase"] is None)
        assert r["status"] == ("match" if close and a["AggregatedRewards"] == b["AggregatedRewards"] else "drift")
