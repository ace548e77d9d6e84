"""Registered queries on the odd tables (nulls, repeated rows and keys) against brute-force Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tillflow import queries as Q
from tests.brute import (
    bad_reason,
    close,
    decode_invoice,
    first_deliveries,
    flatten,
    reward_totals,
    spells,
)
from tests.conftest import rows

UTC = dt.timezone.utc


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def _naive(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module")
def records(odd_dir):
    recs = _table(odd_dir, "invoice_records")
    for r in recs:
        r["timestamp"] = _naive(r["timestamp"])
    return recs


@pytest.fixture(scope="module")
def firsts(records):
    return first_deliveries(records)


def _by(rows_, *keys):
    return {tuple(r[k] for k in keys): r for r in rows_}


def test_decode_invoices(spark, odd_dir, records):
    got = _by(rows(Q.decode_invoices(spark, odd_dir)), "partition", "offset")
    assert len(got) == len(records)
    for r in records:
        inv = decode_invoice(r["value"])
        row = got[(r["partition"], r["offset"])]
        for field in ["InvoiceNumber", "CreatedTime", "StoreID", "CustomerType", "CustomerCardNo", "NumberOfItems", "DeliveryType"]:
            assert row[field] == inv[field], field
        assert close(row["TotalAmount"], inv["TotalAmount"])
        assert row["City"] == (inv["DeliveryAddress"] or {}).get("City")
        items = inv["InvoiceLineItems"]
        assert row["item_count"] == (None if items is None else len(items))


def test_quarantine_partitions_the_topic(spark, odd_dir, records):
    got = _by(rows(Q.quarantine_bad_invoices(spark, odd_dir)), "partition", "offset")
    want = {(r["partition"], r["offset"]): bad_reason(r["value"]) for r in records if bad_reason(r["value"])}
    assert {k: v["reason"] for k, v in got.items()} == want
    assert Q.decode_invoices(spark, odd_dir).count() == len(records)


def test_deduplicate_invoices_keeps_first_arrival(spark, odd_dir, firsts):
    got = _by(rows(Q.deduplicate_invoices(spark, odd_dir)), "InvoiceNumber")
    assert set(got) == {(k,) for k in firsts}
    for number, inv in firsts.items():
        row = got[(number,)]
        assert (row["partition"], row["offset"]) == (inv["partition"], inv["offset"])
        assert row["StoreID"] == inv["StoreID"] and close(row["TotalAmount"], inv["TotalAmount"])


def test_daily_store_sales(spark, odd_dir, firsts):
    want = defaultdict(lambda: {"invoices": 0, "amount": [], "items": [], "cards": set()})
    for inv in firsts.values():
        if inv["CreatedTime"] is None:
            continue
        g = want[(_ts(inv["CreatedTime"]).date(), inv["StoreID"])]
        g["invoices"] += 1
        if inv["TotalAmount"] is not None:
            g["amount"].append(inv["TotalAmount"])
        if inv["InvoiceLineItems"] is not None:
            g["items"].append(len(inv["InvoiceLineItems"]))
        if inv["CustomerCardNo"] is not None:
            g["cards"].add(inv["CustomerCardNo"])
    got = _by(rows(Q.daily_store_sales(spark, odd_dir)), "day", "StoreID")
    assert set(got) == set(want)
    for key, g in want.items():
        row = got[key]
        assert row["invoices"] == g["invoices"]
        assert close(row["amount"], sum(g["amount"]) if g["amount"] else None)
        assert row["items"] == (sum(g["items"]) if g["items"] else None)
        assert row["customers"] == len(g["cards"])


def test_store_sales_counts_every_record(spark, odd_dir, records):
    want = defaultdict(lambda: [0, 0])
    for r in records:
        inv = decode_invoice(r["value"])
        want[inv["StoreID"]][0] += 1
        want[inv["StoreID"]][1] += inv["DeliveryType"] == "HOME-DELIVERY"
    got = {r["StoreID"]: r for r in rows(Q.store_sales(spark, odd_dir))}
    assert {k: [v["invoices"], v["home_deliveries"]] for k, v in got.items()} == {k: v for k, v in want.items()}


def test_customer_type_counts(spark, odd_dir, records):
    want = Counter(decode_invoice(r["value"])["CustomerType"] for r in records)
    got = {r["CustomerType"]: r["count"] for r in rows(Q.customer_type_counts(spark, odd_dir))}
    assert got == dict(want)


def _reward_check(got_rows, want):
    got = {r["CustomerCardNo"]: (r["TotalPurchase"], r["AggregatedRewards"]) for r in got_rows}
    assert set(got) == set(want)
    for card, (purchase, points) in want.items():
        assert close(got[card][0], purchase) and got[card][1] == points, card


def test_customer_rewards_from_invoices(spark, odd_dir, records):
    items = [it for r in records for it in flatten(decode_invoice(r["value"]), ["CustomerType", "CustomerCardNo", "TotalValue"])]
    _reward_check(rows(Q.customer_rewards_from_invoices(spark, odd_dir)), reward_totals(items))


def test_customer_rewards_deduplicated(spark, odd_dir, firsts):
    items = [it for inv in firsts.values() for it in flatten(inv, ["CustomerType", "CustomerCardNo", "TotalValue"])]
    _reward_check(rows(Q.customer_rewards_deduplicated(spark, odd_dir)), reward_totals(items))


def test_loyalty_notifications(spark, odd_dir, records):
    got = Counter((r["key"], r["value"]) for r in rows(Q.loyalty_notifications(spark, odd_dir)))
    assert sum(got.values()) == len(records)
    want = Counter()
    for r in records:
        inv = decode_invoice(r["value"])
        fields = {}
        if inv["CustomerCardNo"] is not None:
            fields["CustomerCardNo"] = inv["CustomerCardNo"]
        if inv["TotalAmount"] is not None:
            fields["TotalAmount"] = inv["TotalAmount"]
            fields["EarnedLoyaltyPoints"] = inv["TotalAmount"] * 0.2
        want[(inv["InvoiceNumber"], json.dumps(fields, sort_keys=False))] += 1
    parsed = Counter()
    for (key, value), n in got.items():
        parsed[(key, json.dumps(json.loads(value)))] += n
    assert parsed == Counter({(k, json.dumps(json.loads(v))): n for (k, v), n in want.items()})


def test_card_activity_spells(spark, odd_dir, firsts):
    events = [
        (inv["CustomerCardNo"], inv["CreatedTime"], inv["TotalAmount"])
        for inv in firsts.values()
        if inv["CustomerCardNo"] is not None and inv["CreatedTime"] is not None
    ]
    want = {(k, _ts(s)): (e, n, a) for k, s, e, n, a in spells(events, 86_400_000)}
    got = {(r["CustomerCardNo"], r["spell_start"]): r for r in rows(Q.card_activity_spells(spark, odd_dir))}
    assert set(got) == set(want)
    for key, (end, n, amount) in want.items():
        assert got[key]["spell_end"] == _ts(end) and got[key]["invoices"] == n and close(got[key]["amount"], amount)


def test_join_invoices_rewards_gives_every_pair(spark, odd_dir, records):
    rewards_ = _table(odd_dir, "reward_records")
    left = []
    for r in records:
        inv = decode_invoice(r["value"])
        if inv["CustomerCardNo"] is not None:
            left.append((r["partition"], r["offset"], inv["CustomerCardNo"], r["timestamp"]))
    want = set()
    for lp, lo, card, t in left:
        for w in rewards_:
            if w["key"] is not None and w["key"].decode() == card:
                rt = _naive(w["timestamp"])
                if t <= rt <= t + dt.timedelta(minutes=5):
                    want.add((lp, lo, w["partition"], w["offset"]))
    got = [(r["invoice_partition"], r["invoice_offset"], r["reward_partition"], r["reward_offset"]) for r in rows(Q.join_invoices_rewards(spark, odd_dir))]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_reward_changelog_audit_and_latest(spark, odd_dir):
    recs = _table(odd_dir, "reward_records")
    per_card = defaultdict(list)
    for r in recs:
        card = None if r["key"] is None else r["key"].decode()
        try:
            purchase = json.loads(r["value"].decode()).get("TotalPurchase") if r["value"] else None
        except ValueError:
            purchase = None
        per_card[card].append((_naive(r["timestamp"]), r["offset"], r["partition"], r["value"], purchase, r))
    audit = {r["CustomerCardNo"]: r for r in rows(Q.reward_changelog_audit(spark, odd_dir))}
    latest = {r["CustomerCardNo"]: r for r in rows(Q.latest_rewards_from_changelog(spark, odd_dir))}
    assert set(audit) == set(per_card) == set(latest)
    for card, evs in per_card.items():
        evs.sort(key=lambda e: (e[0], e[1], e[2]))
        replays = sum(1 for a, b in zip(evs, evs[1:]) if b[3] == a[3])
        decreases = sum(1 for a, b in zip(evs, evs[1:]) if a[4] is not None and b[4] is not None and b[4] < a[4])
        row = audit[card]
        assert (row["updates"], row["replays"], row["decreases"]) == (len(evs), replays, decreases), card
        newest = max(evs, key=lambda e: (e[0], e[1], e[2]))
        assert latest[card]["updated_at"] == newest[0] and latest[card]["updates"] == len(evs)


def test_flatten_typed_invoices_counts_every_element(spark, odd_dir):
    invoices = _table(odd_dir, "invoices")
    want = sum(len(r["InvoiceLineItems"] or []) for r in invoices)
    assert Q.flatten_typed_invoices(spark, odd_dir).count() == want


def test_new_customers_daily(spark, odd_dir, firsts):
    first_day = {}
    active = defaultdict(set)
    for inv in firsts.values():
        if inv["CustomerCardNo"] is None or inv["CreatedTime"] is None:
            continue
        day = _ts(inv["CreatedTime"]).date()
        active[day].add(inv["CustomerCardNo"])
        first_day[inv["CustomerCardNo"]] = min(day, first_day.get(inv["CustomerCardNo"], day))
    got = {r["day"]: r for r in rows(Q.new_customers_daily(spark, odd_dir))}
    assert set(got) == set(active)
    for day, cards in active.items():
        new = sum(1 for c in cards if first_day[c] == day)
        assert (got[day]["active_cards"], got[day]["new_cards"], got[day]["returning_cards"]) == (len(cards), new, len(cards) - new)
