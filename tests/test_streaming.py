"""Streaming behaviour on small made-up inputs: batching, restarts, replays, late rows and state."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillflow.plans import text
from tillflow.streaming import jobs
from tillflow.streaming.runner import finish, supervise, trigger_options
from tests.brute import close, decode_invoice, flatten, spells
from tests.conftest import rows

T0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
MS0 = int(T0.timestamp() * 1000)
MINUTE = 60_000
HOUR = 3_600_000

RECORD_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def invoice(number, created_ms, card="4000000001", ctype="PRIME", store="STR1", values=(100.0,)):
    """A made-up invoice payload."""
    items = [{"ItemCode": f"I{i}", "ItemDescription": "made-up item", "ItemPrice": v, "ItemQty": 1, "TotalValue": v} for i, v in enumerate(values)]
    body = {
        "InvoiceNumber": number,
        "CreatedTime": created_ms,
        "StoreID": store,
        "PosID": "POS1",
        "CustomerType": ctype,
        "CustomerCardNo": card,
        "TotalAmount": float(sum(values)),
        "NumberOfItems": len(items),
        "PaymentMethod": "CARD",
        "DeliveryType": "TAKEAWAY",
        "InvoiceLineItems": items,
    }
    return json.dumps(body).encode()


class Topic:
    """A topic folder filled file by file, each file one batch when read one file per trigger."""

    def __init__(self, folder: str, topic: str = "invoices"):
        self.folder, self.topic, self.files, self.offset = folder, topic, 0, 0
        os.makedirs(folder, exist_ok=True)

    def add(self, payloads, arrival_ms=None, key=None):
        arrival_ms = arrival_ms if arrival_ms is not None else MS0 + self.files * MINUTE
        cols = {n: [] for n in RECORD_SCHEMA.names}
        for i, v in enumerate(payloads):
            cols["key"].append(key)
            cols["value"].append(v)
            cols["topic"].append(self.topic)
            cols["partition"].append(0)
            cols["offset"].append(self.offset)
            cols["timestamp"].append(dt.datetime.fromtimestamp((arrival_ms + i) / 1000, dt.timezone.utc))
            cols["timestampType"].append(0)
            self.offset += 1
        path = f"{self.folder}/part-{self.files:05d}.parquet"
        pq.write_table(pa.table(cols, schema=RECORD_SCHEMA), path)
        stamp = 1_700_000_000 + self.files * 10
        os.utime(path, (stamp, stamp))
        self.files += 1


def write_lines(folder: str, index: int, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/lines-{index:03d}.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


# Made-up text lines, with the spacing cases the word count must keep.
LINES = [["the cat", " a  B", ""], ["the dog ", "Café café"], ["tab\tkept", "the"]]


def _item(number, card, value, ctype="PRIME"):
    return (number, MS0, "STR1", "POS1", ctype, card, "TAKEAWAY", None, None, None, "I1", "made-up", value, 1, value)


def test_late_record_after_window_close_is_dropped(spark, workdir):
    topic, out, ckpt = Topic(f"{workdir}/t"), f"{workdir}/out", f"{workdir}/ckpt"
    topic.add([invoice("1", MS0), invoice("2", MS0 + 5 * MINUTE)])
    topic.add([invoice("3", MS0 + HOUR)])
    topic.add([invoice("5", MS0 + 2 * HOUR)])
    # Spark filters late rows with the previous batch's watermark, so a row is
    # surely dropped two batches after the row that moved the watermark past it.
    topic.add([invoice("4", MS0 + 10 * MINUTE), invoice("6", MS0 + 3 * HOUR)])
    supervise(jobs.late_aware_store_sales(spark, topic.folder, out, ckpt, trigger="available_now", max_per_trigger=1), 180)
    got = {r["window_start"]: r["invoices"] for r in rows(spark.read.parquet(out))}
    assert got[T0.replace(tzinfo=None)] == 2
    assert got[(T0 + dt.timedelta(hours=1)).replace(tzinfo=None)] == 1
    assert all(v >= 1 for v in got.values())


def test_spells_stream_matches_batch_rule(spark, workdir):
    topic, out, ckpt = Topic(f"{workdir}/t"), f"{workdir}/out", f"{workdir}/ckpt"
    day = 24 * HOUR
    events = [("c1", MS0, 10.0), ("c1", MS0 + day, 5.0), ("c1", MS0 + 2 * day + 1, 1.0), ("c2", MS0 + HOUR, None)]
    topic.add([invoice("1", MS0, "c1", values=(10.0,)), invoice("4", MS0 + HOUR, "c2", values=())])
    topic.add([invoice("3", MS0 + 2 * day + 1, "c1", values=(1.0,))])
    topic.add([invoice("2", MS0 + day, "c1", values=(5.0,))])  # late, but within the lateness allowance
    topic.add([invoice("1", MS0, "c1", values=(10.0,))])  # a redelivery
    far = MS0 + 20 * day
    topic.add([invoice("8", far, "flush")])
    topic.add([invoice("9", far + 1, "flush")])
    supervise(jobs.card_activity_spells(spark, topic.folder, out, ckpt, trigger="available_now"), 180)
    got = {(r["CustomerCardNo"], r["spell_start"]): (r["spell_end"], r["invoices"], r["amount"]) for r in rows(spark.read.parquet(out))}
    got = {k: v for k, v in got.items() if k[0] != "flush"}
    ts = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)
    # Amounts are invoice totals; an invoice with no items totals 0.0.
    events = [(k, t, 0.0 if a is None else a) for k, t, a in events]
    want = {(k, ts(s)): (ts(e), n, a) for k, s, e, n, a in spells(events, day)}
    assert got.keys() == want.keys()
    for key in want:
        assert got[key][0] == want[key][0] and got[key][1] == want[key][1] and close(got[key][2], want[key][2])


def test_fan_out_stops_both_queries_when_one_fails(spark, workdir):
    topic = Topic(f"{workdir}/t")
    topic.add([invoice("1", MS0)])
    blocker = f"{workdir}/not-a-folder"
    with open(blocker, "w") as f:
        f.write("x")
    queries = jobs.invoice_fan_out(spark, topic.folder, f"{blocker}/notes", f"{workdir}/items", f"{workdir}/ckpt", trigger="available_now")
    with pytest.raises(Exception):
        supervise(queries, 120)
    assert not any(q.isActive for q in queries)


def _json_file(folder, index, lines):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/pos-{index:03d}.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def test_incremental_load_adds_only_new_records(spark, workdir):
    topic, table, ckpt = Topic(f"{workdir}/t"), f"{workdir}/table", f"{workdir}/ckpt"
    # Made-up records; the second is deliberately truncated.
    first = [invoice("1", MS0, values=(1.0, 2.0)), b"{truncated", None]
    second = [invoice("2", MS0, values=(3.0,)), invoice("1", MS0, values=(1.0, 2.0))]
    topic.add(first)
    supervise(jobs.incremental_line_item_load(spark, topic.folder, table, ckpt), 120)
    topic.add(second)
    for _ in range(2):
        supervise(jobs.incremental_line_item_load(spark, topic.folder, table, ckpt), 120)
    want = sum(len(flatten(decode_invoice(p), ["InvoiceNumber"])) for p in first + second)
    assert spark.read.parquet(table).count() == want == 5


def test_land_invoices_partitions_by_day_with_a_null_day(spark, workdir):
    topic, table, ckpt = Topic(f"{workdir}/t"), f"{workdir}/table", f"{workdir}/ckpt"
    # Made-up records; "PING {" is deliberately not JSON.
    topic.add([invoice("1", MS0), invoice("2", MS0 + 30 * HOUR), b"PING {", b'{"InvoiceNumber":"3"}'])
    supervise(jobs.land_invoices_table(spark, topic.folder, table, ckpt, trigger="available_now"), 120)
    assert sorted(n for n in os.listdir(table) if n.startswith("day=")) == [
        "day=2026-03-02", "day=2026-03-03", "day=__HIVE_DEFAULT_PARTITION__"
    ]
    landed = {r["offset"]: r for r in rows(spark.read.parquet(table))}
    assert landed[2]["raw"] == "PING {" and landed[2]["day"] is None
    assert landed[3]["raw"] is None and landed[3]["InvoiceNumber"] == "3"


def test_stream_join_pairs_within_five_minutes(spark, workdir):
    inv, rew, out = Topic(f"{workdir}/inv"), Topic(f"{workdir}/rew", "customer-rewards"), f"{workdir}/out"
    inv.add([invoice("1", MS0, "c1")], arrival_ms=MS0)
    inv.add([invoice("2", MS0, "c1")], arrival_ms=MS0 + 10 * MINUTE)
    value = b'{"TotalPurchase":100.0,"AggregatedRewards":20}'
    rew.add([value], arrival_ms=MS0 + 5 * MINUTE, key=b"c1")  # pairs with invoice 1 only (inclusive end)
    rew.add([value], arrival_ms=MS0 + 11 * MINUTE, key=b"c1")  # pairs with invoice 2 only
    rew.add([value], arrival_ms=MS0 + 11 * MINUTE, key=b"c2")  # no partner
    supervise(jobs.join_invoices_rewards(spark, inv.folder, rew.folder, out, f"{workdir}/ckpt", trigger="available_now"), 180)
    pairs = sorted((r["InvoiceNumber"], r["reward_offset"]) for r in rows(spark.read.parquet(out)))
    assert pairs == [("1", 0), ("2", 1)]


def test_trigger_values():
    assert trigger_options(None) == {}
    assert trigger_options("available_now") == {"availableNow": True}
    assert trigger_options("1 minute") == {"processingTime": "1 minute"}
    assert trigger_options(("continuous", "1 second")) == {"continuous": "1 second"}
    with pytest.raises(ValueError):
        trigger_options(5)


def test_low_latency_job_requires_kafka(spark, workdir):
    with pytest.raises(ValueError):
        jobs.low_latency_notifications(spark, workdir, workdir, workdir)


def test_incremental_load_killed_midway_then_rerun(spark, workdir):
    import time

    topic, table, ckpt = Topic(f"{workdir}/t"), f"{workdir}/table", f"{workdir}/ckpt"
    payloads = [[invoice(f"{f}{i}", MS0, values=(1.0, 2.0)) for i in range(3)] for f in range(6)]
    for batch in payloads:
        topic.add(batch)
    (query,) = jobs.incremental_line_item_load(spark, topic.folder, table, ckpt, max_per_trigger=1)
    deadline = time.monotonic() + 120
    while query.isActive and (query.lastProgress or {}).get("batchId", -1) < 1 and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()  # killed after two committed batches
    supervise(jobs.incremental_line_item_load(spark, topic.folder, table, ckpt, max_per_trigger=1), 180)
    landed = spark.read.parquet(table)
    assert landed.count() == 6 * 3 * 2
    assert landed.select("InvoiceNumber", "ItemCode").distinct().count() == 6 * 3 * 2


def test_finish_stops_the_chain_and_raises_when_a_job_fails(spark, workdir):
    topic = Topic(f"{workdir}/t")
    topic.add([invoice("1", MS0)])
    with open(f"{workdir}/blocked", "w") as f:
        f.write("x")
    good = jobs.flatten_invoice_records(spark, topic.folder, f"{workdir}/items", f"{workdir}/c1")
    bad = jobs.loyalty_notifications(spark, topic.folder, f"{workdir}/blocked/notes", f"{workdir}/c2")
    with pytest.raises(Exception):
        finish(bad + good)
    assert not any(q.isActive for q in bad + good)
