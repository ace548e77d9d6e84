"""Rewards confirmed or missing after each invoice. All invoices and cards are made up for the tests."""

from __future__ import annotations

import numpy as np

from tests.conftest import rows
from tests.test_streaming import HOUR, MINUTE, MS0, Topic, invoice
from tillflow import queries as Q
from tillflow.streaming import jobs
from tillflow.streaming.runner import supervise


def _ms(time):
    return time and round(time.timestamp() * 1000) - MS0


def test_confirmations_do_not_depend_on_batches_or_on_the_topic_read_first(spark, workdir):
    dice = np.random.default_rng(3)
    bought, updated = Topic(f"{workdir}/invoices"), Topic(f"{workdir}/rewards", "customer-rewards")
    invoices = [(int(t), f"{k}", f"c{k % 3}", "PRIME" if k % 5 else "NONPRIME") for k, t in enumerate(np.sort(dice.integers(0, 2 * HOUR, 60)))]
    deliveries = sorted(invoices + [(t + 40_000, *rest) for t, *rest in invoices[::4]])
    updates = [(int(t), f"c{k % 3}") for k, t in enumerate(np.sort(dice.integers(0, 2 * HOUR, 50)))]
    # An update exactly five minutes after an invoice still confirms it.
    updates = sorted([*updates, (invoices[30][0] + 5 * MINUTE, invoices[30][2])])

    reported = []
    for part in range(4):
        for t, number, card, kind in deliveries:
            if t * 4 // (3 * HOUR) == part:
                bought.add([invoice(number, 0, card=card, ctype=kind)], arrival_ms=MS0 + t)
        # The rewards topic is read half an hour behind.
        for t, card in updates:
            if (t + HOUR // 2) * 4 // (3 * HOUR) == part:
                updated.add([b"{}"], arrival_ms=MS0 + t, key=card.encode())
        supervise(
            jobs.reward_confirmations(spark, bought.folder, updated.folder, f"{workdir}/out", f"{workdir}/ck", trigger="available_now", lag="1 minute"), 120
        )
        reported.append(spark.read.parquet(f"{workdir}/out").count())

    want = {}
    for t, number, card, kind in invoices:
        if kind == "PRIME":
            near = [at for at, other in updates if other == card and t <= at <= t + 5 * MINUTE]
            want[number] = (card, t, min(near, default=None), "confirmed" if near else "missing")
    table = rows(jobs.reward_confirmations_table(spark, bought.folder, updated.folder, f"{workdir}/out"))
    assert {r["InvoiceNumber"]: (r["CustomerCardNo"], _ms(r["arrival"]), _ms(r["reward_time"]), r["status"]) for r in table} == want
    assert len(table) == len(want) and {x[3] for x in want.values()} == {"confirmed", "missing"}
    # Missing rewards are reported while the topics go on.
    assert 0 < reported[0] < reported[1] < reported[2] and reported[-1] > 0.8 * len(want)


def test_confirmations_over_odd_tables(spark, odd_dir):
    found = rows(Q.reward_confirmations(spark, odd_dir))
    firsts = [r for r in rows(Q.balance_at_purchase(spark, odd_dir)) if r["CustomerCardNo"] is not None]
    assert len({r["InvoiceNumber"] for r in found}) == len(found) <= len(firsts)
    assert all((r["reward_time"] is None) == (r["status"] == "missing") for r in found)
