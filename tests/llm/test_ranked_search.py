"""Ranked search, against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tests.llm.test_texts import ODD_TEXTS, documents, empty
from tillflow.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scored(texts, items, best):
    counts = {k: Counter(terms(t)) for k, t in texts}
    documents, length = sum(bool(c) for c in counts.values()), sum(sum(c.values()) for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, text in items:
        score = {}
        for k, c in counts.items():
            m = 50 + 50 * sum(c.values()) * documents // length
            score[k] = sum(
                floor(1000 * log((2 * documents + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]
            )
        ranked = sorted((-s, k) for k, s in score.items() if s > 0)[:best]
        out |= {(item, rank): (k, -s) for rank, (s, k) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("best", [3, 50])
def test_ranks_equal_scoring_everything(spark, monkeypatch, best):
    monkeypatch.setattr(search, "DOCUMENTS_PER_BLOCK", 70)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    monkeypatch.setattr(search, "TERMS_PER_READING", 150)
    dice = np.random.default_rng(1)
    word = lambda: f"{'Wéx'[dice.integers(3)]}{int(dice.zipf(1.3)) % 400}"
    texts = [*ODD_TEXTS, *(" ".join(word() for _ in range(dice.integers(1, 80))) for _ in range(400))]
    texts += texts[30:60]
    items = [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(100 + k, " ".join(word() for _ in range(12))) for k in range(30)] + [(200, texts[40])]
    docs = documents(spark, texts, score="clash", rank="clash")
    asked = spark.createDataFrame([*items, (None, "W1")], "item_id long, text string")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in search.ranked_search(docs.repartition(3), asked, best=best).collect()}
    assert got == scored(list(enumerate(texts)), items, best)


def test_empty_tables_give_no_rows(spark):
    items = spark.createDataFrame([("a", "x y")], "item_id string, text string")
    assert search.ranked_search(empty(spark), items).collect() == []
    assert search.ranked_search(documents(spark, ["x"]), items.limit(0)).collect() == []
    assert [r["item_id"] for r in search.ranked_search(documents(spark, ["x", "z"]), items).collect()] == ["a"]


def test_lists_are_read_only_as_far_as_needed():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, key):
            out = super().__getitem__(key)
            if isinstance(key, slice) and key.start is not None:
                Counted.read += len(out)
            return out

    size = 50_000
    adds = np.sort(np.random.default_rng(2).integers(1, 1000, size))[::-1] + np.where(np.arange(size) < 10, 5000, 0)
    lists = [(np.arange(size).view(Counted), adds) for _ in range(3)]
    able, score = search.read_lists(lists, size, 5)
    assert sorted(score)[-5:] == sorted(3 * adds)[-5:] and Counted.read < 1000 and set(able) >= set(range(5))
