"""Sums, panes, frequent words and balances, against plain counts. Rows are made up for the tests where no table is read."""

from __future__ import annotations

import bisect
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillflow import queries as Q
from tillflow.functions.sums import exact_sum
from tillflow.operators.asof import latest_before
from tillflow.plans.text import frequent_words


def test_a_sum_has_the_same_bits_in_any_order(spark):
    dice = np.random.default_rng(1)
    values = [round(float(x), 2) for x in dice.normal(size=3000) * 10.0 ** dice.integers(-1, 9, 3000)]
    want = float(sum(Fraction(str(x)) for x in values))
    for parts in (1, 3, 7):
        shuffled = [values[k] for k in dice.permutation(len(values))]
        df = spark.createDataFrame([(x,) for x in [*shuffled, None]], "x double").repartition(parts)
        assert df.agg(exact_sum("x")).first()[0] == want
    odd = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x double").agg(exact_sum("x")).first()[0]
    assert odd(None) is None and odd(1.5, float("inf")) == float("inf") and np.isnan(odd(1.5, float("nan"))) and odd(1e300, 1.0) == 1e300


def test_windows_are_made_of_panes(spark, small_dir):
    plan = Q.sliding_store_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # Rows multiply only above the first aggregation.
    assert plan.index("Generate explode(transform") < plan.rindex("HashAggregate")


def test_frequent_words_keep_their_bounds(spark):
    dice = np.random.default_rng(2)
    texts = [" ".join(f"w{x}" for x in dice.zipf(1.25, 400)) for _ in range(1500)] + ["", " ", "é é"] * 200
    lines = spark.createDataFrame([(t,) for t in texts], "value string").repartition(6)
    exact = Counter(w for t in texts for w in t.split(" "))
    total = exact.total()
    got = {r["word"]: (r["est_count"], r["total_words"]) for r in frequent_words(lines).collect()}
    assert all(n == total and abs(count - exact[w]) <= total * 0.0001 for w, (count, n) in got.items())
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got) and all(exact[w] >= 0.0008 * total for w in got)
    assert frequent_words(lines.limit(0)).collect() == []


def test_frequent_words_of_the_text_table(spark, odd_dir):
    exact = {r["word"]: r["count"] for r in rows(Q.table(spark, odd_dir, "text_lines").select(F.explode(F.split("value", " ", -1)).alias("word")).groupBy("word").count())}
    total = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in rows(Q.frequent_words_approx(spark, odd_dir))}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got) and all(abs(n - exact[w]) <= total * 0.0001 for w, n in got.items())


@pytest.mark.parametrize("stretch", [7, 1000])
def test_latest_values_equal_a_search(spark, stretch):
    dice = np.random.default_rng(stretch)
    key = lambda: None if dice.random() < 0.05 else "hot" if dice.random() < 0.6 else f"k{dice.integers(5)}"
    values = [(key(), int(dice.integers(0, 300)), k, None if k % 9 == 0 else k * 10) for k in range(300)]
    asked = [(k, key(), int(dice.integers(0, 320))) for k in range(300)]
    time = lambda c: F.timestamp_seconds(c).alias(c)
    left = spark.createDataFrame(asked, "id int, k string, at long").select("id", "k", time("at"))
    right = spark.createDataFrame(values, "k string, t long, n int, v int").select("k", time("t"), "n", "v")
    got = {r["id"]: r["latest"] and r["latest"]["n"] for r in latest_before(left, right, "k", "at", ["t", "n"], stretch).collect()}
    order = {k: sorted((t, n) for name, t, n, _ in values if name == k) for k in {v[0] for v in values}}
    for number, k, at in asked:
        own = order.get(k, []) if k else []
        place = bisect.bisect_right(own, (at, 10**9))
        assert got[number] == (own[place - 1][1] if place else None)
    assert len(got) == len(asked)
