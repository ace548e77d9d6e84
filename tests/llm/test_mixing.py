"""Mixing sources, against a plain loop. All documents are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_texts import ODD_TEXTS, empty
from tillflow.llm.mixing import Schedule, due, mix_sources, source_targets


def shared_out(sizes, weights, most=3):
    """Targets by weight; again and again, what full sources leave is shared among the others."""
    full = {}
    while True:
        left, open_ = sum(sizes) - sum(full.values()), [k for k in range(len(sizes)) if k not in full]
        level = left / max(sum(weights[k] for k in open_), 1e-9)
        over = {k: most * sizes[k] for k in open_ if weights[k] * level > most * sizes[k]}
        if not over:
            return [full.get(k, weights[k] * level) for k in range(len(sizes))]
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    dice = np.random.default_rng(seed)
    sizes = [int(x) for x in dice.integers(0, 10 ** dice.integers(1, 6, 11))]
    names = [*"ABCXYZabcé", None]
    got = dict(source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).select("source", "target").collect())
    want = shared_out(sizes, [(5, 2, 1)[k % 3] for k in range(11)])
    assert [got[name] for name in names] == pytest.approx(want) and sum(want) == pytest.approx(sum(sizes))


def test_a_source_comes_due_as_its_schedule_says(spark):
    for tilt in (-1.0, -0.4, 0.0, 0.6, 1.0):
        points = spark.range(11).select((F.col("id") / 10).alias("share"), due(F.col("id") / 10, F.lit(tilt)).alias("t")).collect()
        assert [r["t"] + tilt * (r["t"] ** 2 - r["t"]) for r in points] == pytest.approx([r["share"] for r in points])


def test_the_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.mixing.ROWS_PER_STRETCH", 40)
    dice = np.random.default_rng(3)
    texts = [*ODD_TEXTS, *("word " * int(n) for n in dice.integers(0, 60, 900))]
    source = lambda k: "big" if k % 3 else ["small", None, "tiny", "also"][k // 3 % 40 % 4] if k % 2 else "big"
    rows = [(k, t, source(k), "clash", 1) for k, t in enumerate(texts)] + [(None, "a b", "big", None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string, position int")
    used = mix_sources(docs.repartition(5)).toPandas()
    assert used.position.dropna().is_monotonic_increasing and used.position.dropna().between(0, 1).all()
    documents = used[used["copy"] == 0]
    assert len(documents) == len(rows) and (documents.taken <= 3 * documents["size"]).all()
    assert documents.taken.sum() == used.words.sum()
    for _, rest in documents.groupby("source", dropna=False):
        assert rest["size"].sum() == rest.source_size.iloc[0] and abs(rest.taken.sum() - rest.target.iloc[0]) <= 0.5
    again = mix_sources(docs.repartition(3)).toPandas()
    assert again.fillna(-1).equals(used.fillna(-1))
    early = used[used.position < 0.5].groupby("source").words.sum() / used.groupby("source").words.sum()
    assert early["also"] > 0.55 and mix_sources(empty(spark).withColumn("source", F.lit("x"))).collect() == []


def test_one_source_gives_every_document_once(spark):
    docs = spark.createDataFrame([(k, "a b c", "x") for k in range(50)], "doc_id long, text string, source string")
    assert {r["taken"] for r in mix_sources(docs, schedules=(Schedule(1),)).collect()} == {3}
