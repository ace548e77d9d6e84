"""Operators that compare texts or vectors with each other. All texts and vectors are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_texts import ODD_TEXTS, documents, empty
from tillflow.llm import cells
from tillflow.llm.components import components
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.near_vectors import near_vectors
from tillflow.llm.repeated_lines import without_repeated_lines


def groups(size, links):
    hub = list(range(size))
    for a, b in links:
        low, high = sorted((hub[a], hub[b]))
        hub = [low if h == high else h for h in hub]
    return hub


def test_components_of_chains_stars_and_loops(spark):
    dice = np.random.default_rng(1)
    links = [(k, k + 1) for k in range(0, 40)] + [(50, k) for k in range(60, 90)] + [(45, 45)]
    links += [tuple(map(int, x)) for x in dice.integers(100, 200, (80, 2))]
    got = dict(components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), "a", "b").collect())
    want = groups(200, links)
    assert got == {k: want[k] for k in {x for a, b in links if a != b for x in (a, b)}}


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.near_duplicates.MEMBERS_PER_BLOCK", 7)
    monkeypatch.setattr(cells, "PAIRS_AT_ONCE", 50)
    dice, texts = np.random.default_rng(2), list(ODD_TEXTS[:19]) + ["a  b", "a b c d", "d c b a"]
    texts = [t if t is None else t.replace("\x1c", "").replace("\u0085", "") for t in texts]
    for _ in range(12):
        base = [f"w{x}" for x in dice.integers(0, 900, 120)]
        for _ in range(12):
            copy = list(base)
            for at in dice.integers(0, 120, dice.integers(0, 4)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = documents(spark, texts, n_links="clash", group="clash")
    repeated = docs.union(docs.where("doc_id < 30")).union(docs.where("doc_id = 5").selectExpr("null", "text", "n_links", "`group`"))
    got = {r["doc_id"]: r for r in near_duplicates(repeated).collect()}
    assert len(got) == len(texts)
    assert [got[k]["component_id"] for k in range(len(texts))] == groups(len(texts), links)
    count = np.bincount(np.array(links).ravel(), minlength=len(texts))
    assert [got[k]["n_links"] for k in range(len(texts))] == count.tolist()
    assert near_duplicates(empty(spark)).collect() == []


def test_links_grow_with_a_group_and_not_with_its_pairs(spark, monkeypatch):
    monkeypatch.setattr("tillflow.llm.near_duplicates.MEMBERS_PER_BLOCK", 64)
    sent = []

    def search(links, a, b):
        sent.append(links.where(F.col(b).isNotNull()).distinct().count())
        return components(links, a, b)

    monkeypatch.setattr("tillflow.llm.near_duplicates.components", search)
    base = [f"w{k}" for k in range(150)]
    for size in (250, 500):
        texts = [" ".join(f"{x}{k}" if at in (k % 150, k // 150) else x for at, x in enumerate(base)) for k in range(size)]
        assert [r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()] == [0] * size
    assert sent[2] < 2.5 * sent[0] and sent[3] < 2.5 * sent[1], sent


def test_repeated_runs_of_lines_go(spark):
    dice = np.random.default_rng(3)
    line = lambda n: " ".join(f"w{x}" for x in dice.integers(0, 10**6, n))
    passage, short, single = [line(20), "", line(5), line(30)], line(12), line(60)
    texts = [
        "\n".join([line(30), *passage, short]),
        "\n".join([short, line(30), *passage, line(10)]),
        "\n".join([single, line(3), single]),
        "\n".join([*passage]),
        single + " ",
        line(60),
        *ODD_TEXTS,
    ]
    docs = documents(spark, texts, removed_runs="clash", lines="clash")
    out = {r["doc_id"]: r for r in without_repeated_lines(docs.union(docs.where("doc_id = 0"))).collect()}
    lines = texts[1].split("\n")
    assert out[0]["text"] == texts[0] and out[5]["text"] == texts[5]
    assert out[1]["text"] == "\n".join([*lines[:2], lines[-1]]) and [tuple(x) for x in out[1]["removed_runs"]] == [(2, 5)]
    assert out[2]["text"] == "\n".join(texts[2].split("\n")[:2])
    assert out[3]["text"] == "" and out[4]["text"] == ""
    assert all(out[k + 6]["text"] == t for k, t in enumerate(ODD_TEXTS))
    assert without_repeated_lines(docs).count() == len(texts) and without_repeated_lines(empty(spark)).collect() == []


def test_runs_go_though_earlier_texts_have_parts_of_them(spark):
    dice = np.random.default_rng(6)
    line = lambda n: " ".join(f"w{x}" for x in dice.integers(0, 10**6, n))
    common, other = line(30), line(30)
    texts = ["\n".join([common, line(30), other]), f"{common}\n{other}", f"{common}\n{other}"]
    out = dict(without_repeated_lines(documents(spark, texts)).select("doc_id", "text").collect())
    assert out == {0: texts[0], 1: texts[1], 2: ""}


def test_repeated_runs_equal_brute_force(spark):
    dice = np.random.default_rng(7)
    lines = [" ".join(f"w{x}" for x in dice.integers(0, 10**6, n)) for n in (1, 3, 8, 12, 20, 25, 30, 49, 50, 70)]
    texts = [[int(x) for x in dice.integers(0, len(lines), dice.integers(1, 9))] for _ in range(150)]
    seen, want = set(), {}
    for k, text in enumerate(texts):
        gone = set()
        for a, b in sorted(itertools.combinations(range(len(text) + 1), 2)):
            if sum(len(lines[x].split()) for x in text[a:b]) >= 50:
                gone |= set(range(a, b)) if tuple(text[a:b]) in seen else set()
                seen.add(tuple(text[a:b]))
        want[k] = "\n".join(lines[x] for at, x in enumerate(text) if at not in gone)
    docs = documents(spark, ["\n".join(lines[x] for x in text) for text in texts])
    assert dict(without_repeated_lines(docs).select("doc_id", "text").collect()) == want


def test_texts_with_a_common_passage_are_split_between_tasks(spark):
    small = {"coalescePartitions.enabled": "false", "advisoryPartitionSizeInBytes": "1k"}
    small |= {"skewJoin.skewedPartitionThresholdInBytes": "1k", "skewJoin.skewedPartitionFactor": "1.5"}
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | {f"spark.sql.adaptive.{name}": value for name, value in small.items()}
    common = " ".join(f"c{k}" for k in range(60))
    docs = documents(spark, [f"{common}\nown {k}" for k in range(3000)])
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        out = without_repeated_lines(docs)
        assert {r["doc_id"]: r["text"] for r in out.collect()} == {k: f"own {k}" if k else f"{common}\nown 0" for k in range(3000)}
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("members_per_block", [4, 512])
def test_near_vectors_equal_brute_force(spark, monkeypatch, members_per_block):
    monkeypatch.setattr("tillflow.llm.near_vectors.MEMBERS_PER_BLOCK", members_per_block)
    dice, rows = np.random.default_rng(4), []
    for label in (1, 2):
        for _ in range(15):
            base = dice.normal(size=32)
            rows += [(base + dice.normal(size=32) * dice.choice([0, 0.1, 0.2]), label) for _ in range(8)]
    odd = [(None, 1), ([], 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([float("inf")] * 32, 1), ([None] * 32, 1), ([1.0] * 32, None), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    data = [(k, [float(x) for x in v], label) for k, (v, label) in enumerate(rows)]
    data += [(len(rows) + k, v, label) for k, (v, label) in enumerate(odd)]
    unit = np.array([v / np.linalg.norm(v) for v, _ in rows])
    label = np.array([x for _, x in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    links = [(a, b) for a, b in zip(*np.nonzero(near), strict=True) if a < b] + [(len(data) - 2, len(data) - 1)]
    vectors = spark.createDataFrame(data + data[:9], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_vectors(vectors).collect()}
    want = groups(len(data), links)
    count = np.bincount(np.array(links).ravel(), minlength=len(data))
    assert [(got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) for k in range(len(data))] == [(count[k], want[k], want[k] == k) for k in range(len(data))]
    assert near_vectors(vectors.limit(0)).collect() == []


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_every_stage_takes_odd_documents(spark, tmp_path, rows):
    dice = np.random.default_rng(5)
    texts = ODD_TEXTS + [" ".join(f"wo{x}" for x in dice.integers(0, 500, 90)) for _ in range(20)]
    data = [(k if k % 7 else None, t, "en" if k % 3 else None, None, len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame((data + data[-5:]) if rows == "odd" else [], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(25, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.columns
        stage(spark, docs, str(tmp_path)).collect()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() >= (20 if rows == "odd" else 0)


def test_stages_keep_columns_with_the_names_they_use(spark, tmp_path):
    dice = np.random.default_rng(8)
    names = ["counts", "base_failed", "anomaly", "kept", "removed_runs", "rest", "doc", "row", "component_id"]
    texts = [" ".join(f"wo{x}" for x in dice.integers(0, 500, 90)) for _ in range(30)]
    columns = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(k, t, "en", len(t), *[f"{n}{k}" for n in names]) for k, t in enumerate(texts)], columns)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.schema.names == docs.columns
        found = kept.select("doc_id", *names).collect()
        assert len(found) > 20 and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)


def test_different_texts_under_one_id_stay(spark):
    dice = np.random.default_rng(9)
    one, two, three = (" ".join(f"w{x}" for x in dice.integers(0, 10**6, 60)) for _ in range(3))
    docs = spark.createDataFrame([(5, one), (5, two), (5, one), (3, two + " more"), (None, one), (None, three)], "doc_id long, text string")
    kept = corpus_pipeline.first_of_near_duplicates(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(5, one), (3, two + " more"), (None, three)} and kept.count() == 3
